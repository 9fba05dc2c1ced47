"""The destination-statistics changelog, trigger by trigger.

The streaming aggregate runs one micro-batch per processing-time trigger,
emits the running totals of the (window, destination) keys a batch changed,
and drops rows whose window had closed under the watermark in force.  This
module computes that changelog directly from the message table, as a batch
job: a message belongs to the batch of the trigger interval its send time
falls in, and the watermark of batch b is the greatest event time counted in
batches before b, less the watermark delay.  It is used to audit a streaming
run, to backfill the statistics table from history, and to list late rows.

The per-batch table has one row per trigger interval, so it grows with the
time span covered, not with the data volume; joins against it are small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions.parsing import large_money, money, money_total
from roomflow.functions.time import parse_duration_micros
from roomflow.operators.metrics import counted_events
from roomflow.schema import BOOKING, SEARCH, TRIGGER, WATERMARK, WINDOW
from roomflow.session import materialize


def with_batch_id(events: DataFrame, trigger: str = TRIGGER, sent: str = "sent_at") -> DataFrame:
    """Add ``batch_id``: the trigger interval, counted from 1970-01-01 UTC,
    that the message's send time falls in."""
    step = parse_duration_micros(trigger)
    return events.withColumn("batch_id", F.floor(F.unix_micros(sent) / F.lit(float(step))).cast("bigint"))


def with_window(events: DataFrame, window: str = WINDOW) -> DataFrame:
    """Add ``time`` and ``window_end`` of the epoch-aligned tumbling window."""
    w = F.window("timestamp", window)
    return events.withColumn("time", w.start).withColumn("window_end", w.end)


def batch_watermarks(counted: DataFrame, delay: str = WATERMARK) -> DataFrame:
    """Per batch with counted rows: the watermark in force, i.e. the greatest
    counted event time of earlier batches less ``delay`` (null for the first)."""
    per_batch = counted.groupBy("batch_id").agg(F.max("timestamp").alias("_max_event"))
    return per_batch.select("batch_id", _watermark_before("_max_event", delay).alias("watermark"))


def _watermark_before(max_event: str, delay: str):
    # One row per trigger interval: a global ordered window over it is small.
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    running = F.max(max_event).over(earlier)
    return F.timestamp_micros(F.unix_micros(running) - F.lit(parse_duration_micros(delay)))


_ASSESSED_COLUMNS = ("partition", "offset", "batch_id", "timestamp", "event_type", "location", "total_price")


def assessed_rows(events: DataFrame, trigger=TRIGGER, window=WINDOW, delay=WATERMARK):
    """Counted rows with batch, window, watermark and ``accepted``.

    ``events`` are parsed, renamed events with ``sent_at``, or with a
    ``batch_id`` already assigned (e.g. for a replayed schedule).  The counted
    rows are narrowed and written once to the shared checkpoint folder, since
    both the per-batch watermarks and the assessed rows read them.
    """
    if "batch_id" not in events.columns:
        events = with_batch_id(events, trigger)
    keep = [c for c in _ASSESSED_COLUMNS if c in events.columns]
    counted = materialize(with_window(counted_events(events).select(*keep), window))
    marks = batch_watermarks(counted, delay)
    return counted.join(marks, "batch_id").withColumn(
        "accepted",
        F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark")),
    )


def stats_changelog(events: DataFrame, trigger=TRIGGER, window=WINDOW, delay=WATERMARK) -> DataFrame:
    """For each batch, the running totals of every (window, destination) key
    that received an accepted row in it."""
    assessed = assessed_rows(events, trigger, window, delay)
    is_booking = F.col("event_type") == BOOKING
    per_batch = (
        assessed.where("accepted")
        .groupBy("batch_id", "time", "location")
        .agg(
            F.count_if(F.col("event_type") == SEARCH).alias("_s"),
            F.count_if(is_booking).alias("_b"),
            F.sum(F.when(is_booking, money("total_price"))).alias("_v"),
            F.sum(F.when(is_booking, large_money("total_price"))).alias("_w"),
        )
    )
    running = Window.partitionBy("time", "location").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_batch.select(
        "batch_id",
        "time",
        F.col("location").alias("destination_name"),
        F.sum("_s").over(running).cast("bigint").alias("search_volume"),
        F.sum("_b").over(running).cast("bigint").alias("bookings_volume"),
        F.coalesce(money_total(F.sum("_v").over(running), F.sum("_w").over(running)), F.lit(0.0)).alias("sales_volume"),
    )


def late_dropped_events(events: DataFrame, trigger=TRIGGER, window=WINDOW, delay=WATERMARK) -> DataFrame:
    """Counted rows the aggregate leaves out because their window had closed."""
    assessed = assessed_rows(events, trigger, window, delay)
    return assessed.where(~F.col("accepted")).select(
        "partition", "offset", "batch_id", "timestamp", "time", "location", "event_type", "watermark"
    )


def watermark_progress(
    events: DataFrame, trigger=TRIGGER, window=WINDOW, delay=WATERMARK, sent: DataFrame | None = None
) -> DataFrame:
    """Per batch holding messages: messages, counted rows, rows dropped as
    late, changelog rows emitted, and the watermark in force.

    ``sent`` may give every message's send time (column ``sent_at``) so that
    batch sizes are counted without parsing; by default they come from
    ``events``.
    """
    if "batch_id" not in events.columns:
        events = with_batch_id(events, trigger)
    sizes_from = events if sent is None else with_batch_id(sent, trigger)
    sizes = sizes_from.groupBy("batch_id").agg(F.count(F.lit(1)).alias("messages"))
    assessed = assessed_rows(events, trigger, window, delay)
    per_batch = assessed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("counted"),
        F.max("timestamp").alias("_max_event"),
        F.count_if(~F.col("accepted")).alias("dropped"),
        F.count_distinct(F.when(F.col("accepted"), F.struct("time", "location"))).alias("updated_keys"),
    )
    return sizes.join(per_batch, "batch_id", "left").select(
        "batch_id",
        "messages",
        F.coalesce("counted", F.lit(0)).cast("bigint").alias("counted"),
        F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped"),
        F.coalesce("updated_keys", F.lit(0)).cast("bigint").alias("updated_keys"),
        _watermark_before("_max_event", delay).alias("watermark"),
    )


def latest_stats(changelog: DataFrame) -> DataFrame:
    """Current statistics: per (window, destination), the row of the greatest
    batch.  Summing changelog rows instead would count a window once per
    trigger that touched it."""
    latest = F.max_by(
        F.struct("search_volume", "bookings_volume", "sales_volume", "batch_id"), F.col("batch_id")
    )
    return changelog.groupBy("time", "destination_name").agg(latest.alias("_l")).select(
        "time",
        "destination_name",
        "_l.search_volume",
        "_l.bookings_volume",
        "_l.sales_volume",
        F.col("_l.batch_id").alias("batch_id"),
    )
