"""Window statistics that keep late events instead of dropping them.

Spark's windowed aggregate drops an event whose window has closed.  This job
decides by the same rule, but writes such events to a table of their own while
it runs.  A message belongs to the 10-minute batch of its send time, and the
watermark of a batch follows from the greatest event time counted in earlier
batches; so what is late does not depend on how the stream cuts its triggers,
as long as each reads whole batches in order.

A trigger writes three small tables under one folder, each in a partition of
its own that a retry replaces: the totals it adds, the late events, and the
greatest event time it has seen, which the next trigger starts from.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomflow.functions.time import parse_duration_micros
from roomflow.operators.changelog import assessed_rows
from roomflow.operators.metrics import PARTIAL_SCHEMA, partial_sums, total_stats
from roomflow.schema import TRIGGER, WATERMARK, WINDOW
from roomflow.session import materialize
from roomflow.streaming.jobs import PROCESSING_TRIGGER, write_batch_partition

ADDED_SCHEMA = f"time timestamp, location string, late boolean, {PARTIAL_SCHEMA}, batch_id long"
LATE_SCHEMA = "partition int, offset long, timestamp timestamp, event_type string, location string, total_price double, time timestamp, watermark timestamp, batch_id long"
SEEN_SCHEMA = "latest timestamp, batch_id long"


def _seen_before(spark: SparkSession, path: str, batch_id: int):
    """The greatest event time that earlier triggers counted, or None."""
    try:
        return spark.read.schema(SEEN_SCHEMA).parquet(path).where(F.col("batch_id") < batch_id).agg(F.max("latest")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def start_stats_with_late(
    events: DataFrame, path: str, checkpoint: str, trigger=None, interval: str = TRIGGER, window: str = WINDOW, delay: str = WATERMARK
) -> StreamingQuery:
    """Count searches and bookings per window and destination, late ones apart.

    ``events`` are parsed, renamed events with ``partition``, ``offset`` and
    ``sent_at``.  ``read_totals`` and ``read_late`` give the results under ``path``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = _seen_before(batch.sparkSession, f"{path}/seen", batch_id)
        rows = assessed_rows(batch, interval, window, delay)
        if seen is not None:
            # Earlier triggers hold the watermark up too; greatest() skips nulls.
            reached = F.timestamp_micros(F.unix_micros(F.lit(seen)) - F.lit(parse_duration_micros(delay)))
            rows = rows.withColumn("watermark", F.greatest("watermark", reached)).withColumn("accepted", F.col("window_end") > F.col("watermark"))
        rows = materialize(rows.withColumn("late", ~F.col("accepted")))
        added = partial_sums(rows, "time", "location", "late")
        late = rows.where("late").select("partition", "offset", "timestamp", "event_type", "location", "total_price", "time", "watermark")
        write_batch_partition(late, f"{path}/late", batch_id)
        write_batch_partition(added, f"{path}/added", batch_id)
        # Written last: the next trigger starts only once this one is complete.
        write_batch_partition(rows.agg(F.max("timestamp").alias("latest")), f"{path}/seen", batch_id)

    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or PROCESSING_TRIGGER)).start()


def read_late(spark: SparkSession, path: str) -> DataFrame:
    """Every event that came after its window had closed, with the watermark it missed."""
    return spark.read.schema(LATE_SCHEMA).parquet(f"{path}/late")


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Per window and destination the totals of events in time and of late ones."""
    added = spark.read.schema(ADDED_SCHEMA).parquet(f"{path}/added")
    names = {"search_volume bookings_volume sales_volume": "NOT late", "late_searches late_bookings late_sales": "late"}
    return total_stats(added, names)
