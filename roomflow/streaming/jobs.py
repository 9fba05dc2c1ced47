"""Streaming jobs over the message topic.

Each durable job has its own checkpoint, so it can stop and resume without
losing or repeating a batch.  Sinks are idempotent per batch: the changelog
and the count tables overwrite their ``batch_id`` partition, the archive uses
the file sink's commit log, and the current-statistics table is rebuilt from
the changelog for the dates that a trigger touches.
"""

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from roomflow.operators.changelog import latest_stats
from roomflow.operators.messages import partition_progress
from roomflow.operators.metrics import destination_stats
from roomflow.operators.normalize import normalize_event_types
from roomflow.operators.rollups import hour_and_day_sums
from roomflow.schema import EVENT_FIELDS, EVENT_SCHEMA, MESSAGE_SCHEMA, TRIGGER, WATERMARK, WINDOW
from roomflow.sources.archive import ARCHIVE_PARTITION, archive_rows
from roomflow.session import materialize
from roomflow.sources.messages import NOT_JSON, NULL_VALUE, parse_messages, with_outcome

log = logging.getLogger(__name__)

PROCESSING_TRIGGER = {"processingTime": TRIGGER}

CHANGELOG_COLUMNS = ("time", "destination_name", "search_volume", "bookings_volume", "sales_volume")
CHANGELOG_SCHEMA = (
    "time timestamp, destination_name string, search_volume long, bookings_volume long, sales_volume double, "
    "date date, batch_id long"
)


def message_stream(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Stream topic records copied to files (one record per row, Kafka columns)."""
    return spark.readStream.schema(MESSAGE_SCHEMA).format(fmt).options(**options).load(path)


# Event fields the windowed statistics read.
STATS_FIELDS = ("timestamp", "event_type", "location", "total_price")


def event_stream(messages: DataFrame, keep=("partition", "offset"), fields=EVENT_FIELDS) -> DataFrame:
    """Parsed events with the counted types renamed; ``fields`` limits the
    event fields converted (the archive needs all, the statistics four)."""
    return normalize_event_types(parse_messages(messages, keep=keep, fields=fields))


def _trigger(writer, trigger):
    return writer.trigger(**(trigger or PROCESSING_TRIGGER))


def replace_partitions(df: DataFrame, path: str, *by: str) -> None:
    """Write ``df`` in place of the partitions that it has rows for; others stay."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def write_batch_partition(df: DataFrame, path: str, batch_id: int, *by: str) -> None:
    """Replace the ``batch_id`` partition of a table with ``df``; a retried
    batch rewrites the same partition instead of adding rows."""
    replace_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, *by, "batch_id")


def with_date(stats: DataFrame) -> DataFrame:
    """Add the date of each window, by which the statistics tables are stored."""
    return stats.withColumn("date", F.to_date("time"))


def _has_later_batches(spark: SparkSession, path: str) -> bool:
    try:
        return not read_changelog(spark, path).where(F.col("batch_id") > 0).isEmpty()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def start_destination_stats(
    events: DataFrame,
    changelog_path: str,
    checkpoint: str,
    trigger=None,
    window: str = WINDOW,
    watermark: str = WATERMARK,
    query_name: str | None = None,
) -> StreamingQuery:
    """Windowed destination statistics in update mode; each trigger appends
    its updated rows, tagged with ``batch_id``, to the changelog table.

    A changelog belongs to one checkpoint, whose batch numbers order its rows.
    A new checkpoint would number them from 0 again, below the rows there, so
    it needs a new changelog folder; on an old one the stream fails."""
    stats = destination_stats(events, window=window, watermark=watermark)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0 and _has_later_batches(batch.sparkSession, changelog_path):
            raise ValueError(f"{changelog_path} holds the changelog of another checkpoint; use a new folder")
        write_batch_partition(with_date(batch), changelog_path, batch_id, "date")

    writer = stats.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger).start()


def start_raw_archive(
    events: DataFrame, archive_path: str | None, checkpoint: str, trigger=None, fmt: str = "parquet", **options
) -> StreamingQuery:
    """Append every parsed, renamed event, unfiltered, to the archive.

    The Parquet archive uses the file sink, whose commit log makes a retried
    batch add nothing twice.  Another data source (``fmt`` plus its options,
    e.g. a document-store connector) is written per batch through
    ``foreachBatch``; such a store is at-least-once unless it upserts.
    """
    rows = archive_rows(events)
    if fmt == "parquet":
        writer = (
            rows.writeStream.outputMode("append")
            .format("parquet")
            .partitionBy(ARCHIVE_PARTITION)
            .option("path", archive_path)
            .option("checkpointLocation", checkpoint)
        )
        return _trigger(writer, trigger).start()

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.write.format(fmt).options(**options).mode("append")
        out.save(archive_path) if archive_path else out.save()

    writer = rows.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_console(
    events: DataFrame, trigger=None, window: str = WINDOW, watermark: str = WATERMARK, rows: int = 2_000_000_000
) -> StreamingQuery:
    """Debug sink: print each trigger's updated window totals, untruncated
    (at most ``rows`` rows per trigger, by default all).  It keeps no checkpoint of its own, so
    it restarts from the source's start."""
    stats = destination_stats(events, window=window, watermark=watermark)
    writer = (
        stats.writeStream.outputMode("update")
        .format("console")
        .option("truncate", False)
        .option("numRows", rows)
    )
    return _trigger(writer, trigger).start()


def read_changelog(spark: SparkSession, path: str) -> DataFrame:
    """The changelog table with its partition columns ``date`` and ``batch_id``."""
    return spark.read.schema(CHANGELOG_SCHEMA).parquet(path)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current-statistics table: one row per window and destination."""
    return spark.read.schema(CHANGELOG_SCHEMA).parquet(path).select("batch_id", *CHANGELOG_COLUMNS)


def start_current_stats(
    spark: SparkSession, changelog_path: str, current_path: str, checkpoint: str, trigger=None
) -> StreamingQuery:
    """Follow a changelog table and keep the current-statistics table in step.

    Each trigger looks which dates the new changelog rows touch and writes those
    dates anew: per window and destination the row of the latest batch.  The
    rows come from the changelog, not from the table itself, so a retried
    trigger, an older batch that arrives late, or a new checkpoint on an
    existing table all lead to the same table.  While a date is replaced, a
    reader may miss it for a moment.
    """

    def merge(batch: DataFrame, _batch_id: int) -> None:
        dates = [r["date"] for r in batch.select("date").distinct().collect()]
        touched = read_changelog(batch.sparkSession, changelog_path).where(F.col("date").isin(dates))
        replace_partitions(with_date(latest_stats(touched)).hint("rebalance", "date"), current_path, "date")

    changes = spark.readStream.schema(CHANGELOG_SCHEMA).parquet(changelog_path)
    return _trigger(changes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), trigger).start()


def start_range_sums(spark: SparkSession, archive_path: str, sums_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Follow a raw archive and keep its sums per hour and day in step.

    Each trigger looks which dates the new files hold and sums those dates anew
    from the archive, so a retried trigger or a new checkpoint changes nothing."""

    def update(batch: DataFrame, _batch_id: int) -> None:
        dates = [r[0] for r in batch.select(ARCHIVE_PARTITION).distinct().collect() if r[0]]
        touched = batch.sparkSession.read.schema(schema).parquet(archive_path).where(F.col(ARCHIVE_PARTITION).isin(dates))
        replace_partitions(hour_and_day_sums(touched).hint("rebalance", ARCHIVE_PARTITION), sums_path, ARCHIVE_PARTITION)

    schema = T.StructType([*EVENT_SCHEMA.fields, T.StructField(ARCHIVE_PARTITION, T.DateType())])
    files = spark.readStream.schema(schema).parquet(archive_path)
    return _trigger(files.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint), trigger).start()


def correct_current_stats(events: DataFrame, current_path: str) -> DataFrame:
    """Bring the current-statistics table in line with all ``events``, also those
    that the stream dropped as late; returns the added and changed rows.

    Rows come with their old values, null for an added key.  Only dates with a
    difference are written anew.  The merge job rebuilds a date from the
    changelog when new rows touch it, so run the correction regularly.
    """
    spark, totals = events.sparkSession, CHANGELOG_COLUMNS[2:]
    key = list(CHANGELOG_COLUMNS[:2])
    old = read_current(spark, current_path).select(*key, "batch_id", *[F.col(c).alias(f"old_{c}") for c in totals])
    same = F.lit(True)
    for c in totals:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    # Stored before the table is written, as it holds the table's old rows.
    compared = materialize(with_date(destination_stats(events).join(old, key, "left")).withColumn("same", same))
    changed = compared.where(~F.col("same"))
    dates = [r["date"] for r in changed.select("date").distinct().collect()]
    if dates:
        rows = compared.where(F.col("date").isin(dates)).select(*CHANGELOG_COLUMNS, "date", "batch_id")
        replace_partitions(rows.hint("rebalance", "date"), current_path, "date")
    return changed.select(*CHANGELOG_COLUMNS, *[f"old_{c}" for c in totals])


def start_document_store(
    messages: DataFrame, store: dict[str, str], checkpoints: str, fmt: str = "json", trigger=None
) -> dict[str, StreamingQuery]:
    """Append raw events and updated window statistics to two collections,
    ``raw_events`` and ``city_stats``, of any store that Spark writes to.

    ``store`` holds the data source's options; ``{collection}`` in them stands
    for the collection's name, as in ``{"path": "/lake/{collection}"}``.  Each
    collection has its own checkpoint.  A batch that is retried after a failure
    may add its documents again.
    """
    stats = destination_stats(event_stream(messages, keep=(), fields=STATS_FIELDS), watermark=WATERMARK)
    collections = {"raw_events": (event_stream(messages, keep=()), "append"), "city_stats": (stats, "update")}

    def start(name: str, rows: DataFrame, mode: str) -> StreamingQuery:
        options = {k: v.replace("{collection}", name) for k, v in store.items()}

        def write(batch: DataFrame, _batch_id: int) -> None:
            batch.write.format(fmt).options(**options).mode("append").save()

        writer = rows.writeStream.outputMode(mode).foreachBatch(write)
        return _trigger(writer.option("checkpointLocation", f"{checkpoints}/{name}"), trigger).start()

    return {name: start(name, rows, mode) for name, (rows, mode) in collections.items()}


def start_message_count(messages: DataFrame, counts_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Count consumed messages per trigger, in one read: the counts are
    observed on the stream (see ``lastProgress['observedMetrics']``) and the
    same batch's totals are stored per ``batch_id``."""
    flagged = with_outcome(messages, keep=()).select(
        (~F.col("outcome").isin(NULL_VALUE, NOT_JSON)).alias("parsed")
    )
    observed = flagged.observe(
        "message_count", F.count(F.lit(1)).alias("messages"), F.count_if("parsed").alias("parsed")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        totals = batch.agg(F.count(F.lit(1)).alias("messages"), F.count_if("parsed").alias("parsed"))
        write_batch_partition(totals, counts_path, batch_id)

    writer = observed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_backfill(messages: DataFrame, progress_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Consume the topic from its earliest offsets, storing per-partition
    offset ranges and counts per batch.  Rerunning with the same checkpoint
    reads only what arrived since."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(partition_progress(batch), progress_path, batch_id)

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger or {"availableNow": True}).start()


def start_pipeline(messages: DataFrame, config: dict) -> dict[str, StreamingQuery]:
    """Start the archive, the changelog and (optionally) the console query
    from one source definition; returns their handles by name.

    ``config`` keys: ``archive_path``, ``archive_checkpoint``,
    ``changelog_path``, ``changelog_checkpoint``, ``console`` (bool) and
    ``trigger`` (a ``DataStreamWriter.trigger`` keyword dict).
    """
    trigger = config.get("trigger")
    stats_events = event_stream(messages, keep=(), fields=STATS_FIELDS)
    handles = {
        "archive": start_raw_archive(
            event_stream(messages), config["archive_path"], config["archive_checkpoint"], trigger
        ),
        "changelog": start_destination_stats(
            stats_events, config["changelog_path"], config["changelog_checkpoint"], trigger
        ),
    }
    if config.get("console"):
        handles["console"] = start_console(stats_events, trigger)
    return handles


def progress_rows(query: StreamingQuery) -> list[tuple]:
    """Per trigger in the query's recent progress: batch id, input rows, rows
    dropped as late and the event-time watermark in force (ISO text, or None)."""
    rows = []
    for p in query.recentProgress:
        dropped = sum(int(op.get("numRowsDroppedByWatermark", 0)) for op in p.get("stateOperators", []))
        watermark = (p.get("eventTime") or {}).get("watermark")
        rows.append((int(p["batchId"]), int(p.get("numInputRows", 0)), dropped, watermark))
    return rows


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as late, over its recent
    progress reports; Spark keeps the last 100.  ``LateRows`` counts all."""
    return sum(dropped for _, _, dropped, _ in progress_rows(query))


class LateRows(StreamingQueryListener):
    """Counts the rows that streams drop as late, from their first trigger on.

    Register it with ``spark.streams.addListener`` before the streams start.
    ``totals`` holds one count per run of a query, by its ``runId``; reports
    arrive shortly after their trigger ends.
    """

    def __init__(self) -> None:
        self.totals: dict[str, int] = {}

    def onQueryStarted(self, event) -> None:
        self.totals[str(event.runId)] = 0

    def onQueryProgress(self, event) -> None:
        run = str(event.progress.runId)
        dropped = sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)
        self.totals[run] = self.totals.get(run, 0) + dropped
        if dropped:
            log.warning("stream %s: %d late rows dropped, %d in all", run, dropped, self.totals[run])

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass
