"""Streaming jobs run to completion over the message table, and the report
jobs that read the raw archive those jobs write.

Each run drains everything available (``availableNow``) and stops; in
production the same start functions run on the 10-minute trigger.
"""

import hashlib
import logging
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.operators import changelog as cl
from roomflow.operators import reports as rp
from roomflow.operators import rollups
from roomflow.operators.messages import names_any, write_quarantine
from roomflow.operators.replay import blanks_to_null
from roomflow.plans.batch import build_current_stats
from roomflow.plans.common import DEFAULT_ANCHOR, DEFAULT_END, DEFAULT_START, MESSAGES, flat_events, messages
from roomflow.plans.exports import publish_replay
from roomflow.schema import BOOKING, EVENT_SCHEMA, SEARCH
from roomflow.session import delete_made, materialize, new_run_dir, shared_dir, use_utc
from roomflow.sources.archive import archive_scan, read_archive
from roomflow.sources.tables import table_path
from roomflow.streaming import jobs, late
from roomflow.streaming.compaction import CompactableArchive

log = logging.getLogger(__name__)

DRAIN = {"availableNow": True}
STATS_COLUMNS = jobs.CHANGELOG_COLUMNS


def _source(spark: SparkSession, base_dir: str) -> DataFrame:
    """The message table as a stream, whether it is one file or a folder of files.

    The path is a pattern that only the table matches: Spark's file stream takes
    a plain path for a folder and fails on a file."""
    use_utc(spark)
    return jobs.message_stream(spark, table_path(base_dir, MESSAGES)[:-1] + "[t]")


def run_raw_archive(spark: SparkSession, base_dir: str, run: str | None = None) -> str:
    """Drain the topic into a raw archive, by default a fresh one; returns its path.

    ``run`` names the folder of an earlier archive and its checkpoint, which then
    gets the new messages only."""
    run = run or new_run_dir(spark, "raw-archive")
    events = jobs.event_stream(_source(spark, base_dir))
    q = jobs.start_raw_archive(events, f"{run}/archive", f"{run}/checkpoint", DRAIN)
    q.awaitTermination()
    return f"{run}/archive"


def _archive_edition(spark: SparkSession, base_dir: str, folder: str) -> int:
    """Number of the archive in ``folder`` that fits the topic's files.

    A file stream knows files by path alone. So the files that an archive was made
    from are kept with their sizes and times, and once one of them has changed or
    vanished, the next number stands for a new archive."""
    columns = ["path", "length", "modificationTime"]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(base_dir, MESSAGES)).select(columns)
    try:
        known = spark.read.schema("path string, length long, modificationTime timestamp, edition int").parquet(f"{folder}/files")
        edition = known.agg(F.max("edition")).first()[0] or 0
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known, edition = None, 0
    if edition:
        known = known.where(F.col("edition") == edition)
        if known.join(files, columns, "left_anti").isEmpty():
            files = files.join(known, columns, "left_anti")
        else:
            edition += 1
    edition = edition or 1
    if not files.isEmpty():
        files.withColumn("edition", F.lit(edition)).write.mode("append").parquet(f"{folder}/files")
    return edition


def stored_archive(spark: SparkSession, base_dir: str, archive: str | None = None) -> str:
    """The archive that a report reads: the one at ``archive``, as it is, or the
    lasting archive of the topic in ``base_dir`` after adding its new messages, made
    anew if files that it was made from have changed or vanished."""
    if archive:
        return archive
    topic = hashlib.sha256(f"{base_dir.rstrip('/')}".encode()).hexdigest()[:16]
    folder = f"{shared_dir(spark)}/archives/{topic}"
    return run_raw_archive(spark, base_dir, f"{folder}/{_archive_edition(spark, base_dir, folder)}")


def stream_raw_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive after the streaming archive job has consumed everything."""
    return read_archive(spark, run_raw_archive(spark, base_dir))


def archive_scan_by_range(spark, base_dir, start=DEFAULT_START, end=DEFAULT_END, archive=None) -> DataFrame:
    """Archived events of an event-time range, read by date partition."""
    return archive_scan(spark, stored_archive(spark, base_dir, archive), start, end)


def report_top_booking_city(spark, base_dir, start=DEFAULT_START, end=DEFAULT_END, archive=None) -> DataFrame:
    """Report job: the destination with most bookings in a range, from the archive."""
    archived = archive_scan(spark, stored_archive(spark, base_dir, archive), start, end)
    return rp.top_destination(archived, BOOKING, start, end)


def report_top_search_city(spark, base_dir, start=DEFAULT_START, end=DEFAULT_END, archive=None) -> DataFrame:
    """Report job: the destination with most searches in a range, from the archive."""
    archived = archive_scan(spark, stored_archive(spark, base_dir, archive), start, end)
    return rp.top_destination(archived, SEARCH, start, end)


def report_average_stay(spark, base_dir, start=DEFAULT_START, end=DEFAULT_END, archive=None) -> DataFrame:
    """Report job: mean stay per destination over bookings made in a range."""
    archived = archive_scan(spark, stored_archive(spark, base_dir, archive), start, end)
    return rp.average_stay(archived, start, end)


def archive_reports(spark: SparkSession, archive: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The three reports over an existing archive as one table: top booking and
    search destination with their counts, and the mean stay per destination."""
    scan = archive_scan(spark, archive, start, end)
    answers = [
        ("top_booking", rp.top_destination(scan, BOOKING, start, end), "count"),
        ("top_search", rp.top_destination(scan, SEARCH, start, end), "count"),
        ("average_stay", rp.average_stay(scan, start, end), "avg_days"),
    ]
    first, *others = [
        rows.select(F.lit(name).alias("report"), "location", F.col(value).cast("double").alias("value"))
        for name, rows, value in answers
    ]
    for rows in others:
        first = first.unionByName(rows)
    return first


def opening_hours(first=datetime(2026, 3, 2), days: int = 10) -> list[tuple[datetime, datetime]]:
    """Every range from 09:30 on one of the days to 17:45 on the same or a later one."""
    dates = [first + timedelta(days=i) for i in range(days)]
    return [(a + timedelta(hours=9, minutes=30), b + timedelta(hours=17, minutes=45)) for a in dates for b in dates if a <= b]


def reports_for_many_ranges(spark: SparkSession, base_dir: str, ranges=None, archive=None) -> DataFrame:
    """Dashboard job: the three reports for each of many time ranges, from sums stored
    beside the archive.  Raw events are read only for the hours that a range cuts."""
    use_utc(spark)
    archive = stored_archive(spark, base_dir, archive)
    sums = f"{archive.rstrip('/')}-sums"
    jobs.start_range_sums(spark, archive, f"{sums}/table", f"{sums}/checkpoint", DRAIN).awaitTermination()
    stored = spark.read.schema(rollups.SUMS_SCHEMA).parquet(f"{sums}/table")
    return rollups.range_reports(read_archive(spark, archive), stored, ranges or opening_hours())


def stream_stats_with_late(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics stream that keeps late events in a table of their own; returns the
    totals of events in time and of late ones per window and destination."""
    run = new_run_dir(spark, "stats-with-late")
    events = jobs.event_stream(_source(spark, base_dir), ("partition", "offset", ("timestamp", "sent_at")), jobs.STATS_FIELDS)
    late.start_stats_with_late(events, f"{run}/stats", f"{run}/checkpoint", DRAIN).awaitTermination()
    return late.read_totals(spark, f"{run}/stats")


def correct_late_stats(spark: SparkSession, base_dir: str, current=None, archive=None) -> DataFrame:
    """Correction job: bring the current statistics in line with the archive, late
    events included; returns what changed.  Without paths, both tables are built first."""
    current = current or build_current_stats(spark, base_dir)
    return jobs.correct_current_stats(read_archive(spark, stored_archive(spark, base_dir, archive)), current)


def stream_to_document_store(spark: SparkSession, base_dir: str, store=None, fmt: str = "json") -> DataFrame:
    """Stream raw events and window statistics into two collections of a document
    store, by default folders of JSON documents; returns both, read back."""
    run = new_run_dir(spark, "documents")
    store = store or {"path": f"{run}/{{collection}}", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    for q in jobs.start_document_store(_source(spark, base_dir), store, f"{run}/checkpoints", fmt, DRAIN).values():
        q.awaitTermination()
    schemas = {"raw_events": EVENT_SCHEMA, "city_stats": jobs.CHANGELOG_SCHEMA.partition(", date")[0]}
    raw, stats = [
        spark.read.format(fmt).schema(schema).options(**{k: v.replace("{collection}", name) for k, v in store.items()})
        .load().select(F.lit(name).alias("collection"), "*")
        for name, schema in schemas.items()
    ]
    return raw.unionByName(stats, allowMissingColumns=True)


def replay_to_stats(spark: SparkSession, base_dir: str, anchor=DEFAULT_ANCHOR) -> DataFrame:
    """Replay the export as messages and keep the destination statistics of the replayed stream."""
    run = new_run_dir(spark, "replay-stats")
    sent = publish_replay(blanks_to_null(flat_events(spark, base_dir)), anchor, f"{run}/messages")
    published = spark.readStream.schema("tick long, value string").parquet(f"{run}/messages")
    events = jobs.event_stream(published.select(F.col("value").cast("binary")), keep=(), fields=jobs.STATS_FIELDS)
    q = jobs.start_destination_stats(events, f"{run}/changelog", f"{run}/checkpoint", DRAIN)
    q.awaitTermination()
    log.info("replay: %d messages sent, %d received", sent, sum(rows for _, rows, _, _ in jobs.progress_rows(q)))
    return cl.latest_stats(jobs.read_changelog(spark, f"{run}/changelog")).select(*STATS_COLUMNS)


def stream_destination_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship streaming job: window totals kept current through the changelog.

    Here the stream drains the table in one trigger and stops; in production
    ``jobs.start_destination_stats`` runs on its default 10-minute trigger."""
    run = new_run_dir(spark, "destination-stats")
    events = jobs.event_stream(_source(spark, base_dir), keep=(), fields=jobs.STATS_FIELDS)
    q = jobs.start_destination_stats(events, f"{run}/changelog", f"{run}/checkpoint", DRAIN)
    q.awaitTermination()
    log.info("destination statistics: %d rows dropped by the watermark", jobs.dropped_by_watermark(q))
    return cl.latest_stats(spark.read.parquet(f"{run}/changelog")).select(*STATS_COLUMNS)


def stream_current_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current-statistics table kept by the merge job that follows the streamed changelog."""
    run = new_run_dir(spark, "current-stats")
    events = jobs.event_stream(_source(spark, base_dir), keep=(), fields=jobs.STATS_FIELDS)
    jobs.start_destination_stats(events, f"{run}/changelog", f"{run}/checkpoint", DRAIN).awaitTermination()
    q = jobs.start_current_stats(spark, f"{run}/changelog", f"{run}/current", f"{run}/merge-checkpoint", DRAIN)
    q.awaitTermination()
    return jobs.read_current(spark, f"{run}/current")


def stream_message_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages consumed and how many parse, summed over the triggers."""
    run = new_run_dir(spark, "message-count")
    q = jobs.start_message_count(_source(spark, base_dir), f"{run}/counts", f"{run}/checkpoint", DRAIN)
    q.awaitTermination()
    return spark.read.parquet(f"{run}/counts").agg(
        F.sum("messages").cast("bigint").alias("messages"), F.sum("parsed").cast("bigint").alias("parsed")
    )


def backfill_totals(progress: DataFrame) -> DataFrame:
    """Per partition, merged over every stored batch of a backfill."""
    return progress.groupBy("partition").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("messages").cast("bigint").alias("messages"),
    )


def message_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consumer job: read the topic from the start, then rerun from the saved
    progress (which reads nothing new here); report per-partition totals."""
    run = new_run_dir(spark, "backfill")
    for _ in range(2):
        q = jobs.start_backfill(_source(spark, base_dir), f"{run}/progress", f"{run}/checkpoint")
        q.awaitTermination()
    return backfill_totals(spark.read.parquet(f"{run}/progress"))


def run_validation(spark: SparkSession, base_dir: str) -> tuple[dict[str, int], str]:
    """Classify every message, write the unusable ones to a fresh quarantine
    table and return the counts per outcome with the table's path."""
    path = new_run_dir(spark, "quarantine") + "/messages"
    counts = write_quarantine(messages(spark, base_dir), path)
    log.info("message outcomes %s; quarantine at %s", counts, path)
    return counts, path


def quarantine_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the messages the parser cannot use to a quarantine table, for
    inspection and replay; returns the table."""
    _, path = run_validation(spark, base_dir)
    return spark.read.parquet(path)


def validate_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per parse outcome, for monitoring the feed; the non-ok ones
    are written to a quarantine table in the same pass."""
    counts, _ = run_validation(spark, base_dir)
    rows = [(o, n) for o, n in counts.items() if n > 0]
    return spark.createDataFrame(rows, "outcome string, messages long")


def erase_users(spark: SparkSession, base_dir: str, users=tuple(f"user_{i:08}" for i in range(1, 11))) -> DataFrame:
    """Privacy job: archive the topic, set its broken messages aside, and delete from both what names ``users``.

    Returns the rows removed and remaining per store and date.  The archive stays one that the
    stream appends to; the quarantine is written anew and its old table deleted."""
    run, users = new_run_dir(spark, "erasure"), list(users)
    archive = CompactableArchive(spark, f"{run}/archive")
    archive.start(jobs.event_stream(_source(spark, base_dir)), f"{run}/checkpoint", DRAIN).awaitTermination()
    archived = archive.erase(users).select(F.lit("archive").alias("store"), "*")
    _, path = run_validation(spark, base_dir)
    flagged = spark.read.parquet(path).withColumn("gone", names_any("value", users))
    flagged.where("not gone").drop("gone").write.parquet(f"{run}/quarantine")
    counts = flagged.agg(F.count_if("gone").alias("removed"), F.count_if(~F.col("gone")).alias("remaining"))
    quarantined = materialize(counts.where("removed + remaining > 0").select(F.lit("quarantine").alias("store"), F.lit(None).cast("date").alias("archive_date"), "*"))
    delete_made(spark, path)
    return archived.unionByName(quarantined)


def stream_console_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Print each trigger's updated totals to the console; returns the
    per-trigger progress (batch, input rows, rows dropped as late)."""
    events = jobs.event_stream(_source(spark, base_dir), keep=(), fields=jobs.STATS_FIELDS)
    q = jobs.start_console(events, DRAIN)
    q.awaitTermination()
    return _progress_frame(spark, {"console": q})


def stream_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start the archive, changelog and console queries from one source and
    wait for them; returns one progress row per query and trigger."""
    run = new_run_dir(spark, "fanout")
    handles = jobs.start_pipeline(
        _source(spark, base_dir),
        {
            "archive_path": f"{run}/archive",
            "archive_checkpoint": f"{run}/archive-checkpoint",
            "changelog_path": f"{run}/changelog",
            "changelog_checkpoint": f"{run}/changelog-checkpoint",
            "console": True,
            "trigger": DRAIN,
        },
    )
    for q in handles.values():
        q.awaitTermination()
    return _progress_frame(spark, handles)


def _progress_frame(spark: SparkSession, handles) -> DataFrame:
    """One row per query and trigger from the queries' progress reports."""
    rows = [(name, *row) for name, q in handles.items() for row in jobs.progress_rows(q)]
    return spark.createDataFrame(
        rows, "query string, batch_id long, input_rows long, dropped_rows long, watermark string"
    ).withColumn("watermark", F.to_timestamp("watermark"))
