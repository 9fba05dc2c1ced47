"""Jobs over the flat and nested exports: file round trips and replay."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roomflow.operators import details as dt
from roomflow.operators import replay as rpl
from roomflow.operators.ordering import first_in_order, number_in_order
from roomflow.plans.common import DEFAULT_ANCHOR, DEFAULT_CUTOFF, flat_events, flat_text, nested
from roomflow.schema import EVENT_FIELDS, HEADER_FIELDS
from roomflow.session import new_run_dir
from roomflow.sources import files
from roomflow.sources.messages import parse_json_events


log = logging.getLogger(__name__)


def typed_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flat export as text with its event time parsed."""
    return flat_events(spark, base_dir)


def blanks_to_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flat export with empty text cells made null, as the producer sends them."""
    return rpl.blanks_to_null(flat_events(spark, base_dir))


def earliest_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earliest usable event time of the export: the origin of a replay."""
    return rpl.earliest_event_time(flat_events(spark, base_dir))


def rebase_time(spark: SparkSession, base_dir: str, anchor=DEFAULT_ANCHOR) -> DataFrame:
    """Export event times shifted so the earliest lands on the anchor, gaps kept."""
    rebased = rpl.rebase_time(flat_events(spark, base_dir), anchor)
    return rebased.select("user_id", "session_id", "event_type", "timestamp", "adjusted_timestamp")


def replay_ticks(spark: SparkSession, base_dir: str, anchor=DEFAULT_ANCHOR) -> DataFrame:
    """The producer poll (every 5 seconds from the anchor) at which each row becomes due."""
    ticked = rpl.with_ticks(rpl.rebase_time(flat_events(spark, base_dir), anchor), anchor)
    return ticked.select("user_id", "session_id", "event_type", "adjusted_timestamp", "tick")


def split_due(spark, base_dir, anchor=DEFAULT_ANCHOR, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Rows due, pending and unscheduled at the cutoff of a replay."""
    return rpl.split_due(rpl.rebase_time(flat_events(spark, base_dir), anchor), cutoff)


def _replay_rows(spark, base_dir, anchor):
    return rpl.rebase_time(rpl.blanks_to_null(flat_events(spark, base_dir)), anchor)


def encode_events(spark: SparkSession, base_dir: str, anchor=DEFAULT_ANCHOR) -> DataFrame:
    """Each export row as the JSON message the producer sends."""
    return rpl.encode_replay_events(_replay_rows(spark, base_dir, anchor))


def wire_roundtrip(spark: SparkSession, base_dir: str, anchor=DEFAULT_ANCHOR) -> DataFrame:
    """Encode export rows as messages and parse them back."""
    encoded = encode_events(spark, base_dir, anchor)
    return parse_json_events(encoded, "value")


def publish_replay(rows: DataFrame, anchor, path: str, observation_name: str = "replay") -> int:
    """Write the replay as keyless ``(tick, value)`` messages to a folder,
    range-partitioned and sorted by tick so files and rows follow send order
    (a busy tick may span several files); returns the number of messages written, observed during the write."""
    ticked = rpl.with_ticks(rpl.rebase_time(rows, anchor), anchor)
    msgs = rpl.replay_messages(ticked)
    sent = Observation(observation_name)
    ordered = msgs.repartitionByRange("tick", F.xxhash64("value")).sortWithinPartitions("tick").observe(
        sent, F.count(F.lit(1)).alias("sent")
    )
    ordered.write.mode("errorifexists").parquet(path)
    return int(sent.get["sent"])


def replay_publish(spark: SparkSession, base_dir: str, anchor=DEFAULT_ANCHOR) -> DataFrame:
    """Producer job: replay the export onto a message folder in tick order."""
    path = new_run_dir(spark, "replay") + "/messages"
    sent = publish_replay(rpl.blanks_to_null(flat_events(spark, base_dir)), anchor, path)
    log.info("replay: %d messages written to %s", sent, path)
    return spark.read.parquet(path)


def flat_order():
    """Export order: event time (nulls last), session, type, then the other
    columns in file order, text by code point."""
    rest = [f for f in EVENT_FIELDS if f not in ("timestamp", "session_id", "event_type")]
    return [F.col("timestamp").asc_nulls_last()] + [F.col(c).asc() for c in ["session_id", "event_type"] + rest]


def in_time_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every export row numbered in ascending event-time order."""
    numbered = number_in_order(flat_events(spark, base_dir), flat_order())
    return numbered.select("seq", *EVENT_FIELDS)


def first_events(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The earliest ``n`` export events, numbered."""
    return first_in_order(flat_events(spark, base_dir), flat_order(), n).select("seq", *EVENT_FIELDS)


def csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the flat export to CSV and read it back as text."""
    path = new_run_dir(spark, "csv-roundtrip")
    files.write_events_csv(flat_text(spark, base_dir).select(*EVENT_FIELDS), path)
    return files.read_events_csv(spark, path)


def detail_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sorted detail keys of the nested export, which fix the flat header."""
    return dt.detail_keys(nested(spark, base_dir))


def flatten_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nested export with one text column per detail key."""
    return dt.flatten_details(nested(spark, base_dir))


def export_events_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export job: nested events as the flat CSV file, read back as text."""
    flat = dt.flatten_details(nested(spark, base_dir))
    blanked = flat.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in flat.columns])
    path = new_run_dir(spark, "export-csv")
    files.write_events_csv(blanked, path)
    return files.read_events_csv(spark, path, columns=flat.columns)


def _write_jsonl(spark, base_dir):
    path = new_run_dir(spark, "export-jsonl")
    files.write_events_jsonl(nested(spark, base_dir).select(*HEADER_FIELDS, "event_details"), path)
    return path


def export_events_jsonl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export job: nested events as JSON Lines; returns the written lines."""
    return files.read_lines(spark, _write_jsonl(spark, base_dir))


def jsonl_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write JSON Lines and read them back with the nested schema."""
    return files.read_events_jsonl(spark, _write_jsonl(spark, base_dir))
