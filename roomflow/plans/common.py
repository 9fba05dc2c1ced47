"""Inputs shared by the named jobs."""

from pyspark.sql import DataFrame, SparkSession

from roomflow.operators.normalize import normalize_event_types
from roomflow.operators.replay import typed_flat_events
from roomflow.session import use_utc
from roomflow.sources.messages import parse_messages
from roomflow.schema import EVENT_FIELDS
from roomflow.sources.tables import as_session_time, read_table, spread

# Report range: one whole day, both ends included.
DEFAULT_START = "2026-03-05 00:00:00"
DEFAULT_END = "2026-03-05 23:59:59"
# Replay anchor and due cutoff.
DEFAULT_ANCHOR = "2026-06-01 00:00:00"
DEFAULT_CUTOFF = "2026-06-02 00:00:00"

MESSAGES = "wire_messages"
HOT_SESSION = "hot_session_messages"
FLAT = "clickstream_flat"
NESTED = "clickstream_nested"


def messages(spark: SparkSession, base_dir: str, table: str = MESSAGES) -> DataFrame:
    """The topic records of the message table, with send times as session-zone timestamps."""
    use_utc(spark)
    return spread(as_session_time(read_table(spark, base_dir, table), ["timestamp"]))


def events(
    spark: SparkSession, base_dir: str, keep=("partition", "offset"), fields=EVENT_FIELDS, table: str = MESSAGES
) -> DataFrame:
    """Parsed messages with the counted event types renamed; ``fields`` limits
    the event fields converted to those a job reads."""
    parsed = parse_messages(messages(spark, base_dir, table), keep=keep, fields=fields)
    return normalize_event_types(parsed) if "event_type" in parsed.columns else parsed


def sent_events(spark: SparkSession, base_dir: str, fields=EVENT_FIELDS) -> DataFrame:
    """Renamed events with their position and send time (``sent_at``)."""
    return events(spark, base_dir, keep=("partition", "offset", ("timestamp", "sent_at")), fields=fields)


# Fields each family of jobs reads.
WINDOW_FIELDS = ("timestamp", "event_type", "location", "total_price")
SESSION_FIELDS = ("session_id", "timestamp", "event_type")


def flat_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flat export as stored: every column text."""
    use_utc(spark)
    return spread(read_table(spark, base_dir, FLAT))


def flat_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flat export with its event time parsed."""
    return typed_flat_events(flat_text(spark, base_dir))


def nested(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nested export: header fields and the detail map."""
    use_utc(spark)
    return read_table(spark, base_dir, NESTED)
