"""Preparing the flat export for a time-shifted replay onto the topic.

The replay keeps every gap between events but moves the earliest event to an
anchor (the replay start); each row is then due at the producer's first poll
at or after its shifted time.  Stay dates never move.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.functions.parsing import event_time, iso_text
from roomflow.functions.time import micros_between, parse_duration_micros, shift_micros
from roomflow.operators.normalize import as_timestamp
from roomflow.schema import DETAIL_FIELDS, EVENT_FIELDS
from roomflow.sources.messages import encode_events

# The producer's poll interval.
POLL_INTERVAL = "5 seconds"


def typed_flat_events(flat_text: DataFrame) -> DataFrame:
    """The flat export with its event time parsed; every other column stays
    text exactly as stored."""
    return flat_text.select(
        *[event_time(F.col(f)).alias(f) if f == "timestamp" else F.col(f) for f in EVENT_FIELDS]
    )


def blanks_to_null(flat: DataFrame) -> DataFrame:
    """Every text cell that is exactly the empty string becomes null."""
    return flat.select(
        *[
            F.col(f) if f == "timestamp" else F.nullif(F.col(f), F.lit("")).alias(f)
            for f in EVENT_FIELDS
        ]
    )


def earliest_event_time(flat: DataFrame) -> DataFrame:
    """One row: ``t1``, the least usable event time."""
    return flat.agg(F.min("timestamp").alias("t1"))


def rebase_time(flat: DataFrame, anchor) -> DataFrame:
    """Add ``adjusted_timestamp``: event time shifted so the earliest lands on
    ``anchor``.  The shift comes from a one-row aggregate, so joining it to
    every row is a broadcast of one row."""
    shift = earliest_event_time(flat).select(
        micros_between(F.col("t1"), as_timestamp(anchor)).alias("_shift")
    )
    return (
        flat.crossJoin(F.broadcast(shift))
        .withColumn("adjusted_timestamp", shift_micros(F.col("timestamp"), F.col("_shift")))
        .drop("_shift")
    )


def with_ticks(rebased: DataFrame, anchor, interval: str = POLL_INTERVAL) -> DataFrame:
    """Add ``tick``: the first poll (every ``interval`` from ``anchor``) at or
    after the row's adjusted time, so the earliest rows have tick 0."""
    step = parse_duration_micros(interval)
    since = micros_between(as_timestamp(anchor), F.col("adjusted_timestamp"))
    # Offsets are whole microseconds below 2**53, so the double quotient is
    # exact enough for ceil to land on the right poll.
    tick = F.ceil(since / F.lit(float(step)))
    return rebased.withColumn("tick", tick.cast("bigint"))


def split_due(rebased: DataFrame, cutoff) -> DataFrame:
    """Rows per replay status at ``cutoff``: due, pending or unscheduled."""
    status = (
        F.when(F.col("adjusted_timestamp").isNull(), F.lit("unscheduled"))
        .when(F.col("adjusted_timestamp") <= as_timestamp(cutoff), F.lit("due"))
        .otherwise(F.lit("pending"))
    )
    return rebased.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("rows"))


def _message_columns():
    """Every field, then both time keys holding the adjusted time as ISO text."""
    adjusted = iso_text(F.col("adjusted_timestamp"))
    columns = [F.col(f) for f in ("user_id", "session_id", "event_type") + DETAIL_FIELDS]
    return columns + [adjusted.alias("adjusted_timestamp"), adjusted.alias("timestamp")]


def encode_replay_events(rebased: DataFrame) -> DataFrame:
    """The JSON message the producer sends for each row: every field, nulls as
    explicit ``null``, both time keys holding the adjusted time."""
    return encode_events(rebased, _message_columns())


def replay_messages(rebased_with_ticks: DataFrame) -> DataFrame:
    """``(tick, value)`` for every row with an event time."""
    scheduled = rebased_with_ticks.where(F.col("adjusted_timestamp").isNotNull())
    body = F.to_json(F.struct(*_message_columns()), {"ignoreNullFields": "false"})
    return scheduled.select("tick", body.alias("value"))
