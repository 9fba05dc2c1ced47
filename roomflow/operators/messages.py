"""Message-level operators: re-sends, counts, validation and quarantine."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from roomflow.sources.messages import BAD_TIMESTAMP, NOT_JSON, NULL_VALUE, OK, with_outcome


#: Payload bytes that one task groups.
PART_BYTES = 64 << 20


def _by_payload(messages: DataFrame, part: dict[str, Column], whole: dict[str, Column]) -> DataFrame:
    """Messages grouped by payload, byte for byte; null payloads are dropped.

    Most payloads occur once, so a task that groups them holds nearly all that it
    reads.  Messages are therefore dealt out by position, about ``PART_BYTES`` to a
    task, and ``part`` sums up each payload there; then equal payloads are brought
    together and ``whole`` sums up the parts.  A payload sent very often reaches the
    second step as one row per task."""
    rows = messages.where(F.col("value").isNotNull()).select("partition", "offset", "timestamp", "value")
    size = rows.agg(F.sum(F.octet_length("value"))).first()[0] or 0
    parts = max(messages.sparkSession.sparkContext.defaultParallelism, 1 + size // PART_BYTES)
    dealt = F.pmod(F.xxhash64("partition", "offset", "timestamp"), F.lit(parts)).cast("int")
    pieces = (
        rows.withColumn("part", dealt)
        .repartitionById(parts, F.col("part"))
        .groupBy("part", "value")
        .agg(*[c.alias(name) for name, c in part.items()])
    )
    return pieces.repartition(parts, "value").groupBy("value").agg(*[c.alias(name) for name, c in whole.items()])


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One message per distinct payload (byte for byte): the first sent, ties
    broken by partition, then offset.  Null payloads are dropped."""
    first = {"first": F.min(F.struct("timestamp", "partition", "offset"))}
    return _by_payload(messages, first, {"first": F.min("first")}).select(
        "first.partition", "first.offset", "first.timestamp", "value"
    )


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Payloads sent more than once, with copies and the send-time span."""
    return _by_payload(
        messages,
        {"copies": F.count(F.lit(1)), "first_sent": F.min("timestamp"), "last_sent": F.max("timestamp")},
        {"copies": F.sum("copies"), "first_sent": F.min("first_sent"), "last_sent": F.max("last_sent")},
    ).where(F.col("copies") >= 2)


def message_count(messages: DataFrame) -> DataFrame:
    """Messages, distinct non-null payloads and null payloads, in one row.

    Payloads are told apart by their SHA-256 digests, which take a task far less memory."""
    return messages.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(F.unhex(F.sha2("value", 256))).alias("distinct_values"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Messages per outcome: null_value, not_json, bad_timestamp or ok."""
    return with_outcome(messages).groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"))


OUTCOMES = (NULL_VALUE, NOT_JSON, BAD_TIMESTAMP, OK)


def write_quarantine(messages: DataFrame, path: str, name: str = "outcomes") -> dict[str, int]:
    """Write every message whose outcome is not ok to a quarantine table at
    ``path``, and return the message count of every outcome.  One pass: the
    counts are observed on the rows on their way to the writer."""
    outcomes = Observation(name)
    flagged = with_outcome(messages).observe(
        outcomes, *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES]
    )
    (
        flagged.where(F.col("outcome") != OK)
        .select("partition", "offset", "timestamp", "value", "outcome")
        .write.mode("errorifexists")
        .parquet(path)
    )
    return {o: int(n) for o, n in outcomes.get.items()}


def names_any(value: str, users: list[str]) -> Column:
    """Whether a message's bytes contain one of the user ids anywhere; false for null.

    Broken messages have no fields to compare, so an id is also found inside a longer one."""
    if not all(users):
        raise ValueError("an empty user id is part of every message")
    ids = F.array(*[F.lit(u.encode()) for u in users]).cast("array<binary>")
    return F.coalesce(F.exists(ids, lambda user: F.contains(F.col(value), user)), F.lit(False))


def quarantine(messages: DataFrame) -> DataFrame:
    """Every message whose outcome is not ok, with its position, send time,
    unchanged bytes and outcome."""
    return (
        with_outcome(messages)
        .where(F.col("outcome") != OK)
        .select("partition", "offset", "timestamp", "value", "outcome")
    )


def partition_progress(messages: DataFrame) -> DataFrame:
    """Per topic partition: least and greatest offset and message count."""
    return messages.groupBy("partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
    )


def merge_partition_progress(saved: DataFrame, new: DataFrame) -> DataFrame:
    """Combine saved per-partition totals with those of newly read offsets."""
    return (
        saved.unionByName(new)
        .groupBy("partition")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("messages").cast("bigint").alias("messages"),
        )
    )
