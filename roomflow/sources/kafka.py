"""Kafka topic access through Spark's ``kafka`` data source.

The connector jar must be on the classpath.  Messages are keyless UTF-8 JSON;
the readers return the standard Kafka columns (``partition``, ``offset``,
``timestamp``, ``value`` ...), which every message operator accepts.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_options(servers: str, topic: str, starting: str = "latest", **extra) -> dict:
    """Source options for one topic.  A new query starts at ``starting``;
    a restarted one resumes from its checkpoint instead."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting}
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting: str = "latest", **extra) -> DataFrame:
    """A streaming DataFrame over a topic."""
    return spark.readStream.format("kafka").options(**kafka_options(servers, topic, starting, **extra)).load()


def kafka_backfill(spark: SparkSession, servers: str, topic: str, **extra) -> DataFrame:
    """A one-shot batch read of the whole topic, from the earliest offsets."""
    opts = kafka_options(servers, topic, "earliest", **extra)
    opts["endingOffsets"] = "latest"
    return spark.read.format("kafka").options(**opts).load()


def send_in_order(messages: DataFrame, send: Callable[[DataFrame], None], ticks: int = 720) -> int:
    """Send ``(tick, value)`` messages block by block of so many ticks, an hour at
    the usual poll interval; returns the number of blocks.

    A block is sent once the one before it has arrived, and in order of ticks within
    each task, so messages of different blocks never change places, whichever
    partitions of the topic they land in."""
    first, last = messages.agg(F.min("tick"), F.max("tick")).first()
    if first is None:
        return 0
    starts = range(first, last + 1, ticks)
    for start in starts:
        block = messages.where(F.col("tick").between(start, start + ticks - 1))
        send(block.repartitionByRange("tick").sortWithinPartitions("tick"))
    return len(starts)


def publish_events(messages: DataFrame, servers: str, topic: str) -> None:
    """Write a ``value`` column as keyless messages to a topic."""
    (
        messages.select("value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
