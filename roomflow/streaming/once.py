"""Several sinks fed from one read of a stream, each written once per trigger.

Separate streaming queries would each read and parse the topic again.  Here one
query parses a trigger's messages once and hands them to every sink in turn.  A
sink that has finished leaves a commit record, so when a trigger fails between
two sinks and is run again, the first is not written a second time; and a sink
that failed half way replaces what it had written.
"""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomflow.operators.changelog import with_window
from roomflow.operators.metrics import PARTIAL_SCHEMA, counted_events, partial_sums, total_stats
from roomflow.schema import EVENT_FIELDS, EVENT_SCHEMA
from roomflow.streaming.jobs import CHANGELOG_COLUMNS, CHANGELOG_SCHEMA, PROCESSING_TRIGGER, replace_partitions, with_date, write_batch_partition

Sink = Callable[[DataFrame, int], None]


def last_committed(spark: SparkSession, record: str) -> int:
    """The number of the last trigger that a sink has finished, -1 before the first."""
    try:
        last = spark.read.schema("at timestamp, batch_id long").parquet(record).agg(F.max("batch_id")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return -1 if last is None else last


def start_sinks(rows: DataFrame, sinks: dict[str, Sink], commits: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Hand each trigger's ``rows`` to all ``sinks``, in order, reading the source once.

    A sink gets the rows and the batch number, and must replace what it wrote for
    that number before.  ``commits`` is the folder of the commit records; it belongs
    to the checkpoint."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            for name, sink in sinks.items():
                if last_committed(spark, f"{commits}/{name}") < batch_id:
                    sink(batch, batch_id)
                    write_batch_partition(spark.range(1).select(F.current_timestamp().alias("at")), f"{commits}/{name}", batch_id)
        finally:
            batch.unpersist()

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or PROCESSING_TRIGGER)).start()


def event_documents(path: str) -> Sink:
    """One document for each message, known by its partition and offset."""
    return lambda events, batch_id: write_batch_partition(events.select("partition", "offset", *EVENT_FIELDS), path, batch_id)


def window_documents(path: str) -> Sink:
    """One document for each window and destination, with its totals over all triggers.

    What a trigger adds is kept apart, under the trigger's number.  The documents of the
    dates it touches are then summed up anew, so writing a trigger again changes nothing."""

    def write(events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        added = partial_sums(with_window(counted_events(events)), "time", "location").withColumn("date", F.to_date("time"))
        write_batch_partition(added, f"{path}/added", batch_id, "date")
        parts = spark.read.schema(f"time timestamp, location string, {PARTIAL_SCHEMA}, date date, batch_id long").parquet(f"{path}/added")
        dates = [r[0] for r in parts.where(F.col("batch_id") == batch_id).select("date").distinct().collect()]
        stats = total_stats(parts.where(F.col("date").isin(dates)), {" ".join(CHANGELOG_COLUMNS[2:]): None})
        replace_partitions(with_date(stats), f"{path}/documents", "date")

    return write


def read_documents(spark: SparkSession, events_path: str, windows_path: str) -> DataFrame:
    """All documents of both collections, ``raw_events`` and ``city_stats``."""
    events = spark.read.schema(f"partition int, offset long, {EVENT_SCHEMA.toDDL()}, batch_id long").parquet(events_path)
    stats = spark.read.schema(CHANGELOG_SCHEMA.rpartition(",")[0]).parquet(f"{windows_path}/documents")
    named = lambda rows, name, *drop: rows.drop(*drop).select(F.lit(name).alias("collection"), "*")
    return named(events, "raw_events", "batch_id").unionByName(named(stats, "city_stats", "date"), allowMissingColumns=True)
