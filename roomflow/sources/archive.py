"""The raw event archive: parsed, renamed events partitioned by event date.

Partitioning by ``archive_date`` lets a time-range read open only the date
folders the range touches; rows without an event time land in the null
partition and never match a range.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.operators.normalize import as_timestamp
from roomflow.schema import EVENT_FIELDS

ARCHIVE_PARTITION = "archive_date"


def archive_rows(events: DataFrame) -> DataFrame:
    """The archived form of events: the sixteen fields plus ``archive_date``."""
    return events.select(*EVENT_FIELDS, F.to_date("timestamp").alias(ARCHIVE_PARTITION))


def write_archive(events: DataFrame, path: str, mode: str = "append") -> None:
    """Batch write (or backfill) of events into the archive."""
    archive_rows(events).write.mode(mode).partitionBy(ARCHIVE_PARTITION).parquet(path)


def read_archive(spark: SparkSession, path: str | None = None, fmt: str = "parquet", **options) -> DataFrame:
    """Stored raw events.  Parquet by default; any other Spark data source
    (a document-store connector, say) through ``fmt`` and its options."""
    reader = spark.read.format(fmt).options(**options)
    return reader.load(path) if path is not None else reader.load()


def archive_scan(spark: SparkSession, path: str, start, end, fmt: str = "parquet", **options) -> DataFrame:
    """Archived rows with ``start <= timestamp <= end``, reading only the date
    partitions the range touches."""
    lo, hi = as_timestamp(start), as_timestamp(end)
    return (
        read_archive(spark, path, fmt, **options)
        .where(F.col(ARCHIVE_PARTITION).between(F.to_date(lo), F.to_date(hi)))
        .where(F.col("timestamp").between(lo, hi))
        .select(*EVENT_FIELDS)
    )
