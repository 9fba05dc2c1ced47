"""Corrections of the current statistics that later triggers keep.

The statistics stream leaves out events that come after their window has closed.  A
nightly job compares its totals with the archive and stores what is missing as
corrections, apart from the changelog.  The current-statistics table is always the
latest changelog rows plus the corrections, so neither a later trigger nor another
correction undoes one or applies it twice.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomflow.functions.parsing import money_sum
from roomflow.operators.changelog import latest_stats
from roomflow.operators.metrics import destination_stats
from roomflow.streaming.jobs import CHANGELOG_COLUMNS, CHANGELOG_SCHEMA, PROCESSING_TRIGGER, read_changelog, replace_partitions, with_date

KEY, TOTALS = list(CHANGELOG_COLUMNS[:2]), CHANGELOG_COLUMNS[2:]


def corrected_stats(stats: DataFrame, corrections: DataFrame) -> DataFrame:
    """Current statistics with the corrections of the same windows added."""
    rows = stats.unionByName(corrections.select(*CHANGELOG_COLUMNS, F.lit(None).cast("bigint").alias("batch_id")))
    counts = [F.sum(c).cast("bigint").alias(c) for c in TOTALS[:2]]
    return rows.groupBy(*KEY).agg(*counts, money_sum("sales_volume").alias("sales_volume"), F.max("batch_id").alias("batch_id"))


def read_corrections(spark: SparkSession, path: str) -> DataFrame:
    """What the archive has beyond the changelog, per window and destination."""
    return spark.read.schema(CHANGELOG_SCHEMA.rpartition(",")[0]).parquet(path)


def _rebuild(spark: SparkSession, changelog: str, corrections: str, current: str, dates: list) -> None:
    """Write these dates of the current statistics anew."""
    stats = latest_stats(read_changelog(spark, changelog).where(F.col("date").isin(dates)))
    try:
        stored = read_corrections(spark, corrections).where(F.col("date").isin(dates))
        stats = corrected_stats(stats, stored)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # nothing was corrected yet
            raise
    replace_partitions(with_date(stats).hint("rebalance", "date"), current, "date")


def start_corrected_stats(spark: SparkSession, changelog: str, corrections: str, current: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Follow a changelog and keep the current statistics in step, corrections included."""

    def merge(batch: DataFrame, _batch_id: int) -> None:
        _rebuild(batch.sparkSession, changelog, corrections, current, [r["date"] for r in batch.select("date").distinct().collect()])

    changes = spark.readStream.schema(CHANGELOG_SCHEMA).parquet(changelog)
    return changes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(**(trigger or PROCESSING_TRIGGER)).start()


def correct_from_archive(events: DataFrame, changelog: str, corrections: str, current: str) -> None:
    """Nightly job: store what the changelog lacks of all archived ``events``, and add it to the current statistics.

    Run it when the statistics stream has read as far as the archive: an event that is
    archived but not yet counted would count twice until the next correction."""
    spark = events.sparkSession
    counted = latest_stats(read_changelog(spark, changelog)).select(*KEY, *[F.col(c).alias(f"_{c}") for c in TOTALS])
    missing = lambda c: F.col(c) - F.coalesce(f"_{c}", F.lit(0))
    # Rounded, as the difference of two sums of money is not exact.
    lacking = destination_stats(events).join(counted, KEY, "left").select(*KEY, *[missing(c).alias(c) for c in TOTALS[:2]], F.round(missing(TOTALS[2]), 6).alias(TOTALS[2]))
    lacking = lacking.where((F.col(TOTALS[0]) != 0) | (F.col(TOTALS[1]) != 0))
    replace_partitions(with_date(lacking).hint("rebalance", "date"), corrections, "date")
    dates = [r["date"] for r in read_corrections(spark, corrections).select("date").distinct().collect()]
    _rebuild(spark, changelog, corrections, current, dates)
