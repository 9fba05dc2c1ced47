"""Window statistics recovered from the saved state of a stopped stream.

The statistics stream keeps the sums of every open window in its checkpoint.  When
its tables are lost, those sums are still there, so the current totals can be
restored without reading the topic or the archive.  The checkpoint is only read,
and the stream can go on from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.functions.parsing import money_total
from roomflow.streaming.jobs import CHANGELOG_COLUMNS, read_current, replace_partitions, with_date

# The aggregate's sums in the order of its expressions: searches, bookings, and the
# exact and the large part of the sales; an exact sum of nothing is marked as such.
_SUMS = "struct<search_volume:bigint,bookings_volume:bigint,exact:decimal(28,6),no_exact:boolean,large:double>"


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The totals of all windows that the stream at ``checkpoint`` can still update,
    as its last changelog rows had them, with the number of its last trigger."""
    commits = spark.read.text(f"{checkpoint}/commits").select(
        F.get_json_object("value", "$.nextBatchWatermarkMs").cast("bigint").alias("reached"),
        F.regexp_extract("_metadata.file_path", r"(\d+)$", 1).try_cast("bigint").alias("batch_id"),
    )
    # One short file for each trigger that the checkpoint still remembers.
    reached, last = commits.agg(F.max("reached"), F.max("batch_id")).first()
    state = spark.read.format("statestore").load(checkpoint)
    sums = state.select("key.window", F.col("key.location").alias("destination_name"), F.col("value").cast(_SUMS).alias("sums"))
    rows = sums.where(F.unix_millis("window.end") > (reached or 0)).select(F.col("window.start").alias("time"), "destination_name", "sums.*")
    sales = money_total(F.when(~F.col("no_exact"), F.col("exact")), F.col("large"))
    rows = rows.withColumn("sales_volume", F.coalesce(sales, F.lit(0.0)))
    return rows.select(*CHANGELOG_COLUMNS, F.lit(last).cast("bigint").alias("batch_id"))


def restore_current_stats(spark: SparkSession, checkpoint: str, current_path: str) -> DataFrame:
    """Write the open windows as the current-statistics table at ``current_path``; returns the table."""
    replace_partitions(with_date(open_windows(spark, checkpoint)), current_path, "date")
    return read_current(spark, current_path)
