"""Which offsets of a topic consumers received, as ranges that can be merged.

A consumer run is remembered as its unbroken ranges of offsets per topic
partition.  Ranges of several runs merge into ranges with the number of runs
that received them, in any order and in any number of steps, so a run adds a
few rows to the record instead of one for every message.

Offsets are packed 64 to a row before anything is shuffled, and running sums
over a topic partition go block by block, so one partition may hold any number
of messages.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RANGE_COLUMNS = ("partition", "first_offset", "last_offset", "received")

# Offsets that one task takes at a time.
BLOCK = 1 << 24


def _covered(steps: DataFrame, block: int) -> DataFrame:
    """Ranges and how often each is covered, from the offsets (``at``) at which
    that number changes by ``step``; ranges that nothing covers are left out."""
    steps = steps.groupBy("partition", "at").agg(F.sum("step").alias("step")).where(F.col("step") != 0)
    steps = steps.withColumn("block", F.floor(F.col("at") / F.lit(block)))
    blocks = Window.partitionBy("partition").orderBy("block")
    # One row for each block; what earlier blocks sum up to, and where the next one begins.
    carried = steps.groupBy("partition", "block").agg(F.sum("step").alias("sum"), F.min("at").alias("first")).select(
        "partition",
        "block",
        F.coalesce(F.sum("sum").over(blocks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("first").over(blocks).alias("after"),
    )
    inside = Window.partitionBy("partition", "block").orderBy("at")
    ranges = steps.join(carried, ["partition", "block"]).select(
        "partition",
        F.col("at").alias("first_offset"),
        (F.coalesce(F.lead("at").over(inside), "after") - 1).alias("last_offset"),
        (F.col("before") + F.sum("step").over(inside)).cast("bigint").alias("received"),
    )
    return ranges.where(F.col("received") > 0)


def _steps(ranges: DataFrame, weight="received") -> DataFrame:
    """The two offsets at which each range changes the number of runs."""
    ends = F.inline(F.array(
        F.struct(F.col("first_offset").alias("at"), F.col(weight).alias("step")),
        F.struct((F.col("last_offset") + 1).alias("at"), (-F.col(weight)).alias("step")),
    ))
    return ranges.select("partition", ends)


def received_ranges(messages: DataFrame, block: int = BLOCK) -> DataFrame:
    """The unbroken offset ranges of the messages that one run received.

    A message that the run received twice counts once."""
    bit = F.expr("shiftleft(1L, cast(offset % 64 AS int))")
    words = messages.groupBy("partition", F.floor(F.col("offset") / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))
    # Bits that differ from the one before begin a range or follow its end.
    changes = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit(F.col("bits").bitwiseXOR(F.shiftleft("bits", 1)), i) == 1)
    changes = F.concat(changes, F.when(F.col("bits") < 0, F.array(F.lit(64))).otherwise(F.array().cast("array<int>")))
    begins = (F.col("i") < 64) & (F.getbit("bits", F.least("i", F.lit(63))) == 1)
    steps = words.select("partition", "word", "bits", F.explode(changes).alias("i")).select(
        "partition", (F.col("word") * 64 + F.col("i")).alias("at"), F.when(begins, F.lit(1)).otherwise(F.lit(-1)).cast("bigint").alias("step")
    )
    return _covered(steps, block).select(*RANGE_COLUMNS)


def merged_ranges(ranges: DataFrame, block: int = BLOCK) -> DataFrame:
    """Ranges of any number of runs as one set, in which none overlap and
    ``received`` adds up; merging merged ranges again gives the same."""
    return _covered(_steps(ranges), block).select(*RANGE_COLUMNS)


def offset_extent(messages: DataFrame) -> DataFrame:
    """The least and the greatest offset of each topic partition."""
    return messages.groupBy("partition").agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))


def offset_audit(ranges: DataFrame, extent: DataFrame, block: int = BLOCK) -> DataFrame:
    """Ranges within the ``extent`` of each partition that no run received
    (``missing``) or more than one did (``repeated``)."""
    low, high = extent.select("partition", F.col("first_offset").alias("low"), F.col("last_offset").alias("high")), F.col("high")
    inside = ranges.join(low, "partition").select(
        "partition", F.greatest("first_offset", "low").alias("first_offset"), F.least("last_offset", high).alias("last_offset"), "received"
    ).where(F.col("first_offset") <= F.col("last_offset"))
    # The extent counts as one more run, so that offsets nobody received have a range too.
    everything = inside.unionByName(extent.select("partition", "first_offset", "last_offset", F.lit(1).cast("bigint").alias("received")))
    counted = merged_ranges(everything, block).withColumn("received", F.col("received") - 1)
    kind = F.when(F.col("received") == 0, F.lit("missing")).otherwise(F.lit("repeated"))
    return counted.where(F.col("received") != 1).select("partition", "first_offset", "last_offset", kind.alias("kind"), "received")


def save_run(messages: DataFrame, path: str, run: str) -> None:
    """Add to the record at ``path`` what a consumer run received; saving a run
    again replaces it."""
    ranges = received_ranges(messages).withColumn("run", F.lit(run))
    ranges.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(path)


def saved_ranges(spark: SparkSession, path: str) -> DataFrame:
    """The recorded ranges of all runs, merged."""
    runs = spark.read.schema("partition int, first_offset long, last_offset long, received long, run string").parquet(path)
    return merged_ranges(runs)
