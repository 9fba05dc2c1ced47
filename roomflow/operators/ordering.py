"""Numbering rows in a global order without gathering them in one task.

The rows are range-partitioned and sorted by Spark, each row takes a
per-partition position, and a small table of partition sizes turns those
into global sequence numbers.  The sorted copy is written to the shared
checkpoint folder first, so positions stay fixed if a task is rerun.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.session import materialize

_LOW_BITS = (1 << 33) - 1


def number_in_order(df: DataFrame, order, name: str = "seq") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (a list of sort columns)."""
    ids = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftrightunsigned("_mid", 33)
    sizes = ids.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    numbered = ids.withColumn("_part", part).join(offsets, "_part")
    seq = F.col("_base") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(1)
    return numbered.withColumn(name, seq.cast("bigint")).drop("_mid", "_part", "_base")


def first_in_order(df: DataFrame, order, n: int, name: str = "seq") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n (a distributed top-n)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
