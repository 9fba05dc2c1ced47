"""Intermediate tables on the storage that driver and executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from roomflow.session import new_run_dir


def stored(df: DataFrame, name: str = "stored") -> DataFrame:
    """Write `df` once as Parquet below the shared folder and read it from there.

    Later steps start from these files, also when executors were lost meanwhile.
    """
    return _written(df, new_run_dir(df.sparkSession, name))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_stored(df: DataFrame, name: str = "stored") -> Iterator[DataFrame]:
    """As `stored`, for a table that nothing reads after the block: its files are deleted then."""
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, name)
    try:
        yield _written(df, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
