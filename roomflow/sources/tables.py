"""Reading the Parquet copies of the topic and the exports."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def table_path(base_dir: str, name: str) -> str:
    """The path of ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def as_session_time(df: DataFrame, columns) -> DataFrame:
    """Cast naive (``TIMESTAMP_NTZ``) columns to session-zone timestamps;
    with the session zone at UTC the instants are unchanged."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    for c in columns:
        if isinstance(df.schema[c].dataType, T.TimestampNTZType):
            df = df.withColumn(c, F.col(c).cast("timestamp"))
    return df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least ``min_partitions`` tasks (default: the
    cluster's parallelism) when its files yield fewer splits, as a small table
    stored in one or two row groups does, so the CPU-heavy parsing that follows
    uses every core.  A large input already splits into many scan tasks and
    passes through unchanged, without a shuffle."""
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (e.g. Spark Connect) keep the scan as it is.
        return df
    return df.repartition(target) if splits < target else df
