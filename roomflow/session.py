"""Session settings and shared storage locations."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Event times are naive and read as UTC; pin the session zone to match."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and exports below it, so
    every executor sees them and they survive the loss of any one machine.
    Without the setting, a local session uses a folder inside its warehouse
    directory; on a cluster that could be one machine's disk, so it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_DIR_KEY, None) or spark.conf.get(
        CHECKPOINT_DIR_KEY, None
    )
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_roomflow_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def delete_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote in this run, wherever the cluster stores it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int = 16) -> Iterator[None]:
    """Within the block, a task that writes to at most ``folders`` partition folders keeps a
    file open in each, where it would otherwise sort all its rows by folder in memory first."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, folders)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Used where a plan reads the same intermediate result several times: it is
    computed once, and the copy survives the loss of any executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
