"""A raw event archive whose small files can be merged while it is read and grows.

Each trigger of the archive stream writes a folder of its own.  Compaction copies
everything up to a trigger into a new folder of large files and then adds one row to
the table of versions: from that moment readers take the new folder in place of the
old ones.  A reader that began before keeps its files, and the stream goes on adding
folders, which count from the trigger after the compacted ones.
"""

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roomflow.schema import EVENT_SCHEMA
from roomflow.session import delete_made, materialize, unsorted_writes
from roomflow.sources.archive import ARCHIVE_PARTITION, archive_rows
from roomflow.streaming.jobs import replace_partitions
from roomflow.streaming.once import last_committed, start_sinks

FILE_BYTES = 128 << 20

_ROWS = T.StructType([*EVENT_SCHEMA.fields, T.StructField(ARCHIVE_PARTITION, T.DateType())])
_VERSIONS = "version long, folder string, through long"


class CompactableArchive:
    """The archive at ``path``; ``start`` fills it, ``read`` and ``compact`` may run at any time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        self._made: dict[str, int] = {}  # folders that this object wrote, with the last trigger in them

    def start(self, events: DataFrame, checkpoint: str, trigger=None) -> StreamingQuery:
        """Append every parsed, renamed event; a trigger that is run again replaces its folder."""

        def write(batch: DataFrame, batch_id: int) -> None:
            rows = archive_rows(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            with unsorted_writes(batch.sparkSession):
                replace_partitions(rows, f"{self.path}/triggers", "batch_id", ARCHIVE_PARTITION)
            self._made[f"{self.path}/triggers/batch_id={batch_id}"] = batch_id

        return start_sinks(events, {"archive": write}, f"{self.path}/commits", checkpoint, trigger)

    def _version(self) -> tuple[int, str | None, int]:
        """Number, folder and last trigger of the latest compaction."""
        try:
            latest = self.spark.read.schema(_VERSIONS).parquet(f"{self.path}/versions").orderBy(F.desc("version")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            latest = None
        return tuple(latest) if latest else (0, None, -1)

    def read(self) -> DataFrame:
        """Every archived event once, as of now; triggers that are being written do not count."""
        _, folder, through = self._version()
        return self._rows(folder, through, last_committed(self.spark, f"{self.path}/commits/archive"))

    def _rows(self, folder: str | None, through: int, last: int) -> DataFrame:
        triggers = self.spark.read.schema(T.StructType([*_ROWS.fields, T.StructField("batch_id", T.LongType())])).parquet(f"{self.path}/triggers")
        added = triggers.where(F.col("batch_id").between(through + 1, last)).select(*_ROWS.names, "_metadata")
        return added.unionByName(self.spark.read.schema(_ROWS).parquet(f"{self.path}/{folder}").select("*", "_metadata")) if folder else added

    def files(self) -> DataFrame:
        """Per date: its events, and the number and bytes of the files that hold them."""
        per_file = self.read().groupBy(ARCHIVE_PARTITION, "_metadata.file_path").agg(F.count(F.lit(1)).alias("events"), F.max("_metadata.file_size").alias("bytes"))
        return per_file.groupBy(ARCHIVE_PARTITION).agg(F.sum("events").alias("events"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))

    def compact(self, file_bytes: int = FILE_BYTES) -> None:
        """Merge the files of each date into files of about ``file_bytes``, never into more than there are.

        Folders that the compaction before this one replaced are deleted now, as far as this
        object wrote them: readers had a whole round to finish.  Folders of earlier runs are
        left to the storage's own clean-up."""
        version, folder, through = self._version()
        last = last_committed(self.spark, f"{self.path}/commits/archive")
        if last == through:
            return
        merged = self._replace(self._rows(folder, through, last), version, last, file_bytes)
        for made in [made for made, holds in self._made.items() if holds <= through and made != f"{self.path}/{folder}"]:
            self._delete(made)
        self._made[f"{self.path}/{merged}"] = last

    def erase(self, users: list[str], file_bytes: int = FILE_BYTES) -> DataFrame:
        """Forget users: merge all files into new ones without their events, and delete the old ones.

        Returns the events removed and remaining per date.  Readers that are under way lose
        their files and must start again, as nothing of the users may stay.  Only folders that
        this object wrote are deleted; ``replaced`` lists those of earlier runs, which the
        storage's own clean-up has to remove.  Events that the stream adds later need another call."""
        version, folder, through = self._version()
        last = last_committed(self.spark, f"{self.path}/commits/archive")
        rows, gone = self._rows(folder, through, last), F.coalesce(F.col("user_id").isin(users), F.lit(False))
        counts = materialize(rows.groupBy(ARCHIVE_PARTITION).agg(F.count_if(gone).alias("removed"), F.count_if(~gone).alias("remaining")))
        if not counts.where("removed > 0").isEmpty():
            merged = self._replace(rows.where(~gone), version, last, file_bytes)
            for made in [made for made, holds in self._made.items() if holds <= last]:
                self._delete(made)
            self._made[f"{self.path}/{merged}"] = last
        return counts

    def replaced(self) -> list[str]:
        """Folders, below the archive's, whose events newer folders hold by now."""
        _, folder, through = self._version()
        old = [f"triggers/{name}" for name in self._folders("triggers") if name.startswith("batch_id=") and int(name[9:]) <= through]
        return old + [name for name in self._folders("") if name.startswith("merged-") and name != folder]

    def _replace(self, rows: DataFrame, version: int, last: int, file_bytes: int) -> str:
        """Write ``rows``, which stand for all triggers up to ``last``, to a new folder and switch readers to it."""
        # One task for each file, so a task never reads the events of two.
        pieces = self.files().select(F.col(ARCHIVE_PARTITION).alias("_date"), F.least("files", F.ceil(F.col("bytes") / file_bytes)).cast("int").alias("_files"))
        pieces = materialize(pieces.withColumn("_next", F.sum("_files").over(Window.orderBy("_date"))))
        tasks = pieces.agg(F.max("_next")).first()[0] or 1
        rows = rows.drop("_metadata").join(pieces, F.col(ARCHIVE_PARTITION).eqNullSafe(F.col("_date")))
        file = F.col("_next") - 1 - F.pmod(F.xxhash64("session_id", "timestamp"), "_files")
        rows = rows.withColumn("_file", file.cast("int")).repartitionById(tasks, F.col("_file"))
        merged = f"merged-{uuid.uuid4().hex[:12]}"
        with unsorted_writes(self.spark):
            rows.select(*_ROWS.names).write.partitionBy(ARCHIVE_PARTITION).parquet(f"{self.path}/{merged}")
        # The one row that switches readers over.
        self.spark.createDataFrame([(version + 1, merged, last)], _VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
        return merged

    def _folders(self, below: str) -> list[str]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{below}")
        return sorted(f.getPath().getName() for f in path.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(path) if f.isDirectory())

    def _delete(self, folder: str) -> None:
        delete_made(self.spark, folder)
        del self._made[folder]
