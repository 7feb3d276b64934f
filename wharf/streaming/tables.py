"""Exactly-once table versions for micro-batch streams.

A stream's foreachBatch writes the next version of its target table into a
folder named after the batch id and marks it committed only after the
write succeeded.  A batch replayed after a restart finds its version
already committed and does nothing, so no load is applied twice; a batch
lost mid-write left no marker and is simply written again.  Readers always
take the newest committed version.  Folder listing goes through the Hadoop
file-system API, so the same code runs on any shared store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _version_path(self, batch_id: int) -> str:
        return f"{self.root}/v={batch_id:012d}"

    def committed(self) -> list[int]:
        root = self._path(self.root)
        if not self._fs.exists(root):
            return []
        out = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and self._fs.exists(self._path(f"{self.root}/{name}/{MARKER}")):
                out.append(int(name[2:]))
        return sorted(out)

    def is_committed(self, batch_id: int) -> bool:
        return self._fs.exists(self._path(f"{self._version_path(batch_id)}/{MARKER}"))

    def current(self, schema: str) -> DataFrame:
        versions = self.committed()
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self._version_path(versions[-1]))

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as the version of ``batch_id`` (a replayed, committed batch is skipped)."""
        if self.is_committed(batch_id):
            return
        path = self._version_path(batch_id)
        df.write.mode("overwrite").parquet(path)
        self._fs.create(self._path(f"{path}/{MARKER}")).close()
