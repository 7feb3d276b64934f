"""A folder of Parquet tables that jobs write, kept from run to run.

A run without a folder of its own gets a fresh one (see
:func:`wharf.session.run_folder`).  A table that a step "overwrites" gets a
new version folder instead of being deleted in place, so no reader ever loses
the files it is reading and a lost executor simply recomputes its task: the
write commits per task.  The newest version whose write was completed counts;
what an interrupted run left behind is passed over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.operators.elt import delete_matching
from wharf.session import run_folder


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_run(cls, spark: SparkSession, job: str, root: str | None = None) -> "TableStore":
        return cls(spark, root or run_folder(spark, job))

    def _path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:04d}"

    def _existing(self, name: str) -> dict[int, bool]:
        """Version numbers of a table, and whether each was written completely."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        folder = path(f"{self.root}/{name}")
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return {}
        return {int(s.getPath().getName()[1:]): files.exists(path(s.getPath(), "_SUCCESS")) for s in files.listStatus(folder)
                if s.getPath().getName()[1:].isdigit()}

    def current(self, name: str) -> int:
        """Number of the newest complete version; 0 if there is none."""
        return max((v for v, complete in self._existing(name).items() if complete), default=0)

    def new_version(self, name: str) -> str:
        """Folder for the next version of a table or report."""
        return self._path(name, max(self._existing(name), default=0) + 1)

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the new version of table ``name``; returns it read back."""
        df.write.mode("errorifexists").parquet(self.new_version(name))
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add ``df``'s rows to the current version of table ``name``."""
        version = self.current(name) or max(self._existing(name), default=0) + 1
        df.write.mode("append").parquet(self._path(name, version))
        return self.read(name)

    def replace(self, name: str, df: DataFrame, column: str) -> DataFrame:
        """Put ``df``'s rows in place of those with the same values of ``column``, so a repeated run changes nothing."""
        if self.has(name):
            own = df.select(column).distinct()
            df = self.read(name).join(own, column, "left_anti").select(*df.columns).unionByName(df)
        return self.overwrite(name, df)

    def append_loads(self, name: str, df: DataFrame, load: list[str], column: str = "load_ts") -> DataFrame:
        """Add the rows of loads that the table does not hold yet, with a load timestamp column, as raw history tables keep.

        ``load`` names the columns that tell one load from another.  Each load is
        added once, however often a job is repeated.
        """
        if self.has(name):
            df = delete_matching(df, self.read(name), load, null_safe=True)
        return self.append(name, df.withColumn(column, F.localtimestamp()))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name, self.current(name)))

    def has(self, name: str) -> bool:
        return self.current(name) > 0

    def write_csv(self, name: str, df: DataFrame) -> str:
        """CSV file set with a header row, as report and anomaly files are kept; quotes inside cells are doubled.

        Returns its folder.  A repeated run writes a new version beside the earlier one.
        """
        path = self.new_version(f"{name}.csv")
        df.write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)
        return path

    def write_json(self, name: str, df: DataFrame) -> str:
        path = self.new_version(f"{name}.json")
        df.write.mode("errorifexists").json(path)
        return path
