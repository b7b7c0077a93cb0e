"""Intermediate tables of one run, stored in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnguard.session import run_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Stores tables of one run as Parquet, so a lost executor never costs the steps before.

    Tables that a later one replaces can be dropped; only tables that this object wrote can
    be named. What the returned DataFrame of an operator still reads stays in place.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = run_dir(spark, name)
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once under ``name`` and continue from the stored rows."""
        conf = self.spark.conf
        before = conf.get(_FREE_SHUFFLES, "false")
        conf.set(_FREE_SHUFFLES, "true")  # nothing reads them once the rows are stored
        try:
            df.write.parquet(self.path(name))
        finally:
            conf.set(_FREE_SHUFFLES, before)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, name: str) -> None:
        """Remove a table that this run stored and no longer reads."""
        if name in self._written:
            self._written.remove(name)
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
