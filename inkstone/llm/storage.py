"""Intermediate tables in the cluster's shared folder: written once, read back without their lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkstone.session import run_folder


class Workspace:
    """One run's own folder under ``spark.checkpoint.dir``, made when the first table is written."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.job = job
        self.root: str | None = None
        self.written = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return it as read back, so a lost executor costs no recomputation."""
        self.root = self.root or run_folder(self.spark, self.job)
        self.written += 1
        path = f"{self.root}/{self.written}"
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        stored.stored_at = path
        return stored

    def discard(self, stored: DataFrame) -> None:
        """Delete a table that :meth:`store` wrote in this run and that nothing reads any more."""
        path = stored.stored_at
        if not path.startswith(f"{self.root}/"):
            raise ValueError(f"{path} was not written by this run")
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)
