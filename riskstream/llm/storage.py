"""Intermediate tables of the corpus operators, written below the cluster's shared folder so
that lost executors cost no more than the step in hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskstream.session import new_job_dir


class Workspace:
    """The intermediate tables of one run of one operator."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_job_dir(spark, label)
        self.tables: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it read back, with its lineage cut."""
        path = f"{self.root}/{len(self.tables)}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.tables.append((table, path))
        return table

    def drop(self, table: DataFrame) -> None:
        """Delete a table that this workspace wrote, once nothing reads it any more."""
        path = next(path for stored, path in self.tables if stored is table)
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
