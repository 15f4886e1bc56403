"""Intermediate tables in the shared folder of one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trestle.session import run_folder


class Store:
    """Writes tables as Parquet and reads them back, which cuts lineage and survives lost executors.

    A loop's plans stay small, because a table read back carries nothing of the plan that made it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.tables = spark, run_folder(spark, job), 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
