"""Intermediate tables of the corpus operators.

They are written as Parquet below ``spark.checkpoint.dir``, which every
executor can read, so a lost executor costs a re-read and not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.session import new_run_folder


class WorkFolder:
    """A new folder for one run of an operator."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = new_run_folder(spark, job)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it read back from its files."""
        path = f"{self.path}/{name}"
        schema = df.schema
        df.write.parquet(path)
        return self.spark.read.schema(schema).parquet(path)
