"""Reading stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, path: str, format: str = "parquet", **options) -> DataFrame:
    """Read a stored table back from a folder, in any format Spark has a reader for.

    Used after a copy to check that the destination holds a readable table; the
    format is a parameter because a copied folder may be Parquet, Delta, ORC, JSON...
    """
    reader = spark.read.format(format)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


class Tables:
    """The Parquet tables of one folder, one ``<name>.parquet`` per table.

    Only the columns a job selects are read: the scans prune columns and push
    filters into Parquet.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __call__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
