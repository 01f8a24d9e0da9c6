"""Tables that a job keeps only until the next step is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import new_run_dir
from tidewater.sources.objects import open_store


class Scratch:
    """Tables of one run in the shared folder, by name.

    A step that has been stored no longer needs the tables before it, so they are dropped
    at once and don't add up.  Only folders that this object made itself are removed.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[str, str] = {}

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` and read them back, so that their size is known."""
        path = new_run_dir(self.spark, name)
        rows.write.parquet(path)
        self.paths[name] = path
        return self.spark.read.parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables, if any, and let Spark delete the shuffle files of plans that are no longer used."""
        for name in names:
            store, path = open_store(self.paths.pop(name))
            store.delete_dir(path)
        self.spark.sparkContext._jvm.System.gc()
