"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterlens.session import new_run_id, shared_dir


class WorkTables:
    """Tables that one run writes and reads back.

    Writing a table cuts its lineage and keeps it out of executors' memory and
    disks, so a lost executor costs only its running tasks. The folder is new
    for each run and lies in the folder that ``spark.checkpoint.dir`` names.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = f"{shared_dir(spark)}/{purpose}-{new_run_id()}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_counting(self, df: DataFrame, name: str, condition: str = "true") -> tuple[DataFrame, int]:
        """Write a table and count the rows that meet a condition while they are written."""
        seen = Observation()
        saved = self.save(df.observe(seen, F.count_if(F.expr(condition)).alias("n")), name)
        return saved, seen.get.get("n") or 0  # a table known to be empty is written without being observed
