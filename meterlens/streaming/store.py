"""Distinct readings of a stream, stored so that a batch meets only the part of the history that it touches.

A reading's part is made of a hash of its meter and its month. Batches of an hourly
feed fall into the latest months, and late rows bring in a few more, so the rest of the
history is neither read nor rewritten.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.sources.schema import READING_COLUMNS

SHARDS = 4


def path_exists(spark: SparkSession, path: str) -> bool:
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def meter_shard(shards: int, meter: str = "num_serie_contador") -> Column:
    """Four digits that all rows of a meter share."""
    return F.lpad(F.pmod(F.xxhash64(meter), F.lit(shards)).cast("string"), 4, "0")


def part_of(shards: int, time: str = "datetime") -> Column:
    """Where a row belongs: its meter's shard and the month of ``time``."""
    return F.concat(meter_shard(shards), F.lit("-"), F.coalesce(F.date_format(time, "yyyy-MM"), F.lit("none")))


def overwrite_parts(rows: DataFrame, path: str) -> None:
    """Replace the parts that ``rows`` falls into and leave the others."""
    (rows.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path))


class ReadingStore:
    """A table of distinct readings, partitioned by ``part``.

    ``shards`` spreads each month over that many parts and has to stay the same for the life of a
    table; a part should hold a few gigabytes at most.
    """

    def __init__(self, spark: SparkSession, path: str, shards: int = SHARDS):
        self.spark, self.path, self.shards = spark, path, shards

    def add(self, batch: DataFrame) -> list[str]:
        """Store the batch's readings that are not there yet, and return the parts that it falls into.

        A batch that is handled again after a stop adds only what the first attempt left out.
        """
        rows = batch.select(*READING_COLUMNS, part_of(self.shards).alias("part"))
        parts = sorted(r.part for r in rows.select("part").distinct().collect())
        fresh, stored = rows.dropDuplicates(READING_COLUMNS), self.read(parts)
        same = [fresh[c].eqNullSafe(stored[c]) for c in READING_COLUMNS]
        (fresh.join(stored, same, "left_anti").hint("rebalance", "part").write.mode("append").partitionBy("part").parquet(self.path))
        return parts

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """All readings, or those of some parts."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], READINGS)
        stored = self.spark.read.parquet(self.path)
        return (stored if parts is None else stored.filter(F.col("part").isin(list(parts)))).select(*READING_COLUMNS)

    def read_shards(self, parts: Iterable[str]) -> DataFrame:
        """All readings of the meters' shards that ``parts`` belong to, whatever their month."""
        if not path_exists(self.spark, self.path):
            return self.read()
        shards = sorted({part[:4] for part in parts})
        return self.spark.read.parquet(self.path).filter(F.substring("part", 1, 4).isin(shards)).select(*READING_COLUMNS)


READINGS = ("polissa_id string, num_serie_contador string, consumption double, datetime timestamp_ntz, codi_anomalia long, "
            "data_inici timestamp_ntz, data_fi timestamp_ntz")
