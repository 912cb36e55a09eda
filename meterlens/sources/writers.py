"""Sinks: Parquet and CSV tables and JSON audit records.

Writes go through Spark's committer, so a stopped job leaves no visible
partial files; ``overwrite`` makes a rerun replace the output whole.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Gzipped CSV with a header; NULL as an empty field, timestamps as 'YYYY-MM-DD HH:MM:SS'."""
    (df.write.mode("overwrite")
     .option("header", True)
     .option("compression", "gzip")
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
     .option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def write_json_record(spark: SparkSession, record: dict, path: str) -> DataFrame:
    """Write one JSON record (an audit or change log) as a one-row dataset."""
    df = spark.createDataFrame([(json.dumps(record, default=str),)], "value string")
    df.coalesce(1).write.mode("overwrite").text(path)
    return df


def read_json_record(spark: SparkSession, path: str) -> dict:
    rows = spark.read.text(path).collect()
    return json.loads(rows[0]["value"])


def write_text_lines(spark: SparkSession, lines: list[str], path: str) -> None:
    """A small list (e.g. selected feature names), one per line, in order."""
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "pos int, value string")
    df.coalesce(1).orderBy("pos").select("value").write.mode("overwrite").text(path)


def column_manifest(df: DataFrame) -> dict:
    return {"columns": [{"name": f.name, "type": f.dataType.simpleString()} for f in df.schema.fields]}


def count_rows(df: DataFrame) -> int:
    return df.select(F.count(F.lit(1))).first()[0]
