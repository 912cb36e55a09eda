"""From raw documents to token shards for training, in five stages.

Each stage gets the documents that the one before it kept, and returns what it
keeps with the same columns; the last returns the list of shards it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.decontamination import find_leaks
from meterlens.llm.near_dedup import near_duplicate_groups
from meterlens.llm.source_mixing import mix_sources
from meterlens.llm.storage import WorkTables
from meterlens.llm.toxicity import fit_toxicity, score_toxicity
from meterlens.llm.training_order import write_training_order


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key of their id and text, as ids may be missing or repeated; rows that share both share every decision."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose key is not among the rejected ones."""
    return _keyed(docs).join(rejected.select("row_key").distinct(), "row_key", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of one half or more, learned from all labelled documents."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, score_toxicity(_keyed(docs), model, "row_key").filter("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one row of those that repeat id and text."""
    named = _keyed(docs).select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key").alias("row"), "text")
    kept = _without(docs, near_duplicate_groups(named, "row").filter("not kept").select("row.row_key"))
    repeated = _keyed(docs).groupBy("row_key").count().filter("count > 1")
    return _without(kept, repeated).union(
        _keyed(kept).join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, find_leaks(_keyed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "row_key"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources come near their target weights."""
    copies = mix_sources(docs).taken().filter("taken > 0").groupBy("order").agg(F.round(F.avg(F.col("taken") / F.col("size"))).cast("int").alias("copies"))
    keyed = docs.withColumn("order", F.xxhash64(F.lit(0), "doc_id", "text"))
    return keyed.join(copies, "order").withColumn("copy", F.explode(F.expr("array_repeat(0, copies)"))).select(docs.columns)


def write_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all documents and write them as shards in training order."""
    return write_training_order(docs, WorkTables(spark, "token-shards").root)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token shards", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a data folder; returns the list of token shards."""
    work = WorkTables(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
