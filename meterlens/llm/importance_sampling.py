"""Quality selection by importance resampling.

Two generative models over hashed one- and two-word sequences are counted, one
for text like the target and one for the raw corpus. The log ratio of a
document's likelihoods is its importance weight. Adding Gumbel noise to the log
weights and keeping the k largest draws k documents without replacement, in
proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.storage import WorkTables
from meterlens.llm.text_arrays import Words, hash_words, join_hashes, slices, split_words, text_bytes

BUCKETS = 10_000


def _sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word and each pair of neighbours, and the row that it is in."""
    words: Words = split_words(*text_bytes(column))
    one = hash_words(words)[0]
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    inner = row[:-1] == row[1:]
    two = join_hashes([one[:-1], one[1:]])[inner] if len(one) > 1 else one[:0]
    buckets = np.concatenate([one, two]) % np.uint64(BUCKETS)
    return buckets.astype(np.int64), np.concatenate([row, row[:-1][inner]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in slices(batches):
        counts += np.bincount(_sequences(batch.column("text"))[0], minlength=BUCKETS)
    if counts.any():
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], ["bucket", "n"])


def _bucket_counts(texts: DataFrame) -> np.ndarray:
    counts = np.zeros(BUCKETS)
    for bucket, n in texts.mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def log_ratios(docs: DataFrame, targets: DataFrame, id_col: str, text_col: str) -> np.ndarray:
    """Log of how much likelier each bucket is in target text than in the raw corpus.

    The raw model counts all documents, straight from their scan; the target
    model counts all whose ids are in ``targets``. All zero without target text.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ids = targets.select(F.col(id_col).alias("id")).distinct()
    # Ids may be as many as documents, so they are merged at any size and never broadcast.
    target = _bucket_counts(texts.join(ids.hint("merge"), "id", "left_semi").select("text"))
    if not target.any():
        return np.zeros(BUCKETS)
    raw = _bucket_counts(texts.select("text")) + 1
    return np.log((target + 1) / (target + 1).sum() / (raw / raw.sum()))


def kth_largest(df: DataFrame, column: str, k: int, bins: int = 1000) -> float:
    """The k-th largest value of a double column without a global sort.

    Each pass counts values in equal bins and goes on with the bin that holds
    the k-th, until it has few values or all of them are equal.
    """
    low, high, n = df.agg(F.min(column), F.max(column), F.count(column)).first()
    value = F.col(column)
    while n > bins and low < high:
        width = (high - low) / bins
        place = F.least(F.floor((value - low) / width), F.lit(bins - 1))
        counts = df.filter(value.between(low, high)).groupBy(place.alias("bin")).agg(
            F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high")).orderBy(F.desc("bin")).collect()
        for row in counts:
            if k <= row.n:
                break
            k -= row.n
        low, high, n = row.low, row.high, row.n
    if low == high:
        return low
    return sorted((r[0] for r in df.filter(value.between(low, high)).select(value).collect()), reverse=True)[k - 1]


def resample(docs: DataFrame, targets: DataFrame, keep_share: float, id_col: str = "doc_id", text_col: str = "text", seed: int = 0) -> DataFrame:
    """Draw ``keep_share`` of all documents, in proportion to their importance for the text that ``targets`` lists.

    Returns the id, ``log_weight``, ``noisy_weight`` (with Gumbel noise) and
    ``kept`` for every row. Texts that are null or have no words have log weight
    0. Noise depends on seed, id and text, so reruns agree; rows that repeat both
    tie, and all that tie with the last one drawn are kept. Other columns are not
    read.
    """
    work = WorkTables(docs.sparkSession, "resample")
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, targets, id_col, text_col))
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.lit(seed), id_col, text_col).alias("noise"), F.col(text_col).alias("text"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            buckets, row = _sequences(batch.column("text"))
            weights = np.bincount(row, ratios.value[buckets], batch.num_rows).astype(float)  # whole numbers if no row has a word
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("noise"), pa.array(weights)], ["id", "noise", "log_weight"])

    id_type = source.schema["id"].dataType.simpleString()
    uniform = (F.shiftrightunsigned("noise", 11) + 0.5) / float(1 << 53)
    weighed = work.save(source.mapInArrow(weigh, f"id {id_type}, noise long, log_weight double").select(
        F.col("id").alias(id_col), "log_weight", (F.col("log_weight") - F.log(-F.log(uniform))).alias("noisy_weight")), "weights")
    k = round(keep_share * weighed.count())
    least = kth_largest(weighed, "noisy_weight", k) if k else float("inf")
    return weighed.withColumn("kept", F.col("noisy_weight") >= least)


def sampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with their importance for text labelled as good; as large a share is drawn as is good among labelled ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    share = labels.agg(F.avg("quality")).first()[0]
    good = labels.filter("quality = 1")
    return resample(spark.read.parquet(f"{sf_dir}/documents.parquet"), good, 1.0 if share is None else share)
