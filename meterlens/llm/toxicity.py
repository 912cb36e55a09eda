"""Toxic spans and document scores by a linear-chain conditional random field.

Labels mark documents, but the field learns from tokens. A token of a toxic
document is labelled toxic if its word, or the stem it begins with, stands in
toxic documents far more often than chance allows.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.chain_crf import Chains, fit_chain, marginals
from meterlens.llm.language_id import held_out
from meterlens.llm.text_arrays import LETTERS, Words, hash_words, join_hashes, mix, slices, split_words, text_bytes

BUCKETS = 1 << 20
STEMS = (3, 4, 5, 6)  # bytes
ROWS_PER_CLASS, LONGEST_TRAINING_TEXT = 2000, 200_000
LEAST_EVIDENCE, LEAST_RATIO = 24, 8


def _tokens(column: pa.Array) -> tuple[Words, np.ndarray]:
    """Tokens (runs of letters and digits) and the buckets of their word and stems."""
    words = split_words(*text_bytes(column), LETTERS)
    kinds = hash_words(words, STEMS)
    return words, np.stack([((h + np.uint64(k)) & np.uint64(BUCKETS - 1)).astype(np.int32) for k, h in enumerate(kinds)], axis=1)


def token_labels(features: np.ndarray, row: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """1 for tokens of toxic documents with a feature that toxic documents have far more often, by a log-likelihood ratio test."""
    n = np.array([(toxic == 0).sum(), (toxic == 1).sum()], float)
    marked = np.zeros(BUCKETS, bool)
    for kind in features.T:
        pairs = np.unique(row.astype(np.int64) * BUCKETS + kind)
        seen = np.stack([np.bincount(pairs[toxic[pairs // BUCKETS] == y] % BUCKETS, minlength=BUCKETS) for y in (0, 1)]).astype(float)
        both = seen.sum(axis=0) / n.sum()
        with np.errstate(divide="ignore", invalid="ignore"):
            held = np.where(seen > 0, seen * np.log(seen / (n[:, None] * both)), 0)
            missing = n[:, None] - seen
            held += np.where(missing > 0, missing * np.log(missing / (n[:, None] * (1 - both))), 0)
        marked |= (2 * held.sum(axis=0) > LEAST_EVIDENCE) & (seen[1] / n[1] > LEAST_RATIO * seen[0] / n[0])
    return (marked[features].any(axis=1) & (toxic[row] == 1)).astype(np.int64)


def without_copies(texts: pa.Array) -> np.ndarray:
    """Rows that share none of eight smallest word-pair hashes with an earlier row; copies would pass for evidence."""
    words = split_words(*text_bytes(texts), LETTERS)
    hashed = hash_words(words)[0]
    pairs = join_hashes([hashed[:-1], hashed[1:]]) if len(hashed) > 1 else hashed[:0]
    seen, rows = set(), []
    for row, (begin, end) in enumerate(zip(words.first[:-1], words.first[1:])):
        own = pairs[begin:end - 1] if end - begin > 1 else hashed[begin:end]
        smallest = {(k, int(mix(own + np.uint64(k)).min())) for k in range(8)} if len(own) else {"empty"}
        if not smallest & seen:
            rows.append(row)
        seen |= smallest
    return np.array(rows, int)


class ToxicityModel:
    """Token weights, transitions, and how token chances add up to a document's score.

    ``weights`` say how many labelled documents each row stands for.
    """

    def __init__(self, texts: pa.Array, toxic: np.ndarray, weights: np.ndarray):
        words, features = _tokens(texts)
        row = np.repeat(np.arange(len(toxic)), np.diff(words.first))
        labels = token_labels(features, row, toxic)
        self.weights, self.transitions = fit_chain(features, labels, words.first, BUCKETS)
        x, y = self._summary(self.tag(features, words.first), words.first), toxic.astype(float)
        self.document = np.zeros(x.shape[1])
        for _ in range(30):  # Newton steps of a logistic regression
            p = 1 / (1 + np.exp(-np.clip(x @ self.document, -30, 30)))
            bend = (x * (weights * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
            self.document += np.linalg.solve(bend, x.T @ (weights * (y - p)) - 0.1 * self.document)

    def tag(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Chance that each token is toxic."""
        scores = np.full(len(features), self.weights[-1])
        for kind in features.T:
            scores += self.weights[kind]
        return marginals(scores.astype(float), Chains(first), self.transitions)[0]

    @staticmethod
    def _summary(chance: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Of each document: 1, the highest chance of its tokens, and the log of one plus their expected number."""
        held = np.flatnonzero(np.diff(first))
        x = np.zeros((len(first) - 1, 3))
        x[:, 0] = 1
        if len(held):
            x[held, 1] = np.maximum.reduceat(chance, first[held])
            x[held, 2] = np.log1p(np.add.reduceat(np.where(chance > 0.01, chance, 0), first[held]))
        return x

    def score(self, column: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        """Score of each text, and its toxic spans as ranges of code points."""
        words, features = _tokens(column)
        chance = self.tag(features, words.first)
        scores = 1 / (1 + np.exp(-np.clip(self._summary(chance, words.first) @ self.document, -30, 30)))
        spans: list[list[dict]] = [[] for _ in scores]
        hits = np.flatnonzero(chance >= 0.5)
        if len(hits):
            rows = np.searchsorted(words.first, hits, "right") - 1
            _, offsets = text_bytes(column)
            cuts = np.flatnonzero((np.diff(hits) > 1) | (np.diff(rows) > 0)) + 1
            for group in np.split(np.arange(len(hits)), cuts):
                row, begin, end = rows[group[0]], words.start[hits[group[0]]], words.end[hits[group[-1]]]
                places = [int((words.data[offsets[row]:b] & 0xC0 != 0x80).sum()) for b in (begin, end)]
                spans[row].append({"start": places[0], "end": places[1], "chance": float(chance[hits[group]].max())})
        return scores, spans


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 rows_per_class: int = ROWS_PER_CLASS) -> ToxicityModel | None:
    """Fit on about ``rows_per_class`` labelled documents of each class, drawn by a hash of their ids.

    Texts over ``LONGEST_TRAINING_TEXT`` characters are not drawn. None if either
    class is missing. One task holds the drawn texts and fits; the driver gets the model alone.
    """
    known = labels.select(F.col(id_col).alias("known_id"), F.col(label_col).cast("int").alias("toxic")).filter("toxic in (0, 1) and known_id is not null")
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, rows_per_class / max(1, counts.get(1, 0))).otherwise(rows_per_class / max(1, counts.get(0, 0)))
    drawn = known.filter(F.pmod(F.xxhash64("known_id"), F.lit(1 << 20)) < share * (1 << 20))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(F.length("text") <= LONGEST_TRAINING_TEXT).join(
        F.broadcast(drawn), F.col("id") == F.col("known_id")).select("id", "text", "toxic")

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        rows = rows.take(without_copies(rows.column("text").combine_chunks()))
        toxic = rows.column("toxic").to_numpy()
        if len(set(toxic)) < 2:
            return pa.table({"model": pa.array([], pa.binary())})
        weights = np.where(toxic == 1, counts[1] / (toxic == 1).sum(), counts[0] / (toxic == 0).sum())
        return pa.table({"model": [pickle.dumps(ToxicityModel(rows.column("text").combine_chunks(), toxic, weights / weights.mean()))]})

    fitted = rows.groupBy().applyInArrow(fit, "model binary").first()
    return pickle.loads(fitted.model) if fitted else None


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` (0 to 1) and toxic ``spans`` of every row, from its whole text alone.

    A null text counts as empty: it has a low score and no span. Without a model
    all scores are 0. Rows that repeat an id are scored one by one; other columns
    are not read.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("chance", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores, spans = shared.value.score(batch.column("text")) if shared.value else (np.zeros(batch.num_rows), [[]] * batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores), pa.array(spans, pa.list_(span))], ["id", "score", "spans"])

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(score, f"id {id_type}, score double, spans array<struct<start: long, end: long, chance: double>>").withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labelled ones."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    out = held_out("doc_id", 5, 0)
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~out)))
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
