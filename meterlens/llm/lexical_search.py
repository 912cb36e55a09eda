"""Ranked search for the texts that share the most telling terms with each query.

Scores are sums of term weights and saturated term counts, in whole numbers,
with long texts marked down by a normaliser m. Executors index the texts
by length: those with equal m form a stratum, a term's postings lie
by count within it, and what a count is worth is worked out once
for all texts with that count. A stratum's highest counts bound the score
of every text in it, so strata are visited from the highest bound down until
none can reach a query's best texts any more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.llm.storage import WorkTables
from meterlens.llm.text_arrays import LETTERS, hash_words, slices, split_words, text_bytes

QUERY_BYTES = 4 << 20
POSTINGS_AT_ONCE = 4_000_000
MERGE_BUCKETS = 64


class Queries(NamedTuple):
    """Distinct terms of each query as places in a sorted list of term hashes."""

    vocabulary: np.ndarray
    terms: np.ndarray
    first: np.ndarray


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers of all ranges in a row."""
    return np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)


def _hashed_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(*text_bytes(column), LETTERS)
    return hash_words(words)[0], words.first


def query_terms(texts: pa.Array) -> Queries:
    hashes, first = _hashed_terms(texts)
    vocabulary, places = np.unique(hashes, return_inverse=True)
    rows = np.repeat(np.arange(len(texts)), np.diff(first))
    pairs = np.unique(rows * max(1, len(vocabulary)) + places)
    rows, terms = np.divmod(pairs, max(1, len(vocabulary)))
    return Queries(vocabulary, terms, np.searchsorted(rows, np.arange(len(texts) + 1)))


def count_terms(column: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Number of all terms of each text, then the vocabulary's terms in it and how often each occurs."""
    hashes, first = _hashed_terms(column)
    rows = np.repeat(np.arange(len(column)), np.diff(first))
    if len(vocabulary):
        places = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        asked = vocabulary[places] == hashes
        pairs, counts = np.unique(rows[asked] * len(vocabulary) + places[asked], return_counts=True)
    else:
        pairs = counts = np.zeros(0, np.int64)
    rows, terms = np.divmod(pairs, max(1, len(vocabulary)))
    offsets = pa.array(np.searchsorted(rows, np.arange(len(column) + 1)), pa.int32())
    return np.diff(first), pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())), pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))


class StrataIndex:
    """Postings of a portion of texts, sorted by term, stratum and count."""

    def __init__(self, m: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, n_terms: int):
        self.n_texts = len(m)
        values, stratum = np.unique(m, return_inverse=True)
        self.texts_in = np.bincount(stratum, minlength=len(values))
        text = np.repeat(np.arange(len(m)), sizes)
        place = terms.astype(np.int64) * len(values) + stratum[text]
        order = np.lexsort((counts, place))
        place, counts, self.text = place[order], counts[order].astype(np.int64), text[order]
        fresh = np.flatnonzero(np.diff(place, prepend=-1))  # a term's postings in one stratum
        level = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(counts, prepend=0) != 0))  # those with equal counts
        tf = counts[level]
        worth = 1_000_000_000 * tf // (1000 * tf + 20 * values[place[level] % len(values)])
        self.worth = np.repeat(worth, np.diff(level, append=len(place)))
        self.start, self.length = fresh, np.diff(fresh, append=len(place))
        self.stratum, self.highest = place[fresh] % len(values), self.worth[fresh + self.length - 1]
        self.first = np.searchsorted(place[fresh] // len(values), np.arange(n_terms + 1))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Texts that score ``floor`` or more, stratum by stratum; the caller sends back a higher floor as it finds better texts."""
        found = self.first[terms + 1] - self.first[terms]
        runs, weights = _ranges(self.first[terms], found), np.repeat(weights, found)
        bounds = np.bincount(self.stratum[runs], weights * self.highest[runs], len(self.texts_in))
        order = np.argsort(-bounds, kind="stable")
        reach, at, portion = np.cumsum(self.texts_in[order]), 0, k
        while at < len(order) and bounds[order[at]] >= floor:
            seen = reach[at - 1] if at else 0
            stop = int(np.searchsorted(reach, seen + portion)) + 1
            visited = np.zeros(len(bounds), bool)
            visited[order[at:stop]] = True
            now = visited[self.stratum[runs]] & (bounds[self.stratum[runs]] >= floor)
            lengths = self.length[runs[now]]
            postings = _ranges(self.start[runs[now]], lengths)
            scores = np.bincount(self.text[postings], self.worth[postings] * np.repeat(weights[now], lengths), self.n_texts).astype(np.int64)
            texts = np.flatnonzero(scores >= floor)
            floor = (yield texts, scores[texts]) or floor
            at, portion = stop, portion * 4


class BestTexts:
    """The k best texts found so far for one query: highest score first, then lowest id, a missing id last."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids, self.unnamed = k, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    def floor(self) -> int:
        return max(1, int(self.scores[-1])) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray, unnamed: np.ndarray) -> None:
        scores, ids, unnamed = (np.concatenate(pair) for pair in ((self.scores, scores), (self.ids, ids), (self.unnamed, unnamed)))
        if len(scores) > 4 * self.k:
            high = np.flatnonzero(scores >= np.partition(scores, -self.k)[-self.k])
            scores, ids, unnamed = scores[high], ids[high], unnamed[high]
        order = np.lexsort((ids, unnamed, -scores))[:self.k]
        self.scores, self.ids, self.unnamed = scores[order], ids[order], unnamed[order]


def _best_rows(found: DataFrame, k: int, *buckets) -> DataFrame:
    ranked = Window.partitionBy("query", *buckets).orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)


def rank_texts(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               query_col: str = "text") -> DataFrame:
    """The ``k`` highest-scoring texts for each row of ``queries``; fewer where fewer score above 0.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII,
    A-Z taken as a-z. With N texts that have a term, L terms in all of them and n in one, a term
    held by df texts weighs ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``, a text's normaliser is
    ``m = 50 + 50nN div L``, and each distinct term of the query adds
    ``w * (10^9 tf div (1000tf + 20m))``. Equal scores rank by id, a missing id last.

    ``id_col`` holds whole numbers. Null and wordless texts are never found and don't count; a
    query without terms has no rows. Repeated rows count and rank one by one. An empty
    table on either side gives no rows. Other columns are not read.

    Returns ``item_col``, ``rank``, ``id_col`` and ``score``. One pass over the texts keeps
    the counts of terms that some query asks for in the cluster's shared folder. Queries go in parts of about
    ``QUERY_BYTES`` of text, each with a pass of its own, so what is sent to executors is bounded.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(item_col).alias("item"), F.col(query_col).alias("text"))
    parts = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    out = None
    for part in range(parts):
        ranked = _rank_part(source, asked.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part), k)
        out = out.union(ranked) if out else ranked
    return out.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _rank_part(source: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    spark = source.sparkSession
    held = asked.toArrow().sort_by([("item", "ascending"), ("text", "ascending")]).combine_chunks()
    names, texts = (pa.concat_arrays(held.column(c).chunks) if held.num_rows else pa.array([], held.schema.field(c).type) for c in ("item", "text"))
    queries = query_terms(texts)
    vocabulary = spark.sparkContext.broadcast(queries.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n, terms, counts = count_terms(batch.column("text"), vocabulary.value)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n, pa.int64()), terms, counts], ["id", "n", "terms", "counts"])

    profiles = WorkTables(spark, "lexical-search").save(source.mapInArrow(count, "id long, n long, terms array<int>, counts array<int>"), "profiles")
    n_texts, n_terms = profiles.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(queries.vocabulary), np.int64)
    for row in profiles.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row.term] = math.floor(1000 * math.log((2 * n_texts + 2) / (2 * row["count"] + 1)))
    shared = spark.sparkContext.broadcast((names, queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, queries, weights = shared.value
        best = [BestTexts(k) for _ in range(len(names))]

        def visit(table: pa.Table) -> None:
            terms, counts = (pa.concat_arrays(table.column(c).chunks) for c in ("terms", "counts"))
            ids = table.column("id")
            unnamed, ids = ids.is_null().to_numpy(), ids.fill_null(0).to_numpy()
            sizes = np.diff(terms.offsets.to_numpy())
            index = StrataIndex(table.column("m").to_numpy(), sizes, terms.flatten().to_numpy(), counts.flatten().to_numpy(), len(weights))
            for number, found in enumerate(best):
                asked = queries.terms[queries.first[number]:queries.first[number + 1]]
                visits, floor = index.best(asked, weights[asked], k, found.floor()), None
                while True:
                    try:
                        texts, scores = visits.send(floor)
                    except StopIteration:
                        break
                    found.add(scores, ids[texts], unnamed[texts])
                    floor = found.floor()

        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= POSTINGS_AT_ONCE:
                visit(pa.Table.from_batches(waiting))
                waiting, size = [], 0
        if size:
            visit(pa.Table.from_batches(waiting))
        for number, found in enumerate(best):
            n = len(found.scores)
            if n:
                same = pa.array(np.full(n, number))
                yield pa.RecordBatch.from_arrays([same, names.take(same), pa.array(found.ids, mask=found.unnamed), pa.array(found.scores)],
                                                 ["query", "item", "id", "score"])

    strata = profiles.filter(F.size("terms") > 0).select("id", F.expr(f"50 + (50 * n * {n_texts}L) div {max(1, n_terms)}L").alias("m"), "terms", "counts")
    # Ranges of m and id keep a stratum together where they can, and cut a large one evenly.
    found = strata.repartitionByRange("m", "id").mapInArrow(search, f"query long, item {asked.schema['item'].dataType.simpleString()}, id long, score long")
    return _best_rows(_best_rows(found, k, F.pmod(F.xxhash64("id"), F.lit(MERGE_BUCKETS))), k)


def benchmark_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that score highest for each benchmark item."""
    return rank_texts(*(spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark")))
