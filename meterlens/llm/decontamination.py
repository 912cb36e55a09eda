"""Finding benchmark items in training text by BM25 search and overlap checks.

Benchmark items are indexed; every passage of the corpus is a query. Scores are
divided by the score that an item has for itself, so one threshold fits items of
any length. As in block-max WAND, posting lists keep the highest weight of each
block of items, and a block is scored only if these maxima can reach the
threshold; here many passages are tested at once. Items found are then compared
with the document by runs of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.text_arrays import LETTERS, hash_words, join_hashes, slices, split_words, text_bytes

K1, B = 1.2, 0.75
LEAST_SCORE, LEAST_OVERLAP = 0.5, 0.5
LEAST_WORDS, RUN, PASSAGE_WORDS = 5, 3, 128
ITEMS_AT_ONCE, BLOCK = 20_000, 4


def _hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(*text_bytes(column), LETTERS)
    return hash_words(words)[0], words.first


def _runs(hashes: np.ndarray) -> np.ndarray:
    """Distinct runs of ``RUN`` words; a shorter text is one run."""
    size = min(RUN, len(hashes))
    return np.unique(join_hashes([hashes[i:len(hashes) - size + 1 + i] for i in range(size)])) if size else hashes


class BlockMaxIndex:
    """Inverted index of texts, with the highest weight of each word in each block of items."""

    def __init__(self, questions: pa.Array, answers: pa.Array, least_score: float):
        hashes, first = _hashed_words(questions)
        answer_hashes, answer_first = _hashed_words(answers)
        lengths = np.diff(first)
        # Items of like length, whose words weigh about the same, share a block.
        self.names = np.argsort(lengths, kind="stable")
        self.questions, self.answers = ([_runs(h[f[i]:f[i + 1]]) for i in self.names] for h, f in ((hashes, first), (answer_hashes, answer_first)))
        self.passage, self.least = max(PASSAGE_WORDS, 2 * int(lengths.max(initial=0))), least_score
        number = np.empty(len(lengths), np.int64)
        number[self.names] = np.arange(len(lengths))
        item, lengths = np.repeat(number, lengths), lengths[self.names]
        self.terms, term = np.unique(hashes, return_inverse=True)
        pairs, tf = np.unique(term * np.int64(len(lengths)) + item, return_counts=True)
        term, item = np.divmod(pairs, max(1, len(lengths)))
        found = np.bincount(term, minlength=len(self.terms))
        weight = np.log1p((len(lengths) - found + 0.5) / (found + 0.5))[term] * tf * (K1 + 1) / (
            tf + K1 * (1 - B + B * lengths[item] * len(lengths) / max(1, lengths.sum())))
        weight /= np.bincount(item, weight, len(lengths))[item]
        weight[lengths[item] < LEAST_WORDS] = 0
        self.present = np.zeros(len(self.terms), bool)
        by_item = np.argsort(item, kind="stable")
        self.item_terms, self.item_weights = term[by_item], weight[by_item]
        self.first_term = np.searchsorted(item[by_item], np.arange(len(lengths) + 1))
        # Words of many items add little to any; a bound takes them all as present.
        for share in (0.02, 0.05, 0.1, 0.2, 0.5, 1):
            common = found > share * len(lengths)
            always = np.bincount(item, weight * common[term], len(lengths))
            if always.max(initial=0) <= least_score / 2:
                break
        self.n_blocks = -(-len(lengths) // BLOCK)
        self.always = np.maximum.reduceat(always, np.arange(0, len(lengths), BLOCK)) if len(lengths) else always
        rare = ~common[term]
        starts = np.flatnonzero(np.diff(term[rare] * self.n_blocks + item[rare] // BLOCK, prepend=-1))
        self.blocks = item[rare][starts] // BLOCK
        self.block_most = np.maximum.reduceat(weight[rare], starts) if len(starts) else weight[:0]
        self.first_block = np.searchsorted(term[rare][starts], np.arange(len(self.terms) + 1))

    def within_reach(self, place: np.ndarray, term: np.ndarray, last: np.ndarray) -> Iterator[tuple[int, int]]:
        """Passages and blocks of items that may reach the least score; ``place`` and ``term`` are distinct pairs."""
        counts = self.first_block[term + 1] - self.first_block[term]
        entry = np.repeat(self.first_block[term] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        reach = np.bincount(np.repeat(place, counts) * self.n_blocks + self.blocks[entry], self.block_most[entry], len(last) * self.n_blocks)
        reach = reach.reshape(-1, self.n_blocks)
        reach[:-1] += np.where(last[:-1, None], 0, reach[1:])
        return zip(*(x.tolist() for x in np.nonzero(reach + self.always >= self.least)))

    def score(self, terms: np.ndarray, block: int) -> Iterator[tuple[int, float]]:
        """Items of a block whose weights for ``terms`` add up to the least score or more, with the sums."""
        self.present[terms] = True
        for item in range(block * BLOCK, min(len(self.names), (block + 1) * BLOCK)):
            own = slice(self.first_term[item], self.first_term[item + 1])
            score = float(self.item_weights[own] @ self.present[self.item_terms[own]])
            if score >= self.least:
                yield item, score
        self.present[terms] = False

    def leaks(self, column: pa.Array, least_overlap: float) -> Iterator[tuple[int, int, float, float]]:
        """Row, item, score and overlap of each item that a text holds."""
        hashes, first = _hashed_words(column)
        if not len(hashes) or not len(self.terms):
            return
        # A passage is two neighbouring strides of a text, so any run of one stride's length lies within a passage.
        stride = self.passage // 2
        counts = np.diff(first)
        strides = -(-counts // stride)
        begin = np.concatenate(([0], np.cumsum(strides)))
        row = np.repeat(np.arange(len(counts)), counts)
        place = begin[row] + (np.arange(len(hashes)) - first[row]) // stride
        term = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[term] == hashes
        place, term = np.divmod(np.unique(place[known] * np.int64(len(self.terms)) + term[known]), len(self.terms))
        last = np.zeros(begin[-1], bool)
        last[begin[1:][strides > 0] - 1] = True
        edges = np.searchsorted(place, np.arange(begin[-1] + 1))
        found: dict[tuple[int, int], float] = {}
        for at, block in self.within_reach(place, term, last):
            for item, score in self.score(term[edges[at]:edges[at + 1 if last[at] else at + 2]], block):
                text = int(np.searchsorted(begin, at, "right")) - 1
                found[text, item] = max(score, found.get((text, item), 0))
        runs: dict[int, np.ndarray] = {}
        for (text, item), score in found.items():
            if text not in runs:
                runs[text] = _runs(hashes[first[text]:first[text + 1]])
            question, answer = (np.isin(x, runs[text], assume_unique=True).mean() if len(x) else 1.0 for x in (self.questions[item], self.answers[item]))
            if min(question, answer) >= least_overlap:
                yield text, int(self.names[item]), score, question


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               question_col: str = "text", answer_col: str | None = None, least_score: float = LEAST_SCORE,
               least_overlap: float = LEAST_OVERLAP) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds.

    Words are runs of letters and digits, A-Z taken as a-z. An item counts as
    held if ``least_overlap`` of its question's three-word runs stand in the
    document, and as many of its answer's if there is an answer. Items with fewer
    than ``LEAST_WORDS`` words cannot be told from chance and are never reported,
    nor are null or empty texts. Rows that repeat an id are searched one by one.
    Other columns are not read.

    Returns the id, the item's id, ``score`` (share of the item's own BM25 score)
    and ``overlap``. The benchmark is indexed in parts of about ``ITEMS_AT_ONCE`` items,
    each of which takes one pass over the documents, so what is sent to the
    executors at once is bounded.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.col(question_col).alias("question"),
                             (F.col(answer_col) if answer_col else F.lit("")).alias("answer"))
    id_type, item_type = source.schema["id"].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    parts = max(1, -(-items.count() // ITEMS_AT_ONCE))

    def pass_over(part: int) -> DataFrame:
        held = items.filter(F.pmod(F.xxhash64("item", "question"), F.lit(parts)) == part).toArrow().combine_chunks()
        held = held.sort_by([("item", "ascending"), ("question", "ascending")])
        columns = [held.column(c).combine_chunks() for c in held.column_names]
        columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns]
        shared = spark.sparkContext.broadcast((columns[0], BlockMaxIndex(columns[1], columns[2], least_score)))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, index = shared.value
            for batch in slices(batches, max_bytes=(1 << 30) // max(1024, index.n_blocks)):
                hits = list(index.leaks(batch.column("text"), least_overlap))
                if hits:
                    rows, found, scores, overlaps = zip(*hits)
                    yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), names.take(pa.array(found)),
                                                      pa.array(scores, pa.float64()), pa.array(overlaps, pa.float64())], ["id", "item", "score", "overlap"])

        return source.mapInArrow(search, f"id {id_type}, item {item_type}, score double, overlap double")

    leaks = pass_over(0)
    for part in range(1, parts):
        leaks = leaks.union(pass_over(part))
    return leaks.withColumnsRenamed({"id": id_col, "item": item_col})


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents that hold benchmark items, with the items."""
    return find_leaks(*(spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark")))
