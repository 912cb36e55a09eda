"""Mixing sources to target weights along a low-discrepancy schedule.

Points of the golden-ratio sequence, put through the cumulative source
weights, say which source fills each slot of the mix. Any stretch of the
schedule then holds every source in nearly its share. The r-th slot of a source
takes the r-th block of its documents, which stand in shuffled order and are
cut into blocks of equal numbers of words; after the last block it starts anew.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.llm.storage import WorkTables

WEIGHTS, MOST_EPOCHS = (5, 2, 1), 3
BLOCK_WORDS, LEAST_BLOCKS = 1 << 16, 1024
SLICE_BITS = 14
GOLDEN_RATIO = 0.6180339887498949


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[float], most_epochs: float = MOST_EPOCHS) -> list[float]:
    """Words to take from each source.

    All sizes together are shared by weight. No source gives more than
    ``most_epochs`` times its size; what it cannot give is shared among the
    others by weight, until none is above its limit.
    """
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if share * weights[i] > most_epochs * sizes[i]}
        for i in full or open_:
            targets[i] = float(most_epochs * sizes[i]) if full else share * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


class Mix:
    """A planned mix.

    ``documents`` has a row for each input row with its ``size``, the target of
    its source and ``order``, a hash of its id and text, ``slots`` the block that fills each slot, and ``pieces`` the
    words of documents that make up each block.
    """

    def __init__(self, documents: DataFrame, slots: DataFrame, pieces: DataFrame):
        self.documents, self.slots, self.pieces = documents, slots, pieces

    def schedule(self) -> DataFrame:
        """The words of documents that fill each slot."""
        return self.slots.join(self.pieces, ["source", "block"]).select("slot", "epoch", "block", "row", "id", "from_word", "n_words")

    def taken(self) -> DataFrame:
        """Documents with ``taken``, the number of words that the mix takes from each, repeats counted."""
        words = self.schedule().groupBy("row").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(words, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))


def _slots(sources: DataFrame, n_slots: int, n_sources: int) -> DataFrame:
    """Source, epoch and block of each slot.

    Sources are found by the cell of a grid on 0 to 1 that a point falls into.
    Slots are ranked within slices, then offset by the counts of earlier ones,
    so that a source with most of the slots is not ranked in one task.
    """
    cells = 4 * n_sources
    spans = sources.filter("high > low").withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * cells), F.least(F.floor(F.col("high") * cells), F.lit(cells - 1).cast("long")))))
    point = F.col("slot") * GOLDEN_RATIO
    slots = sources.sparkSession.range(n_slots).withColumnRenamed("id", "slot").withColumn("point", point - F.floor(point)).withColumn(
        "cell", F.floor(F.col("point") * cells)).join(spans, "cell").filter("low <= point and point < high").withColumn(
        "slice", F.shiftright("slot", SLICE_BITS))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slots.groupBy("source", "slice").count().select("source", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    rank = F.col("offset") + F.row_number().over(Window.partitionBy("source", "slice").orderBy("slot")) - 1
    return slots.join(offsets, ["source", "slice"]).withColumn("rank", rank).select(
        "slot", "source", F.expr("rank div blocks").alias("epoch"), F.expr("rank % blocks").alias("block"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: Sequence[float] = WEIGHTS,
                most_epochs: int = MOST_EPOCHS, block_words: int = BLOCK_WORDS, seed: int = 0) -> Mix:
    """Plan a mix of ``docs`` as large as ``docs``; sources in order of their names weigh ``weights`` in turn.

    A null source is a source, ordered last. Null and empty texts have no words
    and are in no block. Rows that repeat an id are separate documents. A source
    with fewer than ``LEAST_BLOCKS`` blocks of ``block_words`` is cut into
    shorter ones and gets more slots for them, so that it too comes near its
    target. Extra columns are not read. The driver holds one row for each source.
    """
    spark = docs.sparkSession
    work = WorkTables(spark, "source-mix")
    named = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))  # null has a key of its own
    sized = work.save(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), named.alias("source"), word_count(text_col).alias("size"),
        F.xxhash64(F.lit(seed), id_col, text_col).alias("order")), "documents")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals.sort(key=lambda r: (r.source == "", r.source))
    targets = source_targets([r.size for r in totals], [weights[i % len(weights)] for i in range(len(totals))], most_epochs)
    lengths = [max(1, min(block_words, r.size // LEAST_BLOCKS)) for r in totals]
    shares = [target / length for target, length in zip(targets, lengths)]
    reached = [0.0, *accumulate(x / (sum(shares) or 1) for x in shares)]
    sources = spark.createDataFrame(pa.table({
        "source": pa.array([r.source for r in totals], pa.string()), "source_size": pa.array([r.size for r in totals], pa.int64()),
        "target": pa.array(targets, pa.float64()), "length": pa.array(lengths, pa.int64()),
        "blocks": pa.array([-(-r.size // n) for r, n in zip(totals, lengths)], pa.int64()),
        "low": pa.array(reached[:-1], pa.float64()), "high": pa.array([*reached[1:-1], 1.0][:len(totals)], pa.float64())}))

    # Where each document begins among its source's, in shuffled order; the shuffling hash also cuts large sources into slices.
    sliced = sized.filter("size > 0").withColumn("slice", F.shiftright("order", 64 - 12))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy("source", "slice").agg(F.sum("size").alias("sum")).select(
        "source", "slice", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("offset"))
    inside = F.sum("size").over(Window.partitionBy("source", "slice").orderBy("order", "row").rowsBetween(Window.unboundedPreceding, -1))
    placed = sliced.withColumn("inside", F.coalesce(inside, F.lit(0))).join(offsets, ["source", "slice"]).join(sources, "source").withColumn(
        "start", F.col("offset") + F.col("inside")).withColumn("stop", F.col("start") + F.col("size"))
    begin, end = F.greatest(F.expr("block * length"), "start"), F.least(F.expr("(block + 1) * length"), "stop")
    pieces = placed.withColumn("block", F.explode(F.expr("sequence(start div length, (stop - 1) div length)"))).select(
        "source", "block", "row", "id", (begin - F.col("start")).alias("from_word"), (end - begin).alias("n_words"))
    slots = _slots(sources, round(sum(shares)), len(totals)).filter(F.col("epoch") < most_epochs)
    return Mix(sized.join(sources.select("source", "source_size", "target"), "source"), slots, pieces)


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's size and target."""
    taken = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet")).taken()
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
