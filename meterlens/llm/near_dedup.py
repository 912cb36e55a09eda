"""Near-duplicate groups by MinHash with sequential Bayesian verification.

Documents become sets of word shingles. Banded MinHash signatures propose
pairs; a pair's signatures are then compared in batches, and it is given up as
soon as the posterior chance that it is similar enough falls below a chosen
miss probability. Pairs that survive are verified on their full sets.

A group of n near copies has about n * n / 2 similar pairs. Only enough of
them to connect the group are verified: every member first meets one pivot of
each bucket it falls into. A member that is then still apart from others in its
bucket is compared with the whole main component there, most similar first,
until one link is found; blocks of both meet within tasks, so these pairs never
become rows. Those that remain are compared with each other, in blocks too. Both
steps are repeated with the grown components until neither finds a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.components import connected_components, merge_components
from meterlens.llm.storage import WorkTables
from meterlens.llm.text_arrays import mix, shingle_sets, slices

BANDS, BAND_ROWS, COMPARED_AT_ONCE = 32, 6, 32
MISS_PROBABILITY = 1e-3
MEMBERS_AT_ONCE, ASKING_AT_ONCE = 1024, 128
FILTER_BITS = 1 << 26
_SEEDS = np.random.default_rng(11).integers(1, 1 << 32, (BANDS * BAND_ROWS, 2), dtype=np.uint32)


def least_matches(threshold: float, miss: float, step: int = COMPARED_AT_ONCE, total: int = BANDS * BAND_ROWS) -> np.ndarray:
    """Fewest equal entries after each batch with which a pair stays a candidate.

    Similarity has a uniform prior. Stored entries are one byte each, so
    different minima look equal in one case of 256.
    """
    s = np.linspace(0, 1, 2001)[:-1] + 1 / 4000
    same = s + (1 - s) / 256
    least = []
    for n in range(step, total + 1, step):
        m = np.arange(n + 1)[:, None]
        chance = m * np.log(same) + (n - m) * np.log1p(-same)
        chance = np.exp(chance - chance.max(axis=1, keepdims=True))
        similar = chance[:, s >= threshold].sum(axis=1) / chance.sum(axis=1)
        least.append(int(np.argmax(similar >= miss)))
    return np.array(least)


def _set_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit key of each non-empty set."""
    rows = np.flatnonzero(np.diff(first))
    keys = np.zeros(len(first) - 1, np.uint64)
    if len(rows):
        keys[rows] = mix(np.add.reduceat(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), first[rows]))
    return keys.view(np.int64)


def _sketcher(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first = shingle_sets(batch.column("text"), size)
            rows = np.flatnonzero(np.diff(first))
            minima = np.empty((len(rows), len(_SEEDS)), np.uint32)
            # A few thousand shingles at a time stay in the processor's cache for all hash functions.
            cuts = np.unique(np.searchsorted(first[rows], np.arange(0, len(hashes) + 1, 1 << 15)))
            for lo, hi in zip(cuts, [*cuts[1:], len(rows)]):
                if lo == hi:
                    continue
                begin, end = first[rows[lo]], first[rows[hi - 1] + 1]
                short = (hashes[begin:end] >> np.uint64(32)).astype(np.uint32)
                at = first[rows[lo:hi]] - begin
                for k, (flip, factor) in enumerate(_SEEDS):
                    minima[lo:hi, k] = np.minimum.reduceat((short ^ flip) * (factor | np.uint32(1)), at)
            bands = np.zeros((len(rows), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(BAND_ROWS):
                bands = mix(bands * np.uint64(0xA24BAED4963EE407) + minima[:, k::BAND_ROWS])
            lists, held = np.zeros(len(first), np.int32), np.diff(first) > 0
            lists[1:] = np.cumsum(held) * BANDS
            entries = np.zeros(len(first), np.int32)
            entries[1:] = np.cumsum(held) * len(_SEEDS)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(np.diff(first)), pa.array(_set_keys(hashes, first), mask=~held),
                pa.ListArray.from_arrays(pa.array(lists), pa.array(bands.ravel().view(np.int64))),
                pa.Array.from_buffers(pa.binary(), len(held), [None, pa.py_buffer(entries), pa.py_buffer(minima.astype(np.uint8))]),
            ], ["id", "n_shingles", "node", "bands", "entries"])
    return sketch


def _place(id_col: str) -> F.Column:
    return F.pmod(F.xxhash64(id_col), F.lit(FILTER_BITS))


def _filter_bits(entries: DataFrame) -> np.ndarray:
    """A Bloom filter of the ids in ``entries``. Its size is fixed; when it fills up, it only lets more texts through."""
    words = entries.select(_place("id").alias("p")).groupBy(F.expr("p div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(p % 64)))").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return bits


def _set_reader(size: int, bits: np.ndarray):
    """Sets of the texts whose ids pass the filter, so that the other texts are not shuffled to find that out."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            wanted = batch.filter(pa.array(bits[place >> 6] >> (place & 63) & 1 == 1))
            for part in slices([wanted]):
                hashes, first = shingle_sets(part.column("text"), size)
                yield pa.RecordBatch.from_arrays([
                    pa.array(_set_keys(hashes, first)),
                    pa.array([hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())], ["node", "shingles"])
    return read


def _likely(left: np.ndarray, right: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of signatures, row by row, that stay candidates to the end, and the number of their equal entries."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int32)
    for k, fewest in enumerate(least):
        part = slice(k * COMPARED_AT_ONCE, (k + 1) * COMPARED_AT_ONCE)
        matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1, dtype=np.int32)
        alive = alive[matches[alive] >= fewest]
    return alive, matches[alive]


def _signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, len(_SEEDS))


def _comparer(least: np.ndarray):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alive, matches = _likely(_signatures(batch.column("ea")), _signatures(batch.column("eb")), least)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a").take(pa.array(alive)), batch.column("b").take(pa.array(alive)), pa.array(matches)], ["a", "b", "matches"])
    return compare


def _linked(left: pa.Scalar, right: pa.Scalar, percent: int) -> bool:
    """Whether two sets have the similarity, by their sorted hashes."""
    x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    common = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())
    return 100 * common >= percent * (len(x) + len(y) - common)


def _verifier(percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = pa.array([_linked(x, y, percent) for x, y in zip(batch.column("sa"), batch.column("sb"))], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(linked)
    return verify


def _pairer(least: np.ndarray, percent: int):
    """Likely pairs of nodes of different components in each block of a bucket."""
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column("nodes").flatten()
            node, own, size, part = (nodes.field(c).to_numpy() for c in ("node", "own", "size", "part"))
            entries, left, right = _signatures(nodes.field("entries")), [node[:0]], [node[:0]]
            ends = np.cumsum(pc.list_value_length(batch.column("nodes")).to_numpy())
            for begin, end in zip([0, *ends[:-1]], ends):
                one_part = (part[begin:end] == part[begin]).all()
                for k in range(begin, end):
                    fit = (node[begin:end] > node[k]) if one_part else (part[begin:end] > part[k])
                    fit &= (own[begin:end] != own[k]) & (100 * np.minimum(size[begin:end], size[k]) >= percent * np.maximum(size[begin:end], size[k]))
                    others = begin + np.flatnonzero(fit)
                    if len(others):
                        alive, _ = _likely(np.broadcast_to(entries[k], (len(others), len(_SEEDS))), entries[others], least)
                        left.append(np.minimum(node[k], node[others[alive]]))
                        right.append(np.maximum(node[k], node[others[alive]]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])
    return pair


def _attacher(least: np.ndarray, percent: int):
    """Finds for each asking node of a block one member of a component that it is linked with."""
    def attach(block: pa.Table) -> pa.Table:
        asks = block.column("asks").combine_chunks()
        asking, members = block.filter(asks), block.filter(pc.invert(asks))
        left, right, links = _signatures(asking.column("entries")), _signatures(members.column("entries")), []
        for k in range(len(left)):
            alive, matches = _likely(np.broadcast_to(left[k], right.shape), right, least)
            own = asking.column("shingles")[k]
            found = next((m for m in alive[np.argsort(-matches, kind="stable")].tolist() if _linked(own, members.column("shingles")[m], percent)), None)
            if found is not None:
                links.append((asking.column("node")[k].as_py(), members.column("node")[found].as_py()))
        return pa.table({c: pa.array([x[i] for x in links], pa.int64()) for i, c in enumerate("ab")})
    return attach


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                          threshold: float = 0.8, miss: float = MISS_PROBABILITY) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``threshold`` (whole hundredths) or more.

    Returns one row per input row: the id, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id of all documents that links reach) and
    ``kept`` (the id is its component's). Texts that are null or have no word
    are linked with nothing. Rows that repeat an id each get a row; a row
    without an id joins its group, and is kept only if no row there has an id.
    Other columns of ``docs`` are not read, so their names cannot clash.

    Copies are taken as one node from the start. Documents are told apart by a
    64-bit key of their set, which mixes up one pair in about 2^64.
    """
    spark = docs.sparkSession
    work = WorkTables(spark, "near-dedup")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    sketches = work.save(source.mapInArrow(
        _sketcher(shingle_words), f"id {id_type}, n_shingles long, node long, bands array<long>, entries binary"), "sketches")

    banded = sketches.filter("node is not null").select("node", F.explode("bands").alias("bucket"))
    order = F.col("node").bitwiseXOR(F.col("bucket"))  # another random order in each bucket
    shared = banded.groupBy("bucket").agg(F.min(order).alias("low"), F.max(order).alias("high")).filter("low < high")
    members = work.save(banded.join(shared, "bucket").select(
        "bucket", "node", F.col("low").bitwiseXOR(F.col("bucket")).alias("pivot")).distinct(), "members")
    nodes = members.select("node").distinct()
    known = sketches.join(nodes, "node")
    entries = work.save(known.groupBy("node").agg(F.first("entries").alias("entries"), F.first("n_shingles").alias("size"), F.min("id").alias("id")), "entries")
    found = source.select("text", _place("id").alias("place")).mapInArrow(_set_reader(shingle_words, _filter_bits(entries)), "node long, shingles binary")
    sets = work.save(found.join(nodes, "node").groupBy("node").agg(F.first("shingles").alias("shingles")), "sets")

    least, percent = least_matches(threshold, miss), round(100 * threshold)

    def likely(pairs: DataFrame) -> DataFrame:
        left, right = (entries.select(F.col("node").alias(c), F.col("entries").alias(f"e{c}")) for c in "ab")
        return pairs.distinct().join(left, "a").join(right, "b").mapInArrow(_comparer(least), "a long, b long, matches int")

    def linked(pairs: DataFrame) -> DataFrame:
        left, right = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"s{c}")) for c in "ab")
        return pairs.select("a", "b").join(left, "a").join(right, "b").mapInArrow(_verifier(percent), "a long, b long")

    def unasked(rows: DataFrame, before: DataFrame | None, key: list[str]) -> DataFrame:
        """Mark rows as ``fresh`` that were not in the table of an earlier step."""
        if not before:
            return rows.withColumn("fresh", F.lit(True))
        return rows.join(before.select(*key, F.lit(False).alias("fresh")), key, "left").withColumn("fresh", F.coalesce("fresh", F.lit(True)))

    def outside(roots: DataFrame) -> DataFrame:
        """Nodes outside the main component of their bucket, with their own component and the main one."""
        placed = members.join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("own"))
        parts = placed.groupBy("bucket", "own").count().groupBy("bucket").agg(F.max(F.struct("count", "own")).alias("top"), F.count("*").alias("parts"))
        return placed.join(parts.filter("parts > 1").select("bucket", F.col("top.own").alias("main")), "bucket").filter("own <> main")

    # First each node with its most similar pivot; of all that are clearly similar the smallest, on which many agree.
    candidates = work.save(likely(members.filter("node <> pivot").select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b"))), "candidates")
    sure = F.least("matches", F.lit(round(len(_SEEDS) * (1 + threshold) / 2)))
    ends = candidates.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")), F.struct(
        F.col("b").alias("node"), F.col("a").alias("other")))).alias("e"), sure.alias("sure"))
    top = ends.groupBy("e.node").agg(F.min(F.struct(-F.col("sure"), F.col("e.other").alias("other"))).alias("top"))
    roots = connected_components(work.save(linked(top.select(F.least("node", "top.other").alias("a"), F.greatest("node", "top.other").alias("b")).distinct()), "links-0"), work, "roots-0")
    every = lambda n: F.explode(F.expr(f"sequence(0, {n} - 1)"))

    def with_main(roots: DataFrame, before: DataFrame | None, step: int) -> tuple[DataFrame | None, DataFrame]:
        """Links of nodes outside the main component of a bucket with that component; those that met it at its present size do not ask again."""
        sizes = roots.groupBy("root").agg((F.count("*") + 1).alias("size"))
        apart = outside(roots).select("node", F.col("main").alias("root")).distinct().join(sizes, "root", "left").select(
            "node", "root", F.coalesce("size", F.lit(1)).alias("size"))
        apart, n = work.save_counting(unasked(apart, before, ["node", "root", "size"]), f"asking-{step}", "fresh")
        if not n:
            return None, apart
        asking = apart.filter("fresh").drop("fresh")
        asked = asking.groupBy("root", "size").agg(F.count("*").alias("n")).select(
            "root", F.expr(f"n div {ASKING_AT_ONCE} + 1").alias("rows"), F.expr(f"size div {MEMBERS_AT_ONCE} + 1").alias("columns"))
        known = entries.select("node", "entries").join(sets, "node").join(roots.withColumnRenamed("root", "own"), "node", "left").withColumn(
            "own", F.coalesce("own", "node"))
        of = ["root", "node", "entries", "shingles"]
        blocks = asking.join(asked, "root").join(known, "node").select(*of, F.expr("pmod(node, rows)").alias("row"), every("columns").alias("column"), F.lit(True).alias("asks"))
        blocks = blocks.union(known.join(asked, F.col("own") == F.col("root")).select(
            *of, every("rows").alias("row"), F.expr("pmod(node, columns)").alias("column"), F.lit(False).alias("asks")))
        return blocks.groupBy("root", "row", "column").applyInArrow(_attacher(least, percent), "a long, b long"), apart

    def with_each_other(roots: DataFrame, before: DataFrame | None, step: int) -> tuple[DataFrame | None, DataFrame]:
        """Links between nodes outside the main component of a bucket, unless all of them were there before.

        A large bucket is cut into parts, and each two parts meet in a block.
        """
        rest, n = work.save_counting(unasked(outside(roots).select("bucket", "node", "own"), before, ["bucket", "node"]), f"rest-{step}", "fresh")
        if not n:
            return None, rest
        parts = rest.groupBy("bucket").agg(F.count("*").alias("n"), F.bool_or("fresh").alias("fresh")).filter("n > 1 and fresh").select(
            "bucket", F.expr(f"n div {MEMBERS_AT_ONCE} + 1").alias("parts"))
        placed = rest.join(parts, "bucket").join(entries.select("node", "size", "entries"), "node").withColumn(
            "part", F.expr("pmod(node, parts)")).withColumn("other", every("parts"))
        blocks = placed.groupBy("bucket", F.least("part", "other"), F.greatest("part", "other")).agg(
            F.collect_list(F.struct("node", "own", "size", "part", "entries")).alias("nodes"))
        return linked(blocks.select("nodes").mapInArrow(_pairer(least, percent), "a long, b long").distinct()), rest

    # A node that joins a component may be the only link of others to it, so both steps take turns until neither finds a link.
    before, step, idle = [None, None], 0, 0
    while idle < 2:
        more, before[step % 2] = (with_main, with_each_other)[step % 2](roots, before[step % 2], step)
        step += 1
        n = 0
        if more:
            more, n = work.save_counting(more, f"links-{step}")
        idle = 0 if n else idle + 1
        if n:
            roots = merge_components(roots, more, work, f"roots-{step}")

    grouped = sketches.select("id", "n_shingles", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.filter("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    found = grouped.join(smallest, "root", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id",
                        F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on sets of two-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=2)
