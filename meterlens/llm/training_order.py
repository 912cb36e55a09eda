"""Token ids in training order, as binary shards.

Texts are tokenised and packed into sequences of equal length. A keyed
permutation gives every sequence its place in the training order without a
shuffling table: any place can be worked out, forwards and backwards, from the
key alone. Shards hold neighbouring places in order with a fixed stride, so a
reader can begin at any place and read on sequentially.
"""

from __future__ import annotations

import base64
import os
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.storage import WorkTables
from meterlens.llm.text_arrays import mix, slices

SEQUENCE_TOKENS, SHARD_SEQUENCES = 1024, 1 << 14
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
ROUNDS = 4
REMEMBERED = 1_000_000

# How the vocabulary's texts are split before byte pairs are merged.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def feistel(x: np.ndarray, n: int, key: int, inverse: bool = False) -> np.ndarray:
    """A keyed permutation of 0 to n - 1, applied to each number in ``x``.

    The network permutes the next power of four. A number that lands at n or
    above is sent through again until it falls below, which keeps the map one to one.
    """
    half = np.uint64(max(1, (max(2, n) - 1).bit_length() + 1 >> 1))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key & (1 << 64) - 1))
    out = np.array(x, np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for k in keys[::-1] if inverse else keys:
            if inverse:
                left, right = right ^ (mix(left + k) & low), left
            else:
                left, right = right, left ^ (mix(right + k) & low)
        out[todo] = left << half | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


class Memory(dict):
    """Token ids, as 16-bit numbers, of texts that begin with ``lead``; keys go without it."""

    def __init__(self, encoding: tiktoken.Encoding, lead: str = ""):
        super().__init__()
        self.encoding, self.lead = encoding, lead

    def __missing__(self, part: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[part] = array("H", self.encoding.encode_ordinary(self.lead + part)).tobytes()
        return found


class Tokenizer:
    """Encodes texts word by word and remembers words.

    No piece that the vocabulary splits texts into goes on from another
    character into a space, so words that begin with a single space can be encoded one by
    one. A text with a run of spaces is encoded as a whole.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("byte-pairs", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.first, self.later = Memory(self.encoding), Memory(self.encoding, " ")
        self.end = array("H", [len(ranks)]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The text's tokens, then the end-of-text token."""
        if not text:
            return self.end
        if "  " in text:
            return array("H", self.encoding.encode_ordinary(text)).tobytes() + self.end
        first, *later = text.split(" ")
        return b"".join([self.first[first], *[self.later[word] for word in later], self.end])


def read_ranks(folder: str) -> dict[bytes, int]:
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def write_training_order(docs: DataFrame, folder: str, text_col: str = "text", id_col: str = "doc_id", key: int = 0, tokenizer_dir: str | None = None,
                         sequence_tokens: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Write all texts as shards of token sequences to ``folder``, a new folder that all executors reach.

    Each text is followed by the end-of-text token and packed after the one
    before it; a null or empty text is that token alone. The last sequence of a
    task is filled up with it. Rows that repeat are written as often as they come.
    An empty table gives no shard. Other columns are not read.

    Returns one row for each shard: its number, file, ``first_slot``,
    ``n_sequences``, ``n_tokens`` (without filling) and ``crc32``. A shard gets its
    name only when it is complete, so a task that runs again does no harm.
    """
    spark = docs.sparkSession
    work = WorkTables(spark, "training-order")
    ranks = spark.sparkContext.broadcast(read_ranks(tokenizer_dir or os.environ["TOKENIZER_DIR"]))
    stride = 2 * sequence_tokens

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task, done, rest = Tokenizer(ranks.value), TaskContext.get().partitionId(), 0, b""

        def rows(data: bytes, tokens: list[int]) -> pa.RecordBatch:
            n = len(tokens)
            return pa.RecordBatch.from_arrays([pa.array(np.full(n, task)), pa.array(np.arange(done, done + n)), pa.array(tokens, pa.int32()), pa.array(
                [data[i * stride:(i + 1) * stride] for i in range(n)], pa.binary())], ["task", "number", "n_tokens", "tokens"])

        for batch in slices(batches):
            data = b"".join([rest, *map(tokenizer.encode, batch.column("text").to_pylist())])
            n = len(data) // stride
            rest = data[n * stride:]
            if n:
                yield rows(data, [sequence_tokens] * n)
                done += n
        if rest:
            yield rows(rest + tokenizer.end * ((stride - len(rest)) // 2), [len(rest) // 2])

    packed = work.save(docs.select(F.col(text_col).alias("text")).mapInArrow(pack, "task long, number long, n_tokens int, tokens binary"), "sequences")
    counts = sorted(packed.groupBy("task").count().collect())
    total = sum(r["count"] for r in counts)
    starts = np.cumsum([0, *(r["count"] for r in counts)])
    offsets = spark.createDataFrame(pa.table({"task": pa.array([r.task for r in counts], pa.int64()), "offset": pa.array(starts[:-1], pa.int64())}))

    @F.pandas_udf("long")
    def slot(position: pd.Series) -> pd.Series:
        return pd.Series(feistel(position.to_numpy(), total, key))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file_system(folder)
        store.create_dir(root)
        out, now = None, {}

        def finish() -> pa.RecordBatch:
            out.close()
            store.move(now["part"], f"{root}/{now['name']}")
            return pa.RecordBatch.from_pylist([{"shard": now["shard"], "file": f"{folder}/{now['name']}", "first_slot": now["shard"] * shard_sequences,
                                                "n_sequences": now["n"], "n_tokens": now["tokens"], "crc32": now["crc"]}])

        for batch in batches:
            shards = batch.column("shard").to_numpy()
            for part in np.split(np.arange(len(shards)), np.flatnonzero(np.diff(shards)) + 1):
                if not len(part):
                    continue
                shard = int(shards[part[0]])
                if shard != now.get("shard"):
                    if out:
                        yield finish()
                    name = f"shard-{shard:08d}.bin"
                    now = {"shard": shard, "name": name, "part": f"{root}/.{name}-{uuid.uuid4().hex}", "n": 0, "tokens": 0, "crc": 0}
                    out = store.open_output_stream(now["part"])
                rows = batch.slice(part[0], len(part))
                data = b"".join(rows.column("tokens").to_pylist())
                out.write(data)
                now.update(n=now["n"] + len(part), tokens=now["tokens"] + sum(rows.column("n_tokens").to_pylist()), crc=zlib.crc32(data, now["crc"]))
        if out:
            yield finish()

    placed = packed.join(F.broadcast(offsets), "task").withColumn("slot", slot(F.col("offset") + F.col("number"))).withColumn(
        "shard", F.expr(f"slot div {shard_sequences}").cast("int"))
    ordered = placed.select("shard", "slot", "n_tokens", "tokens").repartitionById(max(1, -(-total // shard_sequences)), "shard").sortWithinPartitions("slot")
    return work.save(ordered.drop("slot").mapInArrow(
        write, "shard long, file string, first_slot long, n_sequences long, n_tokens long, crc32 long"), "shards")


def read_training_order(shards: list[dict], from_slot: int = 0, sequence_tokens: int = SEQUENCE_TOKENS) -> Iterator[np.ndarray]:
    """Sequences in training order from ``from_slot`` on, given the rows that ``write_training_order`` returned."""
    for shard in sorted(shards, key=lambda s: s["first_slot"]):
        skip = max(0, from_slot - shard["first_slot"])
        if skip < shard["n_sequences"]:
            store, path = _file_system(shard["file"])
            with store.open_input_file(path) as file:
                file.seek(2 * sequence_tokens * skip)
                for _ in range(skip, shard["n_sequences"]):
                    yield np.frombuffer(file.read(2 * sequence_tokens), np.uint16)


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as shards of token ids in training order."""
    return write_training_order(spark.read.parquet(f"{sf_dir}/documents.parquet"), WorkTables(spark, "token-shards").root)
