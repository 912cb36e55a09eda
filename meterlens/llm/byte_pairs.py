"""Byte-level BPE encoding and decoding of whole texts.

Most pieces that a text is split into are tokens of the vocabulary as they
stand. A minimal perfect hash finds those for a whole batch by array
operations: every token has a slot of its own, no slot is free, and a piece is
that token if its bytes are equal. Only pieces that the hash does not resolve are merged pair
by pair, with a heap of pairs over a linked list of their parts.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.llm.text_arrays import mix, slices
from meterlens.llm.training_order import PIECES

VOCABULARY = "byte_bpe_50k.tiktoken"
BUCKET_KEYS = 3
TRIES_AT_ONCE = 1024
CHARACTERS_AT_ONCE = 1 << 20
REMEMBERED = 500_000

_LOW_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
_SECOND = np.uint64(0x94D049BB133111EB)
# A space after another kind of character always begins a new piece, so a text may be cut before it.
_SAFE_CUT = re.compile(r"(?<=\S) ")


class _Bytes:
    """Byte strings side by side, read eight bytes at a time."""

    def __init__(self, strings: pa.Array):
        strings = strings.cast(pa.large_binary())
        self.offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset:strings.offset + len(strings) + 1]
        held = strings.buffers()[2]
        end = int(self.offsets[-1])
        data = np.zeros(end + 8, np.uint8)
        if end:
            data[:end] = np.frombuffer(held, np.uint8)[:end]
        self.start, self.length = self.offsets[:-1], np.diff(self.offsets)
        self.eights = np.ndarray(end + 1, "<u8", data, strides=(1,))

    def part(self, rows: np.ndarray | slice, k: int) -> np.ndarray:
        """Bytes 8k to 8k + 7 of the given strings as numbers; what lies beyond a string's end is 0."""
        return self.eights[self.start[rows] + 8 * k] & _LOW_BYTES[np.minimum(self.length[rows] - 8 * k, 8)]

    def hashes(self) -> np.ndarray:
        out = mix(self.part(slice(None), 0) + self.length.astype(np.uint64) * _SECOND)
        rows, k = np.flatnonzero(self.length > 8), 1
        while len(rows):
            out[rows] = mix(out[rows] * _SECOND + self.part(rows, k))
            k += 1
            rows = rows[self.length[rows] > 8 * k]
        return out


class PerfectHash:
    """A minimal perfect hash of distinct byte strings: ``find`` gives each string's number, or -1 for others."""

    def __init__(self, keys: list[bytes]):
        self.keys = keys
        self.n, self.buckets = len(keys), max(1, len(keys) // BUCKET_KEYS)
        self.held = _Bytes(pa.array(keys, pa.large_binary()))
        hashes = self.held.hashes()
        if len(np.unique(hashes)) < self.n:
            raise ValueError("keys repeat")
        self.shift, self.slots = np.zeros(self.buckets, np.uint32), np.full(self.n, -1, np.int32)
        bucket = self._bucket(hashes)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.cumsum(np.bincount(bucket, minlength=self.buckets))[:-1])
        for number in sorted(range(self.buckets), key=lambda b: -len(groups[b])):
            if len(group := groups[number]):
                self._settle(number, group, hashes[group])

    def __reduce__(self):
        return _restore, (self.keys, self.shift, self.slots)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) % np.uint64(self.buckets)).astype(np.int64)

    def _slot(self, hashes: np.ndarray, shift: np.ndarray) -> np.ndarray:
        return (mix(hashes + shift.astype(np.uint64) * _SECOND) % np.uint64(self.n)).astype(np.int64)

    def _settle(self, number: int, group: np.ndarray, hashes: np.ndarray) -> None:
        """Find the shift that sends all keys of a bucket to free slots."""
        first, at_once = 0, 16
        while True:
            shifts = np.arange(first, first + at_once, dtype=np.uint64)
            places = self._slot(hashes[None, :], shifts[:, None])
            free = (self.slots[places] < 0).all(1)
            for row in np.flatnonzero(free):
                if len(np.unique(places[row])) == len(group):
                    self.shift[number], self.slots[places[row]] = shifts[row], group
                    return
            first, at_once = first + at_once, min(4 * at_once, TRIES_AT_ONCE * 64)

    def find(self, strings: pa.Array) -> np.ndarray:
        asked = _Bytes(strings)
        if not self.n:
            return np.full(len(strings), -1, np.int32)
        hashes = asked.hashes()
        found = self.slots[self._slot(hashes, self.shift[self._bucket(hashes)])]
        same = (self.held.length[found] == asked.length) & (self.held.part(found, 0) == asked.part(slice(None), 0))
        rows, k = np.flatnonzero(same & (asked.length > 8)), 1
        while len(rows):
            equal = self.held.part(found[rows], k) == asked.part(rows, k)
            same[rows[~equal]] = False
            k += 1
            rows = rows[equal & (asked.length[rows] > 8 * k)]
        return np.where(same, found, -1)


def _restore(keys: list[bytes], shift: np.ndarray, slots: np.ndarray) -> PerfectHash:
    """A hash from its parts, so that executors need not search for shifts again."""
    out = PerfectHash.__new__(PerfectHash)
    out.keys, out.shift, out.slots = keys, shift, slots
    out.n, out.buckets, out.held = len(keys), len(shift), _Bytes(pa.array(keys, pa.large_binary()))
    return out


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Tokens of a piece: the pair of neighbours with the lowest rank is joined, the first of equals, until none has a rank.

    Parts are linked by where they end and where the one before them begins; a pair on the
    heap is a single number made of its rank, begin and end.
    """
    n, find = len(piece), ranks.get
    bits = n.bit_length()
    low = (1 << bits) - 1
    end, before = list(range(1, n + 1)), list(range(-1, n))
    heap = [(rank << bits | i) << bits | i + 2 for i in range(n - 1) if (rank := find(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    pop, push = heapq.heappop, heapq.heappush
    while heap:
        pair = pop(heap)
        left, stop = pair >> bits & low, pair & low
        middle = end[left]
        if not middle or middle == stop or middle == n or end[middle] != stop:
            continue  # one of the two was joined to another part since
        end[left], end[middle], before[stop] = stop, 0, left
        if left and (rank := find(piece[before[left]:stop])) is not None:
            push(heap, (rank << bits | before[left]) << bits | stop)
        if stop < n and (rank := find(piece[left:end[stop]])) is not None:
            push(heap, (rank << bits | left) << bits | end[stop])
    out, at = [], 0
    while at < n:
        out.append(ranks[piece[at:end[at]]])
        at = end[at]
    return out


class BytePairs:
    """Encodes texts into token ids and decodes them, by a vocabulary of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PIECES):
        self.tokens = sorted(ranks, key=ranks.get)
        if [ranks[t] for t in self.tokens] != list(range(len(ranks))) or any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("ranks must count from 0 without a gap and cover every byte")
        self.pattern, self.whole = pattern, PerfectHash(self.tokens)
        self._prepare()

    def __getstate__(self):
        return self.tokens, self.pattern, self.whole

    def __setstate__(self, state):
        self.tokens, self.pattern, self.whole = state
        self._prepare()

    def _prepare(self) -> None:
        self.ranks = {token: rank for rank, token in enumerate(self.tokens)}
        self.split, self.table, self.merged = regex.compile(self.pattern).findall, pa.array(self.tokens, pa.large_binary()), {}

    def _merge(self, piece: bytes) -> list[int]:
        found = self.merged.get(piece)
        if found is None:
            if len(self.merged) >= REMEMBERED:
                self.merged.clear()
            found = merge_pairs(piece, self.ranks)
            if len(piece) < 64:
                self.merged[piece] = found
        return found

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in a row, and the place where each piece's begin, with the end as last entry."""
        strings = pa.array(pieces, pa.large_string())
        ids = self.whole.find(strings)
        missed = np.flatnonzero(ids < 0)
        if not len(missed):
            return ids, np.arange(len(ids) + 1)
        distinct = strings.take(pa.array(missed)).dictionary_encode()
        merged = [self._merge(piece) for piece in distinct.dictionary.cast(pa.large_binary()).to_pylist()]
        lengths = np.fromiter(map(len, merged), np.int64)
        held, begins, which = np.fromiter(chain.from_iterable(merged), np.int32), np.cumsum(lengths) - lengths, distinct.indices.to_numpy()
        counts = np.ones(len(ids), np.int64)
        counts[missed] = lengths[which]
        first = np.concatenate(([0], np.cumsum(counts)))
        out = np.repeat(ids, counts)
        inside = np.arange(counts[missed].sum()) - np.repeat(np.cumsum(counts[missed]) - counts[missed], counts[missed])
        out[np.repeat(first[missed], counts[missed]) + inside] = held[np.repeat(begins[which], counts[missed]) + inside]
        return out, first

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the place where each text's begin, with the end as last entry.

        Texts go through in portions of about a million characters, longer ones in several, so memory
        for pieces stays bounded.
        """
        done, lengths = [], np.zeros(len(texts), np.int64)
        pieces, rows = [], []

        def flush() -> None:
            if pieces:
                ids, first = self._encode_pieces(pieces)
                ends = first[np.cumsum([n for _, n in rows])]
                np.add.at(lengths, [row for row, _ in rows], np.diff(ends, prepend=0))
                done.append(ids)
                pieces.clear()
                rows.clear()

        held = 0
        for row, text in enumerate(texts):
            at = 0
            while text and at < len(text):
                cut = _SAFE_CUT.search(text, at + CHARACTERS_AT_ONCE) if len(text) - at > CHARACTERS_AT_ONCE else None
                end = cut.start() if cut else len(text)
                found = self.split(text, at, end)
                pieces += found
                rows.append((row, len(found)))
                held += end - at
                at = end
                if held >= CHARACTERS_AT_ONCE:
                    flush()
                    held = 0
        flush()
        return (np.concatenate(done) if done else np.zeros(0, np.int32)).astype(np.int32), np.concatenate(([0], np.cumsum(lengths)))

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """The bytes that each row's tokens stand for."""
        bounds = tokens.offsets.to_numpy()
        joined = self.table.take(tokens.values.slice(int(bounds[0]), int(bounds[-1] - bounds[0])))
        places = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:]
        offsets = places[bounds - bounds[0]] if len(joined) else np.zeros(len(bounds), np.int64)
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(tokens), [None, pa.py_buffer(offsets), joined.buffers()[2]])


def load_vocabulary(tokenizer_dir: str | None = None, name: str = VOCABULARY) -> BytePairs:
    """The byte pairs of a rank file in ``tokenizer_dir``, by default the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode_texts(docs: DataFrame, vocabulary: BytePairs, text_col: str = "text", tokens_col: str = "tokens") -> DataFrame:
    """The table with the token ids of each whole text as an array, in place of the text.

    Null and empty texts have no tokens. Strings that look like special tokens are
    ordinary text. Repeated rows stay; an empty table stays empty. ``tokens_col`` replaces
    a column of that name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [c for c in docs.columns if c not in (text_col, tokens_col)]
    source = docs.select(*[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(kept)], F.col(f"`{text_col}`").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, first = shared.value.encode(batch.column("text").to_pylist())
            tokens = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], tokens], [*batch.schema.names[:-1], "tokens"])

    schema = T.StructType([*source.schema[:-1], T.StructField("tokens", T.ArrayType(T.IntegerType()))])
    return source.mapInArrow(encode, schema).toDF(*kept, tokens_col)


def decode_tokens(docs: DataFrame, vocabulary: BytePairs, tokens_col: str = "tokens", bytes_col: str = "decoded") -> DataFrame:
    """The table with the bytes that each row's token ids stand for in ``bytes_col``, which replaces a column of that name.

    Bytes are returned, since single tokens may end within a character. A null or empty
    array gives no bytes. An id that the vocabulary lacks raises an error.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [c for c in docs.columns if c != bytes_col]
    source, at = docs.select(*[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(kept)]), kept.index(tokens_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = shared.value.decode(batch.column(at)).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])

    return source.mapInArrow(decode, T.StructType([*source.schema, T.StructField("decoded", T.BinaryType())])).toDF(*kept, bytes_col)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length and digests of every document's token ids, and of the bytes that they decode to."""
    vocabulary = load_vocabulary()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    decoded = decode_tokens(encode_texts(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
