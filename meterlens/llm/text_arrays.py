"""Words and word hashes of many texts at once, as numpy arrays.

Tasks get texts as Arrow columns. These helpers read the UTF-8 bytes of a
column directly, so that splitting and hashing cost a few array operations
for a whole batch instead of a Python call for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20
WORDS_AT_ONCE = 1 << 15
WHITE_SPACE = np.array([9, 10, 11, 12, 13, 32])

_BASE = 0x9E3779B97F4A7C15
_RANDOM = np.random.default_rng(7)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z
_IN_WORD = np.ones(256, bool)
_IN_WORD[WHITE_SPACE] = False

#: Bytes of letters and digits, for words without punctuation; all bytes of non-ASCII characters count as letters.
LETTERS = np.zeros(256, bool)
LETTERS[48:58] = LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True


class Words(NamedTuple):
    """Byte range of each word; ``first[i]:first[i + 1]`` are the words of row i."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``max_bytes`` of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, begin = np.cumsum(sizes, dtype=np.int64), 0
        while begin < batch.num_rows:
            before = total[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(total, before + max_bytes, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins and ends. Null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = _IN_WORD) -> Words:
    """Runs of bytes for which ``in_word`` holds; by default all but ASCII white space."""
    inside = in_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _POWERS
    if len(_POWERS[0]) < n:
        size = 1 << int(n - 1).bit_length()
        found = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            x = np.full(size, base, np.uint64)
            x[0] = 1
            found.append(np.multiply.accumulate(x))
        _POWERS = tuple(found)
    return _POWERS


_POWERS: tuple[np.ndarray, np.ndarray] = (np.zeros(0, np.uint64), np.zeros(0, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit number over all bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_words(words: Words, prefixes: tuple[int, ...] = ()) -> list[np.ndarray]:
    """64-bit hashes of the words, A-Z taken as a-z, then of their first ``k`` bytes for each k.

    A hash is a polynomial over the word's bytes; differences of running sums
    give it for all words together. Two given words clash with a chance near 2^-60.
    """
    n = len(words.start)
    out = [np.empty(n, np.uint64) for _ in range(1 + len(prefixes))]
    for lo in range(0, n, WORDS_AT_ONCE):
        start, end = words.start[lo:lo + WORDS_AT_ONCE], words.end[lo:lo + WORDS_AT_ONCE]
        left, right = start[0], end[-1]
        up, down = _powers(right - left + 1)
        sums = np.zeros(right - left + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[words.data[left:right]] * up[:right - left], out=sums[1:])
        start, end = start - left, end - left
        base, shift = sums[start], down[start]
        for k, o in zip((None, *prefixes), out):
            stop = end if k is None else np.minimum(end, start + k)
            o[lo:lo + len(start)] = mix((sums[stop] - base) * shift)
    return out


def join_hashes(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for several in order."""
    out = parts[0]
    for p in parts[1:]:
        out = mix(out * np.uint64(0xA24BAED4963EE407) + p)
    return out


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of the runs of ``size`` words of each text.

    A text with fewer words gives its whole word sequence as one; a text
    without words gives none. Returns the hashes of all texts and the place
    where each text's begin, with the end as last entry.
    """
    words = split_words(*text_bytes(column))
    hashed = hash_words(words)[0]
    first, counts = words.first, np.diff(words.first)
    n = len(hashed)
    if n >= size:
        runs = join_hashes([hashed[i:n - size + 1 + i] for i in range(size)])
    else:
        runs = np.zeros(0, np.uint64)
    pieces, lengths = [], np.zeros(len(counts), np.int64)
    for row, count in enumerate(counts):
        at = first[row]
        if count >= size:
            piece = np.sort(runs[at:at + count - size + 1])
            if len(piece) > 1:
                piece = piece[np.concatenate(([True], piece[1:] != piece[:-1]))]
        elif count:
            piece = join_hashes([hashed[at + i:at + i + 1] for i in range(count)])
        else:
            continue
        pieces.append(piece)
        lengths[row] = len(piece)
    return (np.concatenate(pieces) if pieces else np.zeros(0, np.uint64)), np.concatenate(([0], np.cumsum(lengths)))
