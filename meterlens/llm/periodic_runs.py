"""Stretches of text that repeat the same words again and again, and texts with each repeated only once.

A run is a stretch of words with a period: words that far apart are identical,
and no neighbouring word carries the period on. Any run holds two
words one period apart on a grid whose width grows with the period, so trying a grid for every period finds
all runs with few pairs of places. How far two places
agree is read from a grammar of the words, made by recompression: blocks of one symbol
and then pairs of neighbouring symbols are replaced by new ones in turn, alike wherever they stand. Equal
stretches thus become equal symbols, but for their edges, and a comparison climbs from words to ever
longer symbols and back down.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.llm.text_arrays import WHITE_SPACE, mix, slices, split_words, text_bytes

LEAST_WORDS, LEAST_REPEATS = 24, 3
SLICE_BYTES = 1 << 20
PLACES_AT_ONCE = 1 << 20

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")]), False)


class Rule(NamedTuple):
    """One round of replacements: each symbol's place in the shorter sequence, and where each of that one's symbols begins in this."""

    names: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    blocks: bool


class Grammar:
    """Run-length grammar of a sequence of names; negative names are barriers, each used once and never replaced.

    Rounds are worked out when a comparison first climbs to them.
    """

    def __init__(self, names: np.ndarray):
        self.top, self.new, self.rules = names, int(names.max(initial=0)) + 1, []

    def rule(self, level: int) -> Rule:
        while len(self.rules) <= level:
            self._compress(len(self.rules) % 2 == 0)
        return self.rules[level]

    def _name(self, keys: np.ndarray) -> np.ndarray:
        """New names, equal for equal keys."""
        coded = pa.array(keys).dictionary_encode()
        names = coded.indices.to_numpy() + self.new
        self.new += len(coded.dictionary)
        return names

    def _compress(self, blocks: bool) -> None:
        names, opens = self.top, np.ones(len(self.top), bool)
        if blocks:
            np.not_equal(names[1:], names[:-1], out=opens[1:])
        else:  # a symbol goes with the next if chance, the same for all its occurrences, makes it a left and that a right one
            right = mix(names.astype(np.uint64) + np.uint64(len(self.rules) << 40)) & np.uint64(1) == 1
            plain = names >= 0
            np.logical_not(plain[:-1] & plain[1:] & ~right[:-1] & right[1:], out=opens[1:])
        first = np.flatnonzero(opens)
        sizes = np.diff(first, append=len(names))
        joined = np.flatnonzero(sizes > 1)
        top, head = names[first], first[joined]
        top[joined] = self._name(names[head].astype(np.int64) * self.new + names[head + 1] if not blocks else
                                 names[head].astype(np.int64) * (len(names) + 1) + sizes[joined])
        self.rules.append(Rule(names, np.cumsum(opens, dtype=np.int32) - 1, np.append(first, len(names)), blocks))
        self.top = top

    def agree(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """For each pair of places, how many symbols from there on are equal (``back``: how many up to there).

        A barrier must lie between every pair's second place and the sequence's end, and before its first place.
        """
        way = -1 if back else 1
        at, other, reached = a.copy(), b.copy(), np.zeros(len(a), np.int32)

        def step(rule: Rule, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Places of the rows after their equal symbols within one block or pair, and whether both then begin new ones."""
            x, y = at[rows], other[rows]
            if not rule.blocks:
                return x + way, y + way, np.ones(len(rows), bool)
            if back:
                left_x, left_y = x - rule.first[rule.parent[x]] + 1, y - rule.first[rule.parent[y]] + 1
            else:
                left_x, left_y = rule.first[rule.parent[x] + 1] - x, rule.first[rule.parent[y] + 1] - y
            moved = np.minimum(left_x, left_y) * way
            return x + moved, y + moved, left_x == left_y

        rows, level = np.arange(len(a)), 0
        while len(rows):
            rule = self.rule(level)
            x, y = at[rows], other[rows]
            equal = rule.names[x] == rule.names[y]
            rows, x, y = rows[equal], x[equal], y[equal]
            opens = (rule.parent[x] != rule.parent[x - way]) & (rule.parent[y] != rule.parent[y - way])
            inside = rows[~opens]
            at[inside], other[inside], new = step(rule, inside)
            opens[~opens] = new
            rows = rows[opens]
            at[rows], other[rows] = rule.parent[at[rows]], rule.parent[other[rows]]
            level += 1
            reached[rows] = level
        for level in range(int(reached.max(initial=0)) - 1, -1, -1):
            rule, rows = self.rules[level], np.flatnonzero(reached > level)
            for places in (at, other):
                places[rows] = rule.first[places[rows] + 1] - 1 if back else rule.first[places[rows]]
            rows = rows[rule.names[at[rows]] == rule.names[other[rows]]]
            at[rows], other[rows], _ = step(rule, rows)
        return (at - a) * way


def _grid(begin: np.ndarray, sizes: np.ndarray, least_words: int, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods such that every run holds a place and the one a period later, in portions."""
    periods = np.where(sizes >= least_words, sizes // repeats, 0)
    period = np.arange(periods.sum()) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    width = np.maximum(least_words, repeats * period) - period
    count = (np.repeat(sizes, periods) - period) // width
    start, reach = np.repeat(begin, periods) + width - 1, np.cumsum(count)
    done = 0
    while done < len(count):
        before = reach[done - 1] if done else 0
        end = max(done + 1, int(np.searchsorted(reach, before + PLACES_AT_ONCE, "right")))
        n = count[done:end]
        number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(start[done:end], n) + number * np.repeat(width[done:end], n), np.repeat(period[done:end], n)
        done = end


def find_runs(words: np.ndarray, first: np.ndarray, least_words: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> np.ndarray:
    """All runs in several texts of numbered words, as rows of text, start, length and smallest period, in order.

    ``first[i]:first[i + 1]`` are the words of text i.
    """
    texts, sizes = np.arange(len(first) - 1), np.diff(first)
    barriers = first + np.arange(len(first))
    names = np.empty(len(words) + len(first), np.int32)
    names[barriers] = -1 - np.arange(len(first))
    names[np.arange(len(words)) + 1 + np.repeat(texts, sizes)] = words
    grammar, found = Grammar(names), [np.zeros((0, 3), np.int64)]
    for place, period in _grid(barriers[:-1] + 1, sizes, least_words, repeats):
        like = names[place] == names[place + period]
        place, period = place[like], period[like]
        begin = place + 1 - grammar.agree(place, place + period, back=True)
        end = place + period + grammar.agree(place, place + period)
        long = end - begin >= np.maximum(least_words, repeats * period)
        found.append(np.unique(np.column_stack((begin, end, period))[long], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1), axis=1)]  # the first of equal stretches has the smallest period
    text = np.searchsorted(barriers, runs[:, 0]) - 1
    out = np.column_stack((text, runs[:, 0] - barriers[text] - 1, runs[:, 1] - runs[:, 0], runs[:, 2]))
    return out[np.lexsort((out[:, 3], out[:, 1], out[:, 0]))]


def _words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and the place where each text's begin, with the end as last entry."""
    words = split_words(*text_bytes(column))
    offsets = np.concatenate(([0], np.cumsum(words.end - words.start)))
    data = words.data[~np.isin(words.data, WHITE_SPACE)]
    return pa.LargeStringArray.from_buffers(len(words.start), pa.py_buffer(offsets), pa.py_buffer(data)), words.first


def collapse_runs(docs: DataFrame, text_col: str = "text", runs_col: str = "runs", least_words: int = LEAST_WORDS,
                  repeats: int = LEAST_REPEATS) -> DataFrame:
    """The table with the runs of each whole text in ``runs_col``, and texts that hold each run's period only once.

    Words are runs of characters other than ASCII white space, compared exactly and
    numbered from 0. A run has ``least_words`` words and ``repeats`` periods at least; ``runs_col`` lists
    start, length and smallest period of each, by start, then period. The new text holds the words that no run
    contains after its first period, joined by one space.

    A null or wordless text has no runs and becomes empty. Repeated rows stay; an
    empty table stays empty. ``runs_col`` replaces a column of that name. Memory grows with the longest text.
    """
    kept = [c for c in docs.columns if c not in (text_col, runs_col)]
    source = docs.select(*[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(kept)], F.col(f"`{text_col}`").alias("text"))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            words, first = _words(batch.column("text"))
            runs = find_runs(words.dictionary_encode().indices.to_numpy(), first, least_words, repeats)
            change = np.zeros(len(words) + 1, np.int64)
            begin = first[runs[:, 0]] + runs[:, 1]
            np.add.at(change, begin + runs[:, 3], 1)
            np.add.at(change, begin + runs[:, 2], -1)
            stays = np.cumsum(change[:-1]) == 0
            left = np.concatenate(([0], np.cumsum(stays)))[first]
            remaining = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(stays)))
            texts = pc.binary_join(remaining, pa.scalar(" ", pa.large_string())).cast(pa.string())
            listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(runs[:, 0], np.arange(len(first))), pa.int32()),
                                              pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts, listed], [*batch.schema.names, "runs"])

    return source.mapInArrow(collapse, T.StructType([*source.schema, T.StructField("runs", RUNS)])).toDF(*kept, text_col, runs_col)


def strongest_run(runs: str = "runs") -> Column:
    """The run with the most repeats, by exact length over period; the first of equals, null if there is none."""
    return F.aggregate(runs, F.get(runs, 0), lambda best, run: F.when(run.length * best.period > best.length * run.period, run).otherwise(best))


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each text: number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs.select(id_col, text_col), text_col).withColumn("best", strongest_run())
    lines = F.transform("runs", lambda run: F.concat_ws(",", run.start, run.length, run.period))
    return found.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2(text_col, 256).alias("collapsed_sha256"))
