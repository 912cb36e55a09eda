"""Periodic runs against a search of every stretch. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from meterlens.llm import periodic_runs


def _every_run(words: list, least: int, repeats: int) -> list[tuple[int, int, int]]:
    """All runs by comparing each word with the one a period later."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, repeats * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start) + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(2)
    out = [None, "", " \n", "one", "a " * 23, "a " * 24, "  " * 30, "ab " * 500, "A a " * 30]
    for _ in range(120):
        words = rng.choices("abcdefgh"[:rng.randint(1, 8)], k=rng.randint(1, 150))
        for _ in range(rng.randint(0, 3)):
            at, period = rng.randrange(len(words)), rng.randint(1, 20)
            words[at:at] = (words[at:at + period] or ["z"]) * rng.randint(1, 9)
        out.append(rng.choice([" ", "  ", "\n"]).join(words))
    return out


@pytest.mark.parametrize("least, repeats", [(24, 3), (5, 3), (6, 2), (1, 4)])
def test_runs_equal_a_search_of_every_stretch(monkeypatch, texts, least, repeats):
    monkeypatch.setattr(periodic_runs, "PLACES_AT_ONCE", 500)
    split = [(t or "").split() for t in texts]
    codes = {w: i for i, w in enumerate(sorted({w for s in split for w in s}))}
    words = np.array([codes[w] for s in split for w in s], np.int32)
    runs = periodic_runs.find_runs(words, np.concatenate(([0], np.cumsum([len(s) for s in split]))), least, repeats)
    assert [tuple(r) for r in runs.tolist()] == [(i, *run) for i, s in enumerate(split) for run in _every_run(s, least, repeats)]


def test_table_of_digests(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "b " * 40, "y"), (3, "one", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    rows = periodic_runs.run_digests(docs).collect()
    assert len(rows) == len(texts) + 2
    expected = []
    for i, text in [*enumerate(texts), (None, "b " * 40), (3, "one")]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _every_run(words, 24, 3)
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        digests = ["".join(f"{s},{n},{p}\n" for s, n, p in runs), " ".join(w for at, w in enumerate(words) if at not in gone)]
        expected.append((i, len(runs), *(best or (None,) * 3), 1000 * best[1] // best[2] if best else None,
                         *(hashlib.sha256(d.encode()).hexdigest() for d in digests)))
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
