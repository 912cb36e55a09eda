"""Ranked search against a score of every pair of text and query. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from meterlens.llm import lexical_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERMS.findall(text or "")]


def _every_pair(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    held = [(i, Counter(_terms(t))) for i, t in docs]
    held = [(i, c, c.total()) for i, c in held if c]
    n_texts, total, df = len(held), sum(n for _, _, n in held), Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in queries:
        scored = []
        for i, counts, n in held:
            m = 50 + 50 * n * n_texts // total
            score = sum(math.floor(1000 * math.log((2 * n_texts + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in set(_terms(text)) if t in counts)
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé7", k=rng.randint(1, 4))) for _ in range(300)]
    common = words[:12]

    def text(n: int) -> str:
        return " ".join(rng.choice(common if rng.random() < 0.6 else words) for _ in range(n))

    texts = [text(rng.choice([1, 5, 5, 40, 40, 300])) for _ in range(400)] + [text(20000)]
    texts += [None, "", " .,;", "A_b-C", "É é", "ß東京 x"] + texts[:3] * 20  # copies tie
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, texts[0]), (7, texts[0]), (7, texts[1])]
    queries = [(f"q{i}", text(rng.randint(1, 30))) for i in range(25)]
    queries += [("none", None), ("blank", ""), ("unknown", "zzzz"), ("case", "É a B c"), (None, "a b c")]
    return docs, queries


@pytest.mark.parametrize("k, postings, query_bytes", [(50, 4_000_000, 4 << 20), (3, 500, 600)])
def test_best_texts_equal_a_score_of_every_pair(monkeypatch, spark, rows, k, postings, query_bytes):
    """Also where texts are indexed in small portions and queries go in parts."""
    monkeypatch.setattr(lexical_search, "POSTINGS_AT_ONCE", postings)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    docs = spark.createDataFrame([(*d, 1, "x") for d in rows[0]], "doc_id long, text string, n int, item string").repartition(3)
    queries = spark.createDataFrame([(*q, 2) for q in rows[1]], "item_id string, text string, score int")
    found = lexical_search.rank_texts(docs, queries, k)
    assert sorted(map(tuple, found.collect()), key=str) == _every_pair(*rows, k)


def test_empty_tables_give_no_rows(spark, rows):
    docs = spark.createDataFrame(rows[0][:5], "doc_id long, text string")
    queries = spark.createDataFrame(rows[1][:5], "item_id string, text string")
    assert lexical_search.rank_texts(docs.limit(0), queries).count() == 0
    assert lexical_search.rank_texts(docs, queries.limit(0)).count() == 0
