"""Corpus operators against brute force, round trips and held-out accuracy. All texts are made up for the tests."""

from __future__ import annotations

import collections
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from meterlens.llm import chain_crf, components, decontamination, html_extraction, importance_sampling, language_id, line_dedup, near_dedup, quality_rules
from meterlens.llm import source_mixing, toxicity, training_order
from meterlens.llm.storage import WorkTables

SCHEMA = "doc_id long, text string, lang string, source string, component_id string, kept string"  # the last two clash with results


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    base = [rng.choices(words, k=rng.randint(1, 120)) for _ in range(40)]
    near = []
    for text in base[:15]:
        for _ in range(4):
            copy = list(text)
            for _ in range(rng.randint(0, max(1, len(copy) // 12))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            near.append(copy)
    odd = [None, "", " \n\t ", "one", "One", "a b", "é ü ß", "x  y   z", "\n\n", " ".join(words * 60)]
    return [" ".join(t) for t in base + near] + odd + [" ".join(base[0])] * 3


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}" if i % 7 else None, "x", None) for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("size, at_once", [(2, 1024), (5, 2)])
def test_near_duplicate_groups_match_all_pairs(monkeypatch, docs, texts, size, at_once):
    monkeypatch.setattr(near_dedup, "MEMBERS_AT_ONCE", at_once)
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    rows = near_dedup.near_duplicate_groups(docs, shingle_words=size).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows) == [(i, len(s), root[i], root[i] == i) for i, s in enumerate(sets)]


def test_copies_of_copies_stay_one_group(spark):
    """Each text is like the one it was copied from and like few others, so every link counts."""
    rng, new, rows = random.Random(6), itertools.count(), []
    for group in range(12):
        copies = [[f"w{next(new)}" for _ in range(100)]]
        while len(copies) < 400:
            copy = list(rng.choice(copies))
            for place in rng.sample(range(100), 4):
                copy[place] = f"w{next(new)}"
            copies.append(copy)
        rows += [(1000 * group + i, " ".join(c)) for i, c in enumerate(copies)]
    found = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2)
    assert sorted(r.doc_id for r in found.filter("kept").collect()) == [1000 * group for group in range(12)]


def test_chain_marginals_match_enumeration(monkeypatch):
    monkeypatch.setattr(chain_crf, "BLOCK", 3)
    rng = np.random.default_rng(0)
    first, scores, t = np.array([0, 5, 5, 6, 14]), rng.normal(size=14), rng.normal(size=(2, 2))
    found = chain_crf.marginals(scores, chain_crf.Chains(first), t)[0]
    for a, b in zip(first, first[1:]):
        total, ones = 0.0, np.zeros(b - a)
        for y in itertools.product((0, 1), repeat=b - a):
            weight = np.exp(sum(scores[a + i] for i in range(b - a) if y[i]) + sum(t[i, j] for i, j in zip(y, y[1:])))
            total, ones = total + weight, ones + weight * np.array(y)
        assert np.allclose(found[a:b], ones / total)


def test_toxicity_on_held_out_documents(spark, data_root):
    r = toxicity.document_toxicity(spark, f"{data_root}/sf0.1").join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").filter("held_out").toPandas()
    assert (r.predicted[r.toxic == 1].mean() > 0.75) and (r.predicted[r.toxic == 0].mean() < 0.03)


def test_toxic_spans_are_code_points(spark):
    bad = "grumblefink"  # a made-up insult
    rng = random.Random(4)
    words = lambda: " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(6))
    rows = [(i, f"é{words()} {bad if i % 2 else 'friend'} {words()}") for i in range(200)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert [rows[3][1][s.start:s.end] for s in found[3].spans] == [bad]
    assert found[3].score > 0.5 > max(found[2].score, found[900].score, found[901].score)


def test_languages_on_held_out_documents(spark, data_root):
    r = language_id.document_languages(spark, f"{data_root}/sf0.01").join(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), "doc_id").filter("held_out").toPandas()
    assert (r.lang_pred == r.lang).mean() > 0.97


def test_languages_of_odd_texts(docs):
    r = {x.doc_id: x for x in language_id.predict_languages(docs, language_id.fit_languages(docs)).collect()}
    assert {x.lang_pred for x in r.values()} == {"en", "und"} and r[100].lang_pred == r[101].lang_pred == "und"
    assert language_id.fit_languages(docs.filter("lang is null")) is None


def test_quality_counts_match_a_plain_loop(docs, texts):
    rows = {r.doc_id: r for r in quality_rules.quality_verdicts(docs).collect()}
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(w, w[1:], w[2:]))
        covered = {k for i, x in enumerate(windows) if windows.count(x) > 1 for k in (i, i + 1, i + 2)} if len(w) < 200 else None
        assert (rows[i].n_words, rows[i].word_chars) == (len(w), sum(map(len, w)))
        assert covered is None or rows[i].n_repeat_words == len(covered)


def test_leaks_are_whole_items(spark):
    items = spark.createDataFrame([(1, "which colour has the evening sky over the harbour town"), (2, "of the"), (3, None)], "item_id int, text string")
    leak = "Which colour has the EVENING sky, over the harbour town?"
    docs = spark.createDataFrame([(1, "filler words " * 300 + leak + " more words" * 200), (2, "the evening of the sky"), (3, None), (4, leak), (4, leak)], "doc_id int, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()) == [(1, 1), (4, 1), (4, 1)]
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_kth_largest(spark):
    values = [random.Random(1).gauss(0, 1) for _ in range(5000)] + [0.5] * 3000
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [importance_sampling.kth_largest(df, "v", k) for k in (1, 2500, 7999)] == [sorted(values, reverse=True)[k - 1] for k in (1, 2500, 7999)]


def test_boilerplate_by_site(spark):
    rows = [(i, "a", f"menu\nstory {i}\n\n menu ") for i in range(5)] + [(9, "b", "menu\nother"), (10, None, None)]
    r = {x.page_id: x for x in line_dedup.drop_site_boilerplate(spark.createDataFrame(rows, "page_id int, host string, text string"), "page_id", "host", "text").collect()}
    assert (r[2].text, r[2].n_lines, r[2].n_dropped) == ("story 2", 3, 2) and r[9].text == "menu\nother" and r[10].text == ""


def test_source_targets_and_mix(docs):
    assert source_mixing.source_targets([10, 10, 80], [5, 2, 1]) == [30, 30, 40]
    mix = source_mixing.mix_sources(docs)
    taken = mix.taken().toPandas()
    assert (taken.taken <= 3 * taken["size"]).all()
    sums = taken.groupby("source").agg({"taken": "sum", "target": "max"})
    assert (abs(sums.taken - sums.target) <= 0.03 * sums.target + 3).all()
    assert source_mixing.mix_sources(docs.limit(0)).taken().count() == 0


@pytest.mark.parametrize("n", [1, 2, 5, 1000])
def test_permutation_is_one_to_one(n):
    there = training_order.feistel(np.arange(n), n, 7)
    assert sorted(there) == list(range(n)) and (training_order.feistel(there, n, 7, inverse=True) == np.arange(n)).all()


def test_token_shards_round_trip(docs, texts, tmp_path):
    import os
    shards = [r.asDict() for r in training_order.write_training_order(docs, str(tmp_path / "shards"), key=5, sequence_tokens=64, shard_sequences=20).collect()]
    rows = list(training_order.read_training_order(shards, sequence_tokens=64))
    n = len(rows)
    order = training_order.feistel(np.arange(n), n, 5)
    tokens = np.concatenate([rows[slot] for slot in order]).tolist()
    tokenizer = training_order.Tokenizer(training_order.read_ranks(os.environ["TOKENIZER_DIR"]))
    end, found, now = int.from_bytes(tokenizer.end, "little"), [], []
    for token in tokens:
        if token == end:
            found.append(tokenizer.encoding.decode(now))
            now = []
        else:
            now.append(token)
    assert sorted(t for t in found if t) == sorted(t for t in texts if t)
    assert all((a == b).all() for a, b in zip(training_order.read_training_order(shards, 23, 64), rows[23:]))
    for text in filter(None, texts):
        assert tokenizer.encode(text)[:-2] == np.array(tokenizer.encoding.encode_ordinary(text), np.uint16).tobytes()


def test_main_text_of_composed_pages():
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(["sun", "moon", "star", "of", "the", "and"], 30)) for _ in range(60)]
    model = html_extraction.BlockModel(texts, pages=600)
    page = """<body><nav><li><a href=x>Home</a></nav><article><h1>Title &amp; more</h1><p>The sun and
        the moon of the star.<p>And <b>bold</b> text of the sun.</article><script>var a="<p>no</p>"</script><footer>the end</footer>"""
    assert model.main_text([html_extraction.text_blocks(page), html_extraction.text_blocks(None)]) == [
        "Title & more The sun and the moon of the star. And bold text of the sun.", ""]


def test_lines_end_at_blocks_only(spark):
    page = 'see <a href="u">x</a>\nand <B>y</B><!-- no --> too<br>next<p>last<pre>one\ntwo</pre><script>no</script><article>end</article>'
    text = spark.createDataFrame([(page,)], "html string").select(line_dedup.html_lines("html")).first()[0]
    assert [x.strip() for x in text.split("\n") if x.strip()] == ["see x and y too", "next", "last", "one", "two", "end"]


def test_text_after_a_self_closed_drawing_stays():
    page = """<p>a</p><svg class="i"/><p>b</p><svg title='/>'><text>no</text></svg><p>c</p>"""
    assert [text for text, _, _ in html_extraction.text_blocks(page)] == ["a", "b", "c"]


def test_all_target_text_counts(spark):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "concat('w', id) AS text")
    assert not importance_sampling.log_ratios(docs, docs, "doc_id", "text").any()


def test_importance_equals_counting_by_hand(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abcde", k=rng.randint(1, 9))) for _ in range(40)] + [None, "", " "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    targets = spark.createDataFrame([(i,) for i in range(0, 43, 3)] + [(3,), (None,)], "doc_id long")

    def sequences(text):
        words = (text or "").split()
        return words + list(zip(words, words[1:]))

    raw = collections.Counter(s for t in texts for s in sequences(t))
    wanted = collections.Counter(s for t in texts[::3] for s in sequences(t))
    size = importance_sampling.BUCKETS
    shift = np.log((raw.total() + size) / (wanted.total() + size))
    expected = {i: sum(np.log((wanted[s] + 1) / (raw[s] + 1)) + shift for s in sequences(t)) for i, t in enumerate(texts)}
    found = {r.doc_id: r.log_weight for r in importance_sampling.resample(docs, targets, 0.5).collect()}
    assert found == pytest.approx(expected)


@pytest.mark.parametrize("texts", [[], [None, None], ["", " ", None]])
def test_importance_of_wordless_texts(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(1)
    assert [r.log_weight for r in importance_sampling.resample(docs, docs, 0.5).collect()] == [0.0] * len(texts)


def test_stages_tell_rows_apart_without_unique_ids(spark, tmp_path):
    leak, other = "which colour has the evening sky over the harbour town", "a quite different text about growing beans in dry soil"
    spark.createDataFrame([(1, leak)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, leak), (1, other), (None, leak), (None, other), (1, other), (2, leak)], "doc_id long, text string")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(left, key=str) == sorted([(1, other), (None, other), (1, other)], key=str)
    assert sorted(map(tuple, corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect())) == [(1, other), (1, leak)]


def test_components_grow_by_new_links(spark):
    rng = random.Random(6)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(260)]
    work, old, new = WorkTables(spark, "components-test"), links[:200], links[200:]
    known = components.connected_components(spark.createDataFrame(old, "a long, b long"), work, "old")
    merged = components.merge_components(known, spark.createDataFrame(new, "a long, b long"), work, "merged")
    whole = components.connected_components(spark.createDataFrame(links, "a long, b long"), work, "whole")
    assert sorted(merged.collect()) == sorted(whole.collect())
    assert sorted(components.merge_components(known, spark.createDataFrame([], "a long, b long"), work, "same").collect()) == sorted(known.collect())
