"""Byte-pair encoding against a plain encoder and exact round trips. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken

from meterlens.llm import byte_pairs

ODD = [None, "", " ", "\n\n  \t", "a", "it's I'LL we'd'", "  two  spaces  ", "naïve Straße 東京都 \U0001f600‍\U0001f525", "<|endoftext|>", "x" * 700,
       "0123456789 " * 30, "\x00\x01", "é    b", "ab" * 400, " " * 900 + "end"]


@pytest.fixture(scope="module")
def vocabulary() -> byte_pairs.BytePairs:
    return byte_pairs.load_vocabulary()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    letters = ["th", "e", "in", " ", " ", "  ", "\n", "'s", "7", "é", "ß", "的", "!", "\t", "qu", "Z"]
    return ODD + ["".join(rng.choices(letters, k=rng.randint(1, 300))) for _ in range(150)]


@pytest.mark.parametrize("at_once", [7, 1 << 20])
def test_tokens_equal_a_plain_encoder(monkeypatch, vocabulary, texts, at_once):
    """Also where long texts go through in portions."""
    monkeypatch.setattr(byte_pairs, "CHARACTERS_AT_ONCE", at_once)
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.PIECES, mergeable_ranks=vocabulary.ranks, special_tokens={})
    ids, first = vocabulary.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [plain.encode_ordinary(t or "") for t in texts]


def test_perfect_hash_resolves_its_keys_alone():
    rng = random.Random(1)
    keys = list({bytes(rng.choices(b"abc\x00", k=rng.randint(0, 30))) for _ in range(3000)})
    found = byte_pairs.PerfectHash(keys)
    assert found.find(pa.array(keys, pa.large_binary())).tolist() == list(range(len(keys)))
    assert sorted(found.slots) == list(range(len(keys)))
    others = [k + b"\x01" for k in keys] + [k[:-1] + b"d" for k in keys if k]
    assert (found.find(pa.array(others, pa.large_binary())) == -1).all()
    with pytest.raises(ValueError):
        byte_pairs.PerfectHash([b"a", b"a"])


def test_tables_keep_their_rows_and_decode_to_their_texts(spark, vocabulary, texts):
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(0, "again", None), (0, "again", None), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _0 string")
    encoded = byte_pairs.encode_texts(docs, vocabulary)
    assert encoded.columns == ["doc_id", "_0", "tokens"]
    decoded = byte_pairs.decode_tokens(encoded, vocabulary).collect()
    assert sorted((str(r.doc_id), bytes(r.decoded), str(r["_0"])) for r in decoded) == sorted((str(i), (t or "").encode(), str(x)) for i, t, x in rows)
    assert byte_pairs.decode_tokens(byte_pairs.encode_texts(docs.limit(0), vocabulary), vocabulary).count() == 0


def test_document_digests(spark, vocabulary, tmp_path):
    spark.createDataFrame([(1, "made up"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    ids = vocabulary.encode(["made up"])[0].tolist()
    rows = {r.doc_id: r for r in byte_pairs.document_tokens(spark, str(tmp_path)).collect()}
    assert (rows[1].n_tokens, rows[2].n_tokens) == (len(ids), 0)
    assert rows[1].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert rows[1].decoded_sha256 == hashlib.sha256(b"made up").hexdigest()
    assert rows[2].ids_sha256 == rows[2].decoded_sha256 == hashlib.sha256(b"").hexdigest()
