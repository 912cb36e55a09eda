"""Language identification in two steps: family first, then language within the family.

Linear machines on hashed letter sequences tell families apart. Within a
family, one machine for each pair of languages looks only for what separates
those two, which a single classifier over all languages tends to blur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.linear_svm import OneVersusOne
from meterlens.llm.text_arrays import slices, text_bytes

BUCKETS = 1 << 12
ROWS_PER_LANGUAGE = 1000

# ISO 639-1 codes by family. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv", "celtic": "br cy ga gd", "uralic": "et fi hu", "turkic": "az kk ky tk tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa si ur", "dravidian": "kn ml ta te", "iranian": "fa ku ps tg", "semitic": "am ar he mt",
    "malayic": "id jv ms su", "chinese": "zh",
}

_FOLD = np.full(256, 32, np.uint8)  # all but letters counts as a space
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def family_of(lang: str) -> str:
    code = lang.lower().replace("_", "-").split("-")[0]
    return next((name for name, codes in FAMILIES.items() if code in codes.split()), lang)


def letter_profile(column: pa.Array) -> np.ndarray:
    """Hashed counts of runs of two and three letters of each text, damped and scaled to length 1."""
    data, offsets = text_bytes(column)
    out = np.zeros((len(offsets) - 1, BUCKETS), np.float32)
    folded = _FOLD[data]
    if len(data) > 1:  # upper-case Latin letters with accents, whose second byte is 32 below the lower-case one
        upper = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
        folded[1:][upper] += 32
    code = folded.astype(np.uint32)
    for row, (begin, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        x = code[begin:end]
        if len(x) < 2:
            continue
        two = x[:-1] * np.uint32(0x9E3779B1) + x[1:] * np.uint32(0x85EBCA6B)
        three = two[:-1] + x[2:] * np.uint32(0xC2B2AE35)
        out[row] = np.bincount(two * np.uint32(0x27D4EB2F) >> np.uint32(20), minlength=BUCKETS)
        out[row] += np.bincount((three ^ (three >> np.uint32(15))) * np.uint32(0x165667B1) >> np.uint32(20), minlength=BUCKETS)
    np.sqrt(out, out=out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


class LanguageModel:
    """A family classifier, and a language classifier for each family."""

    def __init__(self, profiles: np.ndarray, langs: np.ndarray):
        families = np.array([family_of(x) for x in langs], object)
        self.families = OneVersusOne(profiles, families)
        self.languages = [OneVersusOne(profiles[families == f], langs[families == f]) for f in self.families.classes]

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.families.predict(profiles)
        lang = np.empty(len(profiles), object)
        for k, model in enumerate(self.languages):
            rows = np.flatnonzero(family == k)
            if len(rows):
                found, inner = model.predict(profiles[rows])
                lang[rows], score[rows] = np.array(model.classes, object)[found], score[rows] * inner
        return lang, score


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on about ``rows_per_language`` whole texts of each language, drawn by a hash of their ids.

    Rows without text or language are left out; None if no row is left.
    """
    known = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, rows_per_language / n))]), F.col("lang"))
    drawn = known.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = letter_profile(batch.column("text")).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("lang"), pa.array([x.tobytes() for x in found], pa.binary())], ["id", "lang", "profile"])

    id_type = drawn.schema["id"].dataType.simpleString()
    rows = drawn.mapInArrow(profile, f"id {id_type}, lang string, profile binary").toArrow().sort_by([("id", "ascending"), ("lang", "ascending")])
    if not len(rows):
        return None
    profiles = np.frombuffer(b"".join(rows.column("profile").to_pylist()), np.float16).reshape(len(rows), BUCKETS)
    return LanguageModel(profiles.astype(np.float32), np.array(rows.column("lang").to_pylist(), object))


def predict_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of every row, from its text alone.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if there is no model. Rows that repeat an id are predicted one by one;
    other columns are not read.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lang, score = np.full(batch.num_rows, "und", object), np.zeros(batch.num_rows)
            rows = np.flatnonzero(pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False).to_numpy(zero_copy_only=False))
            if len(rows) and shared.value:
                lang[rows], score[rows] = shared.value.predict(letter_profile(batch.column("text").take(pa.array(rows))))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(lang, pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(predict, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_col)


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a row is in the given part when ids are dealt by their checksum."""
    return F.crc32(F.col(id_col).cast("string")) % parts == part


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of all documents, learned from two thirds of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    out = held_out("doc_id", 3, 1)
    model = fit_languages(docs.filter(~out))
    return predict_languages(docs, model).select("doc_id", out.alias("held_out"), "lang_pred", "score")
