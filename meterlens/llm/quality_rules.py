"""Rule-based text quality: a table of thresholds compiled into column expressions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish. Shouted text does not match them.
STOP_WORDS = (
    "the of and to in is that for with as was are on by this be it at from or an not have "
    "der die das und ist von den mit nicht des im für auf eine ein zu sich "
    "le la les et des est dans une un pour que qui par sur pas en du "
    "el los las y que en un una por para con del se es al su como más").split()


class Rule(NamedTuple):
    """A document passes if ``low <= measure <= high``; a bound of None is open."""

    measure: str
    low: float | None
    high: float | None


#: Ratios that rules may name, by the counts they are made of.
MEASURES = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
}

RULES = (
    Rule("mean_word_chars", 2, 15),
    Rule("symbol_ratio", None, 0.2),
    Rule("stop_word_ratio", 0.03, None),
    Rule("dup_line_ratio", None, 0.4),
    Rule("repeat_word_ratio", None, 0.45),
)


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean expression over the counts for a whole table of rules. A ratio without a base is 0."""
    verdict = F.lit(True)
    for measure, low, high in rules:
        part, whole = MEASURES[measure]
        ratio = F.coalesce(F.try_divide(part, whole), F.lit(0.0))
        for bound in ([ratio >= low] if low is not None else []) + ([ratio <= high] if high is not None else []):
            verdict &= bound
    return verdict


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts and verdict of every document, computed in one pass without a shuffle or a user function.

    Words are runs without ASCII white space, compared as written. Returns the
    id, the counts behind ``MEASURES``, ``base_failed`` (fewer than 50 words, or
    over half of them in three-word windows that occur again) and ``kept``. A
    null or empty text has no words, so it fails. Rows with the same id or text
    are judged one by one; other columns of ``docs`` are not read.
    """
    words = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).select(
        "id", "text", F.array_remove(F.split("text", WORD_BREAK), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    counts = words.select(
        "id", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    # Sorted with their positions, equal windows lie side by side.
    first, second, third = (F.slice("hashes", k, F.greatest(F.size("hashes") - 2, F.lit(0))) for k in (1, 2, 3))
    both = lambda a, b: F.xxhash64(a, b)
    windows = F.zip_with(F.zip_with(first, second, both), third, both)
    ranked = counts.withColumn("windows", F.sort_array(F.transform(windows, lambda w, at: F.struct(w.alias("window"), at.alias("at")))))
    pairs = F.zip_with("windows", F.slice("windows", 2, F.greatest(F.size("windows") - 1, F.lit(0))),
                       lambda a, b: F.when(a["window"] == b["window"], F.array(a["at"], b["at"])))
    covered = F.flatten(F.transform(F.flatten(F.array_compact(pairs)), lambda at: F.array(at, at + 1, at + 2)))
    counted = ranked.withColumn("n_repeat_words", F.size(F.array_distinct(covered)).cast("long"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
                          "n_stop_words", failed.alias("base_failed"), (~failed & passes(rules)).alias("kept"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return quality_verdicts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
