"""Removal of boilerplate lines by how common they are within a site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.html_extraction import INLINE

BOILERPLATE_RATIO, LEAST_PAGES = 0.1, 3
BLANKS = " \t\r\n\f\x0b"


def host_of(url: str) -> F.Column:
    """Lower-case host of a web address, without port; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def html_lines(html: str) -> F.Column:
    """The visible text as lines, which end at block elements and br, and within pre at line breaks too."""
    visible = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", "")
    flowing = F.regexp_replace(visible, r"(?is)(<pre\b.*?</pre\s*>)|[\r\n]+", "$1 ")
    blocks = F.regexp_replace(flowing, rf"(?i)</?(?:{'|'.join(sorted(INLINE))}|img|wbr)(?=[\s/>])[^<>]*>", "")
    return F.regexp_replace(blocks, r"<[^<>]*>", "\n")


def drop_site_boilerplate(pages: DataFrame, id_col: str, host_col: str, text_col: str, max_ratio: float = BOILERPLATE_RATIO,
                          least_pages: int = LEAST_PAGES) -> DataFrame:
    """Drop lines that stand on more than ``max_ratio`` of their host's pages, and on ``least_pages`` at least.

    Lines are compared after trimming; blank lines are dropped and not counted.
    Returns the id, ``host``, ``n_lines``, ``n_dropped`` and ``text``, the lines
    that stay, in order. A null text is empty; pages without a host form one
    site. Each input row counts as a page, repeated rows too. Other columns are
    not read.

    A site has at most (mean lines on a page) / ``max_ratio`` lines to drop, so
    these travel as one short list for each host, however large the host is.
    Lines are told apart by 64-bit hashes.
    """
    split = pages.select(F.col(id_col).alias("id"), F.coalesce(host_col, F.lit("")).alias("host"), F.filter(
        F.transform(F.split(F.coalesce(text_col, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(BLANKS))), lambda x: x != "").alias("lines"))
    hashed = split.select("host", F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x))).alias("hashes"))
    totals = hashed.groupBy("host").agg(F.count("*").alias("n_pages"))
    # explode() would split all lines once more, to test for rows that have none.
    common = (hashed.select("host", F.explode_outer("hashes").alias("line")).filter("line is not null").groupBy("host", "line").count()
              .filter(F.col("count") >= least_pages).join(totals, "host").filter(F.col("count") > max_ratio * F.col("n_pages"))
              .groupBy("host").agg(F.collect_list("line").alias("common")))
    held = split.join(common, "host", "left").withColumn("common", F.coalesce("common", F.array().cast("array<bigint>")))
    kept = held.withColumn("left", F.filter("lines", lambda x: ~F.array_contains(F.col("common"), F.xxhash64(x))))
    return kept.select(F.col("id").alias(id_col), "host", F.size("lines").cast("long").alias("n_lines"),
                       (F.size("lines") - F.size("left")).cast("long").alias("n_dropped"), F.array_join("left", "\n").alias("text"))


def page_lines_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Visible lines of all web pages without those common to their site."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return drop_site_boilerplate(pages.select("page_id", host_of("url").alias("host"), html_lines("html").alias("text")), "page_id", "host", "text")
