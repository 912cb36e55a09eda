"""Exact global ranks and running sums without a single-task window.

A window with no PARTITION BY (or partitioned by a handful of classes or
features) sends the whole table through one task. These helpers split the
order into many slices, accumulate inside each slice in parallel, and add
per-slice offsets computed from a small table of slice totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.session import saved


def hash_rank(df: DataFrame, key: str, by: Sequence[str] = (), tiebreak: Sequence[str] = (),
              rank_col: str = "rank", prefix_len: int = 3) -> DataFrame:
    """Add an exact 1-based rank of rows by the hex string ``key`` within ``by``.

    Rows are bucketed by the first ``prefix_len`` hex digits of the key, which
    are uniform for a hash. Each bucket is ranked by its own task; a bucket's
    offset is the number of rows in earlier buckets of the same group, taken
    from a table with at most ``16 ** prefix_len`` rows per group.
    """
    by = list(by)
    d = df.withColumn("_bucket", F.substring(F.col(key), 1, prefix_len))
    counts = d.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*by, "_bucket").orderBy(F.col(key), *[F.col(c).asc_nulls_first() for c in tiebreak])
    ranked = d.withColumn("_within", F.row_number().over(inner))
    return (ranked.join(offsets, on=[*by, "_bucket"], how="inner")
            .withColumn(rank_col, (F.col("_offset") + F.col("_within")).cast("long"))
            .drop("_bucket", "_offset", "_within"))


def running_sums(df: DataFrame, order_col: str, sum_cols: Sequence[str], by: Sequence[str] = (),
                 slices: int | None = None, suffix: str = "_before") -> DataFrame:
    """Add ``<c><suffix>``: the sum of ``c`` over rows of the same group that
    come strictly earlier by ``order_col``.

    ``(by, order_col)`` must be unique (pre-aggregate ties first). The table is
    range-partitioned on ``(by, order_col)`` so a large group spans many
    slices; the slice assignment is pinned by saving the table, since
    range boundaries come from sampling and must not change between the two
    uses below.
    """
    by = list(by)
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = saved(df.repartitionByRange(n, *[F.col(c) for c in by], F.col(order_col))
                   .withColumn("_slice", F.spark_partition_id()))
    totals = ranged.groupBy(*by, "_slice").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    earlier_slices = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_slice", *[
        F.coalesce(F.sum(f"_t_{c}").over(earlier_slices), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    earlier_rows = Window.partitionBy(*by, "_slice").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.select("*", *[
        F.coalesce(F.sum(c).over(earlier_rows), F.lit(0)).alias(f"_w_{c}") for c in sum_cols])
    out = inside.join(offsets, on=[*by, "_slice"], how="inner")
    for c in sum_cols:
        out = out.withColumn(f"{c}{suffix}", F.col(f"_o_{c}") + F.col(f"_w_{c}"))
    return out.drop("_slice", *[f"_o_{c}" for c in sum_cols], *[f"_w_{c}" for c in sum_cols])


def exact_quantiles(long: DataFrame, value: str, probabilities: Sequence[float], by: Sequence[str] = (),
                    slices: int | None = None) -> DataFrame:
    """Exact quantiles (linear interpolation between order statistics) per group.

    Identical values are combined first; the cumulative count of each
    distinct value comes from ``running_sums``, so no task ever buffers a
    whole group. Each distinct value meets only its own group's row of
    target positions (one row per group), and only the values holding a
    target order statistic survive. Returns ``by``, ``q``, ``value``.
    """
    by = list(by)
    counts = long.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    return located_quantiles(running_sums(counts, value, ["_n"], by=by, slices=slices), value, probabilities, by)


def located_quantiles(cum: DataFrame, value: str, probabilities: Sequence[float], by: Sequence[str] = (), count: str = "_n") -> DataFrame:
    """``exact_quantiles`` of distinct values that ``running_sums`` has given the ``<count>_before`` of their number of rows, ``count``."""
    by = list(by)
    cum = cum.select(*by, value, F.col(count).alias("_n"), F.col(f"{count}_before").alias("_n_before"))
    if by:
        totals = cum.groupBy(*by).agg(F.sum("_n").alias("_total"))
        located = cum.join(totals, by, "inner")
    else:
        total = cum.agg(F.sum("_n")).first()[0] or 0
        located = cum.withColumn("_total", F.lit(total).cast("long"))
    targets = F.array(*[F.struct(F.lit(float(q)).alias("q"), (F.lit(float(q)) * (F.col("_total") - 1)).alias("pos"))
                        for q in probabilities])
    start, end = F.col("_n_before"), F.col("_n_before") + F.col("_n")

    def holds(idx):
        return (idx >= start) & (idx < end)

    hit = located.withColumn("_t", targets).filter(
        F.exists("_t", lambda t: holds(F.floor(t["pos"])) | holds(F.ceil(t["pos"]))))
    per_q = (hit.select(*by, value, "_n_before", "_n", F.explode("_t").alias("_e"))
             .select(*by, value, start.alias("_s"), end.alias("_e_end"), F.col("_e.q").alias("q"),
                     F.col("_e.pos").alias("_pos")))
    lo_in = (F.floor("_pos") >= F.col("_s")) & (F.floor("_pos") < F.col("_e_end"))
    hi_in = (F.ceil("_pos") >= F.col("_s")) & (F.ceil("_pos") < F.col("_e_end"))
    g = per_q.filter(lo_in | hi_in).groupBy(*by, "q", "_pos").agg(
        F.max(F.when(lo_in, F.col(value))).alias("_vlo"), F.max(F.when(hi_in, F.col(value))).alias("_vhi"))
    frac = F.col("_pos") - F.floor("_pos")
    return g.select(*by, "q", (F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo"))).alias(value))
