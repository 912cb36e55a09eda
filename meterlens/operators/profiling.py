"""Data-quality profiles of readings and exports.

Each profile is one or two aggregate jobs whose results are small (one row,
or one row per column, code or month); nothing row-sized reaches the driver.
Exact percentiles use Spark's ``percentile``, which keeps one counter per
distinct value of a group; pass ``relative_error`` where a column may hold
too many distinct values for that.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.functions.columns import month_key, nan_to_null, whole_days_between
from meterlens.sources.schema import READING_COLUMNS

DEFAULT_AS_OF = _dt.datetime(2027, 1, 1)
YEAR_2000 = _dt.datetime(2000, 1, 1)


def _pct(x, qs, relative_error: float | None):
    if relative_error:
        return F.percentile_approx(x, qs, int(round(1.0 / relative_error)))
    return F.percentile(x, qs)


def dataset_overview(readings: DataFrame) -> DataFrame:
    """Rows, columns, first and last time, whole-day span, distinct contracts and meters."""
    n_cols = len(readings.columns)
    agg = readings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("datetime").alias("first_time"), F.max("datetime").alias("last_time"),
        F.count_distinct("polissa_id").alias("n_contracts"),
        F.count_distinct("num_serie_contador").alias("n_meters"))
    return agg.select("n_rows", F.lit(n_cols).cast("int").alias("n_columns"), "first_time", "last_time",
                      whole_days_between("first_time", "last_time").cast("long").alias("span_days"),
                      "n_contracts", "n_meters")


def top_entities(readings: DataFrame, k: int = 5) -> DataFrame:
    """Contracts and meters with most rows, with their share of all rows.

    Each level is a top-k (a bounded heap per task, then one small merge);
    the row total is a one-number aggregate.
    """
    total = readings.count()
    parts = []
    for level, c in (("contract", "polissa_id"), ("meter", "num_serie_contador")):
        order = [F.col("n").desc(), F.col(c).asc()]
        top = (readings.groupBy(c).agg(F.count(F.lit(1)).alias("n")).orderBy(*order).limit(k)
               .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
               .select(F.lit(level).alias("level"), F.col("rank").cast("int"), F.col(c).alias("id"), "n"))
        parts.append(top)
    return parts[0].unionByName(parts[1]).withColumn(
        "pct", 100.0 * F.col("n") / F.lit(total if total else None).cast("double"))


def missingness(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL count and ratio per column (NaN counts as missing); one aggregate pass."""
    columns = list(columns or df.columns)
    dtypes = dict(df.dtypes)

    def missing(c):
        e = F.col(c).isNull()
        if dtypes[c] in ("double", "float"):
            e = e | F.isnan(c)
        return F.count_if(e).alias(c)

    counts = df.agg(F.count(F.lit(1)).alias("_total"), *[missing(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr("_total", f"stack({len(columns)}, {stack}) AS (column, n_missing)").select(
        "column", F.col("n_missing").cast("long"), (F.col("n_missing") / F.col("_total")).alias("na_ratio"))


def duplicate_count(readings: DataFrame, row_cols: Sequence[str] = tuple(READING_COLUMNS),
                    key_cols: Sequence[str] = ("num_serie_contador", "datetime")) -> DataFrame:
    """Rows beyond the first of each identical set, and beyond the first of each key.

    Identical rows are combined map-side first, so the second grouping works
    on distinct rows only.
    """
    distinct = readings.groupBy(*row_cols).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct.groupBy(*key_cols).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.col("_rows") - F.col("_distinct")), F.lit(0)).cast("long").alias("n_duplicates"),
        F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).cast("long").alias("n_extra_meter_hour"))


def value_range(readings: DataFrame, value: str = "consumption", relative_error: float | None = None) -> DataFrame:
    """min, p01, median, p99, max; negative and zero counts; range of the negatives."""
    x = F.col(value)
    p = _pct(x, [0.01, 0.5, 0.99], relative_error)
    return readings.agg(
        F.min(x).alias("min_value"), p.alias("_p"), F.max(x).alias("max_value"),
        F.count_if(x < 0).alias("n_negative"), F.count_if(x == 0).alias("n_zero"),
        F.min(F.when(x < 0, x)).alias("neg_min"), F.max(F.when(x < 0, x)).alias("neg_max"),
    ).select("min_value", F.col("_p")[0].alias("p01"), F.col("_p")[1].alias("median"),
             F.col("_p")[2].alias("p99"), "max_value", "n_negative", "n_zero", "neg_min", "neg_max")


def timestamp_sanity(readings: DataFrame, ts: str = "datetime", as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows dated strictly after ``as_of`` and strictly before 2000-01-01."""
    t = F.col(ts)
    as_of_lit = F.lit(as_of).cast("timestamp_ntz")
    return readings.agg(
        F.count_if(t > as_of_lit).alias("n_future"),
        F.count_if(t < F.lit(YEAR_2000).cast("timestamp_ntz")).alias("n_before_2000"),
    ).select("n_future", "n_before_2000", as_of_lit.alias("as_of"))


def zscore_stats(readings: DataFrame, value: str = "consumption") -> dict:
    row = readings.agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                       F.stddev_samp(value).alias("std")).first()
    return row.asDict()


def zscore_outliers(readings: DataFrame, value: str = "consumption", limit: float = 5.0) -> DataFrame:
    """Valid values whose |z| against the global mean and sample deviation exceeds ``limit``.

    Two passes: a one-row aggregate for mean and deviation, then a count.
    """
    s = zscore_stats(readings, value)
    x = F.col(value)
    if s["std"] is None or s["std"] == 0:
        z = F.lit(None).cast("double")
    else:
        z = F.abs((x - F.lit(s["mean"])) / F.lit(s["std"]))
    return readings.agg(
        F.count(x).alias("n_valid"),
        F.coalesce(F.count_if(z > limit), F.lit(0)).alias("n_outliers"),
        F.max(z).alias("max_abs_z"),
    ).select("n_valid", F.lit(s["mean"]).cast("double").alias("mean"), F.lit(s["std"]).cast("double").alias("std"),
             "n_outliers", "max_abs_z")


def percentile_outliers(readings: DataFrame, value: str = "consumption", q: float = 0.99,
                        relative_error: float | None = None) -> DataFrame:
    """Values strictly above the ``q`` percentile, over all valid and over positive values."""
    x = F.col(value)
    thr = readings.agg(_pct(x, q, relative_error).alias("a"),
                       _pct(F.when(x > 0, x), q, relative_error).alias("p")).first()
    a = F.lit(thr["a"]).cast("double")
    p = F.lit(thr["p"]).cast("double")
    return readings.agg(F.count_if(x > a).alias("n_above_all"),
                        F.count_if((x > 0) & (x > p)).alias("n_above_positive")).select(
        a.alias("p99_all"), "n_above_all", p.alias("p99_positive"), "n_above_positive")


def value_distribution(df: DataFrame, column: str, dropna: bool = False) -> DataFrame:
    """Frequency of each value with its percent of all rows (NULL kept unless ``dropna``)."""
    src = df.filter(F.col(column).isNotNull()) if dropna else df
    counts = src.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    return counts.select(column, "n", (100.0 * F.col("n") / F.sum("n").over(everything)).alias("pct"))


def top_categories(df: DataFrame, columns: Sequence[str] | None = None, k: int = 20) -> DataFrame:
    """The ``k`` most frequent values of each text column, NULL included.

    The ``row_number() <= k`` filter becomes a window group limit that runs
    before the shuffle, so a free-text column with many values stays cheap.
    """
    columns = list(columns or [c for c, t in df.dtypes if t == "string"])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {stack}) AS (column, value)")
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").asc_nulls_last())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("column", F.col("rank").cast("int"), "value", "n"))


def numeric_describe(df: DataFrame, columns: Sequence[str], relative_error: float | None = None) -> DataFrame:
    """count, mean, sample std, min, quartiles, max per numeric column (long form)."""
    stack = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {stack}) AS (column, value)")
    v = F.col("value")
    return (long.groupBy("column").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
        _pct(v, [0.25, 0.5, 0.75], relative_error).alias("_q"), F.max(v).alias("max"))
        .select("column", "count", "mean", "std", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                F.col("_q")[2].alias("q75"), "max"))


def column_profile(df: DataFrame, baseline_columns: Sequence[str]) -> DataFrame:
    """Per column: Spark type, whether new against a baseline, non-NULL and distinct counts.

    All columns go through one long-form aggregate: values become text (a
    lossless, distinct-preserving rendering), identical values are combined
    map-side, and each column's distinct count is the number of its groups.
    """
    fields = df.schema.fields
    stack = ", ".join(f"'{f.name}', CAST(`{f.name}` AS STRING)" for f in fields)
    long = df.selectExpr(f"stack({len(fields)}, {stack}) AS (column, value)")
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_n"))
    stats = per_value.groupBy("column").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("_n"))), F.lit(0)).cast("long").alias("n_non_null"),
        F.count("value").alias("n_distinct"))
    base = set(baseline_columns)
    meta = df.sparkSession.createDataFrame(
        [(i, f.name, f.dataType.simpleString(), f.name not in base) for i, f in enumerate(fields)],
        "pos int, column string, spark_type string, is_new boolean")
    return (F.broadcast(meta).join(stats, "column", "left")
            .select("column", "spark_type", "is_new", F.coalesce("n_non_null", F.lit(0)).alias("n_non_null"),
                    F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"), "pos")
            .orderBy("pos").drop("pos"))


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _numeric_stats(df: DataFrame, cols: Sequence[str]) -> dict:
    if not cols:
        return {}
    aggs = []
    for c in cols:
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"{c}|count"), F.avg(v).alias(f"{c}|mean"), F.stddev_samp(v).alias(f"{c}|std"),
                 F.min(v).alias(f"{c}|min"), F.max(v).alias(f"{c}|max")]
    row = df.agg(*aggs).first().asDict()
    return {c: {s: row[f"{c}|{s}"] for s in ("count", "mean", "std", "min", "max")} for c in cols}


COMPARE_SCHEMA = T.StructType([
    T.StructField("column", T.StringType()), T.StructField("in_a", T.BooleanType()),
    T.StructField("in_b", T.BooleanType()), T.StructField("type_a", T.StringType()),
    T.StructField("type_b", T.StringType()), T.StructField("type_differs", T.BooleanType()),
    *[T.StructField(f"{s}_{side}", T.LongType() if s == "count" else T.DoubleType())
      for side in ("a", "b") for s in ("count", "mean", "std", "min", "max")],
])


def compare_datasets(a: DataFrame, b: DataFrame) -> DataFrame:
    """Columns on one side only, type differences, numeric summaries side by side.

    One aggregate pass per side; the result has one row per column name.
    """
    ta = {f.name: f.dataType for f in a.schema.fields}
    tb = {f.name: f.dataType for f in b.schema.fields}
    names = list(ta) + [c for c in tb if c not in ta]
    both_numeric = [c for c in names if c in ta and c in tb
                    and isinstance(ta[c], _NUMERIC) and isinstance(tb[c], _NUMERIC)]
    sa, sb = _numeric_stats(a, both_numeric), _numeric_stats(b, both_numeric)
    rows = []
    for c in names:
        ya = ta[c].simpleString() if c in ta else None
        yb = tb[c].simpleString() if c in tb else None
        row = [c, c in ta, c in tb, ya, yb, bool(ya and yb and ya != yb)]
        for s in (sa, sb):
            st = s.get(c)
            row += [st[k] if st else None for k in ("count", "mean", "std", "min", "max")]
        rows.append(tuple(row))
    return a.sparkSession.createDataFrame(rows, COMPARE_SCHEMA)


def id_overlap(a: DataFrame, b: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Distinct non-NULL ids per side and in both, for each id column (compared exactly)."""
    stack = ", ".join(f"'{c}', `{c}`" for c in id_columns)
    la = a.selectExpr(f"stack({len(id_columns)}, {stack}) AS (id_column, value)").withColumn("_a", F.lit(True))
    lb = b.selectExpr(f"stack({len(id_columns)}, {stack}) AS (id_column, value)").withColumn("_a", F.lit(False))
    sides = (la.unionByName(lb).filter(F.col("value").isNotNull())
             .groupBy("id_column", "value").agg(F.max("_a").alias("in_a"), F.max(~F.col("_a")).alias("in_b")))
    return sides.groupBy("id_column").agg(
        F.count_if("in_a").alias("n_a"), F.count_if("in_b").alias("n_b"),
        F.count_if(F.col("in_a") & F.col("in_b")).alias("n_both"))


def approx_quantiles(df: DataFrame, value: str = "consumption",
                     probabilities: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99),
                     relative_error: float = 0.001) -> DataFrame:
    """Quantiles from a mergeable sketch, rank error at most ``relative_error * n``."""
    x = F.col(value)
    acc = int(round(1.0 / relative_error))
    agg = df.agg(F.percentile_approx(x, list(probabilities), acc).alias("_v"), F.count(x).alias("n"))
    qs = F.array(*[F.lit(float(q)) for q in probabilities])
    return (agg.select(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value")).alias("_z"), "n")
            .select(F.explode("_z").alias("_e"), "n")
            .select(F.col("_e.q").alias("q"), F.col("_e.value").alias("value"), "n"))


def approx_distinct_by_month(df: DataFrame, key: str = "num_serie_contador", ts: str = "datetime",
                             rsd: float = 0.01) -> DataFrame:
    """Rows and a HyperLogLog estimate of distinct ``key`` values per calendar month."""
    return (df.groupBy(month_key(ts).alias("month"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct(key, rsd).cast("double").alias("meters_est")))


def approx_group_medians(df: DataFrame, key: str = "polissa_id", value: str = "consumption",
                         relative_error: float = 0.001) -> DataFrame:
    """Median per group from a bounded-memory sketch (safe for very large groups)."""
    x = F.col(value)
    return (df.groupBy(key).agg(F.count(x).alias("n"),
                                F.percentile_approx(x, 0.5, int(round(1.0 / relative_error))).alias("median_est"))
            .filter(F.col("n") >= 1))
