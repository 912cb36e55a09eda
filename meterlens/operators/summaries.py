"""Per-contract, per-meter, temporal and distribution summaries.

Grouped statistics are single aggregates with a map-side partial step, so
the large municipal contract is combined before it is shuffled. Statistics
that must meet row values again (box whiskers, alert thresholds) join a
one-row-per-group table back; adaptive execution broadcasts it when its
measured size allows and otherwise splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.columns import month_key, season_of_month, whole_days_between


def _pct(x, q, relative_error):
    if relative_error:
        return F.percentile_approx(x, q, int(round(1.0 / relative_error)))
    return F.percentile(x, q)


def entity_summary(readings: DataFrame, key: str = "polissa_id", value: str = "consumption",
                   code: str = "codi_anomalia", ts: str = "datetime",
                   relative_error: float | None = None) -> DataFrame:
    """Per contract with at least one valid reading: counts, central values,
    spread, zeros, negatives, time span, distinct and most common code."""
    x = F.col(value)
    g = readings.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(x).alias("n_valid"),
        F.avg(x).alias("mean"), _pct(x, 0.5, relative_error).alias("median"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min_value"), F.max(x).alias("max_value"),
        F.count_if(x == 0).alias("n_zero"), F.count_if(x < 0).alias("n_negative"),
        F.min(ts).alias("first_time"), F.max(ts).alias("last_time"),
        F.count_distinct(code).alias("n_codes"), F.mode(code, True).alias("top_code"))
    return g.filter(F.col("n_valid") > 0).select(
        key, "n_rows", "n_valid", (F.col("n_rows") - F.col("n_valid")).alias("n_missing"),
        (100.0 * (F.col("n_rows") - F.col("n_valid")) / F.col("n_rows")).alias("missing_pct"),
        "mean", F.col("median").cast("double").alias("median"), "std", "min_value", "max_value", "n_zero", "n_negative",
        (100.0 * F.col("n_zero") / F.col("n_valid")).alias("zero_pct"),
        (100.0 * F.col("n_negative") / F.col("n_valid")).alias("negative_pct"),
        "first_time", "last_time", whole_days_between("first_time", "last_time").cast("long").alias("span_days"),
        "n_codes", "top_code")


def entity_completeness(readings: DataFrame, key: str = "polissa_id", value: str = "consumption") -> DataFrame:
    """Per contract, all-NULL contracts included: missing count and rate, completeness, zeros."""
    x = F.col(value)
    g = readings.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(x.isNull()).alias("n_missing"),
                                  F.count_if(x == 0).alias("n_zero"))
    rate = F.col("n_missing") / F.col("n_rows")
    return g.select(key, "n_rows", "n_missing", rate.alias("missing_rate"),
                    (100.0 * (1 - rate)).alias("completeness_pct"), "n_zero")


def entity_totals(readings: DataFrame, k: int = 5, key: str = "polissa_id", value: str = "consumption") -> DataFrame:
    """Total per contract (0 if all NULL), banding the ``k`` largest 'top' and
    the ``k`` smallest 'bottom' ('top' wins an overlap).

    The two bands are top-k selections (bounded per task) joined back by
    broadcast, since they hold at most ``k`` rows each.
    """
    totals = readings.groupBy(key).agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("total"))
    top = totals.orderBy(F.col("total").desc(), F.col(key).asc()).limit(k).select(key, F.lit("top").alias("_top"))
    bottom = totals.orderBy(F.col("total").asc(), F.col(key).asc()).limit(k).select(key, F.lit("bottom").alias("_bot"))
    return (totals.join(F.broadcast(top), key, "left").join(F.broadcast(bottom), key, "left")
            .select(key, "total", F.coalesce("_top", "_bot").alias("band")))


def best_covered_entity(readings: DataFrame, key: str = "polissa_id", value: str = "consumption") -> DataFrame:
    """Lowest missing ratio among contracts with a positive total; else the smallest id."""
    x = F.col(value)
    g = readings.groupBy(key).agg((F.count_if(x.isNull()) / F.count(F.lit(1))).alias("missing_ratio"),
                                  F.coalesce(F.sum(x), F.lit(0.0)).alias("total"))
    positive = F.col("total") > 0
    return (g.orderBy(F.when(positive, 0).otherwise(1), F.when(positive, F.col("missing_ratio")).asc_nulls_last(),
                      F.col(key).asc())
            .limit(1).select(key, "missing_ratio", "total"))


def coverage_by_year(df: DataFrame, ts: str = "datetime") -> DataFrame:
    return df.groupBy(F.year(ts).alias("year")).agg(F.count(F.lit(1)).alias("n_records"))


def monthly_availability(df: DataFrame, ts: str = "datetime", low_share: float = 0.8) -> DataFrame:
    """Rows per month; low if below ``low_share`` of the mean over listed months.

    The mean is a window over the per-month table (one row per month), not
    over the rows.
    """
    counts = df.groupBy(month_key(ts).alias("month")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("month", "n", (F.col("n") < low_share * F.avg("n").over(Window.partitionBy())).alias("is_low"))


def billing_monthly_availability(billing: DataFrame, date_col: str = "date", low_share: float = 0.8) -> DataFrame:
    """Billing rows per issue month and year; low months as in ``monthly_availability``."""
    dated = billing.filter(F.col(date_col).isNotNull())
    counts = dated.groupBy(month_key(date_col).alias("month"), F.year(date_col).alias("year")).agg(
        F.count(F.lit(1)).alias("n"))
    return counts.select("month", "year", "n", F.sum("n").over(Window.partitionBy("year")).alias("year_total"),
                         (F.col("n") < low_share * F.avg("n").over(Window.partitionBy())).alias("is_low"))


def histogram(df: DataFrame, value: str = "consumption", bins: int = 50, scope: str = "all") -> DataFrame:
    """Equal-width bins over non-NULL values, the last bin closed; empty bins listed.

    ``scope='positive'`` uses values above 0 only. A constant column is one bin.
    """
    x = F.col(value)
    src = df.filter(x.isNotNull() & (x > 0) if scope == "positive" else x.isNotNull())
    lo, hi = src.agg(F.min(x), F.max(x)).first()
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "scope string, bin int, bin_lo double, bin_hi double, n bigint")
    if lo == hi:
        n = src.count()
        return spark.createDataFrame([(scope, 1, float(lo), float(hi), n)],
                                     "scope string, bin int, bin_lo double, bin_hi double, n bigint")
    width = (hi - lo) / bins
    b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counts = src.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(counts, "bin", "left")
            .select(F.lit(scope).alias("scope"), "bin",
                    (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_lo"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_hi"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def box_stats(df: DataFrame, key: str = "polissa_id", value: str = "consumption",
              relative_error: float | None = None) -> DataFrame:
    """Per contract, over positive values: quartiles, IQR, whiskers at the last
    values within 1.5 IQR, and the outlier count."""
    x, n = F.col(value), F.col("n")
    positive = df.filter(x > 0)
    values = positive.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))  # so that a large contract is small before the join
    quartiles = [0.25, 0.5, 0.75]
    if relative_error:
        q = positive.groupBy(key).agg(F.count(F.lit(1)).alias("n_positive"), _pct(x, quartiles, relative_error).alias("_q"))
    else:
        q = values.groupBy(key).agg(F.sum(n).alias("n_positive"), F.percentile(x, quartiles, n).alias("_q"))
    q = q.select(key, "n_positive", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    w = values.join(q, key).groupBy(key, "n_positive", "q1", "median", "q3", "iqr").agg(
        F.min(F.when(x >= lo_fence, x)).alias("whisker_lo"), F.max(F.when(x <= hi_fence, x)).alias("whisker_hi"),
        F.sum(F.when((x < lo_fence) | (x > hi_fence), n).otherwise(0)).alias("n_outliers"))
    return w.select(key, "n_positive", "q1", "median", "q3", "iqr", "whisker_lo", "whisker_hi", "n_outliers")


def random_sample(df: DataFrame, n: int = 1000, seed: int = 42, dropna_col: str | None = "consumption") -> DataFrame:
    """A repeatable uniform sample of ``min(n, rows)`` rows without replacement.

    Each row's rank key is a hash of the seed and its values, so the draw
    does not depend on partitioning; the top-``n`` is a bounded heap per task.
    Rows whose ``dropna_col`` is NULL are dropped after drawing.
    """
    cols = df.columns
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    drawn = df.orderBy(key, *[F.col(c).asc_nulls_first() for c in cols]).limit(n)
    if dropna_col:
        drawn = drawn.filter(F.col(dropna_col).isNotNull())
    return drawn


def contract_meter_links(readings: DataFrame) -> DataFrame:
    """Each (contract, meter) pair with its rows and span, and the distinct
    meters of its contract and contracts of its meter."""
    pairs = readings.groupBy("polissa_id", "num_serie_contador").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("datetime").alias("first_time"), F.max("datetime").alias("last_time"))
    return pairs.select(
        "polissa_id", "num_serie_contador", "n_rows", "first_time", "last_time",
        F.count(F.lit(1)).over(Window.partitionBy("polissa_id")).alias("meters_of_contract"),
        F.count(F.lit(1)).over(Window.partitionBy("num_serie_contador")).alias("contracts_of_meter"))


def entity_mode(billing: DataFrame, key: str = "polissa_id") -> DataFrame:
    """Most frequent use class and municipality per contract (smallest text on a tie)."""
    return billing.groupBy(key).agg(F.mode("US", True).alias("us_mode"), F.mode("MUNICIPI", True).alias("municipi_mode"),
                                    F.count(F.lit(1)).alias("n_rows"))


def entity_thresholds(df: DataFrame, key: str = "polissa_id", value: str = "consumption", q: float = 0.99,
                      relative_error: float | None = None) -> DataFrame:
    """Per contract: its own ``q`` percentile, and the readings above it."""
    x, n = F.col(value), F.col("n")
    values = df.filter(x.isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("n"), F.min("datetime").alias("first_time"))
    if relative_error:
        thr = df.filter(x.isNotNull()).groupBy(key).agg(_pct(x, q, relative_error).alias("threshold"), F.count(x).alias("n_valid"))
    else:
        thr = values.groupBy(key).agg(F.percentile(x, q, n).alias("threshold"), F.sum(n).alias("n_valid"))
    above = x > F.col("threshold")
    return values.join(thr, key).groupBy(key, "threshold", "n_valid").agg(
        F.sum(F.when(above, n).otherwise(0)).alias("n_alerts"), F.min(F.when(above, F.col("first_time"))).alias("first_alert"))


def season_profile(df: DataFrame, key: str = "polissa_id", value: str = "consumption") -> DataFrame:
    x = F.col(value)
    return df.groupBy(key, season_of_month(F.month("datetime")).alias("season")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(x).alias("n_valid"),
        F.coalesce(F.sum(x), F.lit(0.0)).alias("total"), F.avg(x).alias("mean"))


def hourly_baseline(df: DataFrame, key: str = "num_serie_contador", value: str = "consumption") -> DataFrame:
    """Mean consumption per meter and hour of day."""
    x = F.col(value)
    return df.groupBy(key, F.hour("datetime").alias("hour")).agg(F.count(x).alias("n_valid"),
                                                                 F.avg(x).alias("mean_consumption"))


def weekday_baseline(df: DataFrame, key: str = "num_serie_contador", value: str = "consumption") -> DataFrame:
    """Mean daily total per meter and weekday (Monday 0); days without a value are left out."""
    x = F.col(value)
    days = (df.groupBy(key, F.to_date("datetime").alias("day"))
            .agg(F.sum(x).alias("day_total"), F.count(x).alias("_n")).filter(F.col("_n") > 0))
    return days.groupBy(key, F.weekday("day").alias("weekday")).agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("day_total").alias("mean_daily"))
