"""Operators over each meter's series: runs, gaps, clock-time windows,
week-ago comparison, late deliveries and meter handovers.

Every window is partitioned by meter (or by contract over a one-row-per-meter
table), so no task ever holds more than one meter's series.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.columns import MICROS_PER_HOUR, hours_between
from meterlens.operators.features import series_order

EPOCH = _dt.datetime(1970, 1, 1)


def micros(ts) -> Column:
    """Zone-free microseconds since 1970 of a TIMESTAMP_NTZ (a numeric window order key)."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col(ts) if isinstance(ts, str) else ts)


def runs(clean: DataFrame, in_run: Column, min_length: int = 1, key: str = "num_serie_contador",
         value: str = "consumption", with_totals: bool = False) -> DataFrame:
    """Maximal stretches of consecutive rows (series order) where ``in_run`` holds.

    Gaps and islands: a running count of rows outside a run gives each run
    an id; gaps in time do not break runs, a row outside the predicate does.
    """
    w = Window.partitionBy(key).orderBy(*series_order()).rowsBetween(Window.unboundedPreceding, 0)
    flag = F.coalesce(in_run, F.lit(False))
    tagged = clean.select(key, "datetime", value, flag.alias("_in"),
                          F.sum(F.when(flag, 0).otherwise(1)).over(w).alias("_grp"))
    aggs = [F.min("datetime").alias("run_start"), F.max("datetime").alias("run_end"),
            F.count(F.lit(1)).alias("n_readings")]
    if with_totals:
        aggs += [F.sum(value).alias("total"), F.min(value).alias("min_value")]
    return (tagged.filter("_in").groupBy(key, "_grp").agg(*aggs)
            .filter(F.col("n_readings") >= min_length).drop("_grp"))


def zero_streaks(clean: DataFrame, min_length: int = 1) -> DataFrame:
    """Runs of consecutive zero readings; a NULL or non-zero reading ends a run."""
    return runs(clean, F.col("consumption") == 0, min_length)


def continuous_flow_runs(clean: DataFrame, min_length: int = 24) -> DataFrame:
    """Leak signature: runs of positive readings with no hour of zero use."""
    return runs(clean, F.col("consumption") > 0, min_length, with_totals=True)


def valid_years(df: DataFrame, ts: str = "datetime", lo: int = 2000, hi: int = 2030) -> DataFrame:
    return df.filter(F.year(ts).between(lo, hi))


def reading_gaps(clean: DataFrame, key: str = "num_serie_contador") -> DataFrame:
    """Stretches of missing hours between consecutive distinct reading hours of a meter."""
    hours = valid_years(clean).select(key, "datetime").distinct()
    w = Window.partitionBy(key).orderBy("datetime")
    prev = F.lag("datetime").over(w)
    steps = hours.select(key, prev.alias("gap_start"), F.col("datetime").alias("gap_end"))
    diff = F.timestamp_diff("HOUR", F.col("gap_start"), F.col("gap_end"))
    return (steps.filter(F.col("gap_start").isNotNull() & (diff > 1))
            .select(key, "gap_start", "gap_end", (diff - 1).cast("long").alias("missing_hours")))


def time_rolling(clean: DataFrame, hours=(6, 12, 24), key: str = "num_serie_contador",
                 value: str = "consumption") -> DataFrame:
    """Sum and mean over the meter's rows in the last H clock hours (t - H, t].

    A range frame on the reading time: gaps shorten it, and other rows of the
    same hour are included.
    """
    order = micros("datetime")
    cols = [key, "datetime", value]
    out = clean.select(*cols, order.alias("_t"))
    x = F.col(value)
    exprs = []
    for h in hours:
        frame = Window.partitionBy(key).orderBy("_t").rangeBetween(-(int(h * MICROS_PER_HOUR) - 1), 0)
        exprs += [F.sum(x).over(frame).alias(f"sum{h}h"), F.avg(x).over(frame).alias(f"mean{h}h")]
    return out.select(*cols, *exprs)


def percent_change(clean: DataFrame, key: str = "num_serie_contador", value: str = "consumption") -> DataFrame:
    """Relative change against the meter's previous row (NULL rows count as rows)."""
    w = Window.partitionBy(key).orderBy(*series_order())
    prev = F.lag(value).over(w)
    x = F.col(value)
    return clean.select(key, "datetime", value, prev.alias("prev_consumption")).withColumn(
        "pct_change", F.try_divide(x - F.col("prev_consumption"), F.col("prev_consumption")))


def smoothed_series(clean: DataFrame, n: int = 24, key: str = "num_serie_contador",
                    value: str = "consumption") -> DataFrame:
    """Mean of the current and up to ``n - 1`` previous non-missing readings, with zeros marked."""
    valid = clean.filter(F.col(value).isNotNull())
    frame = Window.partitionBy(key).orderBy(*series_order()).rowsBetween(-(n - 1), 0)
    return valid.select(key, "datetime", value, F.avg(value).over(frame).alias(f"smooth{n}"),
                        (F.col(value) == 0).alias("is_zero"))


def hourly_values(clean: DataFrame, key: str = "num_serie_contador", value: str = "consumption") -> DataFrame:
    """One value per (meter, hour): the mean of its non-NULL readings (NULL if none)."""
    return clean.groupBy(key, "datetime").agg(F.avg(value).alias(value))


def same_time_last_week(clean: DataFrame, key: str = "num_serie_contador", value: str = "consumption") -> DataFrame:
    """Each meter-hour next to the same hour exactly 168 hours earlier.

    A range frame that starts and ends exactly one week back picks the
    earlier hour without a self-join.
    """
    hourly = hourly_values(clean, key, value)
    week = int(168 * MICROS_PER_HOUR)
    frame = Window.partitionBy(key).orderBy("_t").rangeBetween(-week, -week)
    out = hourly.select(key, "datetime", value, micros("datetime").alias("_t"))
    return out.select(key, "datetime", value, F.first(value).over(frame).alias("last_week")).withColumn(
        "diff_last_week", F.col(value) - F.col("last_week"))


def late_arrivals(raw_in_file_order: DataFrame, lateness_hours: float = 48.0,
                  as_of: _dt.datetime = _dt.datetime(2027, 1, 1), key: str = "NUMEROSERIECONTADOR",
                  ts: str = "FECHA_HORA", order_cols=("_file", "_row")) -> DataFrame:
    """Per meter: readings dated more than ``lateness_hours`` before the latest
    reading of the same meter delivered earlier (only plausible dates count
    as the latest: 2000-01-01 to ``as_of``)."""
    t = F.col(ts)
    plausible = F.when(t.between(F.lit(_dt.datetime(2000, 1, 1)).cast("timestamp_ntz"),
                                 F.lit(as_of).cast("timestamp_ntz")), t)
    w = Window.partitionBy(key).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max(plausible).over(w)
    shortfall = hours_between(t, latest)
    rows = raw_in_file_order.select(key, shortfall.alias("_short"))
    late = F.col("_short") > lateness_hours
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late"),
                                 F.max(F.when(late, F.col("_short"))).alias("max_delay_hours")).withColumnRenamed(
        key, "num_serie_contador")


def meter_replacements(clean: DataFrame) -> DataFrame:
    """Within a contract, each meter followed by the next to start reporting."""
    spans = valid_years(clean).groupBy("polissa_id", "num_serie_contador").agg(
        F.min("datetime").alias("first_time"), F.max("datetime").alias("last_time"))
    w = Window.partitionBy("polissa_id").orderBy("first_time", "num_serie_contador")
    nxt = spans.select("polissa_id", F.col("num_serie_contador").alias("old_meter"),
                       F.col("last_time").alias("old_last_time"),
                       F.lead("num_serie_contador").over(w).alias("new_meter"),
                       F.lead("first_time").over(w).alias("new_first_time"))
    return nxt.filter(F.col("new_meter").isNotNull()).select(
        "polissa_id", "old_meter", "new_meter", "old_last_time", "new_first_time",
        (F.col("new_first_time") <= F.col("old_last_time")).alias("overlap"))


def conflicting_repeats(clean: DataFrame, key: str = "num_serie_contador", value: str = "consumption") -> DataFrame:
    """Meter-hours with two or more distinct rows, with how their values differ."""
    x = F.col(value)
    g = clean.groupBy(key, "datetime").agg(
        F.count(F.lit(1)).alias("n_versions"),
        (F.count_distinct(x) + F.max(F.when(x.isNull(), 1).otherwise(0))).alias("n_values"),
        F.min(x).alias("min_value"), F.max(x).alias("max_value"))
    return g.filter(F.col("n_versions") >= 2).select(key, "datetime", "n_versions",
                                                     F.col("n_values").cast("long"), "min_value", "max_value")


def period_bounds_check(readings: DataFrame, min_hours: float = 1392, max_hours: float = 1488) -> DataFrame:
    """Readings outside their billing period or in a period of implausible length."""
    t = F.col("datetime")
    outside = F.coalesce((t < F.col("data_inici")) | (t >= F.col("data_fi")), F.lit(False))
    length = hours_between("data_inici", "data_fi")
    bad = F.coalesce((length < min_hours) | (length > max_hours), F.lit(False))
    return readings.select("*", outside.alias("outside_period"), bad.alias("bad_length")).filter(
        F.col("outside_period") | F.col("bad_length"))


def reconcile_billing(billing: DataFrame, clean: DataFrame) -> DataFrame:
    """Billed volume of each period against the metered hourly total.

    Periods are expanded to the calendar months they touch, so the range
    condition is evaluated only between a period and the hours of its own
    months (an equi-join on meter and month, then a filter), never between
    all of a meter's periods and all of its hours.
    """
    periods = (billing.filter(F.col("data_inici").isNotNull() & F.col("data_fi").isNotNull())
               .groupBy("num_serie_contador", "data_inici", "data_fi")
               .agg(F.max("consumption").alias("billed")))
    months = periods.filter(F.col("data_inici") < F.col("data_fi")).select(
        "num_serie_contador", "data_inici", "data_fi",
        F.explode(F.sequence(F.trunc(F.to_date("data_inici"), "month"), F.trunc(F.to_date("data_fi"), "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("_month"))
    hourly = hourly_values(clean).select(
        "num_serie_contador", "datetime", "consumption", F.trunc(F.to_date("datetime"), "month").alias("_month"))
    matched = (months.join(hourly, ["num_serie_contador", "_month"])
               .filter((F.col("datetime") >= F.col("data_inici")) & (F.col("datetime") < F.col("data_fi")))
               .groupBy("num_serie_contador", "data_inici", "data_fi")
               .agg(F.sum("consumption").alias("metered"), F.count(F.lit(1)).alias("n_hours")))
    return (periods.join(matched, ["num_serie_contador", "data_inici", "data_fi"], "left")
            .select("num_serie_contador", "data_inici", "data_fi", "billed", "metered",
                    F.coalesce("n_hours", F.lit(0)).cast("long").alias("n_hours"),
                    (F.col("billed") - F.col("metered")).alias("diff")))
