"""Per-reading series features and per-entity features.

Every series window is partitioned by meter, so a frame never crosses from
one meter into another, and all windows share one exchange and one sort.
Frames count rows, not hours: a gap in time does not shorten them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.functions.columns import any_code_label, hours_between, known_code_label

ROLL_SIZES = (3, 12, 24)

# Series order within a meter; polissa_id and data_fi only break exact ties.
SERIES_ORDER = ("datetime", "consumption", "codi_anomalia", "data_inici", "data_fi", "polissa_id")


def series_order(prefix_cols=()) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in (*prefix_cols, *SERIES_ORDER)]


def series_window(key: str = "num_serie_contador") -> Window:
    return Window.partitionBy(key).orderBy(*series_order())


def schema_features(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of all numeric and boolean columns but those excluded, in the table's order."""
    return [f.name for f in df.schema if isinstance(f.dataType, (T.NumericType, T.BooleanType)) and f.name not in exclude]


# The candidate feature list, in its canonical order.
CANDIDATE_FEATURES = (
    ["consumption", "flag_negative_consumption", "flag_zero_consumption",
     "cons_lag1", "cons_lag2", "delta1", "delta2"]
    + [f"roll{n}_{s}" for n in ROLL_SIZES for s in ("mean", "std", "min", "max", "zero_ratio", "neg_ratio")]
    + ["cons_z_meter", "period_hours"]
)

FEATURE_COLUMNS = [
    "polissa_id", "num_serie_contador", "consumption", "datetime", "codi_anomalia", "data_inici", "data_fi",
    "flag_negative_consumption", "flag_zero_consumption", "flag_anom_32768", "flag_anom_163840",
    "year", "month", "dayofweek", "hour", "y_anom",
    "cons_lag1", "cons_lag2", "delta1", "delta2",
    *[f"roll{n}_{s}" for n in ROLL_SIZES for s in ("mean", "std", "min", "max", "zero_ratio", "neg_ratio")],
    "meter_mean", "meter_std", "cons_z_meter", "period_hours",
]

FEATURE_DESCRIPTIONS = {
    "year": "calendar year of the reading",
    "month": "calendar month of the reading (1-12)",
    "dayofweek": "weekday of the reading, Monday 0",
    "hour": "hour of day of the reading",
    "y_anom": "1 if the reading's anomaly code is 32768 or 163840, else 0",
    "cons_lag1": "consumption one reading earlier in the meter's series",
    "cons_lag2": "consumption two readings earlier in the meter's series",
    "delta1": "consumption minus cons_lag1",
    "delta2": "consumption minus cons_lag2",
    "meter_mean": "mean of the meter's non-missing consumption",
    "meter_std": "sample deviation of the meter's non-missing consumption",
    "cons_z_meter": "(consumption - meter_mean) / meter_std",
    "period_hours": "billing period length in hours",
}
for _n in ROLL_SIZES:
    FEATURE_DESCRIPTIONS.update({
        f"roll{_n}_mean": f"mean of the previous {_n} readings",
        f"roll{_n}_std": f"sample deviation of the previous {_n} readings",
        f"roll{_n}_min": f"minimum of the previous {_n} readings",
        f"roll{_n}_max": f"maximum of the previous {_n} readings",
        f"roll{_n}_zero_ratio": f"share of zero readings among the previous {_n} rows",
        f"roll{_n}_neg_ratio": f"share of negative readings among the previous {_n} rows",
    })


def calendar_features(df: DataFrame, ts: str = "datetime") -> DataFrame:
    """``year``, ``month``, ``dayofweek`` (Monday 0) and ``hour`` of the reading time."""
    t = F.col(ts)
    return df.withColumns({
        "year": F.year(t), "month": F.month(t), "dayofweek": F.weekday(t), "hour": F.hour(t),
    })


def reading_features(clean: DataFrame, key: str = "num_serie_contador", value: str = "consumption") -> DataFrame:
    """The 42-column reading feature table from cleaned readings.

    Lags and deltas, rolling mean/std/min/max over the previous 3, 12 and 24
    rows (current row excluded), zero and negative ratios over the same rows
    divided by ``min(position, N)``, meter-level mean/std and z-score, and
    the billing period length. One select over two windows of the same
    partitioning: one shuffle by meter and one sort.
    """
    w = series_window(key)
    whole = Window.partitionBy(key)
    x = F.col(value)
    pos = F.row_number().over(w)
    cols = {
        "flag_negative_consumption": F.col("flag_negative_consumption").cast("double"),
        "flag_zero_consumption": F.col("flag_zero_consumption").cast("double"),
        "y_anom": known_code_label("codi_anomalia"),
        "cons_lag1": F.lag(x, 1).over(w),
        "cons_lag2": F.lag(x, 2).over(w),
    }
    cols["delta1"] = x - cols["cons_lag1"]
    cols["delta2"] = x - cols["cons_lag2"]
    for n in ROLL_SIZES:
        frame = w.rowsBetween(-n, -1)
        cols[f"roll{n}_mean"] = F.avg(x).over(frame)
        cols[f"roll{n}_std"] = F.stddev_samp(x).over(frame)
        cols[f"roll{n}_min"] = F.min(x).over(frame)
        cols[f"roll{n}_max"] = F.max(x).over(frame)
        denom = F.least(pos, F.lit(n)).cast("double")
        cols[f"roll{n}_zero_ratio"] = F.coalesce(F.sum(F.when(x == 0, 1).otherwise(0)).over(frame), F.lit(0)) / denom
        cols[f"roll{n}_neg_ratio"] = F.coalesce(F.sum(F.when(x < 0, 1).otherwise(0)).over(frame), F.lit(0)) / denom
    cols["meter_mean"] = F.avg(x).over(whole)
    cols["meter_std"] = F.stddev_samp(x).over(whole)
    cols["cons_z_meter"] = F.try_divide(x - cols["meter_mean"], cols["meter_std"])
    cols["period_hours"] = hours_between("data_inici", "data_fi")
    base = calendar_features(clean)
    return base.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in FEATURE_COLUMNS])


def top_deviations(features: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` readings furthest from their meter's normal use (|cons_z_meter|)."""
    out_cols = ["polissa_id", "num_serie_contador", "datetime", "consumption", "cons_lag1", "cons_lag2",
                "roll24_mean", "meter_mean", "meter_std", "cons_z_meter", "y_anom"]
    return (features.filter(F.col("cons_z_meter").isNotNull())
            .orderBy(F.abs("cons_z_meter").desc(), F.col("num_serie_contador").asc(), F.col("datetime").asc(),
                     F.col("consumption").asc_nulls_first(), F.col("codi_anomalia").asc_nulls_first(),
                     F.col("data_inici").asc(), F.col("data_fi").asc(), F.col("polissa_id").asc())
            .limit(n)
            .select(*out_cols))


def entity_features(clean_billing: DataFrame, id_col: str = "polissa_id", value: str = "consumption",
                    code: str = "codi_anomalia") -> DataFrame:
    """Per id: consumption mean, sample std, min, max and the any-code label.

    Without a value column the id's row count is given instead of the four
    statistics. One aggregate with a map-side partial step, so a large id
    is combined before the shuffle.
    """
    if value in clean_billing.columns:
        x = F.col(value)
        stats = [F.avg(x).alias("consumption_mean"), F.stddev_samp(x).alias("consumption_std"),
                 F.min(x).alias("consumption_min"), F.max(x).alias("consumption_max")]
    else:
        stats = [F.count(F.lit(1)).alias("n_rows")]
    return clean_billing.groupBy(id_col).agg(*stats, F.max(any_code_label(code)).alias("y_anom"))
