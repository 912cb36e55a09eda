"""Consumption patterns per meter and billing period, the grain at which anomaly codes are given."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.columns import known_code_label

PERIOD_KEY = ("num_serie_contador", "data_inici", "data_fi")


def period_features(clean: DataFrame) -> DataFrame:
    """One row per meter and billing period: how much was used, how steadily, and whether a known anomaly is coded.

    Only readings dated within their own period count. Runs are of consecutive
    readings; a missing or negative one ends a run of either kind. The
    preceding period is the meter's previous row, however long ago. ``y_anom`` alone depends on the code.

    Readings are dealt out by meter once; runs, totals and the look back to
    the preceding period all work on that one partitioning.
    """
    x = F.col("consumption")
    inside = (clean.filter((F.col("datetime") >= F.col("data_inici")) & (F.col("datetime") < F.col("data_fi")))
              .select(*PERIOD_KEY, "datetime", "consumption", "codi_anomalia").repartition("num_serie_contador"))
    order = Window.partitionBy(*PERIOD_KEY).orderBy("datetime", F.col("consumption").asc_nulls_first())
    state = F.when(x == 0, "zero").when(x > 0, "flow").otherwise("none")
    placed = inside.select("*", state.alias("_state"), F.row_number().over(order).alias("_place"), F.lag(state).over(order).alias("_before"))
    opened = F.max(F.when(~F.col("_state").eqNullSafe(F.col("_before")), F.col("_place"))).over(
        order.rowsBetween(Window.unboundedPreceding, 0))
    runs = placed.withColumn("_run", F.col("_place") - opened + 1)

    def longest(kind: str):
        return F.coalesce(F.max(F.when(F.col("_state") == kind, F.col("_run"))), F.lit(0)).cast("long")

    periods = runs.groupBy(*PERIOD_KEY).agg(
        F.count(F.lit(1)).alias("n_readings"), (F.count_if(x.isNull()) / F.count(F.lit(1))).alias("missing_ratio"),
        F.sum(x).alias("total"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.max(x).alias("max_value"),
        F.try_divide(F.count_if(x == 0), F.count(x)).alias("zero_ratio"),
        longest("zero").alias("longest_zero_run"), longest("flow").alias("longest_flow_run"),
        F.max(known_code_label()).alias("y_anom"))
    by_time = Window.partitionBy("num_serie_contador").orderBy("data_inici", "data_fi")
    return periods.select(*[c for c in periods.columns if c != "y_anom"], F.lag("total").over(by_time).alias("prev_total"),
                          F.lag("zero_ratio").over(by_time).alias("prev_zero_ratio"), "y_anom")
