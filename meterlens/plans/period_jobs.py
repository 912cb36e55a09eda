"""Jobs at the grain of meter and billing period: the period table, and detection of anomalous periods."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators import backtest, detection, periods
from meterlens.plans import base
from meterlens.session import output_root
from meterlens.sources.writers import write_parquet, write_text_lines

CUTOFF = dt.datetime(2024, 7, 1)
QUARTERS = (dt.datetime(2023, 10, 1), *(dt.datetime(2024, month, 1) for month in (1, 4, 7, 10)))


def period_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model table with one row per meter and billing period: its consumption pattern and anomaly label."""
    return periods.period_features(base.cleaned(spark, data_dir))


_IN_PERIOD = "PARTITION BY num_serie_contador, data_inici, data_fi ORDER BY datetime, consumption NULLS FIRST"
PERIOD_FEATURES_SQL = "WITH " + base.CLEAN_SQL + f""",
I AS (SELECT *, row_number() OVER ({_IN_PERIOD}) AS pos,
             CASE WHEN consumption = 0 THEN 0 WHEN consumption > 0 THEN 1 ELSE 2 END AS state
      FROM C WHERE datetime >= data_inici AND datetime < data_fi),
G AS (SELECT *, pos - row_number() OVER (PARTITION BY num_serie_contador, data_inici, data_fi, state ORDER BY pos) AS island FROM I),
L AS (SELECT num_serie_contador, data_inici, data_fi, max(n) FILTER (state = 0) AS zeros, max(n) FILTER (state = 1) AS flows
      FROM (SELECT num_serie_contador, data_inici, data_fi, state, island, count(*) AS n FROM G GROUP BY ALL) GROUP BY ALL),
A AS (SELECT num_serie_contador, data_inici, data_fi, count(*) AS n_readings,
             count(*) FILTER (consumption IS NULL) / count(*) AS missing_ratio, sum(consumption) AS total, avg(consumption) AS mean,
             stddev_samp(consumption) AS std, max(consumption) AS max_value,
             count(*) FILTER (consumption = 0) / nullif(count(consumption), 0) AS zero_ratio,
             max(CASE WHEN codi_anomalia IN (32768, 163840) THEN 1 ELSE 0 END) AS y_anom
      FROM I GROUP BY ALL)
SELECT num_serie_contador, data_inici, data_fi, n_readings, missing_ratio, total, mean, std, max_value, zero_ratio,
       coalesce(zeros, 0) AS longest_zero_run, coalesce(flows, 0) AS longest_flow_run,
       lag(total) OVER P AS prev_total, lag(zero_ratio) OVER P AS prev_zero_ratio, y_anom
FROM A JOIN L USING (num_serie_contador, data_inici, data_fi)
WINDOW P AS (PARTITION BY num_serie_contador ORDER BY data_inici, data_fi)"""


def run_detection(table: DataFrame, out_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Learn from periods over by ``cutoff``, score and flag those after it.

    Writes the period table, the names of the features, the flagged periods
    and the detection rates on them under ``out_dir``. Without both kinds
    of period before the cutoff, nothing can be learned: scores and alerts are NULL.
    """
    return _detect(table, out_dir, cutoff)[0]


def _detect(table: DataFrame, out_dir: str, cutoff: dt.datetime) -> tuple[DataFrame, detection.Detector | None, DataFrame, DataFrame]:
    """The flagged periods, the detector, and the periods that it learned from and was applied to."""
    spark = table.sparkSession
    write_parquet(table, f"{out_dir}/periods.parquet")
    past, later = detection.split_by_time(spark.read.parquet(f"{out_dir}/periods.parquet"), cutoff)
    detector = detection.fit_detector(past)
    scored = detector.score(later) if detector else later.withColumns(
        {"score": F.lit(None).cast("double"), "is_alert": F.lit(None).cast("boolean")})
    write_parquet(scored.select(*periods.PERIOD_KEY, "y_anom", "score", "is_alert"), f"{out_dir}/alerts.parquet")
    write_text_lines(spark, detector.features if detector else [], f"{out_dir}/features.txt")
    flagged = spark.read.parquet(f"{out_dir}/alerts.parquet")
    write_parquet(detection.detection_rates(flagged), f"{out_dir}/rates.parquet")
    return flagged, detector, past, later


def detect_anomalous_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and flag the billing periods from July 2024 on by what earlier periods with a known anomaly looked like."""
    return run_detection(period_features(spark, data_dir), f"{output_root(spark)}/detection")


def run_explanation(table: DataFrame, out_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Detect anomalous periods as ``run_detection`` does, and tell for each scored period what each feature added to its score."""
    _, detector, past, later = _detect(table, out_dir, cutoff)
    return detection.explain_scores(detector, past, later, periods.PERIOD_KEY, ignore=[*periods.PERIOD_KEY, "y_anom"])


def explain_period_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each billing period was scored as it was, for inspectors who must judge an alert."""
    return run_explanation(period_features(spark, data_dir), f"{output_root(spark)}/explanation")


def run_backtest(table: DataFrame, out_dir: str, cutoffs: Sequence[dt.datetime] = QUARTERS) -> DataFrame:
    """Compare detectors on the quarter after each cutoff; writes the scores of every scored period under ``out_dir``."""
    spark = table.sparkSession
    write_parquet(table, f"{out_dir}/periods.parquet")
    known = spark.read.parquet(f"{out_dir}/periods.parquet")
    write_parquet(reduce(DataFrame.union, [backtest.detector_scores(known, c) for c in cutoffs]), f"{out_dir}/all_scores.parquet")
    scores = spark.read.parquet(f"{out_dir}/all_scores.parquet")
    write_parquet(scores.filter("part = 'scored'").drop("part"), f"{out_dir}/scores.parquet")
    return backtest.compare_detectors(scores, cutoffs)


def backtest_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a simple rule, an isolation forest, a supervised model and their ensemble would have done in five past quarters."""
    return run_backtest(period_features(spark, data_dir), f"{output_root(spark)}/backtest")
