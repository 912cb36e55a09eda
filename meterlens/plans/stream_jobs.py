"""Streaming jobs run to completion over a data folder (available-now trigger).

Each run takes fresh table and checkpoint folders under the output root, so
its result is that of draining the stream once; restarting a run with the
same folders resumes from the checkpoint instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlens.plans import base, series_jobs
from meterlens.session import new_run_id, output_root
from meterlens.sources.readers import table_path
from meterlens.streaming import telemetry


def _run_dir(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/streams/{name}/{new_run_id()}"


def stream_ingest_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the telemetry export into an append-only table of distinct readings."""
    run = _run_dir(spark, "ingest")
    telemetry.ingest_distinct(spark, table_path(data_dir, "telemetry_readings"), f"{run}/table", f"{run}/checkpoint")
    return telemetry.read_distinct(spark, f"{run}/table")


STREAM_INGEST_TELEMETRY_SQL = "WITH " + base.READINGS_SQL + "\nSELECT DISTINCT * FROM R"


def stream_meter_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming daily consumption per meter, copies counted once, late rows kept."""
    run = _run_dir(spark, "daily")
    telemetry.daily_totals(spark, table_path(data_dir, "telemetry_readings"), f"{run}/tables", f"{run}/checkpoint")
    return telemetry.current_daily_totals(spark, f"{run}/tables")


STREAM_METER_DAILY_TOTALS_SQL = "WITH " + base.READINGS_SQL + """,
D AS (SELECT DISTINCT * FROM R)
SELECT num_serie_contador, CAST(datetime AS DATE) AS day, count(*) AS n_readings, sum(consumption) AS total
FROM D GROUP BY 1, 2"""


def stream_zero_streak_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming alerts for meters reading zero for 72 or more consecutive readings."""
    run = _run_dir(spark, "zero_alerts")
    telemetry.zero_streak_alerts(spark, table_path(data_dir, "telemetry_readings"), f"{run}/tables",
                                 f"{run}/checkpoint", 72)
    return telemetry.current_alerts(spark, f"{run}/tables")


STREAM_ZERO_STREAK_ALERTS_SQL = "WITH " + base.CLEAN_SQL + """,
T AS (SELECT num_serie_contador, datetime, coalesce(consumption = 0, false) AS z,
             sum(CASE WHEN coalesce(consumption = 0, false) THEN 0 ELSE 1 END) OVER (
               PARTITION BY num_serie_contador ORDER BY datetime, consumption NULLS FIRST, codi_anomalia NULLS FIRST,
               data_inici, data_fi, polissa_id ROWS UNBOUNDED PRECEDING) AS grp FROM C)
SELECT num_serie_contador, min(datetime) AS run_start, max(datetime) AS run_end, count(*) AS n_readings
FROM T WHERE z GROUP BY num_serie_contador, grp HAVING count(*) >= 72"""


def stream_billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed against metered volume per meter and billing period, revised as telemetry streams in."""
    run = _run_dir(spark, "reconciliation")
    telemetry.billing_reconciliation(spark, table_path(data_dir, "telemetry_readings"), base.billing(spark, data_dir), f"{run}/tables",
                                     f"{run}/checkpoint")
    return telemetry.current_reconciliation(spark, f"{run}/tables")


STREAM_BILLING_RECONCILIATION_SQL = series_jobs.BILLING_TELEMETRY_RECONCILIATION_SQL
