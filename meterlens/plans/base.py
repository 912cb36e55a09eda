"""Shared loaders for jobs over a data folder, and the SQL views they mirror.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
The ``*_SQL`` constants state the same inputs in plain SQL (DuckDB dialect)
over views named like the tables, so any job's result can be checked
against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlens.operators.cleaning import clean_billing_rows, clean_readings
from meterlens.operators.features import reading_features
from meterlens.sources.readers import (
    read_billing, read_billing_raw, read_readings, read_sample_raw, read_telemetry_raw, table_path,
)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """R: the telemetry export renamed, NaN consumption as NULL, repeats kept."""
    return read_readings(spark, table_path(data_dir, "telemetry_readings"))


def telemetry_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_telemetry_raw(spark, table_path(data_dir, "telemetry_readings"))


def sample_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sample_raw(spark, table_path(data_dir, "sample_readings"))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """C: flagged readings, one row per distinct reading."""
    return clean_readings(readings(spark, data_dir))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading feature table built from C."""
    return reading_features(cleaned(spark, data_dir))


def billing_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_billing_raw(spark, table_path(data_dir, "billing_anomalies"))


def billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The billing extract renamed with dates and numbers parsed."""
    return read_billing(spark, table_path(data_dir, "billing_anomalies"))


def billing_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_billing_rows(billing(spark, data_dir))


READINGS_SQL = """
R AS (
  SELECT POLIZA_SUMINISTRO AS polissa_id, NUMEROSERIECONTADOR AS num_serie_contador,
         CASE WHEN isnan(CONSUMO_REAL) THEN NULL ELSE CONSUMO_REAL END AS consumption,
         FECHA_HORA AS datetime, CODI_ANOMALIA AS codi_anomalia,
         DATA_INICI AS data_inici, DATA_FI AS data_fi
  FROM telemetry_readings)"""

CLEAN_SQL = READINGS_SQL + """,
C AS (
  SELECT DISTINCT polissa_id, num_serie_contador, consumption, datetime, codi_anomalia, data_inici, data_fi,
         coalesce(consumption < 0, false) AS flag_negative_consumption,
         coalesce(consumption = 0, false) AS flag_zero_consumption,
         coalesce(codi_anomalia = 32768, false) AS flag_anom_32768,
         coalesce(codi_anomalia = 163840, false) AS flag_anom_163840
  FROM R)"""

_SERIES = ("PARTITION BY num_serie_contador ORDER BY datetime, consumption NULLS FIRST, "
           "codi_anomalia NULLS FIRST, data_inici, data_fi, polissa_id")


def _roll_sql(n: int) -> str:
    frame = f"OVER (S ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    denom = f"least(row_number() OVER (S), {n})"
    return (f"avg(consumption) {frame} AS roll{n}_mean, stddev_samp(consumption) {frame} AS roll{n}_std, "
            f"min(consumption) {frame} AS roll{n}_min, max(consumption) {frame} AS roll{n}_max, "
            f"coalesce(sum(CASE WHEN consumption = 0 THEN 1 ELSE 0 END) {frame}, 0) / {denom} AS roll{n}_zero_ratio, "
            f"coalesce(sum(CASE WHEN consumption < 0 THEN 1 ELSE 0 END) {frame}, 0) / {denom} AS roll{n}_neg_ratio")


FEATURES_SQL = CLEAN_SQL + f""",
FB AS (
  SELECT polissa_id, num_serie_contador, consumption, datetime, codi_anomalia, data_inici, data_fi,
         CAST(flag_negative_consumption AS DOUBLE) AS flag_negative_consumption,
         CAST(flag_zero_consumption AS DOUBLE) AS flag_zero_consumption,
         flag_anom_32768, flag_anom_163840,
         CAST(year(datetime) AS INTEGER) AS year, CAST(month(datetime) AS INTEGER) AS month,
         CAST(isodow(datetime) - 1 AS INTEGER) AS dayofweek, CAST(hour(datetime) AS INTEGER) AS hour,
         CAST(coalesce(codi_anomalia IN (32768, 163840), false) AS INTEGER) AS y_anom,
         lag(consumption, 1) OVER (S) AS cons_lag1, lag(consumption, 2) OVER (S) AS cons_lag2,
         consumption - lag(consumption, 1) OVER (S) AS delta1, consumption - lag(consumption, 2) OVER (S) AS delta2,
         {_roll_sql(3)}, {_roll_sql(12)}, {_roll_sql(24)},
         avg(consumption) OVER (PARTITION BY num_serie_contador) AS meter_mean,
         stddev_samp(consumption) OVER (PARTITION BY num_serie_contador) AS meter_std,
         date_diff('microsecond', data_inici, data_fi) / 3600000000.0 AS period_hours
  FROM C
  WINDOW S AS ({_SERIES})),
FE AS (
  SELECT * EXCLUDE (period_hours),
         CASE WHEN meter_std = 0 THEN NULL ELSE (consumption - meter_mean) / meter_std END AS cons_z_meter,
         period_hours
  FROM FB)"""

BILLING_SQL = """
BT AS (
  SELECT POLIZA_SUMINISTRO AS polissa_id, NUMEROSERIECONTADOR AS num_serie_contador,
         CASE WHEN regexp_full_match(trim(DATA_INICI), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN coalesce(try_strptime(trim(DATA_INICI), '%Y-%m-%d %H:%M:%S'),
                            try_strptime(trim(DATA_INICI), '%Y-%m-%d')) END AS data_inici,
         CASE WHEN regexp_full_match(trim(DATA_FI), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN coalesce(try_strptime(trim(DATA_FI), '%Y-%m-%d %H:%M:%S'),
                            try_strptime(trim(DATA_FI), '%Y-%m-%d')) END AS data_fi,
         CAST(CASE WHEN regexp_full_match(trim(DATE), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN coalesce(try_strptime(trim(DATE), '%Y-%m-%d %H:%M:%S'),
                            try_strptime(trim(DATE), '%Y-%m-%d')) END AS DATE) AS date,
         CASE WHEN regexp_full_match(trim(CONSUMO_REAL), '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              THEN TRY_CAST(trim(CONSUMO_REAL) AS DOUBLE) END AS consumption,
         CASE WHEN regexp_full_match(trim(CODI_ANOMALIA), '-?[0-9]+')
              THEN TRY_CAST(trim(CODI_ANOMALIA) AS BIGINT) END AS codi_anomalia,
         US, MUNICIPI, MARCA_COMPTADOR, OBSERVACIONS
  FROM billing_anomalies),
B AS (SELECT *, CAST(year(date) AS INTEGER) AS year FROM BT)"""

BILLING_CLEAN_SQL = BILLING_SQL + """,
BC AS (
  SELECT *, coalesce(consumption < 0, false) AS flag_negative_consumption,
         coalesce(consumption = 0, false) AS flag_zero_consumption,
         coalesce(codi_anomalia = 32768, false) AS flag_anom_32768,
         coalesce(codi_anomalia = 163840, false) AS flag_anom_163840
  FROM B WHERE NOT (codi_anomalia IS NULL AND consumption IS NULL))"""
