"""Ingest, cleaning and conversion jobs that write tables.

Every job writes through Spark's committer in overwrite mode, so a rerun
after a stop replaces its output whole and readers never see partial files.
Each returns the table it wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators import cleaning, consolidation
from meterlens.plans import base
from meterlens.session import output_root
from meterlens.sources.readers import (
    billing_parse_failures, drop_parse_marks, parse_billing, read_billing_raw, read_readings, read_sample_raw,
    read_telemetry_raw, scan_csv, table_path,
)
from meterlens.sources.schema import BILLING_COLUMNS, BILLING_SCHEMA, CLEAN_COLUMNS, FLAG_COLUMNS, READING_COLUMNS
from meterlens.sources.writers import count_rows, write_csv, write_json_record, write_parquet

log = logging.getLogger(__name__)


def run_ingest_telemetry(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Raw hourly telemetry (declared schema) to the canonical readings table.

    Fails before writing if the time, consumption or both id columns are
    absent; NaN consumption becomes NULL; every row is kept.
    """
    readings = read_readings(spark, source)
    readings = readings.select(*READING_COLUMNS, *[c for c in readings.columns if c not in READING_COLUMNS])
    path = f"{out_dir}/readings.parquet"
    write_parquet(readings, path)
    return spark.read.parquet(path)


def ingest_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the telemetry export and write the canonical readings table."""
    return run_ingest_telemetry(spark, table_path(data_dir, "telemetry_readings"), f"{output_root(spark)}/ingest")


INGEST_TELEMETRY_SQL = "WITH " + base.READINGS_SQL + "\nSELECT * FROM R"


def run_ingest_billing(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Text billing extract to a typed table, with parse failures counted per column."""
    parsed = parse_billing(read_billing_raw(spark, source))
    path = f"{out_dir}/billing.parquet"
    write_parquet(parsed, path)
    written = spark.read.parquet(path)
    failures = {r["column"]: r["n_failed"] for r in billing_parse_failures(written).collect()}
    write_json_record(spark, {"parse_failures": failures}, f"{out_dir}/billing_parse_failures.json")
    return drop_parse_marks(written)


def ingest_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the billing extract, parse dates and numbers, count failures, write a typed table."""
    return run_ingest_billing(spark, table_path(data_dir, "billing_anomalies"), f"{output_root(spark)}/ingest")


INGEST_BILLING_SQL = "WITH " + base.BILLING_SQL + "\nSELECT * FROM B"


def run_clean_telemetry(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Flags, year filter (only on a ``date`` column), exact-repeat removal;
    written as Parquet and CSV with a change log."""
    readings = read_readings(spark, source)
    clean = cleaning.clean_readings(readings).select(*CLEAN_COLUMNS)
    path = f"{out_dir}/clean_readings.parquet"
    write_parquet(clean, path)
    written = spark.read.parquet(path)
    write_csv(written, f"{out_dir}/clean_readings.csv")
    dropped = count_rows(readings) - count_rows(written)
    write_json_record(spark, {"flags_added": FLAG_COLUMNS, "rows_dropped": dropped}, f"{out_dir}/changes.json")
    return written


def clean_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning job: flag readings, drop exact repeats, write readings and change log."""
    return run_clean_telemetry(spark, table_path(data_dir, "telemetry_readings"), f"{output_root(spark)}/clean")


CLEAN_TELEMETRY_SQL = "WITH " + base.CLEAN_SQL + "\nSELECT * FROM C"


def run_clean_billing(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Typed billing rows flagged, rows missing code and volume dropped, audited."""
    typed = drop_parse_marks(parse_billing(read_billing_raw(spark, source)))
    clean = cleaning.clean_billing_rows(typed).select(*BILLING_COLUMNS, *FLAG_COLUMNS)
    path = f"{out_dir}/clean_billing.parquet"
    write_parquet(clean, path)
    written = spark.read.parquet(path)
    write_csv(written, f"{out_dir}/clean_billing.csv")
    audit = cleaning.billing_cleaning_audit(typed).first().asDict()
    write_json_record(spark, audit, f"{out_dir}/clean_billing_audit.json")
    return written


def clean_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing cleaning job: coerce, flag, drop rows missing code and volume, audit."""
    return run_clean_billing(spark, table_path(data_dir, "billing_anomalies"), f"{output_root(spark)}/clean")


CLEAN_BILLING_SQL = "WITH " + base.BILLING_CLEAN_SQL + "\nSELECT * FROM BC"


def run_scan_csv(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """A CSV delivery of the billing extract as a typed table; the text of damaged records goes to a quarantine table."""
    write_parquet(scan_csv(spark, source, BILLING_SCHEMA), f"{out_dir}/records.parquet")
    records = spark.read.parquet(f"{out_dir}/records.parquet")
    whole = F.col("damaged_record").isNull()
    write_parquet(drop_parse_marks(parse_billing(records.filter(whole))), f"{out_dir}/billing.parquet")
    write_parquet(records.filter(~whole).select(F.col("damaged_record").alias("record")), f"{out_dir}/damaged_records.parquet")
    return spark.read.parquet(f"{out_dir}/billing.parquet")


def run_recover_billing_periods(spark: SparkSession, billing_source: str, telemetry_source: str, out_dir: str) -> DataFrame:
    """Billing rows with the period bounds that other layouts or telemetry give them, each with its source.

    Takes the extract as Parquet or CSV. Rows that still lack a bound are also written to a quarantine table.
    """
    found = consolidation.recover_bounds(read_billing_raw(spark, billing_source), read_readings(spark, telemetry_source))
    write_parquet(found, f"{out_dir}/billing_periods.parquet")
    written = spark.read.parquet(f"{out_dir}/billing_periods.parquet")
    write_parquet(written.filter(F.col("data_inici").isNull() | F.col("data_fi").isNull()), f"{out_dir}/periods_without_bounds.parquet")
    return written


def recover_billing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover period bounds written in another layout, or known from the same meter's telemetry."""
    return run_recover_billing_periods(spark, table_path(data_dir, "billing_anomalies"), table_path(data_dir, "telemetry_readings"),
                                       f"{output_root(spark)}/recovered")


RECOVER_BILLING_PERIODS_SQL = "WITH " + base.BILLING_SQL.strip().split("US, MUNICIPI")[0] + """DATA_INICI AS start_text, DATA_FI AS end_text
  FROM billing_anomalies),
D AS (SELECT *, CASE WHEN regexp_full_match(trim(start_text), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                     THEN try_strptime(trim(start_text), '%d/%m/%Y') END AS local_start,
                CASE WHEN regexp_full_match(trim(end_text), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                     THEN try_strptime(trim(end_text), '%d/%m/%Y') END AS local_end FROM BT),
K AS (SELECT *, coalesce(data_inici, local_start) AS s, coalesce(data_fi, local_end) AS e FROM D),
S AS (SELECT NUMEROSERIECONTADOR AS m, DATA_FI AS e, min(DATA_INICI) AS s FROM telemetry_readings GROUP BY ALL HAVING count(DISTINCT DATA_INICI) = 1),
E AS (SELECT NUMEROSERIECONTADOR AS m, DATA_INICI AS s, min(DATA_FI) AS e FROM telemetry_readings GROUP BY ALL HAVING count(DISTINCT DATA_FI) = 1)
SELECT polissa_id, num_serie_contador, coalesce(K.s, S.s) AS data_inici, coalesce(K.e, E.e) AS data_fi,
       CASE WHEN data_inici IS NOT NULL THEN 'iso' WHEN K.s IS NOT NULL THEN 'local' WHEN S.s IS NOT NULL THEN 'telemetry' END AS start_source,
       CASE WHEN data_fi IS NOT NULL THEN 'iso' WHEN K.e IS NOT NULL THEN 'local' WHEN E.e IS NOT NULL THEN 'telemetry' END AS end_source,
       consumption, codi_anomalia
FROM K LEFT JOIN S ON K.num_serie_contador = S.m AND K.e = S.e AND K.s IS NULL
       LEFT JOIN E ON K.num_serie_contador = E.m AND K.s = E.s AND K.e IS NULL"""


def run_consolidate_readings(spark: SparkSession, telemetry_source: str, sample_source: str, out_dir: str) -> DataFrame:
    """One reading for each meter and time from both exports, written as a table that a rerun replaces whole."""
    write_parquet(consolidation.consolidate(consolidation.delivered(read_telemetry_raw(spark, telemetry_source)),
                                            consolidation.delivered(read_sample_raw(spark, sample_source))), f"{out_dir}/readings.parquet")
    return spark.read.parquet(f"{out_dir}/readings.parquet")


def consolidate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last delivered telemetry reading of each meter and time; the older sample fills in times that telemetry lacks."""
    return run_consolidate_readings(spark, table_path(data_dir, "telemetry_readings"), table_path(data_dir, "sample_readings"),
                                    f"{output_root(spark)}/consolidated")


CONSOLIDATE_READINGS_SQL = """
WITH A AS (
  SELECT POLIZA_SUMINISTRO AS polissa_id, NUMEROSERIECONTADOR AS num_serie_contador,
         CASE WHEN NOT isnan(CONSUMO_REAL) THEN CONSUMO_REAL END AS consumption, FECHA_HORA AS datetime, CODI_ANOMALIA AS codi_anomalia,
         DATA_INICI AS data_inici, DATA_FI AS data_fi, 'telemetry' AS source, row_number() OVER () AS pos FROM telemetry_readings
  UNION ALL
  SELECT POLIZA_SUMINISTRO, NUMEROSERIECONTADOR, CASE WHEN NOT isnan(CONSUMO_REAL) THEN CONSUMO_REAL END,
         try_strptime(FECHA_HORA, '%Y-%m-%d %H:%M:%S'), CAST(CASE WHEN NOT isnan(CODI_ANOMALIA) THEN CODI_ANOMALIA END AS BIGINT),
         DATA_INICI, CAST(NULL AS TIMESTAMP), 'sample', row_number() OVER () FROM sample_readings),
D AS (SELECT * EXCLUDE (pos), min(pos) AS pos FROM A WHERE year(datetime) BETWEEN 2000 AND 2030 GROUP BY ALL)
SELECT polissa_id, num_serie_contador, consumption, datetime, codi_anomalia, data_inici, data_fi, source,
       count(*) OVER (PARTITION BY num_serie_contador, datetime, source) AS n_versions
FROM D QUALIFY row_number() OVER (PARTITION BY num_serie_contador, datetime ORDER BY source DESC, pos DESC) = 1"""


def run_convert_exports(spark: SparkSession, sources: dict[str, str], out_dir: str) -> DataFrame:
    """Each readable Parquet export to a CSV dataset with a header, then read
    back; unreadable inputs are skipped with a warning naming them."""
    rows = []
    for name, path in sources.items():
        try:
            df = spark.read.parquet(path)
            n_cols = len(df.columns)
            n_rows = count_rows(df)
        except Exception as exc:
            log.warning("skipping unreadable export %s (%s): %s", name, path, str(exc).splitlines()[0])
            continue
        target = f"{out_dir}/{name}.csv"
        write_csv(df, target)
        back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(target)
        rows.append((name, n_rows, n_cols, count_rows(back), len(back.columns)))
    return spark.createDataFrame(rows, "dataset string, parquet_rows bigint, parquet_columns int, "
                                       "csv_rows bigint, csv_columns int")


def convert_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the three exports to CSV and report both sides' shapes."""
    names = ["telemetry_readings", "sample_readings", "billing_anomalies"]
    return run_convert_exports(spark, {n: table_path(data_dir, n) for n in names}, f"{output_root(spark)}/csv")


CONVERT_EXPORTS_SQL = """
SELECT 'telemetry_readings' AS dataset, count(*) AS parquet_rows, 7 AS parquet_columns, count(*) AS csv_rows,
       7 AS csv_columns FROM telemetry_readings
UNION ALL SELECT 'sample_readings', count(*), 6, count(*), 6 FROM sample_readings
UNION ALL SELECT 'billing_anomalies', count(*), 11, count(*), 11 FROM billing_anomalies"""
