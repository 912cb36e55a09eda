"""Jobs over each meter's series, with SQL statements of the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators import series
from meterlens.plans import base
from meterlens.session import output_root
from meterlens.sources.readers import read_telemetry_raw, table_path
from meterlens.sources.writers import write_parquet

W = "WITH "
_S = ("PARTITION BY num_serie_contador ORDER BY datetime, consumption NULLS FIRST, codi_anomalia NULLS FIRST, "
      "data_inici, data_fi, polissa_id")


def _runs_sql(pred: str, min_length: int, totals: bool) -> str:
    extra = ", sum(consumption) AS total, min(consumption) AS min_value" if totals else ""
    return W + base.CLEAN_SQL + f""",
T AS (SELECT num_serie_contador, datetime, consumption, coalesce({pred}, false) AS inrun,
             sum(CASE WHEN coalesce({pred}, false) THEN 0 ELSE 1 END) OVER ({_S} ROWS UNBOUNDED PRECEDING) AS grp
      FROM C)
SELECT num_serie_contador, min(datetime) AS run_start, max(datetime) AS run_end, count(*) AS n_readings{extra}
FROM T WHERE inrun GROUP BY num_serie_contador, grp HAVING count(*) >= {min_length}"""


def zero_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive zero readings per meter."""
    return series.zero_streaks(base.cleaned(spark, data_dir), 1)


ZERO_STREAKS_SQL = _runs_sql("consumption = 0", 1, False)


def continuous_flow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of at least 24 consecutive positive readings (leak signature)."""
    return series.continuous_flow_runs(base.cleaned(spark, data_dir), 24)


CONTINUOUS_FLOW_RUNS_SQL = _runs_sql("consumption > 0", 24, True)


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages: missing hours between consecutive readings of each meter."""
    return series.reading_gaps(base.cleaned(spark, data_dir))


READING_GAPS_SQL = W + base.CLEAN_SQL + """,
H AS (SELECT DISTINCT num_serie_contador, datetime FROM C WHERE year(datetime) BETWEEN 2000 AND 2030),
P AS (SELECT num_serie_contador, lag(datetime) OVER (PARTITION BY num_serie_contador ORDER BY datetime) AS gap_start,
             datetime AS gap_end FROM H)
SELECT num_serie_contador, gap_start, gap_end, date_diff('hour', gap_start, gap_end) - 1 AS missing_hours
FROM P WHERE gap_start IS NOT NULL AND date_diff('hour', gap_start, gap_end) > 1"""


def time_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-meter sums and means over the last 6, 12 and 24 clock hours."""
    return series.time_rolling(base.cleaned(spark, data_dir))


def _time_rolling_sql() -> str:
    parts = []
    for h in (6, 12, 24):
        frame = (f"OVER (PARTITION BY num_serie_contador ORDER BY datetime "
                 f"RANGE BETWEEN INTERVAL '{h * 3600 * 1000000 - 1} microseconds' PRECEDING AND CURRENT ROW)")
        parts.append(f"sum(consumption) {frame} AS sum{h}h, avg(consumption) {frame} AS mean{h}h")
    return W + base.CLEAN_SQL + "\nSELECT num_serie_contador, datetime, consumption, " + ", ".join(parts) + " FROM C"


TIME_ROLLING_SQL = _time_rolling_sql()


def percent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative change of each reading against the meter's previous reading."""
    return series.percent_change(base.cleaned(spark, data_dir))


PERCENT_CHANGE_SQL = W + base.CLEAN_SQL + f""",
P AS (SELECT num_serie_contador, datetime, consumption, lag(consumption) OVER ({_S}) AS prev_consumption FROM C)
SELECT *, CASE WHEN prev_consumption = 0 THEN NULL ELSE (consumption - prev_consumption) / prev_consumption END
       AS pct_change FROM P"""


def smoothed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """24-reading moving average of non-missing readings per meter, zeros marked."""
    return series.smoothed_series(base.cleaned(spark, data_dir), 24)


SMOOTHED_SERIES_SQL = W + base.CLEAN_SQL + f"""
SELECT num_serie_contador, datetime, consumption,
       avg(consumption) OVER ({_S} ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS smooth24,
       consumption = 0 AS is_zero
FROM C WHERE consumption IS NOT NULL"""


def same_time_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter-hour beside the same hour seven days earlier."""
    return series.same_time_last_week(base.cleaned(spark, data_dir))


SAME_TIME_LAST_WEEK_SQL = W + base.CLEAN_SQL + """,
H AS (SELECT num_serie_contador, datetime, avg(consumption) AS consumption FROM C GROUP BY 1, 2)
SELECT a.num_serie_contador, a.datetime, a.consumption, b.consumption AS last_week,
       a.consumption - b.consumption AS diff_last_week
FROM H a LEFT JOIN H b ON a.num_serie_contador = b.num_serie_contador
                      AND b.datetime = a.datetime - INTERVAL 168 HOUR"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter, readings delivered more than 48 hours behind the meter's
    latest earlier delivery. File order is the delivery order."""
    raw = read_telemetry_raw(spark, table_path(data_dir, "telemetry_readings"))
    ordered = raw.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return series.late_arrivals(ordered)


def meter_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter handovers within each contract."""
    return series.meter_replacements(base.cleaned(spark, data_dir))


METER_REPLACEMENTS_SQL = W + base.CLEAN_SQL + """,
S AS (SELECT polissa_id, num_serie_contador, min(datetime) AS first_time, max(datetime) AS last_time
      FROM C WHERE year(datetime) BETWEEN 2000 AND 2030 GROUP BY 1, 2),
N AS (SELECT polissa_id, num_serie_contador AS old_meter, last_time AS old_last_time,
             lead(num_serie_contador) OVER (PARTITION BY polissa_id ORDER BY first_time, num_serie_contador) AS new_meter,
             lead(first_time) OVER (PARTITION BY polissa_id ORDER BY first_time, num_serie_contador) AS new_first_time
      FROM S)
SELECT polissa_id, old_meter, new_meter, old_last_time, new_first_time, new_first_time <= old_last_time AS overlap
FROM N WHERE new_meter IS NOT NULL"""


def conflicting_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter-hours delivered more than once with differing content."""
    return series.conflicting_repeats(base.cleaned(spark, data_dir))


CONFLICTING_REPEATS_SQL = W + base.CLEAN_SQL + """
SELECT num_serie_contador, datetime, count(*) AS n_versions,
       count(DISTINCT consumption) + max(CASE WHEN consumption IS NULL THEN 1 ELSE 0 END) AS n_values,
       min(consumption) AS min_value, max(consumption) AS max_value
FROM C GROUP BY 1, 2 HAVING count(*) >= 2"""


def period_bounds_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings outside their billing period or in a period of implausible
    length, written to a quarantine table."""
    bad = series.period_bounds_check(base.readings(spark, data_dir))
    path = f"{output_root(spark)}/quarantine/period_bounds.parquet"
    write_parquet(bad, path)
    return spark.read.parquet(path)


PERIOD_BOUNDS_CHECK_SQL = W + base.READINGS_SQL + """,
X AS (SELECT *, coalesce(datetime < data_inici OR datetime >= data_fi, false) AS outside_period,
             coalesce(date_diff('microsecond', data_inici, data_fi) / 3600000000.0 < 1392
                      OR date_diff('microsecond', data_inici, data_fi) / 3600000000.0 > 1488, false) AS bad_length
      FROM R)
SELECT * FROM X WHERE outside_period OR bad_length"""


def billing_telemetry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each billed period's volume against the telemetry metered in it."""
    return series.reconcile_billing(base.billing(spark, data_dir), base.cleaned(spark, data_dir))


BILLING_TELEMETRY_RECONCILIATION_SQL = W + base.CLEAN_SQL + ",\n" + base.BILLING_SQL.strip() + """,
P AS (SELECT num_serie_contador, data_inici, data_fi, max(consumption) AS billed FROM B
      WHERE data_inici IS NOT NULL AND data_fi IS NOT NULL GROUP BY 1, 2, 3),
H AS (SELECT num_serie_contador, datetime, avg(consumption) AS v FROM C GROUP BY 1, 2),
M AS (SELECT P.num_serie_contador, P.data_inici, P.data_fi, sum(v) AS metered, count(*) AS n_hours
      FROM P JOIN H ON P.num_serie_contador = H.num_serie_contador
                   AND H.datetime >= P.data_inici AND H.datetime < P.data_fi GROUP BY 1, 2, 3)
SELECT P.num_serie_contador, P.data_inici, P.data_fi, billed, metered, coalesce(n_hours, 0) AS n_hours,
       billed - metered AS diff
FROM P LEFT JOIN M ON P.num_serie_contador = M.num_serie_contador AND P.data_inici = M.data_inici
                  AND P.data_fi = M.data_fi"""
