"""Jobs on the history of meters and contracts, with SQL statements of the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators import habits, histories
from meterlens.plans import base, series_jobs
from meterlens.session import output_root
from meterlens.sources.readers import read_codes, read_telemetry_raw, table_path
from meterlens.sources.writers import write_parquet

W = "WITH "


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly history per meter, showing faulty meters that still await replacement."""
    return histories.anomaly_episodes(base.cleaned(spark, data_dir), read_codes(spark, table_path(data_dir, "anomaly_codes")))


ANOMALY_EPISODES_SQL = W + base.CLEAN_SQL + """,
N AS (SELECT num_serie_contador, data_inici, data_fi, codi_anomalia AS code, count(*) AS n FROM C GROUP BY ALL),
P AS (SELECT num_serie_contador, data_inici, data_fi, sum(n) AS n_readings,
             first(code ORDER BY code IS NULL, n DESC, code) AS code FROM N GROUP BY ALL),
M AS (SELECT *, row_number() OVER T = count(*) OVER (PARTITION BY num_serie_contador) AS is_last,
             CASE WHEN lag(code) OVER T = code AND lag(data_fi) OVER T = data_inici THEN 0 ELSE 1 END AS opens
      FROM P WINDOW T AS (PARTITION BY num_serie_contador ORDER BY data_inici, data_fi)),
E AS (SELECT *, sum(opens) OVER (PARTITION BY num_serie_contador ORDER BY data_inici, data_fi ROWS UNBOUNDED PRECEDING) AS episode FROM M)
SELECT num_serie_contador, min(data_inici) AS episode_start, last(data_fi ORDER BY data_inici, data_fi) AS episode_end, E.code AS codi_anomalia,
       any_value(description) AS description, any_value(family) AS family, count(*) AS n_periods, sum(n_readings) AS n_readings,
       bool_or(is_last) AS is_open
FROM E LEFT JOIN anomaly_codes USING (code) WHERE E.code <> 0 GROUP BY num_serie_contador, episode, E.code"""


def contract_leak_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts and meters with unbroken flow in two adjoining billing periods, for field inspection."""
    return histories.leak_alerts(base.cleaned(spark, data_dir))


CONTRACT_LEAK_ALERTS_SQL = W + base.CLEAN_SQL + """,
T AS (SELECT *, sum(CASE WHEN consumption > 0 THEN 0 ELSE 1 END) OVER (
               PARTITION BY polissa_id, num_serie_contador, data_inici, data_fi ORDER BY datetime, consumption NULLS FIRST ROWS UNBOUNDED PRECEDING) AS run
      FROM C WHERE datetime >= data_inici AND datetime < data_fi),
LR AS (SELECT polissa_id, num_serie_contador, data_inici, data_fi, count(*) AS n, min(consumption) AS least
      FROM T WHERE consumption > 0 GROUP BY polissa_id, num_serie_contador, data_inici, data_fi, run HAVING count(*) >= 24),
P AS (SELECT polissa_id, num_serie_contador, data_inici, data_fi, max(n) AS n, min(least) AS least FROM LR GROUP BY ALL)
SELECT polissa_id, num_serie_contador, count(*) AS n_periods, min(data_inici) AS first_start, max(data_fi) AS last_end,
       max(n) AS longest_run, min(least) AS min_flow
FROM P WHERE EXISTS (SELECT 1 FROM P Q WHERE Q.polissa_id = P.polissa_id AND Q.num_serie_contador = P.num_serie_contador
                                         AND (Q.data_inici = P.data_fi OR Q.data_fi = P.data_inici))
GROUP BY polissa_id, num_serie_contador"""


def meter_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per meter with its outages, late deliveries, conflicts and clock errors, worst first."""
    raw = read_telemetry_raw(spark, table_path(data_dir, "telemetry_readings"))
    ordered = raw.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return histories.meter_health(ordered, base.cleaned(spark, data_dir))


METER_HEALTH_REPORT_SQL = W + base.CLEAN_SQL + f""",
G AS (SELECT num_serie_contador, sum(missing_hours) AS missing_hours FROM ({series_jobs.READING_GAPS_SQL}) GROUP BY 1),
K AS (SELECT num_serie_contador, count(*) AS n_conflicts FROM ({series_jobs.CONFLICTING_REPEATS_SQL}) GROUP BY 1),
O AS (SELECT *, row_number() OVER () AS pos FROM telemetry_readings),
L AS (SELECT NUMEROSERIECONTADOR AS num_serie_contador, FECHA_HORA AS t,
             max(CASE WHEN FECHA_HORA BETWEEN '2000-01-01' AND '2027-01-01' THEN FECHA_HORA END) OVER (
               PARTITION BY NUMEROSERIECONTADOR ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM O),
D AS (SELECT num_serie_contador, count(DISTINCT t) AS n_hours, count(*) FILTER (latest - t > INTERVAL 48 HOUR) AS n_late,
             count(*) FILTER (t < '2000-01-01' OR t > '2027-01-01') AS n_clock_errors FROM L GROUP BY 1),
J AS (SELECT num_serie_contador, n_hours, coalesce(missing_hours, 0) AS missing_hours, n_late, coalesce(n_conflicts, 0) AS n_conflicts, n_clock_errors
      FROM D LEFT JOIN G USING (num_serie_contador) LEFT JOIN K USING (num_serie_contador)),
S AS (SELECT *, (missing_hours + n_late + n_conflicts + n_clock_errors) / (n_hours + missing_hours) AS severity FROM J)
SELECT *, row_number() OVER (ORDER BY severity DESC, num_serie_contador) AS rank FROM S"""


def daily_use_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter days whose use departs from the meter's own preceding four weeks."""
    return histories.daily_deviations(base.cleaned(spark, data_dir))


DAILY_USE_DEVIATIONS_SQL = W + base.CLEAN_SQL + """,
H AS (SELECT num_serie_contador, datetime, avg(consumption) AS x FROM C WHERE year(datetime) BETWEEN 2000 AND 2030 GROUP BY 1, 2),
U AS (SELECT num_serie_contador, CAST(datetime AS DATE) AS day, avg(x) AS mean_use FROM H WHERE x IS NOT NULL GROUP BY 1, 2),
B AS (SELECT *, count(*) OVER V AS n_days, avg(mean_use) OVER V AS m, stddev_samp(mean_use) OVER V AS s, min(mean_use) OVER V AS lo, max(mean_use) OVER V AS hi
      FROM U WINDOW V AS (PARTITION BY num_serie_contador ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)),
J AS (SELECT num_serie_contador, day, mean_use, n_days, CASE WHEN n_days >= 7 THEN m END AS usual,
             CASE WHEN n_days >= 7 THEN CASE WHEN lo = hi THEN 0 ELSE s END END AS spread FROM B)
SELECT *, coalesce(abs(mean_use - usual) > 5 * spread + 0.00001, false) AS is_alert FROM J"""


def fill_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken hourly series per meter, each filled hour marked with where its value comes from."""
    return histories.fill_missing(base.cleaned(spark, data_dir))


FILL_MISSING_READINGS_SQL = W + base.CLEAN_SQL + """,
H AS (SELECT num_serie_contador, date_trunc('hour', datetime) AS h, avg(consumption) FILTER (consumption >= 0) AS x
      FROM C WHERE year(datetime) BETWEEN 2000 AND 2030 GROUP BY 1, 2),
S AS (SELECT num_serie_contador, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM H GROUP BY 1),
F AS (SELECT S.num_serie_contador, S.h, x FROM S LEFT JOIN H ON S.num_serie_contador = H.num_serie_contador AND S.h = H.h),
M AS (SELECT num_serie_contador, median(x) AS m FROM H GROUP BY 1),
D AS (SELECT num_serie_contador, hour(h) AS hod, median(x) AS m FROM H GROUP BY 1, 2),
G AS (SELECT *, count(x) OVER (PARTITION BY num_serie_contador ORDER BY h) AS g FROM F)
SELECT G.num_serie_contador, G.h AS datetime, coalesce(x, D.m, M.m) AS consumption,
       CASE WHEN x IS NOT NULL THEN 'read' WHEN D.m IS NOT NULL THEN 'hour' WHEN M.m IS NOT NULL THEN 'meter' END AS source,
       CASE WHEN x IS NULL THEN count(*) FILTER (x IS NULL) OVER (PARTITION BY G.num_serie_contador, g) ELSE 0 END AS gap_hours
FROM G LEFT JOIN M USING (num_serie_contador) LEFT JOIN D ON D.num_serie_contador = G.num_serie_contador AND D.hod = hour(G.h)"""


def peer_consumption_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts billed far more per day than others of their use class."""
    return histories.peer_outliers(base.billing(spark, data_dir))


PEER_CONSUMPTION_OUTLIERS_SQL = W + base.BILLING_SQL + """,
D AS (SELECT DISTINCT * REPLACE (upper(trim(polissa_id)) AS polissa_id, upper(trim(US)) AS US) FROM B),
U AS (SELECT polissa_id, sum(consumption) / sum(date_diff('second', data_inici, data_fi) / 86400.0) AS daily_volume
      FROM D WHERE data_fi > data_inici AND consumption >= 0 GROUP BY 1),
N AS (SELECT polissa_id, US, count(*) AS n FROM D WHERE US IS NOT NULL GROUP BY 1, 2),
K AS (SELECT polissa_id, first(US ORDER BY n DESC, US) AS use_class FROM N GROUP BY 1),
P AS (SELECT polissa_id, use_class, daily_volume FROM U LEFT JOIN K USING (polissa_id)),
Q AS (SELECT use_class, count(*) AS n_peers, quantile_cont(daily_volume, 0.25) AS peer_q1, quantile_cont(daily_volume, 0.5) AS peer_median,
             quantile_cont(daily_volume, 0.75) AS peer_q3 FROM P GROUP BY 1)
SELECT polissa_id, P.use_class, daily_volume, n_peers, peer_q1, peer_median, peer_q3, daily_volume > peer_q3 + 1.5 * (peer_q3 - peer_q1) AS is_high
FROM P JOIN Q ON P.use_class IS NOT DISTINCT FROM Q.use_class"""


def inspection_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ranked list of meters for field inspection, from signs of leaks, open faults and unusually high billing."""
    return histories.inspection_worklist(base.cleaned(spark, data_dir), contract_leak_alerts(spark, data_dir), anomaly_episodes(spark, data_dir),
                                         peer_consumption_outliers(spark, data_dir))


INSPECTION_WORKLIST_SQL = W + base.CLEAN_SQL + f""",
LEAKS AS ({CONTRACT_LEAK_ALERTS_SQL}), EPISODES AS ({ANOMALY_EPISODES_SQL}), PEERS AS ({PEER_CONSUMPTION_OUTLIERS_SQL}),
SEEN AS (SELECT polissa_id, num_serie_contador, max(datetime) FILTER (year(datetime) BETWEEN 2000 AND 2030) AS last_reading FROM C GROUP BY ALL),
SIGNS AS (SELECT SEEN.*, (SELECT first_start FROM LEAKS L WHERE L.polissa_id = SEEN.polissa_id AND L.num_serie_contador = SEEN.num_serie_contador) AS leak_since,
                 (SELECT max(episode_start) FROM EPISODES E WHERE E.num_serie_contador = SEEN.num_serie_contador AND is_open AND codi_anomalia = 32768) AS fault_since,
                 upper(trim(polissa_id)) IN (SELECT polissa_id FROM PEERS WHERE is_high) AS is_high_use FROM SEEN),
N AS (SELECT *, (leak_since IS NOT NULL)::INT + (fault_since IS NOT NULL)::INT + is_high_use::INT AS n_signs FROM SIGNS)
SELECT polissa_id, num_serie_contador, leak_since, fault_since, is_high_use, n_signs, last_reading,
       row_number() OVER (ORDER BY n_signs DESC, last_reading DESC NULLS LAST, polissa_id, num_serie_contador) AS rank
FROM N WHERE n_signs > 0"""


def cluster_use_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters grouped by when in the day they draw water, so that each can be compared with meters of like habits."""
    path = f"{output_root(spark)}/use_profiles.parquet"
    write_parquet(habits.hourly_profiles(base.cleaned(spark, data_dir)), path)
    return habits.cluster_profiles(spark.read.parquet(path))
