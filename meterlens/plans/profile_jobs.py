"""Profiling and summary jobs over a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; each
``*_SQL`` constant states the same result in SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators import cleaning, profiling, summaries
from meterlens.operators.features import entity_features as _entity_features
from meterlens.plans import base
from meterlens.sources.readers import table_path
from meterlens.session import output_root
from meterlens.sources.schema import CLEAN_COLUMNS
from meterlens.sources.writers import write_json_record, write_parquet

W = "WITH "


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, time span and distinct contracts and meters of the raw readings."""
    return profiling.dataset_overview(base.readings(spark, data_dir))


DATASET_OVERVIEW_SQL = W + base.READINGS_SQL + """
SELECT count(*) AS n_rows, 7 AS n_columns, min(datetime) AS first_time, max(datetime) AS last_time,
       date_sub('day', min(datetime), max(datetime)) AS span_days,
       count(DISTINCT polissa_id) AS n_contracts, count(DISTINCT num_serie_contador) AS n_meters
FROM R"""


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five contracts and five meters with the most readings."""
    return profiling.top_entities(base.readings(spark, data_dir), 5)


TOP_ENTITIES_SQL = W + base.READINGS_SQL + """,
T AS (SELECT count(*) AS total FROM R),
CC AS (SELECT 'contract' AS level, polissa_id AS id, count(*) AS n FROM R GROUP BY polissa_id),
MC AS (SELECT 'meter' AS level, num_serie_contador AS id, count(*) AS n FROM R GROUP BY num_serie_contador),
A AS (SELECT *, row_number() OVER (PARTITION BY level ORDER BY n DESC, id) AS rank FROM (SELECT * FROM CC UNION ALL SELECT * FROM MC))
SELECT level, rank, id, n, 100.0 * n / total AS pct FROM A, T WHERE rank <= 5"""


def missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of missing values in every column of the raw readings."""
    return profiling.missingness(base.readings(spark, data_dir))


MISSINGNESS_SQL = W + base.READINGS_SQL + """
SELECT "column", n_missing, n_missing / total AS na_ratio FROM (
  SELECT count(*) AS total,
         count(*) - count(polissa_id) AS polissa_id, count(*) - count(num_serie_contador) AS num_serie_contador,
         count(*) - count(consumption) AS consumption, count(*) - count(datetime) AS datetime,
         count(*) - count(codi_anomalia) AS codi_anomalia, count(*) - count(data_inici) AS data_inici,
         count(*) - count(data_fi) AS data_fi FROM R)
UNPIVOT (n_missing FOR "column" IN (polissa_id, num_serie_contador, consumption, datetime, codi_anomalia,
                                  data_inici, data_fi))"""


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats, and extra readings of the same meter-hour."""
    return profiling.duplicate_count(base.readings(spark, data_dir))


DUPLICATE_COUNT_SQL = W + base.READINGS_SQL + """
SELECT count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM R)) AS n_duplicates,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT num_serie_contador, datetime FROM R)) AS n_extra_meter_hour
FROM R"""


def value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range, percentiles and negative and zero counts of hourly consumption."""
    return profiling.value_range(base.readings(spark, data_dir))


VALUE_RANGE_SQL = W + base.READINGS_SQL + """
SELECT min(consumption) AS min_value, quantile_cont(consumption, 0.01) AS p01,
       quantile_cont(consumption, 0.5) AS median, quantile_cont(consumption, 0.99) AS p99,
       max(consumption) AS max_value, count_if(consumption < 0) AS n_negative, count_if(consumption = 0) AS n_zero,
       min(consumption) FILTER (WHERE consumption < 0) AS neg_min,
       max(consumption) FILTER (WHERE consumption < 0) AS neg_max
FROM R"""


def timestamp_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings dated after 2027-01-01 or before 2000-01-01."""
    return profiling.timestamp_sanity(base.readings(spark, data_dir))


TIMESTAMP_SANITY_SQL = W + base.READINGS_SQL + """
SELECT count_if(datetime > TIMESTAMP '2027-01-01 00:00:00') AS n_future,
       count_if(datetime < TIMESTAMP '2000-01-01 00:00:00') AS n_before_2000,
       TIMESTAMP '2027-01-01 00:00:00' AS as_of
FROM R"""


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than five standard deviations from the global mean."""
    return profiling.zscore_outliers(base.readings(spark, data_dir))


ZSCORE_OUTLIERS_SQL = W + base.READINGS_SQL + """,
S AS (SELECT count(consumption) AS n_valid, avg(consumption) AS mean, stddev_samp(consumption) AS std FROM R)
SELECT n_valid, mean, std,
       count_if(CASE WHEN std > 0 THEN abs(consumption - mean) / std > 5 ELSE false END) AS n_outliers,
       max(CASE WHEN std > 0 THEN abs(consumption - mean) / std END) AS max_abs_z
FROM R, S GROUP BY n_valid, mean, std"""


def percentile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings above the 99th percentile of all and of positive values."""
    return profiling.percentile_outliers(base.readings(spark, data_dir))


PERCENTILE_OUTLIERS_SQL = W + base.READINGS_SQL + """,
P AS (SELECT quantile_cont(consumption, 0.99) AS p99_all,
             quantile_cont(consumption, 0.99) FILTER (WHERE consumption > 0) AS p99_positive FROM R)
SELECT p99_all, count_if(consumption > p99_all) AS n_above_all, p99_positive,
       count_if(consumption > 0 AND consumption > p99_positive) AS n_above_positive
FROM R, P GROUP BY p99_all, p99_positive"""


def code_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each anomaly code, NULL included, with its share of all readings."""
    return profiling.value_distribution(base.readings(spark, data_dir), "codi_anomalia", dropna=False)


CODE_DISTRIBUTION_SQL = W + base.READINGS_SQL + """
SELECT codi_anomalia, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM R GROUP BY codi_anomalia"""


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent values of every text column of the billing extract."""
    return profiling.top_categories(base.billing_raw(spark, data_dir), k=20)


def _top_categories_sql() -> str:
    from meterlens.sources.schema import BILLING_TEXT_COLUMNS
    parts = " UNION ALL ".join(f"SELECT '{c}' AS \"column\", {c} AS value FROM billing_anomalies"
                               for c in BILLING_TEXT_COLUMNS)
    return f"""WITH L AS ({parts}),
G AS (SELECT "column", value, count(*) AS n FROM L GROUP BY "column", value),
K AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value ASC NULLS LAST) AS rank FROM G)
SELECT "column", rank, value, n FROM K WHERE rank <= 20"""


TOP_CATEGORIES_SQL = _top_categories_sql()


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, deviation, min, quartiles and max of the numeric cleaned columns."""
    return profiling.numeric_describe(base.cleaned(spark, data_dir), ["consumption", "codi_anomalia"])


NUMERIC_DESCRIBE_SQL = W + base.CLEAN_SQL + """,
L AS (SELECT 'consumption' AS "column", consumption AS value FROM C
      UNION ALL SELECT 'codi_anomalia', CAST(codi_anomalia AS DOUBLE) FROM C)
SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM L GROUP BY 1"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog of the feature table's columns with non-NULL and distinct counts."""
    return profiling.column_profile(base.features(spark, data_dir), CLEAN_COLUMNS)


def compare_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older sample export against the telemetry export, column by column."""
    return profiling.compare_datasets(*(spark.read.parquet(table_path(data_dir, name)) for name in ("sample_readings", "telemetry_readings")))


def id_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract and meter ids shared by the sample and telemetry exports."""
    return profiling.id_overlap(base.sample_raw(spark, data_dir), base.telemetry_raw(spark, data_dir),
                                ["POLIZA_SUMINISTRO", "NUMEROSERIECONTADOR"])


ID_OVERLAP_SQL = """
SELECT 'POLIZA_SUMINISTRO' AS id_column,
       (SELECT count(DISTINCT POLIZA_SUMINISTRO) FROM sample_readings) AS n_a,
       (SELECT count(DISTINCT POLIZA_SUMINISTRO) FROM telemetry_readings) AS n_b,
       (SELECT count(*) FROM (SELECT POLIZA_SUMINISTRO FROM sample_readings WHERE POLIZA_SUMINISTRO IS NOT NULL
                              INTERSECT SELECT POLIZA_SUMINISTRO FROM telemetry_readings)) AS n_both
UNION ALL
SELECT 'NUMEROSERIECONTADOR',
       (SELECT count(DISTINCT NUMEROSERIECONTADOR) FROM sample_readings),
       (SELECT count(DISTINCT NUMEROSERIECONTADOR) FROM telemetry_readings),
       (SELECT count(*) FROM (SELECT NUMEROSERIECONTADOR FROM sample_readings WHERE NUMEROSERIECONTADOR IS NOT NULL
                              INTERSECT SELECT NUMEROSERIECONTADOR FROM telemetry_readings))"""


def approx_consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quantiles of hourly consumption, rank error at most 0.1% of n."""
    return profiling.approx_quantiles(base.readings(spark, data_dir), relative_error=0.001)


def approx_distinct_meters_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog count of reporting meters per calendar month."""
    return profiling.approx_distinct_by_month(base.readings(spark, data_dir))


def approx_entity_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch median of hourly consumption per contract."""
    return profiling.approx_group_medians(base.readings(spark, data_dir))


def entity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-contract profile of the raw readings."""
    return summaries.entity_summary(base.readings(spark, data_dir))


ENTITY_SUMMARY_SQL = W + base.READINGS_SQL + """,
CODES AS (SELECT polissa_id, codi_anomalia, row_number() OVER (PARTITION BY polissa_id ORDER BY count(*) DESC,
          codi_anomalia) AS r FROM R WHERE codi_anomalia IS NOT NULL GROUP BY polissa_id, codi_anomalia),
G AS (SELECT polissa_id, count(*) AS n_rows, count(consumption) AS n_valid, avg(consumption) AS mean,
             quantile_cont(consumption, 0.5) AS median, stddev_samp(consumption) AS std,
             min(consumption) AS min_value, max(consumption) AS max_value,
             count_if(consumption = 0) AS n_zero, count_if(consumption < 0) AS n_negative,
             min(datetime) AS first_time, max(datetime) AS last_time, count(DISTINCT codi_anomalia) AS n_codes
      FROM R GROUP BY polissa_id HAVING count(consumption) > 0)
SELECT G.polissa_id, n_rows, n_valid, n_rows - n_valid AS n_missing, 100.0 * (n_rows - n_valid) / n_rows AS missing_pct,
       mean, median, std, min_value, max_value, n_zero, n_negative, 100.0 * n_zero / n_valid AS zero_pct,
       100.0 * n_negative / n_valid AS negative_pct, first_time, last_time,
       date_sub('day', first_time, last_time) AS span_days, n_codes, CODES.codi_anomalia AS top_code
FROM G LEFT JOIN CODES ON G.polissa_id = CODES.polissa_id AND CODES.r = 1"""


def entity_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-contract missing count and rate, completeness and zero count."""
    return summaries.entity_completeness(base.readings(spark, data_dir))


ENTITY_COMPLETENESS_SQL = W + base.READINGS_SQL + """
SELECT polissa_id, count(*) AS n_rows, count(*) - count(consumption) AS n_missing,
       (count(*) - count(consumption)) / count(*) AS missing_rate,
       100.0 * (1 - (count(*) - count(consumption)) / count(*)) AS completeness_pct,
       coalesce(count_if(consumption = 0), 0) AS n_zero
FROM R GROUP BY polissa_id"""


def entity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total consumption per contract with the five largest and smallest marked."""
    return summaries.entity_totals(base.readings(spark, data_dir), k=5)


ENTITY_TOTALS_SQL = W + base.READINGS_SQL + """,
T AS (SELECT polissa_id, coalesce(sum(consumption), 0) AS total FROM R GROUP BY polissa_id),
K AS (SELECT *, row_number() OVER (ORDER BY total DESC, polissa_id) AS rt,
             row_number() OVER (ORDER BY total ASC, polissa_id) AS rb FROM T)
SELECT polissa_id, total, CASE WHEN rt <= 5 THEN 'top' WHEN rb <= 5 THEN 'bottom' END AS band FROM K"""


def best_covered_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract with the lowest missing share among those with positive use."""
    return summaries.best_covered_entity(base.readings(spark, data_dir))


BEST_COVERED_ENTITY_SQL = W + base.READINGS_SQL + """,
G AS (SELECT polissa_id, (count(*) - count(consumption)) / count(*) AS missing_ratio,
             coalesce(sum(consumption), 0) AS total FROM R GROUP BY polissa_id)
SELECT polissa_id, missing_ratio, total FROM G
ORDER BY CASE WHEN total > 0 THEN 0 ELSE 1 END, CASE WHEN total > 0 THEN missing_ratio END NULLS LAST, polissa_id
LIMIT 1"""


def coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per calendar year."""
    return summaries.coverage_by_year(base.readings(spark, data_dir))


COVERAGE_BY_YEAR_SQL = W + base.READINGS_SQL + """
SELECT CAST(year(datetime) AS INTEGER) AS year, count(*) AS n_records FROM R GROUP BY 1"""


def monthly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per calendar month with low months marked."""
    return summaries.monthly_availability(base.readings(spark, data_dir))


MONTHLY_AVAILABILITY_SQL = W + base.READINGS_SQL + """,
M AS (SELECT strftime(datetime, '%Y-%m') AS month, count(*) AS n FROM R GROUP BY 1)
SELECT month, n, n < 0.8 * avg(n) OVER () AS is_low FROM M"""


def billing_monthly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing rows per issue month and year with low months marked."""
    return summaries.billing_monthly_availability(base.billing(spark, data_dir))


BILLING_MONTHLY_AVAILABILITY_SQL = W + base.BILLING_SQL + """,
M AS (SELECT strftime(date, '%Y-%m') AS month, CAST(year(date) AS INTEGER) AS year, count(*) AS n
      FROM B WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT month, year, n, sum(n) OVER (PARTITION BY year) AS year_total, n < 0.8 * avg(n) OVER () AS is_low FROM M"""


def consumption_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of consumption, over all valid and over positive values."""
    r = base.readings(spark, data_dir).select("consumption")
    return summaries.histogram(r, bins=50, scope="all").unionByName(summaries.histogram(r, bins=50, scope="positive"))


CONSUMPTION_HISTOGRAM_SQL = W + base.READINGS_SQL + """,
V AS (SELECT 'all' AS scope, consumption AS x FROM R WHERE consumption IS NOT NULL
      UNION ALL SELECT 'positive', consumption FROM R WHERE consumption > 0),
LH AS (SELECT scope, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50 AS w FROM V GROUP BY scope),
BINS AS (SELECT scope, lo, hi, w, b FROM LH, range(1, 51) t(b) WHERE lo < hi
         UNION ALL SELECT scope, lo, hi, w, 1 FROM LH WHERE lo = hi),
C AS (SELECT V.scope, CASE WHEN lo = hi THEN 1 ELSE least(CAST(floor((x - lo) / w) AS BIGINT) + 1, 50) END AS b,
             count(*) AS n FROM V JOIN LH USING (scope) GROUP BY 1, 2)
SELECT BINS.scope, CAST(BINS.b AS INTEGER) AS bin,
       CASE WHEN lo = hi THEN lo ELSE lo + (BINS.b - 1) * w END AS bin_lo,
       CASE WHEN lo = hi THEN hi ELSE lo + BINS.b * w END AS bin_hi, coalesce(n, 0) AS n
FROM BINS LEFT JOIN C ON BINS.scope = C.scope AND BINS.b = C.b"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-contract box-plot figures of positive consumption."""
    return summaries.box_stats(base.readings(spark, data_dir))


BOX_STATS_SQL = W + base.READINGS_SQL + """,
P AS (SELECT polissa_id, consumption AS x FROM R WHERE consumption > 0),
Q AS (SELECT polissa_id, count(*) AS n_positive, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM P GROUP BY polissa_id)
SELECT Q.polissa_id, n_positive, q1, median, q3, q3 - q1 AS iqr,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       count_if(x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM Q JOIN P USING (polissa_id) GROUP BY Q.polissa_id, n_positive, q1, median, q3"""


def random_reading_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable random sample of up to 1,000 readings, missing values dropped after drawing."""
    return summaries.random_sample(base.readings(spark, data_dir), n=1000, seed=42)


def contract_meter_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contract and meter pairing with its reading span."""
    return summaries.contract_meter_links(base.readings(spark, data_dir))


CONTRACT_METER_LINKS_SQL = W + base.READINGS_SQL + """,
P AS (SELECT polissa_id, num_serie_contador, count(*) AS n_rows, min(datetime) AS first_time,
             max(datetime) AS last_time FROM R GROUP BY 1, 2)
SELECT *, count(*) OVER (PARTITION BY polissa_id) AS meters_of_contract,
       count(*) OVER (PARTITION BY num_serie_contador) AS contracts_of_meter FROM P"""


def entity_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common use class and municipality per contract of the billing extract."""
    return summaries.entity_mode(base.billing_clean(spark, data_dir))


ENTITY_MODE_SQL = W + base.BILLING_CLEAN_SQL + """,
U AS (SELECT polissa_id, US, row_number() OVER (PARTITION BY polissa_id ORDER BY count(*) DESC, US) AS r
      FROM BC WHERE US IS NOT NULL GROUP BY 1, 2),
M AS (SELECT polissa_id, MUNICIPI, row_number() OVER (PARTITION BY polissa_id ORDER BY count(*) DESC, MUNICIPI) AS r
      FROM BC WHERE MUNICIPI IS NOT NULL GROUP BY 1, 2),
G AS (SELECT polissa_id, count(*) AS n_rows FROM BC GROUP BY 1)
SELECT G.polissa_id, U.US AS us_mode, M.MUNICIPI AS municipi_mode, n_rows
FROM G LEFT JOIN U ON G.polissa_id = U.polissa_id AND U.r = 1
       LEFT JOIN M ON G.polissa_id = M.polissa_id AND M.r = 1"""


def entity_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-contract alert threshold at its own 99th percentile, with readings above it."""
    return summaries.entity_thresholds(base.cleaned(spark, data_dir))


ENTITY_THRESHOLDS_SQL = W + base.CLEAN_SQL + """,
T AS (SELECT polissa_id, quantile_cont(consumption, 0.99) AS threshold, count(consumption) AS n_valid
      FROM C GROUP BY 1 HAVING count(consumption) > 0)
SELECT T.polissa_id, threshold, n_valid, count_if(consumption > threshold) AS n_alerts,
       min(datetime) FILTER (WHERE consumption > threshold) AS first_alert
FROM T JOIN C USING (polissa_id) GROUP BY T.polissa_id, threshold, n_valid"""


def season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption per contract and season."""
    return summaries.season_profile(base.cleaned(spark, data_dir))


SEASON_PROFILE_SQL = W + base.CLEAN_SQL + """
SELECT polissa_id, CASE WHEN month(datetime) IN (12, 1, 2) THEN 'winter' WHEN month(datetime) IN (3, 4, 5) THEN 'spring'
                        WHEN month(datetime) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
       count(*) AS n_rows, count(consumption) AS n_valid, coalesce(sum(consumption), 0) AS total,
       avg(consumption) AS mean
FROM C GROUP BY 1, 2"""


def hourly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean consumption per meter and hour of day."""
    return summaries.hourly_baseline(base.cleaned(spark, data_dir))


HOURLY_BASELINE_SQL = W + base.CLEAN_SQL + """
SELECT num_serie_contador, CAST(hour(datetime) AS INTEGER) AS hour, count(consumption) AS n_valid,
       avg(consumption) AS mean_consumption FROM C GROUP BY 1, 2"""


def weekday_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily consumption per meter and weekday."""
    return summaries.weekday_baseline(base.cleaned(spark, data_dir))


WEEKDAY_BASELINE_SQL = W + base.CLEAN_SQL + """,
D AS (SELECT num_serie_contador, CAST(datetime AS DATE) AS day, sum(consumption) AS total
      FROM C GROUP BY 1, 2 HAVING count(consumption) > 0)
SELECT num_serie_contador, CAST(isodow(day) - 1 AS INTEGER) AS weekday, count(*) AS n_days, avg(total) AS mean_daily
FROM D GROUP BY 1, 2"""


def negatives_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings with negative consumption treated as missing."""
    return cleaning.negatives_to_null(base.readings(spark, data_dir))


NEGATIVES_TO_NULL_SQL = W + base.READINGS_SQL + """
SELECT polissa_id, num_serie_contador, CASE WHEN consumption < 0 THEN NULL ELSE consumption END AS consumption,
       datetime, codi_anomalia, data_inici, data_fi FROM R"""


def reading_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both label rules side by side per code value."""
    return cleaning.reading_labels(base.cleaned(spark, data_dir))


READING_LABELS_SQL = W + base.CLEAN_SQL + """
SELECT codi_anomalia, count(*) AS n_rows,
       CAST(coalesce(codi_anomalia IN (32768, 163840), false) AS INTEGER) AS y_known,
       CAST(coalesce(codi_anomalia <> 0, false) AS INTEGER) AS y_any
FROM C GROUP BY codi_anomalia"""


def entity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract features from the cleaned billing extract with the any-code label."""
    return _entity_features(base.billing_clean(spark, data_dir))


ENTITY_FEATURES_SQL = W + base.BILLING_CLEAN_SQL + """
SELECT polissa_id, avg(consumption) AS consumption_mean, stddev_samp(consumption) AS consumption_std,
       min(consumption) AS consumption_min, max(consumption) AS consumption_max,
       max(CAST(coalesce(codi_anomalia <> 0, false) AS INTEGER)) AS y_anom
FROM BC GROUP BY polissa_id"""


def filter_valid_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing rows dated in the years 2000 to 2030; the drop count is written beside them."""
    typed = base.billing(spark, data_dir)
    kept = cleaning.filter_valid_years(typed, "date", 2000, 2030)
    out = f"{output_root(spark)}/billing_valid_years"
    write_parquet(kept, f"{out}/rows.parquet")
    written = spark.read.parquet(f"{out}/rows.parquet")
    dropped = typed.count() - written.count()
    write_json_record(spark, {"rows_dropped": dropped}, f"{out}/report.json")
    return written


FILTER_VALID_YEARS_SQL = W + base.BILLING_SQL + """
SELECT * FROM B WHERE date IS NOT NULL AND year(date) BETWEEN 2000 AND 2030"""


def data_quality_report(spark: SparkSession, data_dir: str, as_of=profiling.DEFAULT_AS_OF) -> DataFrame:
    """Profiling run: one row of overview and anomaly-check figures for the raw
    readings; the per-contract summary and the report are written beside it."""
    r = base.readings(spark, data_dir)
    out = f"{output_root(spark)}/data_quality"
    write_parquet(summaries.entity_summary(r), f"{out}/entity_summary.parquet")
    ov = profiling.dataset_overview(r).first().asDict()
    dup = profiling.duplicate_count(r).first().asDict()
    ts = profiling.timestamp_sanity(r, as_of=as_of).first().asDict()
    z = profiling.zscore_outliers(r).first().asDict()
    x = F.col("consumption")
    p99 = r.agg(F.percentile(x, 0.99)).first()[0]
    counts = r.agg(F.count_if(x.isNull()).alias("n_missing"), F.count_if(x < 0).alias("n_negative"),
                   F.count_if(x == 0).alias("n_zero"),
                   F.count_if(x > F.lit(p99).cast("double")).alias("n_above_p99")).first().asDict()
    record = {**ov, "n_missing": counts["n_missing"], "n_duplicates": dup["n_duplicates"],
              "n_negative": counts["n_negative"], "n_zero": counts["n_zero"], "n_future": ts["n_future"],
              "n_before_2000": ts["n_before_2000"], "p99": p99, "n_above_p99": counts["n_above_p99"],
              "n_z_over_5": z["n_outliers"], "max_abs_z": z["max_abs_z"]}
    write_json_record(spark, record, f"{out}/report.json")
    schema = ("n_rows bigint, n_columns int, first_time timestamp_ntz, last_time timestamp_ntz, span_days bigint, "
              "n_contracts bigint, n_meters bigint, n_missing bigint, n_duplicates bigint, n_negative bigint, "
              "n_zero bigint, n_future bigint, n_before_2000 bigint, p99 double, n_above_p99 bigint, "
              "n_z_over_5 bigint, max_abs_z double")
    names = [s.strip().split(" ")[0] for s in schema.split(",")]
    return spark.createDataFrame([tuple(record[n] for n in names)], schema)


DATA_QUALITY_REPORT_SQL = W + base.READINGS_SQL + """,
S AS (SELECT avg(consumption) AS mean, stddev_samp(consumption) AS std,
             quantile_cont(consumption, 0.99) AS p99 FROM R)
SELECT count(*) AS n_rows, 7 AS n_columns, min(datetime) AS first_time, max(datetime) AS last_time,
       date_sub('day', min(datetime), max(datetime)) AS span_days,
       count(DISTINCT polissa_id) AS n_contracts, count(DISTINCT num_serie_contador) AS n_meters,
       count(*) - count(consumption) AS n_missing,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM R)) AS n_duplicates,
       count_if(consumption < 0) AS n_negative, count_if(consumption = 0) AS n_zero,
       count_if(datetime > TIMESTAMP '2027-01-01 00:00:00') AS n_future,
       count_if(datetime < TIMESTAMP '2000-01-01 00:00:00') AS n_before_2000,
       any_value(p99) AS p99, count_if(consumption > p99) AS n_above_p99,
       count_if(CASE WHEN std > 0 THEN abs(consumption - mean) / std > 5 ELSE false END) AS n_z_over_5,
       max(CASE WHEN std > 0 THEN abs(consumption - mean) / std END) AS max_abs_z
FROM R, S"""
