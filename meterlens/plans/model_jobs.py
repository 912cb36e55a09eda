"""Split, fold, preprocessing and evaluation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators import evaluation, preprocessing, splitting
from meterlens.operators.features import CANDIDATE_FEATURES
from meterlens.operators.features import entity_features as _entity_features
from meterlens.plans import base
from meterlens.session import checkpoint, output_root, saved
from meterlens.sources.writers import column_manifest, write_json_record, write_parquet

F_LIST = list(CANDIDATE_FEATURES)
ENTITY_FEATURES = ["consumption_mean", "consumption_std", "consumption_min", "consumption_max"]
ID_TIME_COLUMNS = ["polissa_id", "num_serie_contador", "datetime", "data_inici", "data_fi"]
READING_COLUMNS = ["polissa_id", "num_serie_contador", "consumption", "datetime", "codi_anomalia", "data_inici", "data_fi"]
W = "WITH "


def _split_sql(ids_cte: str, id_col: str) -> str:
    """SQL of the two-stage MD5 group split over a CTE named IDS with column ``id_col``."""
    return f"""{ids_cte},
G AS (SELECT count(*) AS g FROM IDS),
R1 AS (SELECT {id_col}, row_number() OVER (ORDER BY md5('42:' || {id_col}), {id_col}) AS r1,
              (g * 7) // 10 AS ntr, g FROM IDS, G),
R2 AS (SELECT {id_col}, row_number() OVER (ORDER BY md5('43:' || {id_col}), {id_col}) AS r2,
              (g - ntr) // 2 AS nva FROM R1 WHERE r1 > ntr),
SPLIT AS (SELECT {id_col}, 'train' AS split FROM R1 WHERE r1 <= ntr
          UNION ALL SELECT {id_col}, CASE WHEN r2 <= nva THEN 'valid' ELSE 'test' END FROM R2)"""


# ---- contract-level path (billing extract) ---------------------------------------------------

def entity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _entity_features(base.billing_clean(spark, data_dir))


def group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts split 70/15/15 by group count, repeatable by seed."""
    return splitting.group_split(entity_table(spark, data_dir), "polissa_id", 0.7, 0.15, 42)


_ENTITY_SQL = W + base.BILLING_CLEAN_SQL + """,
EF AS (SELECT polissa_id, avg(consumption) AS consumption_mean, stddev_samp(consumption) AS consumption_std,
              min(consumption) AS consumption_min, max(consumption) AS consumption_max,
              max(CAST(coalesce(codi_anomalia <> 0, false) AS INTEGER)) AS y_anom
       FROM BC GROUP BY polissa_id)"""

GROUP_SPLIT_SQL = _ENTITY_SQL + "," + _split_sql("IDS AS (SELECT DISTINCT polissa_id FROM EF)", "polissa_id") + """
SELECT polissa_id, split FROM SPLIT"""


def fitted_preprocessor(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    ents = checkpoint(entity_table(spark, data_dir))
    assigned = splitting.add_split_column(ents, splitting.group_split(ents, "polissa_id"), "polissa_id")
    params = preprocessing.fit_preprocessor(assigned.filter(F.col("split") == "train"), ENTITY_FEATURES)
    path = f"{output_root(spark)}/preprocessor/params.parquet"
    preprocessing.save_preprocessor(params, path)
    return assigned, preprocessing.load_preprocessor(spark, path)


def fit_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-contract medians, then mean and population deviation of the
    imputed values; saved as a parameter table and read back."""
    _, params = fitted_preprocessor(spark, data_dir)
    return params


_FIT_BASE = GROUP_SPLIT_SQL.rsplit("SELECT polissa_id, split FROM SPLIT", 1)[0] + """,
TR AS (SELECT EF.* FROM EF JOIN SPLIT USING (polissa_id) WHERE split = 'train'),
L AS (SELECT feature, value FROM (SELECT consumption_mean, consumption_std, consumption_min, consumption_max FROM TR)
      UNPIVOT INCLUDE NULLS (value FOR feature IN (consumption_mean, consumption_std, consumption_min,
                                                   consumption_max))),
MED AS (SELECT feature, quantile_cont(value, 0.5) AS median FROM L GROUP BY feature),
P AS (SELECT feature, median, avg(coalesce(value, median)) AS mean, stddev_pop(coalesce(value, median)) AS sd
      FROM L JOIN MED USING (feature) GROUP BY feature, median)"""

FIT_PREPROCESSOR_SQL = _FIT_BASE + """
SELECT feature, median, CASE WHEN median IS NULL THEN NULL ELSE mean END AS mean,
       CASE WHEN median IS NULL THEN NULL WHEN sd = 0 THEN 1.0 ELSE sd END AS scale, median IS NULL AS all_null
FROM P"""


def apply_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contract's features imputed and scaled with the train parameters."""
    assigned, params = fitted_preprocessor(spark, data_dir)
    return preprocessing.apply_preprocessor(assigned, params, keep=["polissa_id", "split"])


APPLY_PREPROCESSOR_SQL = _FIT_BASE + """,
S AS (SELECT feature, median, mean, CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS scale FROM P),
A AS (SELECT EF.*, SPLIT.split FROM EF JOIN SPLIT USING (polissa_id))
SELECT polissa_id, split,
  (coalesce(consumption_mean, (SELECT median FROM S WHERE feature = 'consumption_mean'))
    - (SELECT mean FROM S WHERE feature = 'consumption_mean')) / (SELECT scale FROM S WHERE feature = 'consumption_mean')
    AS consumption_mean,
  (coalesce(consumption_std, (SELECT median FROM S WHERE feature = 'consumption_std'))
    - (SELECT mean FROM S WHERE feature = 'consumption_std')) / (SELECT scale FROM S WHERE feature = 'consumption_std')
    AS consumption_std,
  (coalesce(consumption_min, (SELECT median FROM S WHERE feature = 'consumption_min'))
    - (SELECT mean FROM S WHERE feature = 'consumption_min')) / (SELECT scale FROM S WHERE feature = 'consumption_min')
    AS consumption_min,
  (coalesce(consumption_max, (SELECT median FROM S WHERE feature = 'consumption_max'))
    - (SELECT mean FROM S WHERE feature = 'consumption_max')) / (SELECT scale FROM S WHERE feature = 'consumption_max')
    AS consumption_max
FROM A"""


# ---- reading-level path (telemetry) ----------------------------------------------------------

def meter_split(feats: DataFrame) -> DataFrame:
    return splitting.group_split(feats, "num_serie_contador", 0.7, 0.15, 42)


def modeling_columns(feats: DataFrame, selected: list[str] | None = None) -> DataFrame:
    """ids, time columns, label and the chosen features (each once, as double)."""
    chosen = [f for f in (selected or []) if f in feats.columns]
    if not chosen:
        chosen = F_LIST
    seen, cols = set(), []
    for c in ID_TIME_COLUMNS + ["y_anom"] + chosen:
        if c in seen:
            continue
        seen.add(c)
        cols.append(F.col(c).cast("double").alias(c) if c in chosen else F.col(c))
    return feats.select(*cols)


def modeling_table(spark: SparkSession, data_dir: str, selected: list[str] | None = None) -> DataFrame:
    """Model-ready table: ids, time columns, label and the chosen features."""
    return modeling_columns(base.features(spark, data_dir), selected)


MODELING_TABLE_SQL = W + base.FEATURES_SQL + "\nSELECT " + ", ".join(
    ID_TIME_COLUMNS + ["y_anom"] + F_LIST) + " FROM FE"


def prepare_model_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling table split by meter; writes one Parquet per split, the split
    of every row, a column manifest, train statistics, class weights and a
    split summary. Returns one row per meter."""
    table = modeling_columns(base.features(spark, data_dir))
    out = f"{output_root(spark)}/model_splits"
    write_parquet(table.join(meter_split(base.readings(spark, data_dir)), "num_serie_contador", "left").withColumn(
        "split", F.coalesce("split", F.lit("unk"))), f"{out}/splits.parquet", partition_by=["split"])
    with_split = spark.read.parquet(f"{out}/splits.parquet")  # the split is worked out once
    write_parquet(with_split.select(*ID_TIME_COLUMNS, "split"), f"{out}/assignments.parquet")
    write_json_record(spark, column_manifest(table), f"{out}/columns_manifest.json")
    train = with_split.filter(F.col("split") == "train")
    write_parquet(preprocessing.train_stats(train, F_LIST), f"{out}/train_stats.parquet")
    write_parquet(preprocessing.class_weights(train, with_split), f"{out}/class_weights.parquet")
    write_parquet(preprocessing.split_summary(with_split, len(F_LIST)), f"{out}/split_summary.parquet")
    return with_split.groupBy("num_serie_contador", "split").agg(F.count(F.lit(1)).alias("n_rows"))


_METER_SPLIT_SQL = W + base.FEATURES_SQL + "," + _split_sql(
    "IDS AS (SELECT DISTINCT num_serie_contador FROM FE)", "num_serie_contador")

PREPARE_MODEL_SPLITS_SQL = _METER_SPLIT_SQL + """
SELECT num_serie_contador, split, count(*) AS n_rows FROM FE JOIN SPLIT USING (num_serie_contador) GROUP BY 1, 2"""


def split_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split of every single reading; written, so that later steps find each row's split again (``splitting.recover_split``)."""
    rows = base.features(spark, data_dir).select(*READING_COLUMNS, "y_anom")
    path = f"{output_root(spark)}/model_splits/row_assignments.parquet"
    write_parquet(splitting.add_split_column(rows, meter_split(rows), "num_serie_contador").select(*rows.columns, "split"), path)
    return spark.read.parquet(path)


SPLIT_ASSIGNMENTS_SQL = _METER_SPLIT_SQL + f"""
SELECT {", ".join(READING_COLUMNS)}, y_anom, split FROM FE JOIN SPLIT USING (num_serie_contador)"""


def _rows_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with the split of each row's meter, saved for several scans.

    Splits join while the rows still lie together by meter, so the wide table is not shuffled for them.
    """
    return saved(base.features(spark, data_dir).join(meter_split(base.readings(spark, data_dir)), "num_serie_contador", "left"))


def train_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-only median, mean and sample deviation of each candidate feature."""
    with_split = _rows_with_split(spark, data_dir)
    return preprocessing.train_stats(with_split.filter(F.col("split") == "train"), F_LIST)


TRAIN_STATS_SQL = _METER_SPLIT_SQL + f""",
TR AS (SELECT FE.* FROM FE JOIN SPLIT USING (num_serie_contador) WHERE split = 'train'),
L AS (SELECT feature, value FROM (SELECT {", ".join(F_LIST)} FROM TR)
      UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(F_LIST)})))
SELECT feature, quantile_cont(value, 0.5) AS median, avg(value) AS mean, nullif(stddev_samp(value), 0) AS std
FROM L GROUP BY feature"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights from the training meters' label counts."""
    with_split = _rows_with_split(spark, data_dir)
    return preprocessing.class_weights(with_split.filter(F.col("split") == "train"), with_split)


CLASS_WEIGHTS_SQL = _METER_SPLIT_SQL + """,
TR AS (SELECT FE.y_anom FROM FE JOIN SPLIT USING (num_serie_contador) WHERE split = 'train'),
T AS (SELECT count(*) AS t, count_if(y_anom = 0) AS n0, count_if(y_anom = 1) AS n1 FROM TR),
K AS (SELECT count(DISTINCT y_anom) AS k FROM FE)
SELECT 0 AS y_anom, n0 AS n, t / (2.0 * greatest(n0, 1)) AS weight FROM T, K WHERE k >= 2
UNION ALL SELECT 1, n1, t / (2.0 * greatest(n1, 1)) FROM T, K WHERE k >= 2"""


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split, total rows, feature count and whether the label is usable."""
    with_split = _rows_with_split(spark, data_dir)
    return preprocessing.split_summary(with_split.withColumn("split", F.coalesce("split", F.lit("unk"))), len(F_LIST))


SPLIT_SUMMARY_SQL = _METER_SPLIT_SQL + """,
S AS (SELECT split, count(*) AS n_rows FROM FE JOIN SPLIT USING (num_serie_contador) GROUP BY split),
NAMES(split) AS (VALUES ('train'), ('valid'), ('test'))
SELECT NAMES.split, coalesce(n_rows, 0) AS n_rows, (SELECT count(*) FROM FE) AS total_rows, 27 AS n_features,
       (SELECT count(y_anom) > 0 AND count(DISTINCT y_anom) >= 2 FROM FE) AS label_usable
FROM NAMES LEFT JOIN S USING (split)"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/15/15 row split keeping class shares; rows per split and class."""
    split = splitting.stratified_split(base.features(spark, data_dir), "y_anom", 42, key_cols=READING_COLUMNS)
    return split.groupBy("split", "y_anom").agg(F.count(F.lit(1)).alias("n_rows"))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random row split with exact sizes; rows per split."""
    split = splitting.random_split(base.features(spark, data_dir), 42, key_cols=READING_COLUMNS)
    return split.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))


def group_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds of similar row count with no meter in two folds."""
    return splitting.group_kfold(base.features(spark, data_dir), "num_serie_contador", 5)


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five shuffled folds keeping class shares; rows per fold and class."""
    folds = splitting.stratified_kfold(base.features(spark, data_dir), "y_anom", 5, 42, key_cols=READING_COLUMNS)
    return folds.groupBy("fold", "y_anom").agg(F.count(F.lit(1)).alias("n_rows"))


def temporal_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-window folds over calendar months."""
    return splitting.temporal_folds(base.features(spark, data_dir))


def evaluate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold metrics and AUC of |cons_z_meter| as an anomaly score."""
    feats = base.features(spark, data_dir).select(F.abs("cons_z_meter").alias("score"), "y_anom")
    return evaluation.evaluate_scores(checkpoint(feats), "score", "y_anom")


def operating_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strictest |cons_z_meter| threshold keeping 90% recall, and its false-positive rate."""
    feats = base.features(spark, data_dir).select(F.abs("cons_z_meter").alias("score"), "y_anom")
    return evaluation.operating_point(feats, "score", "y_anom")
