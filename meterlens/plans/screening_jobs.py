"""Feature screening and univariate-signal jobs over the reading feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators import screening
from meterlens.operators.features import CANDIDATE_FEATURES
from meterlens.plans import base
from meterlens.session import checkpoint, output_root, saved
from meterlens.sources.writers import write_text_lines

F_LIST = list(CANDIDATE_FEATURES)
W = "WITH "


def features_pinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, saved in the shared folder for jobs that scan it several times."""
    return saved(base.features(spark, data_dir))


def lenient_kept(feats: DataFrame) -> list[str]:
    return screening.kept_features(screening.screen_lenient(feats, F_LIST))


def screen_features_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop nearly empty, constant and near-zero-variance candidate features, with the reason."""
    return screening.screen_lenient(base.features(spark, data_dir), F_LIST)


_VALUES = ", ".join(f"('{f}', {i + 1})" for i, f in enumerate(F_LIST))
_LONG_SQL = W + base.FEATURES_SQL + f""",
POS(feature, position) AS (VALUES {_VALUES}),
L AS (SELECT y_anom, feature, value FROM (SELECT y_anom, {", ".join(F_LIST)} FROM FE)
      UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(F_LIST)}))),
ST AS (SELECT feature, 1 - count(value) / count(*) AS missing_ratio, stddev_samp(value) AS std,
              var_samp(value) AS variance FROM L GROUP BY feature)"""

SCREEN_FEATURES_LENIENT_SQL = _LONG_SQL + """
SELECT feature, position, missing_ratio, std, variance,
       CASE WHEN missing_ratio >= 0.99 THEN 'missing' WHEN std = 0 THEN 'constant'
            WHEN variance <= 1e-10 THEN 'low_variance' END AS reason,
       NOT (coalesce(missing_ratio >= 0.99, false) OR coalesce(std = 0, false) OR coalesce(variance <= 1e-10, false))
       AS kept
FROM ST JOIN POS USING (feature)"""


def screen_features_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop candidate features missing in over 40% of rows or with zero deviation."""
    return screening.screen_strict(base.features(spark, data_dir), F_LIST, 0.4)


SCREEN_FEATURES_STRICT_SQL = _LONG_SQL + """
SELECT feature, position, missing_ratio, std, NOT (missing_ratio > 0.4 OR coalesce(std = 0, false)) AS kept
FROM ST JOIN POS USING (feature)"""


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-biserial correlation of each candidate feature with the label."""
    return screening.label_correlation(base.features(spark, data_dir), F_LIST)


LABEL_CORRELATION_SQL = _LONG_SQL + """,
CR AS (SELECT feature, count(value) AS n_pairs,
              CASE WHEN count(value) >= 50 AND var_samp(value) > 0
                        AND var_samp(CASE WHEN value IS NOT NULL THEN y_anom END) > 0
                   THEN corr(value, y_anom) END AS corr
       FROM L GROUP BY feature)
SELECT feature, n_pairs, corr, row_number() OVER (ORDER BY corr DESC NULLS LAST, feature) AS rank FROM CR"""


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of each candidate feature's raw value as an anomaly score."""
    return screening.feature_auc(base.features(spark, data_dir), F_LIST)


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-neighbour mutual information between each usable feature and the label."""
    feats = features_pinned(spark, data_dir)
    return screening.neighbour_information(feats, lenient_kept(feats))


def univariate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label correlation, mutual information, AUC, missing ratio and variance per kept feature."""
    feats = features_pinned(spark, data_dir)
    screen = checkpoint(screening.screen_lenient(feats, F_LIST))
    kept = screening.kept_features(screen)
    ordered = screening.ordered_values(feats, kept, "y_anom")
    corr = screening.label_correlation(feats, kept).select("feature", F.col("corr").alias("corr_y"))
    mi = screening.mutual_information(feats, kept, ordered=ordered)
    auc = screening.feature_auc(feats, kept, ordered=ordered).select("feature", F.col("auc").alias("auc_uni"))
    st = screen.filter("kept").select("feature", "position", "missing_ratio", "variance")
    return (st.join(corr, "feature", "left").join(mi, "feature", "left").join(auc, "feature", "left")
            .orderBy(F.col("mutual_info").desc_nulls_last(), "position")
            .select("feature", "corr_y", "mutual_info", "auc_uni", "missing_ratio", "variance"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """|Pearson| of every pair of kept features, median-imputed and on complete pairs."""
    feats = features_pinned(spark, data_dir)
    return screening.pair_correlations(feats, lenient_kept(feats))


def vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation factor of each kept feature on median-imputed data."""
    feats = features_pinned(spark, data_dir)
    return screening.vif(feats, lenient_kept(feats))


def prune_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop a feature exactly when a later feature correlates with it above 0.95."""
    feats = features_pinned(spark, data_dir)
    kept = screening.kept_features(screening.screen_strict(feats, F_LIST, 0.4))
    pairs = screening.pair_correlations(feats, kept, imputed=False)
    return screening.prune_keep_last(kept, pairs, 0.95)


def relevance_pruning(feats: DataFrame, kept: list[str], mi: dict, variance: dict, threshold: float = 0.95,
                      medians: dict | None = None):
    pairs = screening.pair_correlations(feats, kept, medians, pairwise=False)
    corr = {(r["a"], r["b"]): r["abs_corr_imputed"] for r in pairs.collect() if r["abs_corr_imputed"] is not None}
    return screening.greedy_prune(kept, corr, mi, threshold, fallback=variance)


def prune_by_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair correlating at 0.95 or more, drop the lower-MI feature
    (lower variance where MI is missing); one row per decision."""
    feats = features_pinned(spark, data_dir)
    screen = checkpoint(screening.screen_lenient(feats, F_LIST))
    kept = screening.kept_features(screen)
    variance = {r["feature"]: r["variance"] for r in screen.collect()}
    ordered = screening.ordered_values(feats, kept, "y_anom")
    medians = screening.feature_medians(feats, kept, ordered)
    mi = {r["feature"]: r["mutual_info"] for r in screening.mutual_information(feats, kept, medians=medians, ordered=ordered).collect()}
    survivors, log = relevance_pruning(feats, kept, mi, variance, medians=medians)
    return spark.createDataFrame(log, "a string, b string, corr double, kept string, dropped string")


def select_unsupervised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-free shortlist: low missingness, greedy pruning dropping the
    lower-variance feature, first 50 in order; written as a text list."""
    feats = features_pinned(spark, data_dir)
    screen = screening.screen_lenient(feats, F_LIST)
    rows = screen.filter("kept AND missing_ratio <= 0.3").orderBy("position").collect()
    u = [r["feature"] for r in rows]
    variance = {r["feature"]: r["variance"] for r in rows}
    pairs = screening.pair_correlations(feats, u, pairwise=False)
    corr = {(r["a"], r["b"]): r["abs_corr_imputed"] for r in pairs.collect() if r["abs_corr_imputed"] is not None}
    survivors, _ = screening.greedy_prune(u, corr, variance, 0.95)
    chosen = survivors[:50]
    write_text_lines(spark, chosen, f"{output_root(spark)}/selection/unsupervised_features.txt")
    return spark.createDataFrame([(i + 1, f) for i, f in enumerate(chosen)], "position int, feature string")
