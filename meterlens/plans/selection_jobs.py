"""Supervised feature selection jobs: forest ranking, cross-validated
importances, permutation drops, rank scores and the selection gates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators import importance, screening, splitting
from meterlens.operators.features import CANDIDATE_FEATURES
from meterlens.plans.screening_jobs import features_pinned, relevance_pruning
from meterlens.session import output_root
from meterlens.sources.writers import write_json_record, write_parquet, write_text_lines

F_LIST = list(CANDIDATE_FEATURES)
MAX_CORRELATION = 0.95
GATES = {"gate_mi": 0.0005, "gate_auc": 0.53, "gate_abs_corr": 0.02}  # a feature that reaches one of them is relevant
UNIVARIATE = "feature string, corr_y double, mutual_info double, auc_uni double, missing_ratio double, variance double"


def _strict_pruned(feats: DataFrame) -> list[str]:
    kept = screening.kept_features(screening.screen_strict(feats, F_LIST, 0.4))
    pairs = screening.pair_correlations(feats, kept, imputed=False)
    pruned = screening.prune_keep_last(kept, pairs, 0.95)
    return [r["feature"] for r in pruned.filter("kept").orderBy("position").collect()]


def rf_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced forest importances of the features surviving keep-last pruning."""
    feats = features_pinned(spark, data_dir)
    return importance.rf_ranking(feats, _strict_pruned(feats), "y_anom", 200, 8, 42)


def select_features(spark: SparkSession, data_dir: str, top_k: int | None = 50) -> DataFrame:
    """Strict screen, keep-last pruning, forest ranking, top 50; writes the
    ranking table and the selected list."""
    feats = features_pinned(spark, data_dir)
    ranking = importance.rf_ranking(feats, _strict_pruned(feats), "y_anom", 200, 8, 42)
    chosen = ranking.filter(F.col("rank") <= top_k) if top_k else ranking
    out = f"{output_root(spark)}/selection"
    write_parquet(ranking, f"{out}/rf_ranking.parquet")
    names = [r["feature"] for r in chosen.orderBy("rank").collect()]
    write_text_lines(spark, names, f"{out}/selected_features.txt")
    return chosen.select("feature", "rank", "importance")


def _univariate(feats: DataFrame, candidates: Sequence[str] = F_LIST):
    st = {r["feature"]: r for r in screening.screen_lenient(feats, candidates).collect()}
    kept = [f for f in candidates if st[f]["kept"]]
    ordered = screening.ordered_values(feats, kept, "y_anom")
    medians = screening.feature_medians(feats, kept, ordered)
    corr = {r["feature"]: r["corr"] for r in screening.label_correlation(feats, kept).collect()}
    mi = {r["feature"]: r["mutual_info"] for r in screening.mutual_information(feats, kept, medians=medians, ordered=ordered).collect()}
    auc = {r["feature"]: r["auc"] for r in screening.feature_auc(feats, kept, ordered=ordered).collect()}
    rows = [(f, corr.get(f), mi.get(f), auc.get(f), st[f]["missing_ratio"], st[f]["variance"]) for f in kept]
    variance = {f: st[f]["variance"] for f in kept}
    return kept, rows, mi, variance, medians


def _cv(feats: DataFrame, permutation: bool, boosted: bool = False, candidates: Sequence[str] = F_LIST):
    """Univariate metrics of the usable candidates, decisions on redundant pairs, the features left, and their cross-validation."""
    kept, uni_rows, mi, variance, medians = _univariate(feats, candidates)
    pruned, redundant = relevance_pruning(feats, kept, mi, variance, MAX_CORRELATION, medians)
    folds = splitting.group_kfold(feats, "num_serie_contador", 5)
    res = importance.cross_validate(feats, pruned, folds, "num_serie_contador", permutation=permutation, boosted=boosted)
    return uni_rows, redundant, pruned, res


def _per_fold(spark, rows, value: str) -> DataFrame:
    df = spark.createDataFrame(rows, f"feature string, fold int, {value} double")
    wide = df.groupBy("feature").pivot("fold", list(range(5))).agg(F.first(value))
    for k in range(5):
        wide = wide.withColumnRenamed(str(k), f"fold_{k}")
    stats = df.groupBy("feature").agg(F.avg(value).alias(f"mean_{value}"), F.stddev_pop(value).alias(f"std_{value}"))
    return wide.join(stats, "feature")


def cv_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold and mean gain importance of each pruned feature in boosted trees over five meter-grouped folds."""
    *_, res = _cv(features_pinned(spark, data_dir), permutation=False, boosted=True)
    return _per_fold(spark, res["importance"], "imp")


def cv_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC of the class-balanced forest in each meter-grouped fold."""
    *_, res = _cv(features_pinned(spark, data_dir), permutation=False)
    return spark.createDataFrame(res["auc"], "fold int, auc double")


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean validation AUC drop when a feature is shuffled (five repeats per fold)."""
    *_, res = _cv(features_pinned(spark, data_dir), permutation=True)
    return _per_fold(spark, res["perm"], "perm")


def _metrics(spark: SparkSession, uni_rows: list, pruned: list[str], res: dict) -> DataFrame:
    """One row per feature left after pruning: its univariate metrics and mean importances."""
    uni = spark.createDataFrame(uni_rows, UNIVARIATE)
    imp = _per_fold(spark, res["importance"], "imp").select("feature", "mean_imp")
    perm = _per_fold(spark, res["perm"], "perm").select("feature", "mean_perm") if res["perm"] else \
        spark.createDataFrame([], "feature string, mean_perm double")
    return uni.filter(F.col("feature").isin(pruned)).join(imp, "feature", "left").join(perm, "feature", "left")


def rank_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-to-1 rank scores of AUC, |correlation| and missingness per feature."""
    feats = features_pinned(spark, data_dir)
    _, rows, _, _, _ = _univariate(feats)
    uni = spark.createDataFrame(rows, UNIVARIATE).withColumn("abs_corr", F.abs("corr_y"))
    return importance.rank_normalize(uni, {"auc": ("auc_uni", True), "abs_corr": ("abs_corr", True),
                                           "missing": ("missing_ratio", False)})


def combined_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted rank score per pruned feature."""
    uni_rows, _, pruned, res = _cv(features_pinned(spark, data_dir), permutation=True)
    return importance.combined_score(_metrics(spark, uni_rows, pruned, res))


def run_selection(feats: DataFrame, out_dir: str, candidates: Sequence[str] = F_LIST, top_k: int = 60) -> tuple[DataFrame, DataFrame]:
    """Select features by their worth for the label: the chosen ones in score order, and a summary of one row.

    Unusable candidates go first, then the lesser of each redundant pair, then those that reach none of the
    relevance gates; the ``top_k`` by combined score stay. ``out_dir`` receives what each step decided on: univariate
    metrics, redundant pairs, importances, scores, the selected names in order, and the summary as JSON.
    """
    spark = feats.sparkSession
    uni_rows, redundant, pruned, res = _cv(feats, permutation=True, candidates=candidates)
    write_parquet(spark.createDataFrame(uni_rows, UNIVARIATE).coalesce(1), f"{out_dir}/univariate_metrics.parquet")
    write_parquet(spark.createDataFrame(redundant, "a string, b string, corr double, kept string, dropped string").coalesce(1), f"{out_dir}/redundant_pairs.parquet")
    write_parquet(_metrics(spark, uni_rows, pruned, res).coalesce(1), f"{out_dir}/importances.parquet")
    metrics = spark.read.parquet(f"{out_dir}/importances.parquet")
    write_parquet(importance.combined_score(metrics).coalesce(1), f"{out_dir}/combined_scores.parquet")
    scores = spark.read.parquet(f"{out_dir}/combined_scores.parquet").select("feature", "score")
    relevant = metrics.filter(importance.relevance_gate(metrics, *GATES.values())).select("feature").join(scores, "feature")
    best = relevant.orderBy(F.col("score").desc(), "feature").limit(top_k).collect()
    chosen = spark.createDataFrame([(i + 1, r["feature"], r["score"]) for i, r in enumerate(best)], "position int, feature string, score double")
    write_text_lines(spark, [r["feature"] for r in best], f"{out_dir}/selected_features_supervised.txt")
    write_parquet(chosen.coalesce(1), f"{out_dir}/supervised_scores.parquet")
    summary = {"n_candidates": len(candidates), "n_after_basic_filters": len(uni_rows), "n_after_redundancy": len(pruned), "n_selected": len(best),
               "redundancy_threshold": MAX_CORRELATION, **GATES, "top_k": top_k}
    write_json_record(spark, summary, f"{out_dir}/selection_summary.json")
    kinds = {name: "double" if isinstance(value, float) else "long" for name, value in summary.items()} | {"top_k": "int"}
    return chosen, spark.createDataFrame([tuple(summary.values())], ", ".join(f"{name} {kind}" for name, kind in kinds.items()))


def select_supervised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pruned features passing the relevance gate, top 60 by combined score, in score order."""
    return run_selection(features_pinned(spark, data_dir), f"{output_root(spark)}/selection")[0]


def select_features_supervised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full supervised selection run; writes the selected list and the tables that each step decided on."""
    return select_supervised(spark, data_dir)


def feature_selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many features each step of the supervised selection left, and the limits used."""
    return run_selection(features_pinned(spark, data_dir), f"{output_root(spark)}/selection")[1]


def l1_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute L1-logistic coefficients of the pruned features."""
    feats = features_pinned(spark, data_dir)
    kept, _, mi, variance, medians = _univariate(feats)
    pruned, _ = relevance_pruning(feats, kept, mi, variance, medians=medians)
    return importance.l1_importance(feats, pruned)
