"""Replay of detection over past quarters: what each kind of detector would have caught, and at what cost."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.operators.detection import fit_detector, split_by_time
from meterlens.operators.features import schema_features
from meterlens.operators.isolation import fit_isolation_forest, score_isolation_forest
from meterlens.operators.periods import PERIOD_KEY
from meterlens.operators.screening import feature_medians, impute

DETECTORS = ("zscore", "isolation_forest", "supervised", "ensemble")


def _largest_distance(train: DataFrame, features: Sequence[str]) -> F.Column:
    """Distance of the most unusual feature from its training mean, in training deviations, brought to a scale from 0 to 1."""
    found = train.agg(*[s(F.col(f).cast("double")).alias(f"{n}_{f}") for f in features for n, s in (("mean", F.avg), ("std", F.stddev_samp))]).first()
    far = F.greatest(F.lit(0.0), F.lit(0.0), *[F.abs(F.col(f).cast("double") - found[f"mean_{f}"]) / found[f"std_{f}"] for f in features if found[f"std_{f}"]])
    return far / (1 + far)


def detector_scores(periods: DataFrame, cutoff: dt.datetime, months: int = 3, label: str = "y_anom", n_trees: int = 50) -> DataFrame:
    """Scores from 0 to 1 by each detector that learned from periods over by ``cutoff``.

    ``part`` is 'scored' for the periods that begin in the ``months`` after the cutoff. Training periods appear
    as 'train', and once more as 'unseen', where the supervised score comes from a model that never saw their meter.
    The ensemble is the mean of the other three. Supervised scores are NULL if the training periods lack a class. Scores
    have four decimal places, so that figures on them need no more than 10,001 counts, however many periods there are.
    """
    past, later = split_by_time(periods, cutoff)
    later = later.filter(F.col("data_inici") < F.lit(cutoff).cast("timestamp_ntz") + F.expr(f"INTERVAL {months} MONTH"))
    features = schema_features(periods, exclude=[label, *PERIOD_KEY])
    detector = fit_detector(past, label, ignore=PERIOD_KEY, n_trees=n_trees)
    medians = detector.medians if detector else {f: m or 0.0 for f, m in feature_medians(past, features).items()}
    isolation = fit_isolation_forest(impute(past, medians), features, n_trees=2 * n_trees)
    parts = {"train": past, "scored": later}
    parts = {name: detector.score(rows) if detector else rows.withColumn("score", F.lit(None).cast("double")) for name, rows in parts.items()}
    if detector and detector.unseen:
        parts["unseen"] = detector.unseen
    rows = reduce(DataFrame.union, [p.select(*PERIOD_KEY, label, *features, F.col("score").alias("supervised"), F.lit(name).alias("part")) for name, p in parts.items()])
    keep = [*PERIOD_KEY, label, "part", "supervised", "zscore"]
    scored = score_isolation_forest(impute(rows.withColumn("zscore", _largest_distance(past, features)), medians), isolation, features, keep, "isolation_forest")
    combined = scored.withColumn("ensemble", (F.col("zscore") + F.col("isolation_forest") + F.col("supervised")) / 3)
    long = combined.select(F.lit(cutoff).cast("timestamp_ntz").alias("cutoff"), *PERIOD_KEY, label, "part",
                           F.explode(F.array(*[F.struct(F.lit(d).alias("detector"), F.round(d, 4).alias("score")) for d in DETECTORS])).alias("_d"))
    return long.select("cutoff", "_d.detector", "part", *PERIOD_KEY, label, "_d.score")


def compare_detectors(scores: DataFrame, cutoffs: Sequence[dt.datetime], label: str = "y_anom", min_recall: float = 0.9, max_fpr: float = 0.1) -> DataFrame:
    """One row for each cutoff and detector: AUC, recall and false-positive rate on the scored periods.

    The threshold is the highest that catches ``min_recall`` of the training anomalies, by both kinds of training score.
    A figure that needs an absent class is NULL.
    """
    by, y = ["cutoff", "detector"], F.col(label)
    sizes = scores.groupBy(*by).agg(F.count_if(F.col("part") == "train").alias("n_train"), F.count_if(F.col("part") == "scored").alias("n_scored"),
                                    F.count_if((F.col("part") == "scored") & (y == 1)).alias("n_anomalous"))
    counts = scores.filter("score IS NOT NULL").groupBy(*by, "part", "score").agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    group = Window.partitionBy(*by, "part")
    upwards = group.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    placed = counts.select("*", F.coalesce(F.sum("pos").over(upwards), F.lit(0)).alias("pos_below"), F.coalesce(F.sum("neg").over(upwards), F.lit(0)).alias("neg_below"),
                           F.sum("pos").over(group).alias("all_pos"))
    caught = F.try_divide(F.col("all_pos") - F.col("pos_below"), F.col("all_pos")) >= min_recall
    thresholds = (placed.filter("part <> 'scored'").groupBy(*by, "part").agg(F.max(F.when(caught, F.col("score"))).alias("threshold"))
                  .groupBy(*by).agg(F.min("threshold").alias("threshold")))
    flagged = F.col("score") >= F.col("threshold")
    figures = placed.filter("part = 'scored'").join(thresholds, by, "left").groupBy(*by).agg(
        F.try_divide(F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2)), F.sum("pos") * F.sum("neg")).alias("auc"),
        F.try_divide(F.sum(F.when(flagged, F.col("pos")).when(~flagged, 0)), F.sum("pos")).alias("recall"),
        F.try_divide(F.sum(F.when(flagged, F.col("neg")).when(~flagged, 0)), F.sum("neg")).alias("fpr"))
    grid = scores.sparkSession.createDataFrame([(c, d) for c in cutoffs for d in DETECTORS], "cutoff timestamp_ntz, detector string")
    meets = F.when(F.col("recall").isNotNull() & F.col("fpr").isNotNull(), (F.col("recall") >= min_recall) & (F.col("fpr") < max_fpr))
    numbers = [F.coalesce(n, F.lit(0)).alias(n) for n in ("n_train", "n_scored", "n_anomalous")]
    return grid.join(sizes, by, "left").join(figures, by, "left").select(*by, *numbers, "auc", "recall", "fpr", meets.alias("meets_target"))
