"""Supervised detection of anomalous periods: learned from the past, applied to what comes later.

The alert threshold is chosen on training periods alone. Scores of rows that a
forest was fitted on flatter it, so each training period is also scored by a forest that never saw
its meter, and the threshold has to catch enough anomalies by both kinds of score.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.operators.evaluation import operating_point
from meterlens.operators.features import schema_features
from meterlens.operators.importance import fit_forest, score_arrays
from meterlens.operators.screening import feature_medians


@dataclass
class Detector:
    """A fitted forest with all that it takes to score and flag new rows."""

    features: list[str]
    medians: dict[str, float]
    model: RandomForestClassificationModel
    threshold: float
    unseen: DataFrame | None  # training rows, with a score from a forest that never saw their group

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1, and ``is_alert``; a missing feature counts as the training rows' median."""
        return _score(rows, self.model, self.features, self.medians).withColumn("is_alert", F.col("score") >= self.threshold)


def _score(rows: DataFrame, model: RandomForestClassificationModel, features: Sequence[str], medians: dict[str, float]) -> DataFrame:
    values = F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(medians[f])) for f in features])
    return score_arrays(model, rows.withColumn("_own", values), "_own").drop("_own")


def fit_detector(train: DataFrame, label: str = "y_anom", group: str = "num_serie_contador", ignore: Sequence[str] = (),
                 min_recall: float = 0.9, folds: int = 3, n_trees: int = 100, max_depth: int = 8, seed: int = 42) -> Detector | None:
    """Learn to tell rows with ``label`` 1 from the others; None if either kind is missing.

    Features are all numeric and boolean columns but the label, the group and ``ignore``.
    Groups are dealt to ``folds`` by hash for the scores that the threshold comes from.
    ``train`` is read several times, so it should be a written table.
    """
    if train.select(label).distinct().filter(F.col(label).isin(0, 1)).count() < 2:
        return None
    features = schema_features(train, exclude=[label, group, *ignore])
    medians = {f: m or 0.0 for f, m in feature_medians(train, features).items()}
    dealt = train.withColumn("_fold", F.pmod(F.xxhash64(group), F.lit(folds)))

    def fit(rows: DataFrame) -> RandomForestClassificationModel:
        return fit_forest(rows, features, label, n_trees, max_depth, seed, medians)[0]

    model = fit(train)
    scored = [_score(train, model, features, medians)]
    unseen = None
    for fold in range(folds):
        others = dealt.filter(F.col("_fold") != fold)
        if others.select(label).distinct().count() == 2:
            part = _score(dealt.filter(F.col("_fold") == fold), fit(others), features, medians).drop("_fold")
            unseen = part if unseen is None else unseen.union(part)
    if unseen is not None:
        scored.append(unseen)
    found = [operating_point(s, "score", label, min_recall).first() for s in scored]
    return Detector(features, medians, model, min(p["threshold"] for p in found if p and p["threshold"] is not None), unseen)


def split_by_time(periods: DataFrame, cutoff: dt.datetime, start: str = "data_inici", end: str = "data_fi") -> tuple[DataFrame, DataFrame]:
    """Periods over by ``cutoff``, and those that begin no earlier; a period across it is in neither."""
    at = F.lit(cutoff).cast("timestamp_ntz")
    return periods.filter(F.col(end) <= at), periods.filter(F.col(start) >= at)


def detection_rates(scored: DataFrame, label: str = "y_anom", min_recall: float = 0.9, max_fpr: float = 0.1) -> DataFrame:
    """One row: share of anomalies that raised an alert, share of other rows that did, and whether both meet their targets."""
    hit, y = F.col("is_alert"), F.col(label)
    rates = scored.agg(F.count_if(y == 1).alias("n_anomalous"), F.count_if(y == 0).alias("n_normal"),
                       F.try_divide(F.count_if(hit & (y == 1)), F.count_if(y == 1)).alias("recall"),
                       F.try_divide(F.count_if(hit & (y == 0)), F.count_if(y == 0)).alias("false_positive_rate"))
    return rates.select("*", F.lit(min_recall).alias("recall_target"), F.lit(max_fpr).alias("false_positive_target"),
                        ((F.col("recall") >= min_recall) & (F.col("false_positive_rate") < max_fpr)).alias("meets_targets"))


def explain_scores(detector: Detector | None, past: DataFrame, rows: DataFrame, key: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """How much each feature raised or lowered the score of each row.

    ``contribution`` is the row's score less the score that it would have with this feature alone
    at its ``typical`` value, the median over ``past``. A missing value counts as typical. Features are ranked within
    the row by contribution. Without a ``detector`` there are no scores, and none of this is known.
    """
    features = detector.features if detector else schema_features(past, exclude=ignore)
    typical = feature_medians(past, features)
    scored = detector.score(rows) if detector else rows.withColumn("score", F.lit(None).cast("double"))
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"), F.lit(typical[f]).cast("double").alias("typical"))
                       for f in features])
    each = scored.select(*key, F.col("score").alias("_score"), values.alias("_values"), F.posexplode(values).alias("_place", "_f"))
    if detector:
        fill = F.array(*[F.lit(float(detector.medians[f])) for f in features])
        without = F.transform("_values", lambda v, i: F.coalesce(F.when(i != F.col("_place"), v["value"]), F.get(fill, i)))
        each = score_arrays(detector.model, each.withColumn("_own", without), "_own")
    else:
        each = each.withColumn("score", F.lit(None).cast("double"))
    explained = each.select(*key, "_f.*", F.col("_score").alias("score"),
                            F.when(F.col("_f.typical").isNotNull(), F.col("_score") - F.col("score")).alias("contribution"))
    order = Window.partitionBy(*key).orderBy(F.col("contribution").desc_nulls_last(), "feature")
    return explained.withColumn("rank", F.row_number().over(order))
