"""Period table by hand, and detection that learns from the past alone. All readings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from meterlens.operators import backtest, cleaning, detection, periods
from meterlens.plans.period_jobs import run_backtest, run_detection, run_explanation

READINGS = ("polissa_id string, num_serie_contador string, consumption double, datetime timestamp_ntz, "
            "codi_anomalia bigint, data_inici timestamp_ntz, data_fi timestamp_ntz")
FIRST, SECOND, THIRD = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1), dt.datetime(2024, 5, 1)


def _hours(values, start, end, code=0, meter="A"):
    return [("P", meter, v, start + dt.timedelta(hours=i), code, start, end) for i, v in enumerate(values)]


def test_period_features_by_hand(spark):
    rows = _hours([0.0, 0.0, None, 0.0, 0.0, 0.0, 3.0, 1.0, -1.0, 2.0], FIRST, SECOND)  # the missing value parts two runs of zeros
    rows += _hours([None, None], SECOND, THIRD, 32768)
    rows += [("P", "A", 9.0, dt.datetime(1999, 1, 1), 32768, FIRST, SECOND)]  # dated outside its period
    rows += [("P", "A", 5.0, SECOND, 0, FIRST, SECOND)]  # the end belongs to the next period
    rows += _hours([4.0], SECOND, THIRD, None, "B") * 2
    found = periods.period_features(cleaning.clean_readings(spark.createDataFrame(rows, READINGS))).orderBy("num_serie_contador", "data_inici").collect()
    one, two, other = found
    assert (one.n_readings, one.missing_ratio, one.total, one.mean, one.max_value) == (10, 0.1, 5.0, pytest.approx(5 / 9), 3.0)
    assert (one.zero_ratio, one.longest_zero_run, one.longest_flow_run) == (pytest.approx(5 / 9), 3, 2)
    assert (one.prev_total, one.prev_zero_ratio, one.y_anom) == (None, None, 0)
    assert (two.n_readings, two.missing_ratio, two.total, two.mean, two.std, two.max_value, two.zero_ratio) == (2, 1.0, None, None, None, None, None)
    assert (two.longest_zero_run, two.longest_flow_run, two.prev_total, two.prev_zero_ratio, two.y_anom) == (0, 0, 5.0, pytest.approx(5 / 9), 1)
    assert (other.n_readings, other.std, other.longest_flow_run, other.prev_total, other.y_anom) == (1, None, 1, None, 0)


@pytest.fixture(scope="module")
def table(spark):
    rng = random.Random(8)
    rows = []
    for meter in range(150):
        for k, start in enumerate((FIRST, SECOND, dt.datetime(2024, 6, 15), dt.datetime(2024, 8, 1))):
            y = int(rng.random() < 0.25)
            rows.append((f"m{meter}", start, start + dt.timedelta(days=59), rng.gauss(0.8 if y else 0.2, 0.15), rng.random(), rng.random() < 0.5,
                         None if k == 0 else rng.random(), "text", y))
    return spark.createDataFrame(rows, "num_serie_contador string, data_inici timestamp_ntz, data_fi timestamp_ntz, zero_ratio double, noise double, "
                                       "flag boolean, prev double, note string, y_anom int")


def test_detector_learns_from_the_past_alone(spark, table, tmp_path):
    found = {r.num_serie_contador: r for r in run_detection(table, str(tmp_path / "a")).collect()}
    assert len(found) == 150 and {r.data_inici for r in found.values()} == {dt.datetime(2024, 8, 1)}  # none across the cutoff
    later = F.col("data_inici") >= dt.datetime(2024, 7, 1)
    turned = table.withColumn("y_anom", F.when(later, 1 - F.col("y_anom")).otherwise(F.col("y_anom")).cast("int"))
    again = {r.num_serie_contador: r for r in run_detection(turned, str(tmp_path / "b")).collect()}
    assert all(again[m].score == r.score and again[m].is_alert == r.is_alert and again[m].y_anom == 1 - r.y_anom for m, r in found.items())
    assert min(r.score for r in found.values() if r.is_alert) > max(r.score for r in found.values() if not r.is_alert)
    assert [r.value for r in spark.read.text(str(tmp_path / "a/features.txt")).collect()] == ["zero_ratio", "noise", "flag", "prev"]
    rates = spark.read.parquet(str(tmp_path / "a/rates.parquet")).first()
    hits = [r.is_alert for r in found.values() if r.y_anom]
    assert rates.recall == pytest.approx(sum(hits) / len(hits)) and rates.recall > 0.8 and rates.false_positive_rate < 0.2


def test_threshold_catches_most_training_anomalies(table):
    past, _ = detection.split_by_time(table, dt.datetime(2024, 7, 1))
    assert detection.detection_rates(detection.fit_detector(past).score(past)).first().recall >= 0.9


def test_one_kind_of_period_teaches_nothing(spark, table, tmp_path):
    rows = run_detection(table.withColumn("y_anom", F.lit(0)), str(tmp_path)).collect()
    assert len(rows) == 150 and all(r.score is None and r.is_alert is None for r in rows)


def test_explanations_rank_what_moved_the_score(table, tmp_path):
    rows = run_explanation(table.withColumn("empty", F.lit(None).cast("double")), str(tmp_path)).collect()
    assert len(rows) == 150 * 5
    by_period = {}
    for r in rows:
        by_period.setdefault(r.num_serie_contador, []).append(r)
        assert (r.contribution is None) == (r.feature == "empty") and r.rank <= 5
        assert r.feature == "empty" or 0 <= r.score - r.contribution <= 1
        assert r.value is None or r.value != r.typical or r.contribution == 0
    alarming = [found for found in by_period.values() if found[0].score > 0.9]
    assert alarming and all(r.feature == "zero_ratio" for found in alarming for r in found if r.rank == 1)
    assert all(r.rank == 5 for r in rows if r.feature == "empty")


def test_scores_without_a_detector_are_not_explained(table, tmp_path):
    rows = run_explanation(table.withColumn("y_anom", F.lit(1)), str(tmp_path)).collect()
    assert len(rows) == 150 * 4 and all(r.score is None and r.contribution is None and r.typical is not None for r in rows)
    assert {(r.feature, r.rank) for r in rows} == {("flag", 1), ("noise", 2), ("prev", 3), ("zero_ratio", 4)}


def test_backtest_figures_follow_from_written_scores(spark, table, tmp_path):
    cutoffs = [dt.datetime(2023, 1, 1), dt.datetime(2024, 5, 15)]
    found = {(r.cutoff, r.detector): r for r in run_backtest(table, str(tmp_path), cutoffs).collect()}
    assert len(found) == 8
    for name in backtest.DETECTORS:
        before = found[cutoffs[0], name]  # nothing to learn from, nothing that begins in its quarter
        assert tuple(before)[2:] == (0, 0, 0, None, None, None, None)
        one = found[cutoffs[1], name]
        scores = [(r.score, r.y_anom) for r in spark.read.parquet(str(tmp_path / "scores.parquet")).filter(F.col("detector") == name).collect()]
        hits, others = [s for s, y in scores if y], [s for s, y in scores if not y]
        assert (one.n_train, one.n_scored, one.n_anomalous) == (300, 300, len(hits)) and len(scores) == 300
        assert one.auc == pytest.approx(sum((h > o) + (h == o) / 2 for h in hits for o in others) / len(hits) / len(others))
        trained = [r for r in spark.read.parquet(str(tmp_path / "all_scores.parquet")).filter((F.col("detector") == name) & (F.col("part") != "scored")).collect()]
        parts = [sorted((r.score for r in trained if r.part == part and r.y_anom), reverse=True) for part in ("train", "unseen")]
        threshold = min(p[-(-9 * len(p) // 10) - 1] for p in parts)
        assert one.recall == pytest.approx(sum(h >= threshold for h in hits) / len(hits))
        assert one.fpr == pytest.approx(sum(o >= threshold for o in others) / len(others))
        assert one.meets_target == (one.recall >= 0.9 and one.fpr < 0.1)
    assert found[cutoffs[1], "supervised"].auc > 0.9
