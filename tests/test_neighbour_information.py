"""Nearest-neighbour mutual information against a comparison of all rows. All rows are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from meterlens.functions.columns import digamma
from meterlens.operators import screening


def _digamma(n: int) -> float:
    return -0.5772156649015329 + sum(1 / i for i in range(1, n))


def _every_pair(x: np.ndarray, y: np.ndarray, k: int) -> float:
    keep = np.isin(y, [c for c in np.unique(y) if (y == c).sum() > 1])
    x, y = x[keep], y[keep]
    apart, terms = np.abs(x[:, None] - x[None, :]), []
    for i in range(len(x)):
        same = y == y[i]
        near = np.sort(np.delete(apart[i], i)[np.delete(same, i)])
        radius = near[min(k, len(near)) - 1] + 1e-12
        terms.append(_digamma(int((apart[i][same] <= radius).sum()) - 1) - _digamma(int(same.sum())) - _digamma(int((apart[i] <= radius).sum()) - 1))
    return max(0.0, float(np.mean(terms)) + _digamma(len(x)))


def test_digamma(spark):
    rows = spark.range(1, 200).select("id", digamma("id").alias("d")).collect()
    assert all(math.isclose(r.d, _digamma(r.id), abs_tol=1e-8) for r in rows)


@pytest.mark.parametrize("k, block", [(3, 100_000), (3, 7), (1, 5)])
def test_equals_a_comparison_of_all_rows(spark, k, block):
    rng = np.random.default_rng(1)
    y = (rng.random(500) < 0.3).astype(int)
    columns = {"telling": rng.normal(2.0 * y, 1.0), "noise": rng.normal(size=500), "ties": rng.poisson(1 + 2 * y).astype(float),
               "mostly_zero": np.where(rng.random(500) < 0.8, 0.0, rng.random(500)), "far": 1e9 + rng.normal(2.0 * y, 1.0)}
    rows = [(int(y[i]), *[float(v[i]) for v in columns.values()]) for i in range(500)]
    df = spark.createDataFrame(rows, "y_anom int, " + ", ".join(f"{c} double" for c in columns))
    found = {r.feature: r.mutual_info for r in screening.neighbour_information(df, list(columns), neighbours=k, block=block).collect()}
    assert found == pytest.approx({c: _every_pair(v, y, k) for c, v in columns.items()}, abs=1e-7)
    assert found["telling"] > 0.2 > found["noise"]


def test_missing_values_and_small_classes(spark):
    rows = [(0, 1.0), (0, None), (0, 3.0), (1, 2.0), (None, 5.0)]  # one row of class 1, one without a class
    df = spark.createDataFrame(rows, "y_anom int, x double")
    assert screening.neighbour_information(df, ["x"]).first().mutual_info == pytest.approx(0)
    assert screening.neighbour_information(df.limit(0), ["x"]).first().mutual_info is None
