"""Groups of meters with like hourly profiles. All readings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from meterlens.operators import habits

T0 = dt.datetime(2024, 1, 1)


def test_profile_is_the_share_of_readings_with_use(spark):
    rows = [("A", float(h < 6), T0 + dt.timedelta(hours=h)) for h in range(24)] + [("A", 0.0, T0 + dt.timedelta(days=1)), ("A", None, T0 + dt.timedelta(days=2))]
    rows += [("B", 1.0, T0 + dt.timedelta(hours=h)) for h in range(23)] + [("B", None, T0 + dt.timedelta(hours=23))]  # never read at 23 h
    found = habits.hourly_profiles(spark.createDataFrame(rows, "num_serie_contador string, consumption double, datetime timestamp_ntz")).collect()
    assert [(r.num_serie_contador, r.profile) for r in found] == [("A", [0.5, 1, 1, 1, 1, 1] + [0] * 18)]


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(4)
    kinds = [[rng.random() for _ in range(24)] for _ in range(5)]
    rows = [(f"m{i:03d}", [min(1.0, max(0.0, x + rng.gauss(0, 0.05))) for x in kinds[min(4, i * i // 8000)]]) for i in range(200)]
    return spark.createDataFrame(rows + [(f"n{i}", rows[i][1]) for i in range(9)], "num_serie_contador string, profile array<double>")


def test_meters_lie_nearest_to_their_own_group(profiles):
    found = {r.num_serie_contador: r for r in habits.cluster_profiles(profiles).collect()}
    points = {r.num_serie_contador: np.array(r.profile) for r in profiles.collect()}
    members = [[m for m, r in found.items() if r.cluster == c] for c in range(5)]
    assert sum(map(len, members)) == len(points) == 209
    assert sorted(members, key=lambda m: (-len(m), min(m))) == members
    centres = np.array([np.mean([points[m] for m in group], axis=0) for group in members])
    for meter, r in found.items():
        distances = np.linalg.norm(centres - points[meter], axis=1)
        assert r.distance == pytest.approx(distances[r.cluster], abs=1e-7) and distances[r.cluster] <= distances.min() + 1e-6
        assert r.mean_share == pytest.approx(points[meter].mean())
    assert all(found[f"n{i}"].cluster == found[f"m{i:03d}"].cluster for i in range(9))
    again = {r.num_serie_contador: r for r in habits.cluster_profiles(profiles.repartition(5)).collect()}
    assert again == found


def test_no_more_groups_than_distinct_profiles(profiles):
    few = profiles.filter("num_serie_contador IN ('m000', 'n0', 'm001', 'n1', 'n2')")
    assert sorted(r.cluster for r in habits.cluster_profiles(few).collect()) == [0, 0, 1, 1, 2]
    assert habits.cluster_profiles(profiles.limit(0)).collect() == []
