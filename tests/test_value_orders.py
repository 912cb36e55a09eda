"""Figures of single features from one table of their ordered values, on made-up readings."""

from __future__ import annotations

import numpy as np
import pytest

from meterlens.operators import screening


def test_one_table_of_values_gives_medians_auc_and_information(spark):
    rng = np.random.default_rng(11)
    y = rng.integers(0, 2, 400)
    x = np.round(rng.normal(size=400) + y, 1)
    x[::5] = np.nan
    df = spark.createDataFrame([(int(a), None if np.isnan(v) else float(v), 0.1, None) for a, v in zip(y, x)], "y int, x double, flat double, none double")
    names = ["x", "flat", "none"]
    ordered = screening.ordered_values(df, names, "y", held=50)
    medians = screening.feature_medians(df, names, ordered)
    assert medians == {"x": pytest.approx(np.nanmedian(x)), "flat": 0.1, "none": None}
    gap = x[(y == 1) & ~np.isnan(x)][:, None] - x[(y == 0) & ~np.isnan(x)]
    auc = {r.feature: r.auc for r in screening.feature_auc(df, names, "y", ordered=ordered).collect()}
    assert auc == {"x": pytest.approx(((gap > 0) + (gap == 0) / 2).mean()), "flat": 0.5, "none": None}
    filled = np.where(np.isnan(x), medians["x"], x)
    cuts = np.sort(filled)[[int(np.ceil(400 * i / 32)) - 1 for i in range(1, 32)]]
    bins = (cuts < filled[:, None]).sum(axis=1)
    share = np.histogram2d(bins, y, (np.arange(33), 2))[0] / 400
    chance = (len(set(bins)) - 1) / 800
    apart = np.outer(share.sum(axis=1), share.sum(axis=0))
    expected = (share[share > 0] * np.log(share[share > 0] / apart[share > 0])).sum() - chance
    found = {r.feature: r.mutual_info for r in screening.mutual_information(df, names, "y", medians=medians, ordered=ordered).collect()}
    assert found == {"x": pytest.approx(expected), "flat": pytest.approx(0), "none": pytest.approx(0)}


def test_moments_merge_over_tasks(spark):
    x = np.random.default_rng(12).normal(size=300) + 1e6
    df = spark.createDataFrame([(i % 2, float(v) if i % 3 else None, 0.1) for i, v in enumerate(x)], "y int, x double, flat double").repartition(7)
    there = np.arange(300) % 3 > 0
    stats = {r.feature: r for r in screening.feature_stats(df, ["x", "flat"]).collect()}
    assert stats["x"].std == pytest.approx(x[there].std(ddof=1)) and stats["x"].missing_ratio == pytest.approx(1 / 3)
    assert stats["flat"].std == 0
    corr = {r.feature: r["corr"] for r in screening.label_correlation(df, ["x", "flat"], "y").collect()}
    assert corr == {"x": pytest.approx(np.corrcoef(x[there], np.arange(300)[there] % 2)[0, 1]), "flat": None}
