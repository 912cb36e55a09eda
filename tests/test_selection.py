"""A whole selection run on made-up readings: each step's table explains what is left after it."""

from __future__ import annotations

import json

import numpy as np
import pytest

from meterlens.operators import screening
from meterlens.plans.selection_jobs import run_selection

FEATURES = ["signal", "copy", "noise", "flat", "sparse", "weak"]


def test_steps_of_a_selection_agree(spark, tmp_path):
    rng = np.random.default_rng(7)
    signal, noise, weak = rng.normal(size=(3, 1500))
    y = (signal + 0.5 * weak + 0.3 * rng.normal(size=1500) > 0.7).astype(int)
    rows = [(f"m{i % 40}", int(y[i]), float(signal[i]), None if i % 9 else float(2 * signal[i]) + 1, float(noise[i]), 3.0, None, float(weak[i])) for i in range(1500)]
    rows = [(*r[:3], 2 * r[2] + 1 if i % 50 else None, *r[4:]) for i, r in enumerate(rows)]
    feats = spark.createDataFrame(rows, "num_serie_contador string, y_anom int, " + ", ".join(f"{f} double" for f in FEATURES))
    out = str(tmp_path)
    chosen, report = run_selection(feats, out, FEATURES, top_k=2)
    names = [r.feature for r in chosen.orderBy("position").collect()]
    assert names[0] in ("signal", "copy") and names[1] == "weak"
    assert [r.value for r in spark.read.text(f"{out}/selected_features_supervised.txt").collect()] == names
    summary = report.first()
    assert tuple(summary) == (6, 4, 3, 2, 0.95, 0.0005, 0.53, 0.02, 2)
    assert json.loads(spark.read.text(f"{out}/selection_summary.json").first().value) == summary.asDict()
    pairs = spark.read.parquet(f"{out}/redundant_pairs.parquet").collect()
    assert [{p.kept, p.dropped} for p in pairs] == [{"signal", "copy"}] and pairs[0].corr >= 0.95
    table = {r.feature: r for r in spark.read.parquet(f"{out}/importances.parquet").collect()}
    assert set(table) == {"signal", "copy", "noise", "weak"} - {pairs[0].dropped}
    assert all(table[n].mutual_info >= 0.0005 or table[n].auc_uni >= 0.53 or abs(table[n].corr_y) >= 0.02 for n in names)
    assert table[names[0]].mean_perm > table["weak"].mean_perm > table["noise"].mean_perm


def test_correlations_and_inflation_equal_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 4))
    x[:, 2] = x[:, 0] + 0.3 * x[:, 1] + 0.1 * x[:, 2]
    holes = x.copy()
    holes[::7, 1] = np.nan
    names = ["a", "b", "c", "d"]
    df = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in row) for row in holes], ", ".join(f"{n} double" for n in names))
    filled = np.where(np.isnan(holes), np.nanmedian(holes, axis=0), holes)
    full, complete = np.abs(np.corrcoef(filled.T)), ~np.isnan(holes[:, 1])
    for r in screening.pair_correlations(df, names).collect():
        i, j = names.index(r.a), names.index(r.b)
        seen = complete if 1 in (i, j) else slice(None)
        assert r.abs_corr_imputed == pytest.approx(full[i, j]) and r.abs_corr_pairwise == pytest.approx(abs(np.corrcoef(holes[seen, i], holes[seen, j])[0, 1]))
    inflation = np.diag(np.linalg.inv(np.corrcoef(filled.T)))
    assert [r.vif for r in screening.vif(df, names).collect()] == pytest.approx(list(inflation))


def test_correlation_of_values_far_from_zero(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 2)) @ np.array([[1.0, 0.6], [0.0, 0.8]]) + 1e6
    df = spark.createDataFrame([(float(a), float(b), 1e6) for a, b in x] + [(None, 1e6, 1e6)], "a double, b double, flat double")
    found = {(r.a, r.b): r.abs_corr_pairwise for r in screening.pair_correlations(df, ["a", "b", "flat"], imputed=False).collect()}
    assert found == {("a", "b"): pytest.approx(abs(np.corrcoef(x.T)[0, 1]), abs=1e-6), ("a", "flat"): None, ("b", "flat"): None}


def test_inflation_does_not_depend_on_scale(spark):
    x = np.random.default_rng(6).normal(size=(200, 3))
    x[:, 2] += x[:, 1]
    df = spark.createDataFrame([(1e9 * float(a), float(b), float(c), 3.0) for a, b, c in x], "a double, b double, c double, flat double")
    inflation = np.diag(np.linalg.inv(np.corrcoef(x.T)))
    found = [r.vif for r in screening.vif(df, ["a", "b", "c", "flat"]).collect()]
    assert found[:3] == pytest.approx(list(inflation)) and found[3] is None
