"""Small hand-worked cases, brute-force comparisons and properties."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlens.operators import (
    cleaning, features, screening, series, splitting,
)
from meterlens.plans import model_jobs
from meterlens.session import output_root
from meterlens.sources.readers import parse_billing

T0 = dt.datetime(2024, 1, 1)


def _series_rows():
    meters = ["A"] * 6 + ["B"] * 2 + ["C"]
    values = [0.0, 0.0, None, 6.0, -2.0, 1.0, 5.0, 5.0, 3.0]
    rows = []
    for i, (m, v) in enumerate(zip(meters, values)):
        rows.append(("P" + m, m, v, T0 + dt.timedelta(hours=i), 0, T0, T0 + dt.timedelta(hours=1440)))
    return rows


SCHEMA = ("polissa_id string, num_serie_contador string, consumption double, datetime timestamp_ntz, "
          "codi_anomalia bigint, data_inici timestamp_ntz, data_fi timestamp_ntz")


def test_series_features_small_case(spark):
    df = cleaning.clean_readings(spark.createDataFrame(_series_rows(), SCHEMA))
    out = features.reading_features(df).orderBy("datetime").collect()
    got = [(r["cons_lag1"], r["roll3_mean"], r["roll3_std"], r["roll3_zero_ratio"], r["cons_z_meter"]) for r in out]
    exp = [(None, None, None, 0, -1 / 3), (0, 0, None, 0.5, -1 / 3), (0, 0, 0, 2 / 3, None), (None, 0, 0, 2 / 3, 5 / 3),
           (6, 3, 4.2426, 1 / 3, -1), (-2, 2, 5.6569, 0, 0), (None, None, None, 0, None), (5, 5, None, 0, None),
           (None, None, None, 0, None)]
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-4, abs_tol=1e-4), (g, e)


def test_labels_both_rules(spark):
    df = spark.createDataFrame([(32768,), (163840,), (2,), (0,), (None,)], "codi_anomalia bigint")
    known = [r["y_anom"] for r in cleaning.label_known_codes(df).collect()]
    anyc = [r["y_anom"] for r in cleaning.label_any_code(df).collect()]
    assert known == [1, 1, 0, 0, 0]
    assert anyc == [1, 1, 1, 0, 0]


def test_feature_auc_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    x = np.round(rng.normal(size=200), 1)
    y = (rng.random(200) < 0.4).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(x, y)], "f double, y_anom int")
    got = screening.feature_auc(df, ["f"]).first()["auc"]
    pos, neg = x[y == 1], x[y == 0]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert math.isclose(got, brute)


def test_quantiles_and_deviations(spark):
    from meterlens.functions.ordering import exact_quantiles
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    q = {r["q"]: r["v"] for r in exact_quantiles(df, "v", [0.5, 0.99]).collect()}
    assert math.isclose(q[0.5], 2.5) and math.isclose(q[0.99], 9.79)


def test_prune_keep_last_and_greedy(spark):
    pairs = spark.createDataFrame([("a", "b", 0.99, 0.99), ("b", "c", 0.99, 0.99), ("a", "c", 0.1, 0.1)],
                                  "a string, b string, abs_corr_imputed double, abs_corr_pairwise double")
    kept = {r["feature"]: r["kept"] for r in screening.prune_keep_last(["a", "b", "c"], pairs).collect()}
    assert kept == {"a": False, "b": False, "c": True}
    survivors, _ = screening.greedy_prune(["a", "b", "c"], {("a", "b"): 0.99, ("a", "c"): 0.99},
                                          {"a": 0.2, "b": 0.3, "c": 0.1})
    assert survivors == ["b"]


@pytest.mark.parametrize("g,sizes", [(10, (7, 1, 2)), (20, (14, 3, 3)), (150, (105, 22, 23))])
def test_group_split_sizes(spark, g, sizes):
    df = spark.createDataFrame([(f"id{i:04d}",) for i in range(g)], "polissa_id string")
    got = {r["split"]: r["n"] for r in splitting.group_split(df, "polissa_id").groupBy("split")
           .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert (got.get("train", 0), got.get("valid", 0), got.get("test", 0)) == sizes


def test_group_kfold_matches_sequential_greedy(spark):
    rng = np.random.default_rng(3)
    sizes = rng.choice([5, 5, 5, 7, 12, 40, 40, 3], size=60)
    rows = [(f"m{i:03d}",) for i, s in enumerate(sizes) for _ in range(int(s))]
    df = spark.createDataFrame(rows, "num_serie_contador string")
    got = {r["num_serie_contador"]: r["fold"] for r in splitting.group_kfold(df, "num_serie_contador", 5).collect()}
    order = sorted(((int(s), f"m{i:03d}") for i, s in enumerate(sizes)), key=lambda t: (-t[0], t[1]))
    loads = [0] * 5
    for s, m in order:
        j = min(range(5), key=lambda k: (loads[k], k))
        assert got[m] == j
        loads[j] += s


def test_random_and_stratified_split_exact_sizes(spark):
    df = spark.range(1003).select(F.col("id"), (F.col("id") % 3 == 0).cast("int").alias("y_anom"))
    rs = {r["split"]: r["n"] for r in splitting.random_split(df).groupBy("split").agg(F.count("*").alias("n")).collect()}
    assert rs == {"train": 702, "valid": 150, "test": 151}
    st = splitting.stratified_split(df).groupBy("split", "y_anom").agg(F.count("*").alias("n")).collect()
    n1 = 335
    got = {(r["split"], r["y_anom"]): r["n"] for r in st}
    assert got[("train", 1)] == int(0.7 * n1) and got[("valid", 1)] == (n1 - int(0.7 * n1)) // 2


def test_zero_streaks_null_ends_run(spark):
    vals = [0, 0, None, 0, 0, 0, 5, 0]
    rows = [("P", "M", None if v is None else float(v), T0 + dt.timedelta(hours=i), 0, T0, T0) for i, v in
            enumerate(vals)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(r["n_readings"] for r in series.zero_streaks(df, 1).collect())
    assert got == [1, 2, 3]


def test_billing_text_parsing(spark):
    # Made-up export rows for the test, with the malformed values the parser must reject.
    rows = [("p1 ", "M1", "2024-01-05", "05/02/2024", "2024-02-10", "12,5", " 32768", "DOMESTIC", "MUN001", "MK-01", None),
            ("P2", "M2", "31/02/2024", "2024-02-31", "sense data", "N/A", "NaN", None, "MUN002", "MK-02", "x"),
            ("P3", "M3", "2024-03-01 00:00:00", "2024-04-01", None, "-4", "163840", "Domestic", "MUN001", "MK-03", None)]
    cols = ["POLIZA_SUMINISTRO", "NUMEROSERIECONTADOR", "DATA_INICI", "DATA_FI", "DATE", "CONSUMO_REAL",
            "CODI_ANOMALIA", "US", "MUNICIPI", "MARCA_COMPTADOR", "OBSERVACIONS"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    out = parse_billing(df).orderBy("num_serie_contador").collect()
    assert out[0]["polissa_id"] == "p1 " and out[0]["consumption"] is None and out[0]["codi_anomalia"] == 32768
    assert out[0]["data_fi"] is None and out[0]["year"] == 2024
    assert out[1]["data_inici"] is None and out[1]["data_fi"] is None and out[1]["date"] is None
    assert out[2]["data_inici"] == dt.datetime(2024, 3, 1) and out[2]["consumption"] == -4.0


def test_model_splits_write_the_split_of_every_row(spark, data_root):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    meters = {r.num_serie_contador: (r.split, r.n_rows) for r in model_jobs.prepare_model_splits(spark, f"{data_root}/sf0.001").collect()}
    out = f"{output_root(spark)}/model_splits"
    rows = spark.read.parquet(f"{out}/assignments.parquet")
    assert rows.columns == ["polissa_id", "num_serie_contador", "datetime", "data_inici", "data_fi", "split"]
    assert {r.num_serie_contador: (r.split, r["count"]) for r in rows.groupBy("num_serie_contador", "split").count().collect()} == meters
    summary = {r.split: r.n_rows for r in spark.read.parquet(f"{out}/split_summary.parquet").collect()}
    assert summary == {s: sum(n for t, n in meters.values() if t == s) for s in ("train", "valid", "test")}
    assert spark.read.parquet(f"{out}/train_stats.parquet").count() == len(features.CANDIDATE_FEATURES)


def test_results_ignore_partitioning(spark):
    df = spark.createDataFrame(_series_rows(), SCHEMA)
    one = features.reading_features(cleaning.clean_readings(df.repartition(1))).orderBy("datetime").collect()
    many = features.reading_features(cleaning.clean_readings(df.repartition(7))).orderBy("datetime").collect()
    assert one == many


def test_row_splits_move_only_what_tells_rows_apart(spark, capsys):
    df = spark.range(1000).select("id", (F.col("id") % 2).alias("y_anom"), F.md5(F.col("id").cast("string")).alias("wide"))
    for found in (splitting.random_split(df, 1, key_cols=["id"]), splitting.stratified_split(df, "y_anom", 1, key_cols=["id"])):
        found.groupBy("split").count().explain()
        assert "md5" not in capsys.readouterr().out
        assert {r["split"]: r["count"] for r in found.groupBy("split").count().collect()} == {"train": 700, "valid": 150, "test": 150}
    folds = splitting.stratified_kfold(df, "y_anom", 5, 1, key_cols=["id"]).groupBy("fold", "y_anom").count()
    assert {r["count"] for r in folds.collect()} == {100}
