"""Feature screening, label metrics, correlation and redundancy pruning.

Deviations and label correlations come from moments over batches of rows,
which Spark merges per feature. Medians, AUC and binned mutual information all
come from one table of each feature's distinct values in order. Products of all
pairs of features come from matrix products over batches. Only per-feature or
per-pair results (at most a few thousand rows) reach the driver, where the
greedy pruning passes run over feature names, never over rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.functions.columns import digamma
from meterlens.functions.ordering import located_quantiles, running_sums
from meterlens.session import checkpoint


def long_form(df: DataFrame, features: Sequence[str], label: str | None = "y_anom") -> DataFrame:
    """``(feature, position, value[, y])`` with every feature cast to double."""
    stack = ", ".join(f"'{f}', {i + 1}, CAST(`{f}` AS DOUBLE)" for i, f in enumerate(features))
    cols = [f"stack({len(features)}, {stack}) AS (feature, position, value)"]
    if label:
        cols.append(f"CAST(`{label}` AS INT) AS y")
    return df.selectExpr(*cols)


def _meta(spark, features: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(f, i + 1) for i, f in enumerate(features)], "feature string, position int")


def merged_moments(parts: np.ndarray) -> np.ndarray:
    """Moments of all rows from those of ``parts``, each a row count, both means, and the sums ``sxx``, ``sxy``, ``syy`` per column.

    Means are taken from the first part's on, so that a constant keeps deviations of exactly 0.
    """
    n, means, squares = parts[:, 0], parts[:, 1:3], parts[:, 3:]
    total = n.sum(axis=0)
    first = np.take_along_axis(means, (n > 0).argmax(axis=0)[None, None, :], axis=0)
    away = np.where(n[:, None] > 0, means - first, 0.0)
    shift = (away * n[:, None]).sum(axis=0) / np.maximum(total, 1)
    x, y = np.moveaxis(np.where(n[:, None] > 0, away - shift, 0.0), 1, 0)
    return np.stack([total, *(first[0] + shift), *(squares.sum(axis=0) + np.stack([(n * a * b).sum(axis=0) for a, b in ((x, x), (x, y), (y, y))]))])


def feature_moments(df: DataFrame, features: Sequence[str], label: str | None = None) -> DataFrame:
    """Per feature: ``total`` rows, and over those with a value (and a label, if named) their number ``n``, ``sxx``, ``sxy`` and ``syy``."""
    names, sums = list(features), ["n", "x", "y", "sxx", "sxy", "syy"]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, found = 0, np.zeros((6, len(names)))
        for batch in batches:
            values = batch.to_numpy(dtype=float)
            x, y = values[:, :-1], values[:, -1:]
            there = ~np.isnan(x) & ~np.isnan(y)
            n, first = there.sum(axis=0), np.take_along_axis(x, there.argmax(axis=0)[None, :], axis=0) if len(x) else 0.0
            with np.errstate(invalid="ignore"):  # an infinite value has no deviation
                x, y = np.where(there, x - first, 0.0), np.where(there, y, 0.0)
                mx, my = x.sum(axis=0) / np.maximum(n, 1), y.sum(axis=0) / np.maximum(n, 1)
                x, y = np.where(there, x - mx, 0.0), np.where(there, y - my, 0.0)
                part = np.stack([n, np.where(n > 0, first + mx, 0.0).ravel(), my, *(np.einsum("ij,ij->j", a, b) for a, b in ((x, x), (x, y), (y, y)))])
                found = merged_moments(np.stack([found, part]))
            rows += len(batch)
        yield pd.DataFrame({"position": np.arange(1, len(names) + 1), "total": rows, **dict(zip(sums, found))})

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        with np.errstate(invalid="ignore"):
            found = merged_moments(parts[sums].to_numpy(dtype=float)[:, :, None])[:, 0]
        return pd.DataFrame({"position": parts["position"].iloc[:1], "total": parts["total"].sum(), **dict(zip(sums, found))})

    schema = "position int, total long, " + ", ".join(f"{s} double" for s in sums)
    y = F.col(label).cast("double") if label else F.lit(0.0)
    values = df.select(*[F.col(f).cast("double").alias(f"_{i}") for i, f in enumerate(names)], y.alias("_y"))
    merged = values.mapInPandas(add, schema).groupBy("position").applyInPandas(merge, schema)
    return _meta(df.sparkSession, names).join(merged, "position", "left").select(
        "feature", "position", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("n", F.lit(0)).cast("long").alias("n"), "sxx", "sxy", "syy")


def feature_stats(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: position, missing ratio, sample std and variance."""
    variance = F.when(F.col("n") > 1, F.col("sxx") / (F.col("n") - 1))
    return feature_moments(df, features).select(
        "feature", F.col("position").cast("int"), (1.0 - F.try_divide("n", "total")).alias("missing_ratio"),
        F.sqrt(variance).alias("std"), variance.alias("variance")).orderBy("position")


def screen_lenient(df: DataFrame, features: Sequence[str], max_missing: float = 0.99,
                   min_variance: float = 1e-10) -> DataFrame:
    """Drop nearly empty, constant and near-zero-variance features, with the reason.

    Undefined variance (fewer than two values) passes.
    """
    st = feature_stats(df, features)
    reason = (F.when(F.col("missing_ratio") >= max_missing, "missing")
              .when(F.col("std") == 0, "constant")
              .when(F.col("variance") <= min_variance, "low_variance"))
    return st.select("feature", "position", "missing_ratio", "std", "variance", reason.alias("reason")).withColumn(
        "kept", F.col("reason").isNull())


def screen_strict(df: DataFrame, features: Sequence[str], max_missing_ratio: float = 0.4) -> DataFrame:
    """Drop features missing in more than ``max_missing_ratio`` of rows or with zero deviation."""
    st = feature_stats(df, features)
    dropped = F.coalesce((F.col("missing_ratio") > max_missing_ratio) | (F.col("std") == 0), F.lit(False))
    return st.select("feature", "position", "missing_ratio", "std", (~dropped).alias("kept"))


def kept_features(screen: DataFrame) -> list[str]:
    return [r["feature"] for r in screen.filter("kept").orderBy("position").select("feature").collect()]


def label_correlation(df: DataFrame, features: Sequence[str], label: str = "y_anom", min_n: int = 50) -> DataFrame:
    """Pearson (point-biserial) correlation with the label on complete pairs.

    A constant side gives NULL, and so do fewer than ``min_n`` pairs.
    """
    corr = F.when(F.col("n") >= min_n, F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))))
    out = feature_moments(df, features, label).select("feature", F.col("n").alias("n_pairs"), corr.alias("corr"))
    w = Window.orderBy(F.col("corr").desc_nulls_last(), F.col("feature").asc())
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def ordered_values(df: DataFrame, features: Sequence[str], label: str | None = None, held: int = 200_000) -> DataFrame:
    """Each feature's distinct values: its ``position``, ``value``, ``n`` rows, those labelled 1 (``pos``) and 0 (``neg``), and
    how many rows (``n_before``) and how many labelled 0 (``neg_before``) have a smaller value.

    Equal values are combined over ``held`` rows at a time before they are shuffled, and
    running sums go over slices of the order, so no task holds a whole feature.
    """
    names = list(features)

    def tally(rows: np.ndarray) -> Iterator[pd.DataFrame]:
        y = rows[:, -1]
        classes = [(rows[at], pos, neg) for at, pos, neg in ((y == 1, 1, 0), (y == 0, 0, 1), (np.isnan(y), 0, 0)) if at.any()]
        for i in range(len(names)):
            for part, pos, neg in classes:
                values, n = np.unique(part[:, i][~np.isnan(part[:, i])], return_counts=True)
                yield pd.DataFrame({"position": i + 1, "value": values + 0.0, "n": n, "pos": n * pos, "neg": n * neg})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch.to_numpy(dtype=float))
            rows += len(batch)
            if rows >= held:
                yield from tally(np.concatenate(waiting))
                waiting, rows = [], 0
        if waiting:
            yield from tally(np.concatenate(waiting))

    y = F.col(label).cast("double") if label else F.lit(None).cast("double")
    values = df.select(*[F.col(f).cast("double").alias(f"_{i}") for i, f in enumerate(names)], y.alias("_y"))
    counts = values.mapInPandas(count, "position int, value double, n long, pos long, neg long").groupBy("position", "value").agg(
        *[F.sum(c).alias(c) for c in ("n", "pos", "neg")])
    return running_sums(counts, "value", ["n", "neg"], by=["position"])


def feature_auc(df: DataFrame, features: Sequence[str], label: str = "y_anom", any_null_gives_null: bool = False,
                ordered: DataFrame | None = None) -> DataFrame:
    """ROC AUC of each feature's raw value as a score (ties count one half).

    ``ordered`` is the result of ``ordered_values`` for the same arguments, if there is one already.
    With ``any_null_gives_null`` a feature with any NULL gets NULL.
    """
    ordered = ordered if ordered is not None else ordered_values(df, features, label)
    per = ordered.groupBy("position").agg(
        F.sum("n").alias("_n"), F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("_u"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    if any_null_gives_null:
        auc = F.when(F.col("_n") == df.count(), auc)
    return _meta(df.sparkSession, features).join(per, "position", "left").orderBy("position").select(
        "feature", F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"), auc.alias("auc"))


def feature_medians(df: DataFrame, features: Sequence[str], ordered: DataFrame | None = None) -> dict[str, float | None]:
    """Exact median (linear interpolation) of each feature over all rows, from ``ordered_values`` if given."""
    ordered = ordered if ordered is not None else ordered_values(df, features)
    got = {r["position"]: r["value"] for r in located_quantiles(ordered, "value", [0.5], ["position"], "n").collect()}
    return {f: got.get(i + 1) for i, f in enumerate(features)}


def impute(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    return df.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(m).cast("double"))
                           for f, m in medians.items()})


def mutual_information(df: DataFrame, features: Sequence[str], label: str = "y_anom", bins: int = 32,
                       medians: dict | None = None, ordered: DataFrame | None = None) -> DataFrame:
    """Mutual information (nats, clipped at 0) between each median-imputed
    feature and the binary label, by a binned plug-in estimate.

    Bins are cut at quantiles (so a feature dominated by zeros keeps its zeros
    in one bin), and a value's bin follows from how many rows have a smaller one.
    The estimate is then a sum over the ``(feature, bin, class)`` contingency counts.
    ``ordered`` is the result of ``ordered_values`` for the same arguments, if there is one already.
    """
    ordered = ordered if ordered is not None else ordered_values(df, features, label)
    medians = medians if medians is not None else feature_medians(df, features, ordered)
    sizes = {r["y"]: r["count"] for r in df.groupBy(F.col(label).cast("int").alias("y")).count().collect()}
    rows = sum(sizes.values())
    filled = df.sparkSession.createDataFrame([(i + 1, f, medians[f]) for i, f in enumerate(features)], "position int, feature string, median double")
    seen = ordered.join(F.broadcast(filled), "position")
    known = filled.join(seen.groupBy("position").agg(
        *[F.sum(c).alias(c) for c in ("n", "pos", "neg")], F.sum(F.when(F.col("value") < F.col("median"), F.col("n"))).alias("_below")), "position", "left")
    # Rows without a value count at the median.
    missing = known.select("position", "feature", *[(F.lit(size) - F.coalesce(c, F.lit(0))).alias(c) for c, size in (
        ("n", rows), ("pos", sizes.get(1, 0)), ("neg", sizes.get(0, 0)))], F.coalesce("_below", F.lit(0)).alias("_before"))
    placed = seen.join(F.broadcast(missing.select("position", F.col("n").alias("_more"))), "position").select(
        "position", "feature", "n", "pos", "neg", (F.col("n_before") + F.when(F.col("value") > F.col("median"), F.col("_more")).otherwise(0)).alias("_before"))
    binned = placed.union(missing).withColumn("bin", F.least(F.floor(F.col("_before") * bins / F.lit(max(rows, 1))), F.lit(bins - 1)))
    counts = binned.groupBy("feature", "bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    cells = counts.selectExpr("feature", "bin", "stack(2, 1, pos, 0, neg) AS (y, n)").filter("n > 0")
    by_f = Window.partitionBy("feature")
    n = F.sum("n").over(by_f)
    n_bin = F.sum("n").over(Window.partitionBy("feature", "bin"))
    n_y = F.sum("n").over(Window.partitionBy("feature", "y"))
    terms = cells.select("feature", (F.col("n") / n * F.log((F.col("n") * n) / (n_bin * n_y))).alias("_t"))
    # With few rows chance alone adds about (filled bins - 1) / (2 * rows).
    chance = cells.groupBy("feature").agg(((F.countDistinct("bin") - 1) / (2 * F.sum("n"))).alias("_chance"))
    mi = terms.groupBy("feature").agg(F.sum("_t").alias("_mi")).join(chance, "feature").select(
        "feature", F.greatest(F.col("_mi") - F.col("_chance"), F.lit(0.0)).alias("mutual_info"))
    return _meta(df.sparkSession, features).join(mi, "feature", "left").orderBy("position").select(
        "feature", "mutual_info")


def neighbour_information(df: DataFrame, features: Sequence[str], label: str = "y_anom", neighbours: int = 3, medians: dict | None = None,
                          block: int = 100_000) -> DataFrame:
    """Mutual information (nats, clipped at 0) between each median-imputed feature and the binary label, from nearest neighbours.

    A row's radius is the distance to its ``neighbours``-th nearest row of the same class.
    The estimate compares how many rows of its class, and how many of all, lie within it, ties included
    (Ross 2014). A class with a single row is left out.

    Equal values are combined first. The search for neighbours runs over blocks of
    ``block`` neighbouring values that also hold the edges of the blocks beside them, and counts within
    a radius are differences of running sums, so no task holds a whole feature.
    """
    medians = medians if medians is not None else feature_medians(df, features)
    sizes = {r[label]: r["count"] for r in df.groupBy(label).count().collect() if r["count"] > 1 and r[label] is not None}
    if not sizes:
        return _meta(df.sparkSession, features).orderBy("position").select("feature", F.lit(None).cast("double").alias("mutual_info"))
    total, k = sum(sizes.values()), neighbours
    long = long_form(impute(df.filter(F.col(label).isin(*sizes)).select(*features, label), medians), features, label)
    values = long.filter(F.col("value").isNotNull()).groupBy("feature", "y", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = running_sums(values.withColumn("at", F.lit(1)), "value", ["at"], by=["feature", "y"])
    at = F.col("at_before")

    def block_of(place):
        return F.floor(place / block)

    near = Window.partitionBy("feature", "y", "_block").orderBy("at_before")
    row = F.struct("value", "n")
    around = F.array(*[move(row, i).over(near) for i in range(1, k + 1) for move in (F.lag, F.lead)])
    searched = (placed.withColumn("_block", F.explode(F.array_distinct(F.array(block_of(at - k), block_of(at), block_of(at + k)))))
                .withColumn("_around", around).filter(F.col("_block") == block_of(at)))
    distances = F.flatten(F.transform(F.filter("_around", lambda o: o.isNotNull()), lambda o: F.array_repeat(
        F.abs(o["value"] - F.col("value")), F.least(o["n"], F.lit(k)).cast("int"))))
    copies = F.array_repeat(F.lit(0.0), F.least(F.col("n") - 1, F.lit(k)).cast("int"))
    nearest = searched.withColumn("_nearest", F.array_sort(F.concat(copies, distances)))
    radius = F.get("_nearest", F.least(F.lit(k), F.size("_nearest")) - 1)
    reach = radius * (1 + 1e-9) + F.abs("value") * 4e-15  # rounding must not lose the neighbour that set the radius
    balls = checkpoint(nearest.select("feature", "y", "n", (F.col("value") - reach).alias("lo"), (F.col("value") + reach).alias("hi")))
    zero = F.lit(0).cast("long")
    points = values.select("feature", F.col("value").alias("point"), *[F.when(F.col("y") == y, F.col("n")).otherwise(zero).alias(f"c{y}") for y in (0, 1)])
    for end in ("lo", "hi"):
        points = points.union(balls.select("feature", F.col(end), zero, zero))
    sums = running_sums(points.groupBy("feature", "point").agg(F.sum("c0").alias("c0"), F.sum("c1").alias("c1")), "point", ["c0", "c1"], by=["feature"])
    below = sums.select("feature", F.col("point").alias("lo"), F.col("c0_before").alias("b0"), F.col("c1_before").alias("b1"))
    upto = sums.select("feature", F.col("point").alias("hi"), (F.col("c0_before") + F.col("c0")).alias("u0"), (F.col("c1_before") + F.col("c1")).alias("u1"))
    counted = balls.join(below, ["feature", "lo"]).join(upto, ["feature", "hi"]).withColumns(
        {"same": F.when(F.col("y") == 0, F.col("u0") - F.col("b0")).otherwise(F.col("u1") - F.col("b1")) - 1,
         "all": F.col("u0") - F.col("b0") + F.col("u1") - F.col("b1") - 1})
    size = F.when(F.col("y") == 0, F.lit(sizes.get(0, 1))).otherwise(F.lit(sizes.get(1, 1)))
    mean = F.sum(F.col("n") * (digamma("same") - digamma("all") - digamma(size))) / total
    found = counted.groupBy("feature").agg(F.greatest(mean + digamma(F.lit(total)), F.lit(0.0)).alias("mutual_info"))
    return _meta(df.sparkSession, features).join(found, "feature", "left").orderBy("position").select("feature", "mutual_info")


def moment_matrices(df: DataFrame, features: Sequence[str], centres: Sequence[float]) -> dict[str, np.ndarray]:
    """Sums over all rows, for every pair of features, in one pass.

    A value counts less its feature's centre, a missing one as 0. ``xx`` sums products of two values; ``xm`` and ``qm``
    sum values and squares of the first feature where the second is present; ``mm`` counts rows that have both. The
    last row and column stand for a constant 1, so they hold plain sums and counts.
    """
    p = len(features) + 1
    centre = np.array([*centres, 0.0])

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((4, p, p))
        for batch in batches:
            values = batch.to_numpy(dtype=float)
            present = ~np.isnan(values)
            x, m = np.where(present, values - centre, 0.0), present.astype(float)
            for total, (a, b) in zip(sums, ((x, x), (x, m), (x * x, m), (m, m))):
                total += a.T @ b
        yield pd.DataFrame({"at": np.arange(sums.size), "total": sums.ravel()})

    values = df.select(*[F.col(f).cast("double").alias(f"_{i}") for i, f in enumerate(features)], F.lit(1.0).alias("_one"))
    parts = values.mapInPandas(add, "at int, total double")
    out = np.zeros(4 * p * p)
    for r in parts.groupBy("at").agg(F.sum("total").alias("total")).collect():
        out[r["at"]] = r["total"]
    return dict(zip(("xx", "xm", "qm", "mm"), out.reshape(4, p, p)))


def _pairwise_corr(sums: dict[str, np.ndarray], a: int, b: int, rel_eps: float = 1e-10):
    n = sums["mm"][a, b]
    if n < 2:
        return None
    sa, sb, saa, sbb = sums["xm"][a, b], sums["xm"][b, a], sums["qm"][a, b], sums["qm"][b, a]
    va = n * saa - sa * sa
    vb = n * sbb - sb * sb
    if va <= rel_eps * max(n * saa, 1e-300) or vb <= rel_eps * max(n * sbb, 1e-300):
        return None
    return float(min(abs((n * sums["xx"][a, b] - sa * sb) / math.sqrt(va * vb)), 1.0))


def imputed_covariance(sums: dict[str, np.ndarray]) -> np.ndarray:
    """Sample covariances with missing values at their feature's centre."""
    n, total = sums["mm"][-1, -1], sums["xm"][:-1, -1]
    return (sums["xx"][:-1, :-1] - np.outer(total, total) / max(n, 1.0)) / max(n - 1, 1.0)


def pair_correlations(df: DataFrame, features: Sequence[str], medians: dict | None = None,
                      imputed: bool = True, pairwise: bool = True) -> DataFrame:
    """|Pearson| of every pair ``a`` before ``b`` in ``features`` order.

    ``abs_corr_imputed`` replaces NULLs by each feature's median first;
    ``abs_corr_pairwise`` uses rows where both are present. NULL where a
    side is constant over the rows used or fewer than two rows remain.
    """
    schema = "a string, b string, abs_corr_imputed double, abs_corr_pairwise double"
    features = list(features)
    pairs = [(i, j) for i in range(len(features)) for j in range(i + 1, len(features))]
    if not pairs:
        return df.sparkSession.createDataFrame([], schema)
    if medians is None and imputed:
        medians = feature_medians(df, features)
    # Without imputation any centre will do; one near the values keeps the sums precise.
    centres = medians or df.agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in features]).first().asDict()
    sums = moment_matrices(df, features, [centres[f] or 0.0 for f in features])
    cov = imputed_covariance(sums)
    rows = []
    for i, j in pairs:
        spread = cov[i, i] * cov[j, j]
        ci = float(min(abs(cov[i, j]) / math.sqrt(spread), 1.0)) if imputed and spread > 0 else None
        rows.append((features[i], features[j], ci, _pairwise_corr(sums, i, j) if pairwise else None))
    return df.sparkSession.createDataFrame(rows, schema)


def prune_keep_last(features: Sequence[str], pairs: DataFrame, max_corr: float = 0.95,
                    corr_col: str = "abs_corr_pairwise") -> DataFrame:
    """Drop a feature exactly when some later feature correlates with it above ``max_corr``."""
    pos = {f: i + 1 for i, f in enumerate(features)}
    over = [(r["a"], r["b"]) for r in pairs.filter(F.col(corr_col) > max_corr).select("a", "b").collect()]
    first_later: dict[str, str] = {}
    for a, b in over:
        early, late = (a, b) if pos[a] < pos[b] else (b, a)
        if early not in first_later or pos[late] < pos[first_later[early]]:
            first_later[early] = late
    rows = [(f, pos[f], f not in first_later, first_later.get(f)) for f in features]
    return pairs.sparkSession.createDataFrame(rows, "feature string, position int, kept boolean, dropped_for string")


def greedy_prune(features: Sequence[str], pairs: dict[tuple[str, str], float], score: dict[str, float | None],
                 threshold: float = 0.95, fallback: dict[str, float | None] | None = None):
    """Sequential redundancy pass over feature names.

    For each ``a`` in order that is not yet dropped, and each other live
    ``b`` with correlation at or above ``threshold``, drop the one with the
    lower score (``fallback`` where the score is missing; ties drop ``a``).
    Scanning of ``a``'s partners continues after ``a`` is dropped. Returns
    the survivors in order and a log of ``(a, b, corr, kept, dropped)``.
    """
    dropped: set[str] = set()
    log = []

    def val(f):
        s = score.get(f)
        if s is None or (isinstance(s, float) and math.isnan(s)):
            return None
        return s

    for a in features:
        if a in dropped:
            continue
        for b in features:
            if b == a or b in dropped:
                continue
            c = pairs.get((a, b), pairs.get((b, a)))
            if c is None or c < threshold:
                continue
            sa, sb = val(a), val(b)
            if (sa is None or sb is None) and fallback is not None:
                sa, sb = fallback.get(a), fallback.get(b)
            if sa is not None and sb is not None and sb < sa:
                dropped.add(b)
                log.append((a, b, c, a, b))
            else:
                dropped.add(a)
                log.append((a, b, c, b, a))
    return [f for f in features if f not in dropped], log


def vif(df: DataFrame, features: Sequence[str], medians: dict | None = None) -> DataFrame:
    """Variance inflation factor of each feature on median-imputed data.

    The covariance matrix comes from one distributed pass; each feature's
    R^2 is then a least-squares solve over a ``p x p`` matrix on the driver.
    """
    features = list(features)
    p = len(features)
    if p and medians is None:
        medians = feature_medians(df, features)
    cov = imputed_covariance(moment_matrices(df, features, [medians[f] or 0.0 for f in features])) if p else np.zeros((0, 0))
    # On one scale, features with small values count as much in the solution as those with large ones.
    spread = np.sqrt(np.where(np.diag(cov) > 0, np.diag(cov), 1.0))
    cov = cov / np.outer(spread, spread)
    rows = []
    for j, f in enumerate(features):
        others = [k for k in range(p) if k != j]
        sst = cov[j, j]
        if sst <= 0 or not others:
            rows.append((f, None, None))
            continue
        s = cov[np.ix_(others, others)]
        c = cov[others, j]
        beta, *_ = np.linalg.lstsq(s, c, rcond=None)
        r2 = float(c @ beta / sst)
        r2 = min(max(r2, 0.0), 1.0)
        v = None if r2 >= 1 - 1e-9 else 1.0 / (1.0 - r2)
        rows.append((f, r2, v))
    return df.sparkSession.createDataFrame(rows, T.StructType([
        T.StructField("feature", T.StringType()), T.StructField("r2", T.DoubleType()),
        T.StructField("vif", T.DoubleType())]))
