"""Leakage-safe splits and cross-validation folds with exact sizes.

Membership comes from MD5 or xxHash ranks, so a split is repeatable for a
seed and does not depend on partitioning. Exact cut points use
``hash_rank``: each hash-prefix bucket is ranked by its own task and offset
by the counts of earlier buckets.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.functions.columns import md5_key, month_key
from meterlens.functions.ordering import hash_rank, running_sums


def _frac(x) -> Fraction:
    return Fraction(str(x))


def group_split(df: DataFrame, id_col: str, train_size=0.7, valid_size=0.15, seed: int = 42) -> DataFrame:
    """Split distinct ``id_col`` values into train/valid/test by count.

    Train takes the ``floor(train_size * G)`` ids with the smallest
    ``md5('<seed>:' + id)``; of the ``R`` others, valid takes
    ``floor(R * valid_size / (1 - train_size))`` (exact fractions) with the
    smallest ``md5('<seed + 1>:' + id)``; the rest are test.
    """
    ids = df.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    g = ids.count()
    n_train = int(_frac(train_size) * g)
    ranked = hash_rank(ids.withColumn("_h", md5_key(seed, id_col)), "_h", tiebreak=[id_col], rank_col="_r1")
    rest = ranked.filter(F.col("_r1") > n_train)
    r = g - n_train
    n_valid = int(r * _frac(valid_size) / (1 - _frac(train_size))) if train_size < 1 else 0
    ranked2 = hash_rank(rest.withColumn("_h2", md5_key(seed + 1, id_col)), "_h2", tiebreak=[id_col], rank_col="_r2")
    train = ranked.filter(F.col("_r1") <= n_train).select(id_col, F.lit("train").alias("split"))
    others = ranked2.select(id_col, F.when(F.col("_r2") <= n_valid, "valid").otherwise("test").alias("split"))
    return train.unionByName(others)


def add_split_column(df: DataFrame, assignments: DataFrame, id_col: str) -> DataFrame:
    """Attach ``split`` by id; rows whose id has no assignment get 'unk'."""
    return df.join(assignments.select(id_col, "split"), id_col, "left").withColumn(
        "split", F.coalesce("split", F.lit("unk")))


def recover_split(rows: DataFrame, assignments: DataFrame) -> DataFrame:
    """Give each row the ``split`` that a written table of row assignments holds for it.

    Rows are matched on all other columns that both tables have, NULL matching NULL.
    """
    shared = [c for c in assignments.columns if c in rows.columns and c != "split"]
    known = assignments.select(*[F.col(c).alias(f"_a_{c}") for c in shared], "split")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_a_{c}")) for c in shared])
    return rows.drop("split").join(known, same, "left").drop(*[f"_a_{c}" for c in shared])


def row_key(df: DataFrame, seed: int, cols: Sequence[str] | None = None):
    """A row's place in a random order that ``seed`` fixes, as 16 hex digits; NULLs count by their column."""
    cols = [F.col(c) for c in cols or df.columns]
    return F.lpad(F.hex(F.xxhash64(F.lit(seed), *cols, *[c.isNull() for c in cols])), 16, "0")


def _sized_split(df: DataFrame, seed: int, by: Sequence[str], train_size, valid_size, key_cols: Sequence[str] | None = None) -> DataFrame:
    ranked = hash_rank(df.withColumn("_h", row_key(df, seed, key_cols)), "_h", by=by, rank_col="_rank")
    sizes = ranked.groupBy(*by).agg(F.count(F.lit(1)).alias("_N")) if by else None
    if by:
        ranked = ranked.join(sizes, list(by))
    else:
        ranked = ranked.withColumn("_N", F.lit(df.count()))
    tr = _frac(train_size)
    va = _frac(valid_size) / (1 - tr)
    ranked = ranked.withColumn("_ntr", F.expr(f"(_N * {tr.numerator}) DIV {tr.denominator}"))
    ranked = ranked.withColumn("_nva", F.expr(f"((_N - _ntr) * {va.numerator}) DIV {va.denominator}"))
    split = (F.when(F.col("_rank") <= F.col("_ntr"), "train")
             .when(F.col("_rank") <= F.col("_ntr") + F.col("_nva"), "valid").otherwise("test"))
    return ranked.withColumn("split", split).drop("_h", "_rank", "_N", "_ntr", "_nva")


def stratified_split(df: DataFrame, label: str = "y_anom", seed: int = 42, train_size=0.7,
                     valid_size=0.15, key_cols: Sequence[str] | None = None) -> DataFrame:
    """Per class of N rows: floor(0.7 N) train, floor((N - train) / 2) valid, rest test.

    Rows are shuffled by a hash of ``key_cols``, which should tell them apart (default: all columns).
    """
    return _sized_split(df, seed, [label], train_size, valid_size, key_cols)


def random_split(df: DataFrame, seed: int = 42, train_size=0.7, valid_size=0.15, key_cols: Sequence[str] | None = None) -> DataFrame:
    """Exact sizes: floor(0.7 N) train, floor(0.15 N) valid, the rest test.

    Rows are shuffled by a hash of ``key_cols``, which should tell them apart (default: all columns).
    """
    ranked = hash_rank(df.withColumn("_h", row_key(df, seed, key_cols)), "_h", rank_col="_rank")
    n = df.count()
    n_train = int(_frac(train_size) * n)
    n_valid = int(_frac(valid_size) * n)
    split = (F.when(F.col("_rank") <= n_train, "train")
             .when(F.col("_rank") <= n_train + n_valid, "valid").otherwise("test"))
    return ranked.withColumn("split", split).drop("_h", "_rank")


def stratified_kfold(df: DataFrame, label: str = "y_anom", k: int = 5, seed: int = 42, key_cols: Sequence[str] | None = None) -> DataFrame:
    """Shuffle each class and deal its rows to folds in turn (fold = (rank - 1) mod k).

    Rows are shuffled by a hash of ``key_cols``, which should tell them apart (default: all columns).
    """
    ranked = hash_rank(df.withColumn("_h", row_key(df, seed, key_cols)), "_h", by=[label], rank_col="_rank")
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_h", "_rank")


def _size_group_plan(sizes: list[tuple[int, int]], k: int):
    """Greedy balancing, computed per group of equal-sized items.

    Items come in order of size descending; each goes to the fold with the
    fewest rows so far (lowest number on a tie). For ``m`` items of size
    ``s``, the t-th item takes the t-th smallest slot ``(load_j + i * s, j)``.
    Slots below the current maximum load are listed explicitly ("warm-up");
    after them the folds repeat in a fixed cycle.
    """
    loads = [0] * k
    plan = []
    for s, m in sizes:
        top = max(loads)
        below = [max(0, -(-(top - loads[j]) // s)) for j in range(k)] if s > 0 else [0] * k
        w = sum(below)
        warm = []
        if w and s > 0:
            heap = [(loads[j], j) for j in range(k) if below[j] > 0]
            heapq.heapify(heap)
            taken = [0] * k
            while heap and len(warm) < min(w, m):
                load, j = heapq.heappop(heap)
                warm.append(j)
                taken[j] += 1
                if taken[j] < below[j]:
                    heapq.heappush(heap, (load + s, j))
        nxt = [loads[j] + below[j] * s for j in range(k)]
        cycle = sorted(range(k), key=lambda j: (nxt[j], j))
        counts = [0] * k
        for j in warm:
            counts[j] += 1
        if m > len(warm):
            q, r = divmod(m - len(warm), k)
            for pos, j in enumerate(cycle):
                counts[j] += q + (1 if pos < r else 0)
        loads = [loads[j] + counts[j] * s for j in range(k)]
        plan.append((s, warm, cycle))
    return plan


def group_kfold(df: DataFrame, group_col: str, k: int = 5) -> DataFrame:
    """k folds of similar row count with no group in two folds.

    Groups are ordered by row count descending, then id; each goes to the
    fold with the fewest rows so far. The driver plans one step per distinct
    group size (not per group); each group then finds its fold from its rank
    within its size, computed in parallel.
    """
    groups = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("n_rows"))
    sizes = [(r["n_rows"], r["m"]) for r in
             groups.groupBy("n_rows").agg(F.count(F.lit(1)).alias("m")).orderBy(F.col("n_rows").desc()).collect()]
    plan = _size_group_plan(sizes, k)
    spark = df.sparkSession
    plan_df = spark.createDataFrame([(s, warm, cycle) for s, warm, cycle in plan], T.StructType([
        T.StructField("n_rows", T.LongType()), T.StructField("_warm", T.ArrayType(T.IntegerType())),
        T.StructField("_cycle", T.ArrayType(T.IntegerType()))]))
    # Ids of one maker begin alike, so their order comes from ranges of ids and not from prefixes.
    ranked = running_sums(groups.withColumn("_ahead", F.lit(1)), group_col, ["_ahead"], by=["n_rows"], suffix="")
    t0 = F.col("_ahead")
    fold = F.when(t0 < F.size("_warm"), F.element_at("_warm", (t0 + 1).cast("int"))).otherwise(
        F.element_at("_cycle", ((t0 - F.size("_warm")) % k + 1).cast("int")))
    return ranked.join(plan_df, "n_rows").select(group_col, "n_rows", fold.cast("int").alias("fold"))


def temporal_folds(df: DataFrame, ts: str = "datetime", blocks: int = 6) -> DataFrame:
    """Expanding-window folds over calendar months (rows dated 2000-2030).

    Months are cut into ``blocks`` consecutive blocks whose sizes differ by
    at most one, earlier blocks larger; fold k trains on blocks 1..k and
    validates on block k + 1. Only the per-month counts reach the driver.
    """
    months = (df.filter(F.year(ts).between(2000, 2030)).groupBy(month_key(ts).alias("month"))
              .agg(F.count(F.lit(1)).alias("n")).orderBy("month").collect())
    names = [r["month"] for r in months]
    counts = {r["month"]: r["n"] for r in months}
    q, r = divmod(len(names), blocks)
    cuts, start = [], 0
    for b in range(blocks):
        size = q + (1 if b < r else 0)
        cuts.append(names[start:start + size])
        start += size
    rows = []
    for fold in range(1, blocks):
        train = [m for blk in cuts[:fold] for m in blk]
        valid = cuts[fold]
        if not train or not valid:
            continue
        rows.append((fold, train[0], train[-1], valid[0], valid[-1], sum(counts[m] for m in train),
                     sum(counts[m] for m in valid)))
    return df.sparkSession.createDataFrame(rows, "fold int, train_first string, train_last string, valid_first string, "
                                                 "valid_last string, n_train bigint, n_valid bigint")
