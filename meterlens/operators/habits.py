"""Groups of meters that draw water at like hours of the day.

Centres are found by k-means over hourly profiles. Sums of profiles are kept in whole billionths, so
that they are exact in whatever order tasks deliver them, and a rerun gives the same groups. Only the centres reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = 1_000_000_000
METER = "num_serie_contador"


def hourly_profiles(clean: DataFrame) -> DataFrame:
    """Per meter, the share of its readings at each hour of the day that show any use; meters without a reading at some hour are left out."""
    flows = F.when(F.col("consumption") > 0, 1.0).otherwise(0.0)
    shares = F.array(*[F.avg(F.when(F.hour("datetime") == h, flows)) for h in range(24)])
    read = clean.filter(F.col("consumption").isNotNull()).groupBy(METER).agg(shares.alias("profile"))
    return read.filter(~F.exists("profile", lambda share: share.isNull()))


def _squared_distance(centre: Sequence[float]) -> Column:
    gaps = F.zip_with("profile", F.array(*[F.lit(c) for c in centre]), lambda x, c: (x - c) * (x - c))
    return F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap)


def _nearest(centres: Sequence[Sequence[float]]) -> Column:
    """Squared distance ``d`` to the nearest centre, and its place ``k`` in the list."""
    return F.array_min(F.array(*[F.struct(_squared_distance(c).alias("d"), F.lit(k).alias("k")) for k, c in enumerate(centres)]))


def _more_centres(profiles: DataFrame, centres: list[list[float]], k: int) -> list[list[float]]:
    """Add profiles as centres until there are ``k``, or no other profile is left.

    The further a profile is from all centres, the likelier it is drawn. Its luck comes from a hash of its values.
    """
    luck = -F.log((F.shiftrightunsigned(F.xxhash64("profile"), 11) + 0.5) / float(1 << 53))
    while len(centres) < k:
        weight = _nearest(centres)["d"] if centres else F.lit(1.0)
        drawn = profiles.withColumn("_weight", weight).filter("_weight > 0").agg(F.min_by("profile", F.struct(luck / F.col("_weight"), "profile"))).first()[0]
        if drawn is None:
            break
        centres = [*centres, drawn]
    return centres


def cluster_profiles(profiles: DataFrame, k: int = 5, settled: float = 0.002, max_rounds: int = 200) -> DataFrame:
    """Assign each meter to one of ``k`` groups with like profiles; fewer only if there are fewer distinct profiles.

    Rounds end when at most a share ``settled`` of the meters would still change group. ``profiles`` is
    read in every round, so it should be a written table. Groups are numbered by falling size. ``distance`` is that to the
    mean profile of the meter's own group, ``mean_share`` the mean of its own 24 numbers.
    """
    sums = [F.sum(F.round(F.col("profile")[h] * UNIT).cast("long")).alias(f"h{h}") for h in range(24)]

    def groups(centres: list[list[float]]) -> dict[int, tuple]:
        """Size, smallest meter and mean profile of each centre's group."""
        found = profiles.groupBy(_nearest(centres)["k"].alias("k")).agg(F.count(F.lit(1)).alias("n"), F.min(METER).alias("first"), *sums).collect()
        return {r.k: (r.n, r.first, [r[f"h{h}"] / UNIT / r.n for h in range(24)]) for r in found}

    centres = _more_centres(profiles, [], k)
    if not centres:
        return profiles.select(METER, F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"), F.lit(None).cast("double").alias("mean_share"))
    total = profiles.count()
    for _ in range(max_rounds):
        held = groups(centres)
        means = [held[i][2] for i in sorted(held)]
        full = len(held) == len(centres)
        if full and profiles.filter(_nearest(centres)["k"] != _nearest(means)["k"]).count() <= settled * total:
            break
        centres = means if full else _more_centres(profiles, means, k)  # a centre that lost all its meters gives way to another profile
    else:
        held = groups(centres)
    order = sorted(held, key=lambda i: (-held[i][0], held[i][1]))
    place = F.array(*[F.lit(order.index(i) if i in held else -1) for i in range(len(centres))])
    distances = F.array(*[F.sqrt(_squared_distance(held[i][2])) if i in held else F.lit(0.0) for i in range(len(centres))])
    own = profiles.withColumn("_own", _nearest(centres)["k"])
    return own.select(METER, F.get(place, F.col("_own")).alias("cluster"), F.get(distances, F.col("_own")).alias("distance"),
                      (F.aggregate("profile", F.lit(0.0), lambda total, x: total + x) / 24).alias("mean_share"))
