"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.llm.storage import WorkTables


def connected_components(links: DataFrame, work: WorkTables, name: str) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of comparable ids, ``a`` and ``b``. Each pass
    hangs the neighbours of every node onto the smallest of them (first the
    larger ones, then the smaller ones) until the graph is a set of stars, which
    takes a number of passes logarithmic in the longest chain. Minima are
    combined before they are shuffled, so a node with very many links is no
    single task's work. Returns ``node`` and ``root`` for every node with a link
    to another one; no link gives an empty table.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    step = 0
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(nearest.filter("a <> m").select("a", F.col("m").alias("b"))).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
        edges = work.save(small.union(lowest.select("a", F.col("m").alias("b"))).distinct(), f"{name}-{step}")
        # Stars are left once every node hangs on one node that hangs on none.
        ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                              F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e"))
        if ends.groupBy("e.node").agg(F.sum("e.up").alias("up"), F.max("e.down").alias("down")).filter("up + down > 1 and up > 0").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        step += 1


def merge_components(roots: DataFrame, links: DataFrame, work: WorkTables, name: str) -> DataFrame:
    """Components after some more links between their nodes, in the form that ``connected_components`` returns.

    Only roots are linked anew, so the work grows with the new links and not with the size of the components.
    """
    for end in ("a", "b"):
        links = links.join(roots.select(F.col("node").alias(end), F.col("root").alias(f"r{end}")), end, "left").withColumn(end, F.coalesce(f"r{end}", end))
    moved = connected_components(links.select("a", "b"), work, f"{name}-moved")
    old = roots.join(moved.select(F.col("node").alias("root"), F.col("root").alias("now")), "root", "left").select("node", F.coalesce("now", "root").alias("root"))
    return work.save(old.union(moved), name)
