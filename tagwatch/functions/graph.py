"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwatch.functions.joins import materialize


def _to_smallest(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Tie every node's neighbours (all, or the larger ones) to the smallest node among it and them."""
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("_least"))
    kept = pairs.where("b > a") if larger_only else pairs.union(pairs.select("a", F.col("a").alias("b")))
    return kept.join(least, "a").select(F.col("b").alias("a"), F.col("_least").alias("b")).where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)``: every node of the edges (a, b) with the smallest node that it is connected to.

    Nodes hang ever closer to the smallest one, in a number of rounds that grows with the logarithm
    of the longest path. No node's neighbours are ever gathered in a row.
    """
    edges = materialize(edges.where("a <> b").distinct())
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = _to_smallest(both, larger_only=True)
        down = hung.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        after = materialize(_to_smallest(down, larger_only=False))
        if after.count() == edges.count() and after.exceptAll(edges).isEmpty():
            roots = after.select(F.col("b").alias("node")).distinct()
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("node", F.col("node").alias("root")))
        edges = after
