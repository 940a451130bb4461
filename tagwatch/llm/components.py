"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwatch.llm import common


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(edges.columns[1], edges.columns[0]))


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its component's smallest node) for every node of the edges (a, b).

    Alternates two steps that hang each node's neighbours under the smallest one around:
    the larger neighbours first, then the smaller. The number of rounds grows with the
    logarithm of the longest path, and no node's neighbours are gathered in one row.
    """
    now, seen = common.store(edges.toDF("a", "b").where("a <> b").distinct(), "graph"), None
    while True:
        around = _both_ways(now)
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        smaller = down.join(least, "a").select("b", "m").union(least.select("a", "m")).toDF("a", "b").where("a <> b").distinct()
        now = common.store(smaller, "graph")
        state = now.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
        if state == seen:
            return now.toDF("node", "root")
        seen = state
