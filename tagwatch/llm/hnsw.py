"""Approximate nearest neighbours: a hierarchical navigable small-world graph per shard.

Distinct vectors are dealt to shards of bounded size. Each shard's graph is built in bulk: a vector's
candidates are its exact nearest among the shard's earlier vectors, as if inserted one by one. The
graph is stored as flat neighbour arrays beside the vectors. Queries walk the graph of every shard in
blocks, and the shards' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush, heapreplace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwatch.llm import common

# Distinct vectors per shard on average, links of a node per level (twice as many at the lowest), and
# candidates weighed for them, vectors kept in view while searching, and queries per block.
SHARD_ROWS, LINKS, CANDIDATES, VIEW, BLOCK = 4_096, 16, 48, 64, 512


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T, 0)


def _spread(x: np.ndarray, near: np.ndarray, dist: np.ndarray, most: int) -> np.ndarray:
    """Of each row's candidates, nearest first, those closer to the row than to any chosen before, at most ``most``."""
    v = x[near]
    between = np.maximum((v * v).sum(2)[:, :, None] + (v * v).sum(2)[:, None] - 2 * v @ v.transpose(0, 2, 1), 0)
    chosen = np.zeros(near.shape, bool)
    for k in range(near.shape[1]):
        clear = ~(chosen & (between[:, k] < dist[:, k:k + 1])).any(1)
        chosen[:, k] = clear & np.isfinite(dist[:, k]) & (chosen.sum(1) < most)
    return chosen


def link(x: np.ndarray, most: int) -> np.ndarray:
    """Neighbours of every vector on one level, as rows of positions filled up with -1."""
    n, ends = len(x), []
    for at in range(1, n, 512):
        rows = np.arange(at, min(n, at + 512))
        d = _squares(x[rows], x[:rows[-1]])
        d[np.arange(rows[-1])[None] >= rows[:, None]] = np.inf
        k = min(CANDIDATES, d.shape[1])
        near = np.argpartition(d, k - 1, 1)[:, :k]
        near = np.take_along_axis(near, np.argsort(np.take_along_axis(d, near, 1), 1), 1)
        i, j = np.nonzero(_spread(x, near, np.take_along_axis(d, near, 1), LINKS))
        ends.append(np.stack([rows[i], near[i, j]], 1))
    out = np.full((n, most), -1, np.int32)
    if ends:
        e = np.concatenate(ends)
        # A vector keeps the links it chose on arrival, then the nearest of those that chose it.
        own = np.concatenate([np.zeros(len(e), int), np.ones(len(e), int)])
        e = np.concatenate([e, e[:, ::-1]])
        d = ((x[e[:, 0]] - x[e[:, 1]]) ** 2).sum(1)
        order = np.lexsort((d, own, e[:, 0]))
        e = e[order]
        place = np.arange(len(e)) - np.searchsorted(e[:, 0], e[:, 0])
        keep = place < most
        out[e[keep, 0], place[keep]] = e[keep, 1]
    return out


def build(x: np.ndarray, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels from the lowest up: the positions on the level and their neighbours (positions in ``x``)."""
    top = np.floor(-np.log(np.random.default_rng(seed).uniform(1e-12, 1, len(x))) / np.log(LINKS)).astype(int)
    levels = []
    for level in range(int(top.max(initial=0)) + 1):
        at = np.flatnonzero(top >= level).astype(np.int32)
        links = link(x[at], LINKS if level else 2 * LINKS)
        levels.append((at, np.where(links < 0, -1, at[links]).astype(np.int32)))
    return levels


def walk(x: np.ndarray, links: np.ndarray, row: np.ndarray, q: np.ndarray, start: list[int], view: int) -> list[tuple[float, int]]:
    """The ``view`` nearest vectors that a best-first walk from ``start`` finds, as (squared distance, position)."""
    seen = np.zeros(len(x), bool)
    seen[start] = True
    d = ((x[start] - q) ** 2).sum(1)
    ahead, best = [], []
    for s, i in zip(d.tolist(), start):
        heappush(ahead, (s, i))
        heappush(best, (-s, i))
    while ahead:
        s, i = heappop(ahead)
        if len(best) >= view and s > -best[0][0]:
            break
        near = links[row[i]]
        near = near[near >= 0]
        near = near[~seen[near]]
        if not len(near):
            continue
        seen[near] = True
        for s, j in zip(((x[near] - q) ** 2).sum(1).tolist(), near.tolist()):
            if len(best) < view:
                heappush(best, (-s, j))
                heappush(ahead, (s, j))
            elif s < -best[0][0]:
                heapreplace(best, (-s, j))
                heappush(ahead, (s, j))
    return sorted((-s, i) for s, i in best)


def usable(vector: str) -> str:
    return (f"{vector} IS NOT NULL AND size({vector}) > 0 AND exists({vector}, x -> x <> 0) AND "
            f"forall({vector}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")


def index(vectors: DataFrame, k: int) -> DataFrame:
    """The stored index of ``vec_id`` and ``embedding``: one row per shard.

    Equal vectors are one node that keeps its ``k + 1`` smallest ids; a search for ``k``
    neighbours can never return more of them. Unusable vectors are left out, and vectors of
    another length than most-shared lengths get shards of their own.
    """
    same = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = common.store(
        vectors.where(usable("embedding")).select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
        .distinct().withColumn("_r", F.row_number().over(same)).where(F.col("_r") <= k + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vector-nodes")
    shards = max(1, -(-nodes.count() // SHARD_ROWS))

    def shard(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(first=[i[0] for i in rows["ids"]]).sort_values("first")
        x = np.stack(rows["embedding"].to_list()).astype(np.float32)
        levels = build(x, int(rows["shard"].iloc[0]))
        return pd.DataFrame({
            "shard": rows["shard"].iloc[:1], "dims": [x.shape[1]], "vectors": [x.tobytes()],
            "ids": [np.concatenate(rows["ids"].to_list())], "counts": [rows["ids"].map(len).to_numpy(np.int32)],
            "members": [[a.tobytes() for a, _ in levels]], "links": [[b.tobytes() for _, b in levels]]})

    placed = nodes.withColumn("shard", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).cast("int"))
    return common.store(placed.groupBy("shard", F.size("embedding").alias("dims")).applyInPandas(
        shard, "shard int, dims int, vectors binary, ids array<long>, counts array<int>, members array<binary>, "
               "links array<binary>"), "vector-index")


def search(indexed: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of every query (``vec_id``, ``embedding``), except rows with the query's own id.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance in
    double precision. Ties go to the smaller id. Unusable queries have no result.
    """
    asked = queries.where(usable("embedding")).dropDuplicates(["vec_id"])
    count = asked.count()
    blocks = common.store(
        asked.groupBy(F.size("embedding").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(-(-max(count, 1) // BLOCK))).alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("q"))
        .select("dims", F.col("q.vec_id").alias("query_ids"), F.flatten("q.embedding").alias("query")), "vector-queries")

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for r in part.itertuples(index=False):
                yield _search_shard(r, k)

    found = indexed.join(blocks, "dims").mapInPandas(run, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search_shard(r: tuple, k: int) -> pd.DataFrame:
    x = np.frombuffer(r.vectors, np.float32).reshape(-1, r.dims)
    queries = np.asarray(r.query, np.float32).reshape(-1, r.dims)
    starts = np.concatenate([[0], np.cumsum(r.counts)])
    levels = []
    for i, (at, links) in enumerate(zip(r.members, r.links)):
        at, row = np.frombuffer(at, np.int32), np.zeros(len(x), np.int32)
        row[at] = np.arange(len(at))
        levels.append((at, row, np.frombuffer(links, np.int32).reshape(len(at), LINKS if i else 2 * LINKS)))
    out = []
    for own, q in zip(r.query_ids, queries):
        if len(x) <= VIEW:
            near = np.arange(len(x))
        else:
            at = [int(levels[-1][0][0])]
            for _, row, links in reversed(levels[1:]):
                at = [walk(x, links, row, q, at, 1)[0][1]]
            near = np.array([i for _, i in walk(x, levels[0][2], levels[0][1], q, at, max(VIEW, 2 * k))])
        d = np.sqrt(((x[near].astype(np.float64) - q.astype(np.float64)) ** 2).sum(1))
        hits = sorted((s, int(i)) for s, n in zip(d.tolist(), near) for i in r.ids[starts[n]:starts[n + 1]] if i != own)
        out += [(own, i, s) for s, i in hits[:k]]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every embedding whose id is divisible by 100, among all embeddings."""
    vectors = common.read(spark, folder, "embeddings")
    return search(index(vectors, 10), vectors.where("vec_id % 100 = 0").select("vec_id", "embedding"), 10)
