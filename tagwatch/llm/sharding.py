"""Weighted rendezvous hashing of record keys onto shards, with gapless slots inside each shard.

Every (key, shard) pair has a pseudo-random draw u in (0, 1); the key goes to the
shard with the largest ``-weight / ln(u)``. Adding a shard moves only the keys the
new shard wins, about its share of the total weight, and no key moves between old
shards. The placement needs no shuffle; only the slot numbers do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwatch.llm import common

SHARDS = 16
# Average number of rows that one task numbers.
ROWS_PER_RUN = 100_000


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0-based) that ``key`` belongs to. Equal draws go to the smaller shard; a null key is a key too."""
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")

    def draw(shard: int) -> Column:
        top53 = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        return (top53.cast("double") + F.lit(0.5)) / F.lit(float(2**53))

    bids = [F.struct((F.lit(-float(w)) / F.log(draw(i))).alias("bid"), F.lit(-i).alias("shard"))
            for i, w in enumerate(weights)]
    return (-(F.greatest(*bids) if len(bids) > 1 else bids[0])["shard"]).cast("int")


def with_slots(placed: DataFrame, shard: str, key: str, runs: int) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... inside each shard.

    Each shard is numbered in ``runs`` runs of keys that different tasks sort;
    a run starts after the rows of the runs before it. Repeated keys are spread over the
    runs by their other columns, and every row gets a slot of its own.
    """
    others = [c for c in placed.columns if c not in (shard, key)]
    placed = placed.withColumn("_run", F.pmod(F.xxhash64(key, *others), F.lit(runs)).cast("int"))
    sizes = placed.groupBy(shard, "_run").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(shard).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(shard).alias("_s"), F.col("_run").alias("_r"),
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(shard, "_run").orderBy(F.col(key).asc_nulls_first(), *others)
    return (placed.withColumn("_at", F.row_number().over(inside) - 1)
            .join(starts, (F.col(shard) == F.col("_s")) & (F.col("_run") == F.col("_r")))
            .withColumn("slot", (F.col("_start") + F.col("_at")).cast("long"))
            .drop("_run", "_at", "_s", "_r", "_start"))


def assign(docs: DataFrame, weights: Sequence[float], grown_weight: float = 1.0,
           key: str = "doc_id", text: str = "text", rows_per_run: int = ROWS_PER_RUN) -> DataFrame:
    """Place every row by its key; one result row per input row, other columns are not carried.

    A null text has size 1 and the checksum of an empty text. Rows that repeat a
    key share its shard and get slots of their own. An empty table gives an empty result.
    """
    placed = docs.select(
        F.col(key),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).cast("long").alias("text_crc32"),
        rendezvous(F.col(key), weights).alias("shard"),
        rendezvous(F.col(key), [*weights, grown_weight]).alias("grown_shard"))
    runs = max(1, -(-docs.count() // (rows_per_run * len(weights))))
    return with_slots(placed, "shard", key, runs)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 16 equal shards by key, each with its slot and its shard if a 17th were added."""
    out = assign(common.read(spark, folder, "documents"), [1.0] * SHARDS)
    return out.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
