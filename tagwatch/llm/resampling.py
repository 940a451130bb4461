"""Draw the documents that resemble a target collection, by importance resampling.

Words are hashed into buckets. How much more often the target uses a bucket than the documents do is that
bucket's gain, and a document's weight is the mean gain of its words. Noise drawn from a hash of the id turns
the highest scores into a weighted sample without replacement. The score that just makes it into the sample is
found by counting: each job counts the documents above several thresholds, until one score, and among the
documents that share it one id, is left. No sort of all documents is needed; only drawn ones are ranked.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.llm import common

BUCKETS, SEED, LEAST_WORDS, PERCENT = 10_000, 2024, 20, 10
BATCH_ROWS = 1_000
# Thresholds that one job counts.
STEPS = 32
# ASCII letters and digits and everything beyond ASCII belong to words; A-Z count as a-z.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def features(text: bytes | None, width: int) -> list[bytes]:
    """All runs of 1 to ``width`` consecutive words, joined by a space, repeats included."""
    words = (text or b"").translate(WORD_BYTES).split()
    return words + [b" ".join(words[i:i + n]) for n in range(2, width + 1) for i in range(len(words) - n + 1)]


def _hashed(text: bytes | None, width: int, buckets: int) -> np.ndarray:
    found = features(text, width)
    return np.fromiter(map(zlib.crc32, found), np.int64, len(found)) % buckets


def bucket_counts(docs: DataFrame, text: str = "text", width: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Tasks send one row per bucket at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for b in batches:
            for t in b.column(0):
                total += np.bincount(_hashed(t.as_py(), width, buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    found = docs.select(F.col(text).cast("binary")).mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for r in found.collect():
        counts[r["bucket"]] = r["n"]
    return counts


def gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of how much likelier the target uses it, rounded down; one is added to every count."""
    all_docs, all_target = int(docs.sum()) + len(docs), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_docs / ((s + 1) * all_target)))
                     for s, t in zip(docs.tolist(), target.tolist())], np.int64)


def noise(id_text: Column, seed: int) -> Column:
    """1000 times a Gumbel draw, rounded down, from the digest of seed and id."""
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), id_text), 256), 1, 8), 16, 10).cast("long")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((draw + F.lit(0.5)) / F.lit(4294967296.0)))).cast("long")


def weigh(docs: DataFrame, gain: np.ndarray, id_col: str, text: str, width: int) -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``weight`` (the mean gain, rounded down) of every row."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words, sizes, weights = [], [], []
            for t in b.column(1):
                found = _hashed(t.as_py(), width, len(gain))
                sizes.append(len(found))
                weights.append(int(gain[found].sum()) // len(found) if len(found) else 0)
                # w words make w + (w - 1) + ... features
                words.append(len(found) if width == 1 else len(features(t.as_py(), 1)))
            yield pa.RecordBatch.from_arrays([b.column(0), *(pa.array(x, pa.int64()) for x in (words, sizes, weights))],
                                             ["id", "n_words", "n_features", "weight"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def cutoff(rows: DataFrame, column: str, wanted: int) -> tuple[int, int]:
    """The ``wanted``-th largest value of a whole-number column, and how many rows exceed it.

    Every job counts the rows above ``STEPS`` thresholds and leaves one interval between two of them.
    """
    ends = rows.agg(F.min(column).alias("low"), F.max(column).alias("high")).first()
    low, high, above = ends["low"] - 1, ends["high"], 0  # more than ``low``: enough rows; more than ``high``: too few
    while high - low > 1:
        marks = sorted({low + (high - low) * k // STEPS for k in range(1, STEPS)} - {low})
        found = rows.agg(*(F.count_if(F.col(column) > m).alias(str(k)) for k, m in enumerate(marks))).first()
        for m, n in zip(marks, found):
            if n >= wanted:
                low = m
            else:
                high, above = m, n
                break
    return high, above


def _ranked(drawn: DataFrame) -> DataFrame:
    """``rank`` from 1 by falling score, then by ``tie``: ranges of scores are sorted apart and numbered on."""
    parts = common.store(drawn.repartitionByRange(F.desc("score"), F.asc("tie")).sortWithinPartitions(F.desc("score"), F.asc("tie"))
                         .withColumn("_part", F.spark_partition_id())
                         .withColumn("_at", F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))), "drawn-ranges")
    sizes = sorted((r["_part"], r["n"]) for r in parts.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    starts, total = {}, 0
    for part, n in sizes:
        starts[part], total = total, total + n
    first = F.create_map(*(F.lit(x) for pair in starts.items() for x in pair)) if starts else F.create_map(F.lit(0), F.lit(0))
    return parts.withColumn("rank", (first[F.col("_part")] + F.col("_at") + 1).cast("long")).drop("_part", "_at")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED,
             width: int = 1, buckets: int = BUCKETS, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words so that they resemble ``target``.

    Every row comes back with ``n_features``, ``weight`` and ``score``; drawn ones have a ``rank`` from 1, by falling
    score and, within a score, rising id (nulls last). Null texts have no words. Of rows that are the same in
    score and id, as many are drawn as there is room for. Ids are whole numbers.
    """
    gain = gains(bucket_counts(docs, text, width, buckets), bucket_counts(target, text, width, buckets))
    tie = F.coalesce(F.col("id").cast("long"), F.lit(2**63 - 1))
    name = F.coalesce(F.col("id").cast("string"), F.lit(""))
    scored = common.store(weigh(docs, gain, id_col, text, width).withColumn("tie", tie)
                          .withColumn("score", F.col("weight") + noise(name, seed)), "resampling-scores")
    eligible = scored.where(F.col("n_words") >= least_words)
    wanted = eligible.count() * percent // 100
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    none = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select(*columns, none)
    score, above = cutoff(eligible, "score", wanted)
    same = eligible.where(F.col("score") == score).select((-F.col("tie")).alias("less"))
    last = -cutoff(same, "less", wanted - above)[0]
    in_draw = (F.col("n_words") >= least_words) & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("tie") <= last)))
    drawn = _ranked(scored.where(in_draw))
    return (drawn.select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
            .unionByName(scored.where(~in_draw).select(*columns, none)))


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts."""
    return resample(common.read(spark, folder, "documents"), common.read(spark, folder, "benchmark"))
