"""From raw documents to packed training sequences: filter by quality, drop toxic texts, deduplicate, pack.

Each stage reads what the one before kept, as a Parquet table, and all but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.functions.joins import broadcast_if_small
from tagwatch.llm import common, jaccard_join, packing, quality_rules, toxicity


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep. Rows that repeat an id stay if any of their texts is kept."""
    return common.without_ids(docs, quality_rules.judge(docs), "doc_id", "kept")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows without a toxic text; the folder's labels for the documents at hand teach the model.

    A row is known by its id and text, so other texts under the same id, or without one, stay.
    """
    scored = toxicity.score(docs, common.read(spark, sf_dir, "labels")).where("score >= 0.5")
    toxic = scored.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    toxic = broadcast_if_small(common.store(toxic, "toxic-rows"), [])
    return docs.join(toxic, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left_anti")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group that shares 80 percent of its five-word shingles."""
    grouped = jaccard_join.groups(docs, n=5, percent=80)
    kept = common.without_ids(docs, grouped, "doc_id", "doc_id <=> component_id")
    return kept.dropDuplicates() if common.has_repeats(docs, "doc_id") else kept


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every kept document in the training sequences."""
    return packing.pack(docs)


STAGES = [("quality rules", keep_good), ("toxicity", drop_toxic), ("near duplicates", keep_one_of_each), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = common.read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = common.store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
