"""Job state kept between micro-batches, one published snapshot per committed batch.

``foreachBatch`` may run a micro-batch again after a failure. Each batch
publishes its new state as a version named after the batch id, and a batch
whose id is not newer than the last published version is skipped, so every
micro-batch changes the state exactly once and a restarted query resumes
from the last committed batch. Every attempt writes a folder of its own
(batch id plus an attempt suffix), so a write that failed halfway never
blocks the retry; only folders with Spark's success marker count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tagwatch.sources.store import SnapshotTable


def batch_version(batch_id: int) -> str:
    """Version name for one attempt at a micro-batch; names sort by batch id."""
    return f"b{batch_id:012d}-{uuid.uuid4().hex[:8]}"


def version_batch(name: str) -> int:
    """The micro-batch id of a version folder name such as ``v=b000000000003-1a2b3c4d``."""
    return int(name.split("=", 1)[1].lstrip("b").split("-", 1)[0])


def has_batch(table: SnapshotTable, batch_id: int) -> bool:
    """True when ``table`` holds a complete version published for ``batch_id`` or a later batch."""
    v = table.versions()
    return bool(v) and version_batch(v[-1]) >= batch_id


def publish_batch(table: SnapshotTable, df: DataFrame, batch_id: int) -> None:
    """Publish ``df`` as ``table``'s version for ``batch_id`` and drop this run's older versions."""
    table.publish(df, version=batch_version(batch_id))
    table.retire_own()


class BatchState:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = SnapshotTable(spark, path)

    def last_batch(self) -> int:
        v = self.table.versions()
        if not v:
            return -1
        return version_batch(v[-1])

    def is_done(self, batch_id: int) -> bool:
        return batch_id <= self.last_batch()

    def read(self) -> DataFrame | None:
        return self.table.read() if self.table.versions() else None

    def commit(self, df: DataFrame, batch_id: int) -> None:
        publish_batch(self.table, df, batch_id)
