"""Spark session settings and the shared folder where jobs keep their tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that keep plans adaptive and results independent of the machine's zone.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}

STORE_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tagwatch",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings.

    On a cluster leave ``master`` unset and let the launcher decide; set
    ``spark.checkpoint.dir`` to a shared folder so that jobs can store tables.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def store_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and streaming checkpoints.

    It is read from ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh private folder; on a cluster the setting is required,
    because a machine-local folder would not be seen by the executors.
    """
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {STORE_CONF} to a shared folder before running jobs that store tables")
    root = tempfile.mkdtemp(prefix="tagwatch-store-")
    try:
        spark.conf.set(STORE_CONF, root)
    except Exception:
        pass
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the store root for one job run."""
    return f"{store_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
