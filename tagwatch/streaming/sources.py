"""Streaming readers of the event table and the landing lines, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwatch.schema import EVENT_SCHEMA, LANDING_SCHEMA
from tagwatch.sources.store import list_dirs, path_exists

# Files are read whatever their modification time.
ANY_AGE = "36500d"


def _stream(spark: SparkSession, folder: str, table: str, schema, max_files: int | None) -> DataFrame:
    """Stream ``<folder>/<table>.parquet``, a Parquet file or a folder of Parquet files.

    Files are taken oldest first; ``max_files`` bounds the files per micro-batch.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    # By default Spark skips files a week older than the newest one, which would lose late backfills.
    r = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    parent = folder.rstrip("/")
    is_folder = path_exists(spark, path) and f"{table}.parquet" in list_dirs(spark, parent)
    if is_folder:
        return r.parquet(path)
    return r.option("pathGlobFilter", f"{table}.parquet").parquet(parent)


def event_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    return _stream(spark, folder, "web_events", EVENT_SCHEMA, max_files)


def landing_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    return _stream(spark, folder, "event_batches", LANDING_SCHEMA, max_files)
