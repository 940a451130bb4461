"""Readers for the stored tables, always with their declared schema.

Each table is a Parquet file or folder named after the table inside a data
folder (``<folder>/web_events.parquet`` and so on). Reading with the declared
schema keeps column pruning and filter pushdown, and never infers types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwatch.schema import AGENT_SCHEMA, CHECK_LOG_SCHEMA, EVENT_SCHEMA, LANDING_SCHEMA

EVENTS = "web_events"
LANDING = "event_batches"
CHECK_LOG = "qa_results"
AGENTS = "agent_register"


def table_location(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """The stored event table of a data folder."""
    return read_parquet(spark, table_location(folder, EVENTS), EVENT_SCHEMA)


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The raw landing lines of a data folder."""
    return read_parquet(spark, table_location(folder, LANDING), LANDING_SCHEMA)


def read_check_log(spark: SparkSession, folder: str) -> DataFrame:
    """The check-log history of a data folder."""
    return read_parquet(spark, table_location(folder, CHECK_LOG), CHECK_LOG_SCHEMA)


def read_agents(spark: SparkSession, folder: str) -> DataFrame:
    """The register of known user agents of a data folder."""
    return read_parquet(spark, table_location(folder, AGENTS), AGENT_SCHEMA)
