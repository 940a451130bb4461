"""Shared pieces of the training-data operators: tables in, intermediate tables, null-safe row selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.functions.joins import broadcast_if_small
from tagwatch.session import new_work_folder

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a new Parquet table under the shared checkpoint folder and read it back.

    Later steps start from this table, so losing an executor repeats only the
    tasks it ran, not what led to the table.
    """
    path = new_work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_ids(rows: DataFrame, judged: DataFrame, id_col: str, keep: str) -> DataFrame:
    """Rows of documents for which the condition ``keep`` holds on at least one row of ``judged``; a null id matches a null id.

    The ids to leave out are looked up, not those to keep: they are fewer, and where their measured size allows, texts stay put.
    """
    gone = judged.groupBy(F.col(id_col).alias("_gone_id")).agg(F.bool_or(F.expr(keep)).alias("_keep")).where("NOT coalesce(_keep, false)")
    gone = broadcast_if_small(store(gone, "left-out"), [])
    return rows.join(gone, rows[id_col].eqNullSafe(gone["_gone_id"]), "left_anti")


def has_repeats(rows: DataFrame, *columns: str) -> bool:
    return not rows.groupBy(*columns).count().where("count > 1").isEmpty()
