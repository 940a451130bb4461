"""Channel labels: a null channel becomes the text (null), and loosely equal labels form one group.

A group's label is its smallest spelling in code-point order, taken over the
rows the map is built from. The canonical label is attached by joining a small
spelling map on the exact text, so the heavy aggregations that follow group on
plain strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwatch.config import NULL_CHANNEL_LABEL
from tagwatch.functions.joins import broadcast_if_small, materialize
from tagwatch.functions.text import is_binary, spelling_map

LABEL = "source_medium"


def label_column(column: str = "source_medium") -> Column:
    """The channel label of a row: the channel, or the text (null) when it is missing."""
    return F.coalesce(F.col(column), F.lit(NULL_CHANNEL_LABEL))


def with_channel_label(ev: DataFrame) -> DataFrame:
    """Project the analysis columns and label a missing channel ``(null)``; no other change."""
    return ev.select("id", label_column().alias("source_medium_label"), "event_id", "event_ts",
                     "event_name", "session_id", "page_location", "transaction_id", "value",
                     "currency", "items")


def label_map(ev: DataFrame, collation: str, column: str = "source_medium") -> DataFrame:
    """Materialised ``(_spelling, canonical)``: each label spelling and its group's label."""
    labels = ev.select(label_column(column).alias("_spelling"))
    return materialize(spelling_map(labels, "_spelling", collation))


def attach_canonical(df: DataFrame, spelling_col: Column, collation: str, mapping: DataFrame | None,
                     out: str = LABEL) -> DataFrame:
    """Add column ``out`` with the canonical form of ``spelling_col`` using ``mapping``.

    ``mapping`` has columns ``(_spelling, canonical)`` (see ``label_map``).
    Spellings absent from the map (only possible when the map was built from
    other rows) keep their own spelling.
    """
    if is_binary(collation) or mapping is None:
        return df.withColumn(out, spelling_col)
    # The map is small and checked before it is broadcast; see broadcast_if_small.
    m = broadcast_if_small(mapping.select(F.col("_spelling").alias("_sp"), F.col("canonical").alias("_canon")),
                           ["_sp", "_canon"])
    tmp = df.withColumn("_spelling_key", spelling_col)
    joined = tmp.join(m, tmp["_spelling_key"] == m["_sp"], "left")
    return joined.select(*[tmp[c] for c in df.columns if c != out],
                         F.coalesce(F.col("_canon"), tmp["_spelling_key"]).alias(out))


def with_canonical_label(ev: DataFrame, collation: str, mapping: DataFrame | None = None,
                         out: str = LABEL, column: str = "source_medium") -> DataFrame:
    """Add the canonical channel label as column ``out``."""
    if mapping is None and not is_binary(collation):
        mapping = label_map(ev, collation, column)
    return attach_canonical(ev, label_column(column), collation, mapping, out)
