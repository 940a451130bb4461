"""Joining a derived lookup table whose size is only known after it is computed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in estimated bytes, that is shipped whole to every task.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage into the session's checkpoint folder.

    The rows are kept in memory while the checkpoint is written, so they are
    computed once rather than once for counting and again for writing.
    """
    from tagwatch.session import store_root

    store_root(df.sparkSession)
    df = df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def broadcast_if_small(small: DataFrame, text_columns: list[str],
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Return ``small`` with a broadcast hint only if its measured size is under ``max_bytes``.

    The size is measured on the materialised table (row count and text
    lengths), so nothing that grows with the data is broadcast unchecked;
    above the bound the join falls back to a shuffle join.
    """
    sized = small.agg(F.count(F.lit(1)).alias("n"),
                      *[F.coalesce(F.sum(F.length(c)), F.lit(0)).alias(f"_l{i}")
                        for i, c in enumerate(text_columns)]).first()
    est = 32 * sized["n"] + sum(sized[f"_l{i}"] for i in range(len(text_columns)))
    return F.broadcast(small) if est <= max_bytes else small
