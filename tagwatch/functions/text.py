"""Loose text comparison.

Event tags arrive with case, accent and Unicode-normalisation variants of the
same value. "Loose" equality is the Unicode root collation at primary strength
(Spark's ``UNICODE_CI_AI``): ``Page_View``, ``pàge_view`` and ``page_view`` are
equal, while a trailing space or tab still makes a value different. Passing
``UTF8_BINARY`` instead compares bytes, which keeps Parquet filter pushdown and
hash aggregation for data that is known to be normalised.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwatch.config import BINARY_COLLATION


# Printable ASCII text. For such strings, loose equality is exactly equality
# after ASCII lower-casing (every printable ASCII character has its own primary
# weight apart from letter case); tests verify this against Spark's collator.
ASCII_TEXT = r"^[ -~]*$"


def is_binary(collation: str) -> bool:
    return collation.upper() == BINARY_COLLATION


def loose(c: Column | str, collation: str) -> Column:
    """The column under the given collation (unchanged for byte comparison)."""
    c = F.col(c) if isinstance(c, str) else c
    return c if is_binary(collation) else F.collate(c, collation)


def _is_ascii_text(c: Column) -> Column:
    return c.rlike(ASCII_TEXT)


def _tiered(exact: Column, ascii_test: Column, collated: Column, c: Column) -> Column:
    """Exact bytes first, then printable-ASCII folding, then the collator.

    Byte equality implies loose equality, and for printable-ASCII text loose
    equality is equality after lower-casing (see ``ASCII_TEXT``), so the
    collator only runs on text with other characters. Null stays null.
    """
    return (F.when(exact, F.lit(True))
            .when(_is_ascii_text(c), ascii_test)
            .otherwise(collated))


def _ascii_values(values) -> bool:
    import re

    return all(re.fullmatch(r"[ -~]*", v) for v in values)


def loose_in(c: Column | str, values: Iterable[str], collation: str) -> Column:
    """Loosely equal to one of ``values``; null when the column is null."""
    c = F.col(c) if isinstance(c, str) else c
    values = list(values)
    if is_binary(collation):
        return c.isin(values)
    collated = loose(c, collation).isin(values)
    if not _ascii_values(values):
        return F.when(c.isin(values), F.lit(True)).otherwise(collated)
    return _tiered(c.isin(values), F.lower(c).isin([v.lower() for v in values]), collated, c)


def loose_eq(c: Column | str, value: str, collation: str) -> Column:
    return loose_in(c, [value], collation)


def loose_startswith_any(c: Column | str, prefixes: Iterable[str], collation: str) -> Column:
    """True when the text begins loosely with one of the prefixes; null when the text is null."""
    c = F.col(c) if isinstance(c, str) else c
    prefixes = list(prefixes)
    exact = folded = collated = None
    for p in prefixes:
        e = c.startswith(F.lit(p))
        f = F.lower(c).startswith(F.lit(p.lower()))
        t = loose(c, collation).startswith(F.lit(p))
        exact = e if exact is None else (exact | e)
        folded = f if folded is None else (folded | f)
        collated = t if collated is None else (collated | t)
    if is_binary(collation):
        return exact
    if not _ascii_values(prefixes):
        return F.when(exact, F.lit(True)).otherwise(collated)
    return _tiered(exact, folded, collated, c)


def plain(c: Column) -> Column:
    """Drop a collation so that results are ordinary strings."""
    return F.collate(c, BINARY_COLLATION)


def spelling_map(df: DataFrame, column: str, collation: str) -> DataFrame:
    """Map every spelling of ``column`` to its group's canonical spelling.

    Returns ``(column, canonical)`` with one row per distinct non-null
    spelling. A group is a set of spellings that are loosely equal; its
    canonical spelling is the smallest one in code-point order. The distinct
    spellings are found with a byte-keyed hash aggregate, so the collation is
    only applied to the (usually tiny) set of distinct values; callers join
    the map back on the exact spelling and aggregate on the canonical one.
    """
    spellings = df.select(F.col(column)).where(F.col(column).isNotNull()).distinct()
    if is_binary(collation):
        return spellings.select(F.col(column), F.col(column).alias("canonical"))
    groups = spellings.groupBy(F.collate(F.col(column), collation).alias("_group")).agg(
        F.min(F.col(column)).alias("canonical"))
    joined = spellings.join(groups, F.collate(spellings[column], collation) == groups["_group"])
    return joined.select(spellings[column], F.col("canonical"))


class LooseKeys:
    """Byte keys for loose equality: equal keys exactly when the texts are loosely equal.

    Printable-ASCII texts are keyed by their lower-case form, a plain string, so
    grouping and joining on the key use hash aggregation and hash joins. Other
    spellings (accents, other scripts, control characters) are rare; they are
    collected once from ``universe``, grouped with the collator, matched to an
    equal ASCII text when one exists, and looked up by their exact spelling.
    """

    def __init__(self, universe: DataFrame, column: str, collation: str):
        from tagwatch.functions.joins import broadcast_if_small, materialize

        self.column = column
        self.collation = collation
        self.mapping = None
        if is_binary(collation):
            return
        c = F.col(column)
        odd_rows = universe.where(c.isNotNull() & ~c.rlike(ASCII_TEXT)).select(c.alias("_sp"))
        if odd_rows.limit(1).count() == 0:
            return
        odd = materialize(odd_rows.distinct())
        groups = materialize(odd.groupBy(F.collate(F.col("_sp"), collation).alias("_g"))
                             .agg(F.min("_sp").alias("_canon")))
        # Each text once: a join on collated text sorts all rows of a text in one task.
        ascii_values = universe.where(c.rlike(ASCII_TEXT)).select(c.alias("_a")).distinct()
        partners = (ascii_values.join(broadcast_if_small(groups, ["_canon"]),
                                      F.collate(F.col("_a"), collation) == F.col("_g"))
                    .groupBy("_canon").agg(F.min(F.lower("_a")).alias("_fold")))
        keyed = (odd.join(groups, F.collate(F.col("_sp"), collation) == F.col("_g"))
                 .join(partners, "_canon", "left")
                 .select("_sp", F.coalesce(F.col("_fold"), F.concat(F.lit("\u0001"), F.col("_canon")))
                         .alias("_loose_key")))
        self.mapping = materialize(keyed)

    def add(self, df: DataFrame, out: str = "_key") -> DataFrame:
        """``df`` plus column ``out`` holding the key of ``column`` (null for null)."""
        from tagwatch.functions.joins import broadcast_if_small

        c = df[self.column]
        if is_binary(self.collation):
            return df.withColumn(out, c)
        fast = F.when(c.rlike(ASCII_TEXT), F.lower(c))
        if self.mapping is None:
            return df.withColumn(out, fast)
        m = broadcast_if_small(self.mapping.select(F.col("_sp").alias("_lk_sp"),
                                                   F.col("_loose_key").alias("_lk_key")), ["_lk_sp", "_lk_key"])
        j = df.join(m, c == F.col("_lk_sp"), "left")
        return j.select(*[df[x] for x in df.columns if x != out], F.coalesce(fast, F.col("_lk_key")).alias(out))
