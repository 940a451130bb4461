"""Severity order: HIGH before MEDIUM before LOW, by rank rather than by spelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagwatch.config import SEVERITY_ORDER


def severity_rank(c: Column | str) -> Column:
    """3 for HIGH, 2 for MEDIUM, 1 for LOW, 0 otherwise; sort descending for most serious first."""
    c = F.col(c) if isinstance(c, str) else c
    n = len(SEVERITY_ORDER)
    expr = F.lit(0)
    for i, s in reversed(list(enumerate(SEVERITY_ORDER))):
        expr = F.when(c == s, F.lit(n - i)).otherwise(expr)
    return expr
