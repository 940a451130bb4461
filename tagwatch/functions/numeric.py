"""Exact decimal ratios.

Rates and shares are stored as ``decimal(18,6)`` holding a value rounded half
up to four decimals (for example 14/9 is stored as 1.555600). Dividing decimals
in Spark rounds the quotient to a fixed scale first, and rounding that again
to four places can round twice. These helpers compute the four-decimal result
with integer arithmetic instead: for ``n >= 0`` and ``d > 0``,
``round_half_up(m * n / d, 4) = floor((2 * m * n * 10^4 + d) / (2 * d)) / 10^4``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagwatch.schema import RATIO_TYPE

RATIO_SCALE = 4


def half_up_ratio(num: Column, den: Column, multiplier: int = 1, scale: int = RATIO_SCALE,
                  zero_when_empty: bool = False) -> Column:
    """``multiplier * num / den`` rounded half up to ``scale`` decimals, as decimal(18,6).

    ``num`` and ``den`` are non-negative whole numbers. When ``den`` is 0 or
    null the result is null, or 0 with ``zero_when_empty``.
    """
    unit = 10 ** scale
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    # `div` is Spark's exact integral division; it yields a long.
    quotient = F.call_function("div", n * F.lit(2 * multiplier * unit) + d, d * F.lit(2))
    value = (quotient.cast("decimal(38,0)") / F.lit(unit)).cast(RATIO_TYPE)
    empty = F.lit(0).cast(RATIO_TYPE) if zero_when_empty else F.lit(None).cast(RATIO_TYPE)
    return F.when(d.isNull() | (d == 0), empty).otherwise(value)


def percent(num: Column, den: Column) -> Column:
    """``100 * num / den`` rounded half up to four decimals; null when ``den`` is 0."""
    return half_up_ratio(num, den, multiplier=100)
