"""Exact money arithmetic.

A decimal quotient is itself rounded, so rounding it again can round twice.
These helpers find the rounded result by whole-number division instead, half
away from zero, as money reports expect.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(numerator: Column | str, denominator: Column | str, scale: int,
                  precision: int = 38) -> Column:
    """``numerator / denominator`` rounded once to ``scale`` places, as ``decimal(precision, scale)``.

    NULL when either is NULL or the denominator is zero.
    """
    num = _col(numerator).cast("decimal(28,2)")
    den = _col(denominator).cast("decimal(24,2)")
    size = F.when(den != 0, F.abs(den))
    # round(n / d) is the whole part of (2n + d) / 2d for positive n and d.
    doubled = F.abs(num) * F.lit(2 * 10 ** scale) + size
    units = F.call_function("div", doubled, size * F.lit(2)).cast("decimal(20,0)")
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    unit = F.lit(1).cast("decimal(1,0)") if scale == 0 else F.lit(Decimal(1).scaleb(-scale))
    return (units * sign * unit).cast(f"decimal({precision},{scale})")


def growth_percent(current: Column | str, previous: Column | str, scale: int = 1) -> Column:
    """``100 * (current - previous) / previous`` rounded once; NULL for a NULL or zero base."""
    cur, prev = _col(current), _col(previous)
    return rounded_ratio((cur - prev) * F.lit(100), prev, scale)
