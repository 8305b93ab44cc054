"""Numeric helpers: exact percentages and half-away-from-zero rounding.

Reports round like a SQL ``numeric``: half away from zero on the exact value.
Ratios of integers are therefore computed in decimal arithmetic, not doubles,
so a value such as 3.125 always becomes 3.13.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dec(col: Column) -> Column:
    return col.cast("decimal(20,0)")


def exact_percent(numerator: Column, denominator: Column, scale: int = 2,
                  out: str = "decimal(12,2)", factor: int = 100) -> Column:
    """``numerator * factor / denominator`` rounded half-up; NULL unless the denominator is positive.

    Both inputs must be integral (int or bigint). The result is rounded once, in whole numbers: with a unit of
    ``10 ** -scale`` it is ``(2 * numerator * factor + denominator)`` over ``2 * denominator``, without its remainder.
    """
    double = F.abs(_dec(numerator)) * F.lit(2 * factor * 10**scale).cast("decimal(12,0)") + _dec(denominator)
    parts = _dec(denominator) * F.lit(2).cast("decimal(1,0)")
    units = ((double - double % parts) / parts).cast("decimal(38,0)")
    value = F.when(numerator < 0, -units).otherwise(units).cast("decimal(28,0)") / F.lit(10**scale).cast("decimal(10,0)")
    return F.when(denominator > 0, value.cast(out))


def round_to(value: Column, scale: int, out: str) -> Column:
    """Round a double half away from zero and store it as a fixed-point decimal."""
    return F.round(value, scale).cast(out)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Double ratio that is NULL unless the denominator is positive."""
    return F.when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
