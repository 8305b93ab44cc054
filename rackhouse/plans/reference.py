"""Helpers for the reference SQL (DuckDB dialect) that the tests compare the jobs with."""

from __future__ import annotations


def exact_ratio_sql(num: str, den: str, scale: int = 2, out: str = "DECIMAL(12,2)") -> str:
    """SQL text for num / den rounded half away from zero with integer arithmetic (den > 0).

    DuckDB divides decimals through a double, which would round 132.855 down;
    integer arithmetic keeps the tie exact.
    """
    k = 10 ** scale
    return (f"(sign({num}) * ((abs(({num})::HUGEINT) * {2 * k} + ({den})::HUGEINT) // (2 * ({den})::HUGEINT))"
            f"::DECIMAL(38,0) * 1e-{scale}::DECIMAL(10,{scale}))::{out}")
