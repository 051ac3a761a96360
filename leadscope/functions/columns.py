"""Reusable column expressions.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000.0


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes SQL NULL; every other value, null included, is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``; null when either side is null or the denominator is 0."""
    return F.try_divide(numerator, denominator)


def hours_between(earlier: Column, later: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(MICROS_PER_HOUR)


def weekend_flag(ts: Column) -> Column:
    """1 on Saturday or Sunday, else 0 (``weekday`` counts Monday as 0)."""
    return F.weekday(ts).isin(5, 6).cast("int")


def erfc(x: Column) -> Column:
    """Complementary error function for x >= 0.

    Abramowitz and Stegun 7.1.26: erf(x) = 1 - (a1 t + a2 t^2 + a3 t^3 +
    a4 t^4 + a5 t^5) exp(-x^2) with t = 1 / (1 + p x); absolute error below
    1.5e-7. Negative arguments use erfc(-x) = 2 - erfc(x).
    """
    # Abramowitz and Stegun 7.1.26 coefficients: p, a1, a2, a3, a4, a5.
    p, a1, a2, a3, a4, a5 = 0.3275911, 0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429
    ax = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(p) * ax)
    poly = t * (F.lit(a1) + t * (F.lit(a2) + t * (F.lit(a3) + t * (F.lit(a4) + t * F.lit(a5)))))
    upper = poly * F.exp(-(ax * ax))
    return F.when(x >= 0, upper).otherwise(F.lit(2.0) - upper)
