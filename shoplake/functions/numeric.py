"""Rates and means with half-up rounding, computed in decimal arithmetic.

Doubles would round 0.285 down (it is stored as 0.28499...); decimals keep the
exact quotient to many places, so the half-up step sees the true value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dec(c: Column, precision: int = 18) -> Column:
    return c.cast(f"decimal({precision},0)")


def percent(num: Column, den: Column, places: int | None = 2) -> Column:
    """``num * 100 / den`` as DOUBLE, half up to ``places`` (unrounded when None).

    NULL when the denominator is 0 or NULL. Both inputs are counts (integers).
    """
    q = _dec(num) * F.lit(100).cast("decimal(3,0)") / F.nullif(_dec(den), F.lit(0).cast("decimal(18,0)"))
    if places is not None:
        q = F.round(q, places)
    return q.cast("double")


def ratio_percent(num: Column, den: Column, places: int | None = 2) -> Column:
    """``num * 100 / den`` for decimal money (may be negative), half up, as DOUBLE."""
    q = num.cast("decimal(24,2)") * F.lit(100).cast("decimal(3,0)") / F.nullif(
        den.cast("decimal(24,2)"), F.lit(0).cast("decimal(24,2)"))
    if places is not None:
        q = F.round(q, places)
    return q.cast("double")


def mean_half_up(total: Column, count: Column, places: int) -> Column:
    """Exact ``total / count`` rounded half up; ``total`` is a decimal or integer sum."""
    q = total.cast("decimal(30,4)") / F.nullif(count.cast("decimal(18,0)"), F.lit(0).cast("decimal(18,0)"))
    return F.round(q, places)


def mean_of_tenths(value: Column, places: int = 1) -> Column:
    """Aggregate: mean of a DOUBLE that holds whole tenths (``12.3``), half up, as DOUBLE.

    Summing the tenths as integers keeps the mean exact before rounding.
    """
    tenths = F.sum(F.round(value * 10).cast("long"))
    return F.round(tenths.cast("decimal(30,0)") / F.nullif(F.count(value), F.lit(0)).cast("decimal(18,0)") / 10,
                   places).cast("double")


def mean_of_ints(value: Column, places: int = 1) -> Column:
    """Aggregate: mean of whole numbers, half up, as DOUBLE."""
    total = F.sum(value.cast("long"))
    return F.round(total.cast("decimal(30,0)") / F.nullif(F.count(value), F.lit(0)).cast("decimal(18,0)"),
                   places).cast("double")
