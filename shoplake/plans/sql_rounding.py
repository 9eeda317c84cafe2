"""Exact half-up rounding expressions for DuckDB, used by the SQL restatements.

DuckDB divides decimals through DOUBLE, so the SQL restatements round ratios of
integers (counts, cents) with integer arithmetic instead; rounding is half away
from zero, like Spark's HALF_UP.
"""


def pct(num: str, den: str, places: int = 2) -> str:
    """round_half_up(num * 100 / den, places) for integer ``num`` (any sign) and
    positive integer ``den``; NULL when ``den`` is 0 or NULL."""
    scale = 10 ** places
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST(nullif({den}, 0) AS HUGEINT)"
    return (f"CAST(sign({n}) * ((abs({n}) * {200 * scale} + {d}) // (2 * {d})) AS DOUBLE) / {scale}")


def ratio(num: str, den: str, places: int) -> str:
    """round_half_up(num / den, places) for integers (``num`` any sign, ``den`` > 0)."""
    scale = 10 ** places
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST(nullif({den}, 0) AS HUGEINT)"
    return f"CAST(sign({n}) * ((abs({n}) * {2 * scale} + {d}) // (2 * {d})) AS DOUBLE) / {scale}"


def cents(expr: str) -> str:
    """A DECIMAL money value as whole cents."""
    return f"CAST(round({expr} * 100) AS HUGEINT)"
