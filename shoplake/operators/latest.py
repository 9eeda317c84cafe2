"""Newest row per key, as an aggregate rather than a window.

``max(struct(order..., payload...))`` is computed with a map-side partial
aggregate, so a key holding a large share of the rows is combined inside each map
task before the shuffle instead of landing whole in one window partition. Struct
comparison is field by field with NULL lowest, which gives "NULLs last" for a
descending order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str | Column],
                   payload: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` is compared left to right, NULL lowest. Ties on ``order`` are broken by
    the remaining ``payload`` columns (all other columns by default), so the result
    is deterministic. Rows with a NULL key form one group per NULL-free key only;
    callers filter NULL keys first when they must not merge.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    order_names = [c if isinstance(c, str) else f"_o{i}" for i, c in enumerate(order)]
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*[c.alias(n) for c, n in zip(order_cols, order_names)],
                          *[F.col(c) for c in payload if c not in order_names])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])
