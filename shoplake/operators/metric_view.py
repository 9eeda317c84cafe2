"""Metric views: named dimensions and measures over one source, grouped on request.

A view is the DataFrame form of a semantic-layer definition. A query picks
dimensions and measures by name and gets ``filter -> groupBy -> agg``; measures are
always computed from the source rows at the requested grain, because distinct
counts and ratios cannot be re-aggregated. No dimensions gives a grand total.

Plan shape: distinct counts are taken in two levels, first by dimensions plus key (say
``return_id``) and then by dimensions. Conditional counts of a key are flags on its group,
so rows are copied once per distinct key and not once per distinct measure. Both levels
combine partially before their shuffle, so a hot dimension value is reduced map-side.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    """``kind`` is ``sum``, ``mean``, ``count_if`` or ``distinct``.

    ``value`` is the summed / averaged column or the distinct key; ``where`` is the
    filter of a conditional distinct count or the predicate of ``count_if``.
    """
    kind: str
    value: Callable[[], Column] | None = None
    where: Callable[[], Column] | None = None
    key: str | None = None


def sum_of(col: str) -> Measure:
    return Measure("sum", lambda: F.col(col))


def mean_of(col: str) -> Measure:
    return Measure("mean", lambda: F.col(col))


def distinct(key: str, where: Callable[[], Column] | None = None) -> Measure:
    return Measure("distinct", lambda: F.col(key), where, key)


def count_if(where: Callable[[], Column]) -> Measure:
    return Measure("count_if", None, where)


def _mean(total: Column, count: Column) -> Column:
    """Mean as DOUBLE. Sums are exact until here; a decimal quotient would keep fewer digits."""
    return total.cast("double") / F.nullif(count, F.lit(0))


@dataclass
class MetricView:
    name: str
    dimensions: dict[str, Callable[[], Column]]
    measures: dict[str, Measure]
    # Measures computed from other measures: name -> (input measure names, function).
    derived: dict[str, tuple[tuple[str, ...], Callable[..., Column]]] = field(default_factory=dict)
    comment: str = ""

    def query(self, source: DataFrame, dimensions: list[str] | None = None,
              measures: list[str] | None = None, where: Column | None = None) -> DataFrame:
        dimensions = list(dimensions or [])
        measures = list(measures or list(self.measures) + list(self.derived))
        unknown = [d for d in dimensions if d not in self.dimensions] + \
                  [m for m in measures if m not in self.measures and m not in self.derived]
        if unknown:
            raise KeyError(f"{self.name}: unknown dimension or measure {unknown}")
        base = [m for m in measures if m in self.measures]
        for m in measures:
            if m in self.derived:
                base += [d for d in self.derived[m][0] if d not in base]
        df = source if where is None else source.filter(where)
        dims = [self.dimensions[d]().alias(d) for d in dimensions]
        keys = list(dict.fromkeys(self.measures[m].key for m in base if self.measures[m].kind == "distinct"))
        if keys:
            grouped = self._two_level(df, dims, dimensions, base, keys)
        else:
            grouped = self._one_level(df, dims, base)
        out = [F.col(d) for d in dimensions]
        for m in measures:
            if m in self.derived:
                inputs, fn = self.derived[m]
                out.append(fn(*[F.col(i) for i in inputs]).alias(m))
            else:
                out.append(F.col(m))
        return grouped.select(*out)

    def _one_level(self, df: DataFrame, dims: list[Column], names: list[str]) -> DataFrame:
        aggs = []
        for n in names:
            m = self.measures[n]
            if m.kind == "sum":
                aggs.append(F.sum(m.value()).alias(n))
            elif m.kind == "mean":
                aggs.append(_mean(F.sum(m.value()), F.count(m.value())).alias(n))
            elif m.kind == "count_if":
                aggs.append(F.count_if(m.where()).alias(n))
            else:
                v = m.value() if m.where is None else F.when(m.where(), m.value())
                aggs.append(F.count_distinct(v).alias(n))
        return df.groupBy(*dims).agg(*aggs) if dims else df.agg(*aggs)

    def _two_level(self, df: DataFrame, dims: list[Column], dim_names: list[str], names: list[str],
                   keys: list[str]) -> DataFrame:
        if len(keys) == 1:
            df = df.withColumns({"_at": F.lit(0), "_key": F.col(keys[0])})
        else:
            df = df.select("*", F.inline(F.array(*[
                F.struct(F.lit(i).alias("_at"), F.col(k).cast("string").alias("_key")) for i, k in enumerate(keys)])))
        once = F.col("_at") == 0  # the copy of a row that sums and counts of rows use
        first, second = [], []
        for i, n in enumerate(names):
            m = self.measures[n]
            if m.kind == "sum":
                first.append(F.sum(F.when(once, m.value())).alias(f"_s{i}"))
                second.append(F.sum(f"_s{i}").alias(n))
            elif m.kind == "mean":
                first += [F.sum(F.when(once, m.value())).alias(f"_s{i}"), F.count(F.when(once, m.value())).alias(f"_n{i}")]
                second.append(_mean(F.sum(f"_s{i}"), F.sum(f"_n{i}")).alias(n))
            elif m.kind == "count_if":
                first.append(F.count_if(once & m.where()).alias(f"_c{i}"))
                second.append(F.sum(f"_c{i}").alias(n))
            else:
                met = F.lit(True) if m.where is None else F.coalesce(m.where(), F.lit(False))
                first.append(F.max(met & (F.col("_at") == keys.index(m.key))).alias(f"_f{i}"))
                second.append(F.count_if(F.col(f"_f{i}") & F.col("_key").isNotNull()).alias(n))
        per_key = df.groupBy(*dims, "_at", "_key").agg(*first)
        return per_key.groupBy(*dim_names).agg(*second) if dim_names else per_key.agg(*second)
