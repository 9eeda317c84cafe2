"""Named drop-row rules (expectations) and their violation counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named predicate every kept row must satisfy; a NULL result is a violation."""
    name: str
    predicate: Column

    def holds(self) -> Column:
        return F.coalesce(self.predicate, F.lit(False))


def expect_or_drop(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Keep the rows on which every rule is true."""
    cond = None
    for r in rules:
        cond = r.holds() if cond is None else cond & r.holds()
    return df if cond is None else df.filter(cond)


def violation_counts(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule: ``rule``, ``checked_rows``, ``violations``, ``passing_all``.

    All rules are counted in a single aggregate pass over ``df``.
    """
    all_hold = None
    aggs = [F.count(F.lit(1)).alias("_checked")]
    for i, r in enumerate(rules):
        aggs.append(F.count_if(~r.holds()).alias(f"_v{i}"))
        all_hold = r.holds() if all_hold is None else all_hold & r.holds()
    aggs.append(F.count_if(all_hold).alias("_passing"))
    totals = df.agg(*aggs)
    per_rule = F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.col(f"_v{i}").alias("violations"))
        for i, r in enumerate(rules)])).alias("r")
    return totals.select(per_rule, "_checked", "_passing").select(
        F.col("r.rule").alias("rule"), F.col("_checked").alias("checked_rows"),
        F.col("r.violations").alias("violations"), F.col("_passing").alias("passing_all"))


def observe_violations(df: DataFrame, rules: list[Rule], observed: Observation) -> DataFrame:
    """``df``, counted on its way into the next action: ``observed`` then has ``checked_rows``,
    ``passing_all`` and the violations of every rule under the rule's name."""
    passing = F.lit(True)
    for r in rules:
        passing = passing & r.holds()
    return df.observe(observed, F.count(F.lit(1)).alias("checked_rows"), F.count_if(passing).alias("passing_all"),
                      *[F.count_if(~r.holds()).alias(r.name) for r in rules])


def set_aside(df: DataFrame, usable: Column, path: str, columns: list[str] | None = None) -> DataFrame:
    """The rows on which ``usable`` is true; the others are written to a quarantine table at
    ``path`` (only ``columns`` of them, when given)."""
    holds = F.coalesce(usable, F.lit(False))
    df.filter(~holds).select(*(columns or df.columns)).write.parquet(path)
    return df.filter(holds)
