"""Percentiles of return processing times from monthly summaries.

A month's summary says how many returns took each number of days, to a tenth of a day. It
stays small however many returns there are, and summaries add up, so a quarter or the whole
history needs no second look at the returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.conform import conform

_c = F.col
SHARES = {"median_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def monthly_summaries(returns: DataFrame) -> DataFrame:
    """``month, days, returns``: completed returns per month of completion and processing time. Rows
    of a return completed in one month count once, by their longest time."""
    times = (returns.filter(_c("completed_at").isNotNull() & _c("days_in_process").isNotNull())
             .groupBy("return_id", F.date_trunc("month", "completed_at").alias("month")).agg(F.max("days_in_process").alias("days")))
    return times.groupBy("month", "days").agg(F.count("*").alias("returns"))


def percentiles(summaries: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile per month, per quarter and over all summaries."""
    start = lambda unit: F.struct(F.lit(unit).alias("period"), F.date_trunc(unit, "month").alias("period_start"))
    whole = F.struct(F.lit("all").alias("period"), F.lit(None).cast("timestamp").alias("period_start"))
    counts = (summaries.select(F.explode(F.array(start("month"), start("quarter"), whole)).alias("p"), "days", "returns")
              .groupBy("p.period", "p.period_start", "days").agg(F.sum("returns").alias("returns")))
    in_period = Window.partitionBy("period", "period_start")
    ranked = counts.withColumns({"up_to": F.sum("returns").over(in_period.orderBy("days")), "total": F.sum("returns").over(in_period)})
    return conform(ranked.groupBy("period", "period_start").agg(
        F.max("total").alias("returns"),
        *[F.min(F.when(_c("up_to") >= _c("total") * F.lit(share), _c("days"))).alias(name) for name, share in SHARES.items()]),
        "period STRING, period_start TIMESTAMP, returns BIGINT, median_days DOUBLE, p90_days DOUBLE, p99_days DOUBLE")
