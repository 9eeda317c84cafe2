"""Per-category numbers for the return-policy analyst's report.

Each function is one section of the report; :func:`category_report` joins them
into one row per category. All are aggregates over gold or silver tables, so the
work grows with the data and the results are small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.dates import add_months, month_start, quarter_start, ts_literal
from shoplake.functions.numeric import mean_of_ints, percent, ratio_percent
from shoplake.operators.conform import conform
from shoplake.plans.policy import category_vs_overall, first_order_dates, order_group_flags

_c = F.col


def _ts(value: dt.datetime) -> Column:
    return F.lit(ts_literal(value)).cast("timestamp")


def category_return_trend(orders: DataFrame, items: DataFrame, products: DataFrame, returns: DataFrame,
                          as_of: dt.datetime, months: int = 6, spike_ratio: float = 1.4) -> DataFrame:
    """Monthly true return rate per category for the ``months`` complete months before
    the run month, on a full category x month grid, with the change from the previous
    month and a spike flag (rate at least ``spike_ratio`` times a positive previous rate).

    The grid is generated by exploding the month list per category (no join of two
    growing inputs)."""
    end = month_start(as_of)
    start = add_months(end, -months)
    flags = order_group_flags(orders, items, products, returns, "category", start, end, by_month=True)
    counts = flags.groupBy("grp", "month").agg(F.count(F.lit(1)).alias("orders"),
                                               F.count_if("returned").alias("returned_orders"))
    month_list = F.array(*[F.lit(add_months(start, i).date()) for i in range(months)])
    grid = counts.select("grp").distinct().select("grp", F.explode(month_list).alias("month"))
    full = grid.join(counts, ["grp", "month"], "left").select(
        _c("grp").alias("category"), "month", F.coalesce(_c("orders"), F.lit(0)).alias("orders"),
        F.coalesce(_c("returned_orders"), F.lit(0)).alias("returned_orders"))
    w = Window.partitionBy("category").orderBy("month")
    exact = _c("returned_orders").cast("decimal(20,0)") * 100 / F.nullif(_c("orders"), F.lit(0)).cast("decimal(20,0)")
    with_prev = full.select("*", exact.alias("_rate"), F.lag(exact).over(w).alias("_prev"))
    out = with_prev.select(
        "category", "month", "orders", "returned_orders",
        F.round(_c("_rate"), 2).cast("double").alias("return_rate_pct"),
        F.round(_c("_rate") - _c("_prev"), 2).cast("double").alias("change_pts"),
        F.coalesce((_c("_prev") > 0) & (_c("_rate") >= _c("_prev") * F.lit(spike_ratio).cast("decimal(10,4)")),
                   F.lit(False)).alias("spike"))
    return conform(out, "category STRING, month DATE, orders BIGINT, returned_orders BIGINT, "
                        "return_rate_pct DOUBLE, change_pts DOUBLE, spike BOOLEAN")


def top_reasons(customer_returns: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent return reasons per category with their share of the
    category's distinct returns (ties by reason text).

    One rollup gives the per-reason and per-category distinct counts in a single pass;
    ranking runs on that small aggregate."""
    rows = customer_returns.filter(_c("product_category").isNotNull())
    g = rows.rollup("product_category", "return_reason").agg(
        F.count_distinct("return_id").alias("returns"), F.grouping("return_reason").alias("_cat_row"),
        F.grouping("product_category").alias("_all_row")).filter(_c("_all_row") == 0)
    per_cat = Window.partitionBy("product_category")
    with_total = g.withColumn("_cat_returns", F.max(F.when(_c("_cat_row") == 1, _c("returns"))).over(per_cat))
    reasons = with_total.filter((_c("_cat_row") == 0) & _c("return_reason").isNotNull())
    w = Window.partitionBy("product_category").orderBy(_c("returns").desc(), _c("return_reason").asc())
    ranked = reasons.withColumn("rank_no", F.row_number().over(w)).filter(_c("rank_no") <= k)
    out = ranked.withColumn("pct", percent(_c("returns"), _c("_cat_returns")))
    return conform(out, "product_category STRING, rank_no INT, return_reason STRING, returns BIGINT, pct DOUBLE")


def refund_cost_qoq(customer_returns: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Refund cost per category in the last complete quarter against the one before
    (by request time); each return's refund counts once per quarter."""
    this_start = add_months(quarter_start(as_of), -3)
    last_start = add_months(this_start, -3)
    this_end = add_months(this_start, 3)
    rows = customer_returns.filter(_c("product_category").isNotNull() & (_c("requested_at") >= _ts(last_start))
                                   & (_c("requested_at") < _ts(this_end))) \
        .select("product_category", "return_id", "refund_amount", "requested_at").distinct()
    is_this = _c("requested_at") >= _ts(this_start)
    g = rows.groupBy("product_category").agg(
        F.coalesce(F.sum(F.when(is_this, _c("refund_amount"))), F.lit(0)).alias("this_quarter"),
        F.coalesce(F.sum(F.when(~is_this, _c("refund_amount"))), F.lit(0)).alias("last_quarter"))
    out = g.withColumn("change_pct", ratio_percent(_c("this_quarter") - _c("last_quarter"), _c("last_quarter")))
    return conform(out, "product_category STRING, this_quarter DECIMAL(22,2), last_quarter DECIMAL(22,2), "
                        "change_pct DOUBLE")


def abuse_exposure(customer_returns: DataFrame, abuse_signals: DataFrame) -> DataFrame:
    """Per category: high-risk customers returning it, their refunds and their share of
    the category's refund cost (each return's refund once)."""
    high = abuse_signals.filter(_c("abuse_risk_level") == "high_risk").select("customer_id", F.lit(True).alias("_high"))
    rows = (customer_returns.filter(_c("product_category").isNotNull())
            .select("product_category", "customer_id", "return_id", "refund_amount").distinct()
            .join(high, "customer_id", "left").withColumn("_high", F.coalesce("_high", F.lit(False))))
    customers = rows.groupBy("product_category").agg(
        F.count_distinct(F.when(_c("_high"), _c("customer_id"))).alias("high_risk_customers"))
    # A return filed under two customers still costs its refund once.
    refunds = rows.groupBy("product_category", "return_id", "refund_amount").agg(F.max("_high").alias("_high"))
    out = refunds.groupBy("product_category").agg(
        F.coalesce(F.sum(F.when(_c("_high"), _c("refund_amount"))), F.lit(0)).alias("high_risk_refund"),
        F.coalesce(F.sum("refund_amount"), F.lit(0)).alias("category_refund")).join(customers, "product_category")
    out = out.withColumn("share_pct", ratio_percent(_c("high_risk_refund"), _c("category_refund")))
    return conform(out, "product_category STRING, high_risk_customers BIGINT, high_risk_refund DECIMAL(22,2), "
                        "category_refund DECIMAL(22,2), share_pct DOUBLE")


def deadline_clustering(returns: DataFrame, orders: DataFrame, products: DataFrame, last_days: int = 3) -> DataFrame:
    """Per category: mean calendar days from order to return request, and the share of
    requests filed in the last ``last_days`` days of the product's return window.

    Products or orders that share a return id are requests of their own; a request sent
    again on the same day is not."""
    r = returns.filter(_c("requested_at").isNotNull()).select(
        "return_id", "order_id", "product_id", F.to_date("requested_at").alias("requested")).distinct()
    windows = products.filter(_c("category").isNotNull() & _c("product_id").isNotNull()).select(
        "product_id", "category", "return_window_days").distinct()
    j = r.join(first_order_dates(orders), "order_id").join(windows, "product_id")
    pairs = j.select("category", "return_id", "return_window_days",
                     F.datediff("requested", F.to_date("order_date")).alias("days"))
    in_last = (_c("days") >= _c("return_window_days") - (last_days - 1)) & (_c("days") <= _c("return_window_days"))
    g = pairs.groupBy("category").agg(
        F.count_distinct("return_id").alias("returns"),
        mean_of_ints(_c("days")).alias("avg_days_to_request"),
        F.count_if(in_last).alias("_last"), F.count("return_window_days").alias("_windowed"))
    out = g.withColumn("last3_share_pct", percent(_c("_last"), _c("_windowed")))
    return conform(out, "category STRING, returns BIGINT, avg_days_to_request DOUBLE, last3_share_pct DOUBLE")


def category_report(orders: DataFrame, items: DataFrame, products: DataFrame, returns: DataFrame,
                    customer_returns: DataFrame, abuse_signals: DataFrame, policy: DataFrame,
                    as_of: dt.datetime) -> DataFrame:
    """One row per category with the numeric part of the analyst's report: the latest
    month's true rate and its change, the top reasons, refund cost this quarter and
    last, high-risk exposure, deadline clustering, the gap to the overall rate and
    the current policy. Nested sections are also given as one JSON document."""
    trend = category_return_trend(orders, items, products, returns, as_of)
    latest_month = add_months(month_start(as_of), -1).date()
    trend_now = trend.filter(_c("month") == F.lit(latest_month)).select(
        "category", _c("return_rate_pct").alias("latest_month_rate_pct"), _c("change_pts").alias("latest_change_pts"),
        _c("spike").alias("latest_spike"))
    spikes = trend.groupBy("category").agg(F.count_if("spike").alias("spike_months"),
                                           F.sort_array(F.collect_list(F.struct("month", "return_rate_pct")))
                                           .alias("monthly_rates"))
    reasons = top_reasons(customer_returns).groupBy(_c("product_category").alias("category")).agg(
        F.sort_array(F.collect_list(F.struct("rank_no", "return_reason", "returns", "pct"))).alias("top_reasons"))
    qoq = refund_cost_qoq(customer_returns, as_of).withColumnRenamed("product_category", "category")
    exposure = abuse_exposure(customer_returns, abuse_signals).withColumnRenamed("product_category", "category") \
        .drop("category_refund")
    deadline = deadline_clustering(returns, orders, products).drop("returns")
    gap = category_vs_overall(orders, items, products, returns)
    pol = policy.filter(_c("product_category").isNotNull()).groupBy(_c("product_category").alias("category")).agg(
        F.max(F.struct("return_window_days", "restocking_fee_pct", "is_final_sale")).alias("_p")).select(
        "category", _c("_p.return_window_days").alias("policy_window"),
        _c("_p.restocking_fee_pct").alias("restocking_fee_pct"), _c("_p.is_final_sale").alias("is_final_sale"))
    cats = gap.select("category").unionByName(qoq.select("category")).unionByName(
        exposure.select("category")).distinct()
    out = (cats.join(gap, "category", "left").join(trend_now, "category", "left").join(spikes, "category", "left")
           .join(reasons, "category", "left").join(qoq, "category", "left").join(exposure, "category", "left")
           .join(deadline, "category", "left").join(pol, "category", "left"))
    return out.withColumn("report_json", F.to_json(F.struct(
        "monthly_rates", "top_reasons", "this_quarter", "last_quarter", "change_pct", "high_risk_customers",
        "high_risk_refund", "share_pct", "avg_days_to_request", "last3_share_pct")))
