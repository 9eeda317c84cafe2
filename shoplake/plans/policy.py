"""Return-policy analytics: true return rates, rankings, trends and comparisons.

**True return rate** of a product group (category or brand): of the shipped or
delivered orders that contain a product of the group, the share that had a
return of such a product. Unlike the return-analysis table, whose order counts
only cover returned orders, it can be any value from 0 to 100.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.dates import add_months, month_start, ts_literal
from shoplake.functions.numeric import percent
from shoplake.operators.conform import conform

_c = F.col
SOLD_STATUSES = ["shipped", "delivered"]


def _ts(value: dt.datetime) -> Column:
    return F.lit(ts_literal(value)).cast("timestamp")


def product_groups(products: DataFrame, group: str | None) -> DataFrame:
    """``(product_id, grp)`` for each distinct non-NULL value of ``group`` of a product's
    rows; ``group=None`` gives one pseudo-group for every categorised product."""
    if group is None:
        rows = products.filter(_c("category").isNotNull()).select("product_id", F.lit("*").alias("grp"))
    else:
        rows = products.filter(_c(group).isNotNull()).select("product_id", _c(group).alias("grp"))
    return rows.filter(_c("product_id").isNotNull()).distinct()


# Group name standing for "all groups together"; it cannot clash with feed text.
OVERALL = "\u0000overall"


def order_group_flags(orders: DataFrame, items: DataFrame, products: DataFrame, returns: DataFrame,
                      group: str | None, start: dt.datetime | None = None, end: dt.datetime | None = None,
                      by_month: bool = False, with_overall: bool = False) -> DataFrame:
    """One row per counted order and group it contains: ``order_id, grp, returned``
    (plus ``month`` of the order date when ``by_month``).

    An order counts when some row of it is shipped or delivered (and, with a period,
    dated in ``[start, end)``). It is returned for a group when a return on it names
    a product of that group. The product catalog is small enough for Spark to broadcast,
    so the best seller's lines do not gather in one shuffle partition. The groups an order
    contains and the groups it was returned for are collected per order (bounded by
    the order's lines), so all three inputs meet on ``order_id`` alone and share one
    hash partitioning. With ``with_overall`` every order also counts for the
    :data:`OVERALL` group (it contains a product of some group, and is returned for it
    when a return names a product of some group), so overall rates come from the same
    pass.
    """
    counted = orders.filter(_c("status").isin(*SOLD_STATUSES) & _c("order_id").isNotNull())
    if start is not None:
        counted = counted.filter((_c("order_date") >= _ts(start)) & (_c("order_date") < _ts(end)))
    if by_month:
        counted = counted.groupBy("order_id").agg(
            F.collect_set(F.to_date(F.date_trunc("month", "order_date"))).alias("_months"))
    else:
        counted = counted.groupBy("order_id").agg(F.count(F.lit(1)).alias("_rows"))
    groups = product_groups(products, group)
    contains = items.select("order_id", "product_id").join(groups, "product_id") \
        .groupBy("order_id").agg(F.collect_set("grp").alias("_contains"))
    returned = returns.select("order_id", "product_id").join(groups, "product_id") \
        .groupBy("order_id").agg(F.collect_set("grp").alias("_returned"))
    per_order = counted.join(contains, "order_id").join(returned, "order_id", "left")
    if with_overall:
        mark = F.array(F.lit(OVERALL))
        per_order = per_order.withColumn("_contains", F.array_union("_contains", mark)).withColumn(
            "_returned", F.when(F.size("_returned") > 0, F.array_union("_returned", mark)))
    if by_month:
        per_order = per_order.select("*", F.explode("_months").alias("month"))
    keys = ["order_id"] + (["month"] if by_month else [])
    return per_order.select(*keys, F.explode("_contains").alias("grp"), "_returned").select(
        *keys, "grp", F.coalesce(F.array_contains("_returned", _c("grp")), F.lit(False)).alias("returned"))


def true_return_rates(orders: DataFrame, items: DataFrame, products: DataFrame, returns: DataFrame,
                      group: str | None, start: dt.datetime | None = None,
                      end: dt.datetime | None = None) -> DataFrame:
    """Per group: ``grp, orders, returned_orders`` (see :func:`order_group_flags`)."""
    flags = order_group_flags(orders, items, products, returns, group, start, end)
    return flags.groupBy("grp").agg(F.count(F.lit(1)).alias("orders"),
                                    F.count_if("returned").alias("returned_orders"))


def rates_with_overall(orders: DataFrame, items: DataFrame, products: DataFrame, returns: DataFrame,
                       group: str) -> DataFrame:
    """Per group: ``grp, orders, returned_orders, all_orders, all_returned`` where the
    last two are the rate's inputs over all groups together. Both come from one pass
    (the :data:`OVERALL` group); its counts are spread to every row with a window over
    the small per-group aggregate."""
    flags = order_group_flags(orders, items, products, returns, group, with_overall=True)
    counts = flags.groupBy("grp").agg(F.count(F.lit(1)).alias("orders"),
                                      F.count_if("returned").alias("returned_orders"))
    whole = Window.partitionBy()
    is_all = _c("grp") == OVERALL
    return counts.select(
        "grp", "orders", "returned_orders",
        F.max(F.when(is_all, _c("orders"))).over(whole).alias("all_orders"),
        F.max(F.when(is_all, _c("returned_orders"))).over(whole).alias("all_returned")).filter(~is_all)


def return_rate_by_category(orders: DataFrame, items: DataFrame, products: DataFrame, returns: DataFrame,
                            start: dt.datetime, end: dt.datetime) -> DataFrame:
    """True return rate per category for orders dated in ``[start, end)``."""
    r = true_return_rates(orders, items, products, returns, "category", start, end)
    return conform(r.select(_c("grp").alias("category"), "orders", "returned_orders",
                            percent(_c("returned_orders"), _c("orders")).alias("return_rate_pct")),
                   "category STRING, orders BIGINT, returned_orders BIGINT, return_rate_pct DOUBLE")


def _exact_rate(returned: Column, orders: Column) -> Column:
    return returned.cast("decimal(20,0)") / F.nullif(orders, F.lit(0)).cast("decimal(20,0)")


def brand_return_rate(orders: DataFrame, items: DataFrame, products: DataFrame, returns: DataFrame,
                      k: int = 10) -> DataFrame:
    """The ``k`` brands with the highest true return rate over the whole history
    (ties by brand name), ranked 1..k."""
    r = true_return_rates(orders, items, products, returns, "brand")
    order = [_exact_rate(_c("returned_orders"), _c("orders")).desc_nulls_last(), _c("grp").asc()]
    top = r.orderBy(*order).limit(k)
    ranked = top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)))
    return conform(ranked.select(_c("grp").alias("brand"), "orders", "returned_orders",
                                 percent(_c("returned_orders"), _c("orders")).alias("return_rate_pct"), "rank_no"),
                   "brand STRING, orders BIGINT, returned_orders BIGINT, return_rate_pct DOUBLE, rank_no INT")


def refund_cost_ranking(return_analysis: DataFrame) -> DataFrame:
    """Categories ranked by total refund cost; equal costs share a rank, NULL last."""
    per_cat = return_analysis.groupBy("product_category").agg(F.sum("total_refund_cost").alias("total_refund_cost"))
    ranked = per_cat.withColumn("cost_rank", F.rank().over(Window.orderBy(_c("total_refund_cost").desc_nulls_last())))
    return conform(ranked, "product_category STRING, total_refund_cost DECIMAL(32,2), cost_rank INT")


def defect_trend(return_analysis: DataFrame) -> DataFrame:
    """Defective returns per request month, with all returns beside them."""
    return conform(return_analysis.groupBy("return_month").agg(
        F.sum("defective_returns").alias("defective_returns"), F.sum("total_returns").alias("total_returns")),
        "return_month TIMESTAMP, defective_returns BIGINT, total_returns BIGINT")


def reason_share(customer_returns: DataFrame) -> DataFrame:
    """Each return reason's share of all distinct returns. One rollup computes the
    per-reason and overall distinct counts in a single pass."""
    g = customer_returns.rollup("return_reason").agg(
        F.count_distinct("return_id").alias("returns"), F.grouping("return_reason").alias("_total"))
    with_all = g.withColumn("_all", F.max(F.when(_c("_total") == 1, _c("returns"))).over(Window.partitionBy()))
    out = with_all.filter(_c("_total") == 0).select(
        "return_reason", "returns", percent(_c("returns"), _c("_all")).alias("share_pct"))
    return conform(out, "return_reason STRING, returns BIGINT, share_pct DOUBLE")


def risk_level_counts(abuse_signals: DataFrame) -> DataFrame:
    """Flagged customers per return-abuse risk tier."""
    return conform(abuse_signals.groupBy("abuse_risk_level").agg(F.count(F.lit(1)).alias("customers")),
                   "abuse_risk_level STRING, customers BIGINT")


def processing_time_by_category(customer_returns: DataFrame) -> DataFrame:
    """Mean processing days per category at return-row grain (unrounded)."""
    return conform(customer_returns.groupBy("product_category").agg(
        F.count_distinct("return_id").alias("returns"), F.avg("days_in_process").alias("avg_days_in_process")),
        "product_category STRING, returns BIGINT, avg_days_in_process DOUBLE")


def rejection_trend(customer_returns: DataFrame, as_of: dt.datetime, months: int = 6) -> DataFrame:
    """Monthly rejection rate for the ``months`` complete months before the run month."""
    end = month_start(as_of)
    start = add_months(end, -months)
    rows = customer_returns.filter((_c("requested_at") >= _ts(start)) & (_c("requested_at") < _ts(end)))
    g = rows.groupBy(F.date_trunc("month", "requested_at").alias("return_month")).agg(
        F.count_distinct("return_id").alias("total_returns"),
        F.count_distinct(F.when(_c("return_status") == "rejected", _c("return_id"))).alias("rejected_returns"))
    return conform(g.withColumn("rejection_rate", percent(_c("rejected_returns"), _c("total_returns"), None)),
                   "return_month TIMESTAMP, total_returns BIGINT, rejected_returns BIGINT, rejection_rate DOUBLE")


def first_order_dates(orders: DataFrame) -> DataFrame:
    """Earliest order date per order id; orders without a readable date are left out."""
    return orders.filter(_c("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("order_date").alias("order_date")).filter(_c("order_date").isNotNull())


def window_tightening_candidates(orders: DataFrame, items: DataFrame, products: DataFrame, returns: DataFrame,
                                 days: int = 14) -> DataFrame:
    """Per category: returns and refund cost a ``days``-day window would have excluded,
    and whether the category's true return rate is above the overall rate."""
    groups = product_groups(products, "category")
    r = returns.join(first_order_dates(orders), "order_id").join(groups, "product_id")
    late = (F.unix_micros(_c("requested_at")) - F.unix_micros(_c("order_date"))) > days * 86_400_000_000
    r = r.select(_c("grp").alias("category"), "return_id", "refund_amount", F.coalesce(late, F.lit(False)).alias("late"))
    counts = r.groupBy("category").agg(
        F.count_distinct("return_id").alias("returns"),
        F.count_distinct(F.when(_c("late"), _c("return_id"))).alias("excluded_returns"))
    refund = r.filter("late").select("category", "return_id", "refund_amount").distinct() \
        .groupBy("category").agg(F.sum("refund_amount").alias("excluded_refund"))
    rates = rates_with_overall(orders, items, products, returns, "category").withColumnRenamed("grp", "category")
    out = counts.join(refund, "category", "left").join(rates, "category", "left").select(
        "category", "returns", "excluded_returns", "excluded_refund",
        percent(_c("returned_orders"), _c("orders")).alias("true_rate_pct"),
        percent(_c("all_returned"), _c("all_orders")).alias("overall_rate_pct"),
        (_c("returned_orders").cast("decimal(38,0)") * _c("all_orders")
         > _c("all_returned").cast("decimal(38,0)") * _c("orders")).alias("above_overall"))
    return conform(out, "category STRING, returns BIGINT, excluded_returns BIGINT, excluded_refund DECIMAL(22,2), "
                        "true_rate_pct DOUBLE, overall_rate_pct DOUBLE, above_overall BOOLEAN")


def category_vs_overall(orders: DataFrame, items: DataFrame, products: DataFrame, returns: DataFrame) -> DataFrame:
    """Each category's true return rate against the rate over all categories, in points."""
    r = rates_with_overall(orders, items, products, returns, "category")
    num = (_c("returned_orders").cast("decimal(20,0)") * _c("all_orders")
           - _c("all_returned").cast("decimal(20,0)") * _c("orders")) * 100
    den = (_c("orders").cast("decimal(20,0)") * _c("all_orders"))
    out = r.select(_c("grp").alias("category"), percent(_c("returned_orders"), _c("orders")).alias("true_rate_pct"),
                   percent(_c("all_returned"), _c("all_orders")).alias("overall_rate_pct"),
                   F.round(num / F.nullif(den, F.lit(0)), 2).cast("double").alias("diff_pts"))
    return conform(out, "category STRING, true_rate_pct DOUBLE, overall_rate_pct DOUBLE, diff_pts DOUBLE")


def _column_name(value: str) -> str:
    return re.sub(r"[^0-9a-z]+", "_", value.lower()).strip("_")


def reason_comparison(customer_returns: DataFrame, categories: list[str]) -> DataFrame:
    """Distinct returns per reason, one column per chosen category (0 when none)."""
    rows = customer_returns.filter(_c("product_category").isin(*categories))
    p = rows.groupBy("return_reason").pivot("product_category", categories).agg(F.count_distinct("return_id"))
    return p.select("return_reason", *[F.coalesce(_c(f"`{c}`"), F.lit(0)).cast("long").alias(_column_name(c))
                                       for c in categories])


def top_refund_customers(customer_returns: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest refunds (each return's refund once), ranked."""
    pairs = customer_returns.select("customer_id", "customer_name", "return_id", "refund_amount").distinct()
    per = pairs.groupBy("customer_id").agg(
        F.max("customer_name").alias("customer_name"), F.sum("refund_amount").alias("total_refund"),
        F.count_distinct("return_id").alias("returns"))
    order = [_c("total_refund").desc_nulls_last(), _c("customer_id").asc()]
    top = per.orderBy(*order).limit(k).withColumn("rank_no", F.row_number().over(Window.orderBy(*order)))
    return conform(top, "customer_id STRING, customer_name STRING, total_refund DECIMAL(22,2), returns BIGINT, "
                        "rank_no INT")


def defect_rate_by_brand(return_analysis: DataFrame) -> DataFrame:
    """Defective share of returns per brand plus an overall row (``is_total``)."""
    g = return_analysis.rollup("brand").agg(
        F.sum("defective_returns").alias("defective"), F.sum("total_returns").alias("total"),
        (F.grouping("brand") == 1).alias("is_total"))
    out = g.select("brand", "is_total", "defective", "total",
                   percent(_c("defective"), _c("total")).alias("defect_rate_pct"))
    return conform(out, "brand STRING, is_total BOOLEAN, defective BIGINT, total BIGINT, defect_rate_pct DOUBLE")
