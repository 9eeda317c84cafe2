"""Operators that extend the business tables with the return policy and richer views:
nested order lines, policy-aware eligibility and analysis, the abuse profile,
label lookups, format checks, payment timing, transit days and display formatting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.numeric import mean_of_ints, percent
from shoplake.functions.text import REASON_COUNTERS
from shoplake.operators.conform import conform
from shoplake.operators.latest import latest_per_key
from shoplake.operators.quality import Rule, violation_counts
from shoplake.plans.gold import days_left, reason_counters, risk_tier, sold_lines

_c = F.col

DEFAULT_RETURN_WINDOW = 30

LINE_STRUCT = ("product_name:STRING,category:STRING,quantity:INT,unit_price:DECIMAL(10,2),"
               "discount_amount:DECIMAL(10,2),line_total:DECIMAL(12,2),sku:STRING,order_item_id:STRING")


def newest_products(bronze_products: DataFrame, silver_products: DataFrame | None = None) -> DataFrame:
    """One cleaned row per product id: the row of the newest landing file (latest file
    time, then greatest file name, then greatest values)."""
    rows = bronze_products.filter(_c("product_id").isNotNull()).select(
        "product_id", "product_name", "category", "sku", "file_mod_time", "source_file")
    return latest_per_key(rows, ["product_id"], ["file_mod_time", "source_file", "product_name", "category", "sku"],
                          payload=["product_name", "category", "sku"])


def order_line_items(orders: DataFrame, items: DataFrame, bronze_products: DataFrame) -> DataFrame:
    """One row per order with its line count, line sum and the lines as a nested,
    sorted list with product facts from the newest product row.

    Lines are collected per order (an order has a bounded number of lines)."""
    prod = newest_products(bronze_products)
    lines = items.join(prod, "product_id", "left").select(
        "order_id", "line_total",
        F.struct("order_item_id", "product_name", "category", "quantity", "unit_price", "discount_amount",
                 "line_total", "sku").alias("_line"))
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("line_total").alias("lines_total"),
        F.sort_array(F.collect_list("_line")).alias("_lines"))
    ids = orders.select("order_id").filter(_c("order_id").isNotNull()).distinct()
    out = ids.join(per_order, "order_id", "left").select(
        "order_id", F.coalesce(_c("line_count"), F.lit(0)).alias("line_count"), "lines_total",
        F.transform(F.coalesce(_c("_lines"), F.array()), lambda x: F.struct(
            x["product_name"].alias("product_name"), x["category"].alias("category"),
            x["quantity"].alias("quantity"), x["unit_price"].alias("unit_price"),
            x["discount_amount"].alias("discount_amount"), x["line_total"].alias("line_total"),
            x["sku"].alias("sku"), x["order_item_id"].alias("order_item_id"))).alias("lines"))
    return conform(out, f"order_id STRING, line_count BIGINT, lines_total DECIMAL(22,2), "
                        f"lines ARRAY<STRUCT<{LINE_STRUCT}>>")


def category_policy(policy: DataFrame) -> DataFrame:
    """One policy row per category (exact text): the one with the greatest window, then
    greatest fee, then final sale, then text, so the choice is repeatable."""
    rows = policy.filter(_c("product_category").isNotNull())
    chosen = latest_per_key(rows, ["product_category"],
                            ["return_window_days", "restocking_fee_pct", "is_final_sale", "conditions_text",
                             "reason_code", "reason_label"],
                            payload=["return_window_days", "restocking_fee_pct", "is_final_sale", "conditions_text"])
    return (chosen.select(_c("product_category").alias("category"),
                                   _c("return_window_days").alias("policy_window"), "restocking_fee_pct",
                                   "is_final_sale", "conditions_text"))


def policy_eligibility(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame,
                       returns: DataFrame, policy: DataFrame) -> DataFrame:
    """Return eligibility under the category's policy. Refusals, first match wins: final
    sale, non-returnable product, expired window (product's, else policy's, else 30
    days), a return already filed (not rejected) for the line. No days are left when the
    order has no readable date. The refund is the line total net of the restocking fee,
    half up to cents."""
    lines = sold_lines(customers, orders, items, products).join(category_policy(policy), "category", "left")
    filed = returns.filter((_c("return_status") != "rejected") & _c("order_item_id").isNotNull()) \
        .select("order_item_id").distinct().withColumn("_filed", F.lit(True))
    j = lines.join(filed, "order_item_id", "left")
    window = F.coalesce(_c("return_window_days"), _c("policy_window"), F.lit(DEFAULT_RETURN_WINDOW))
    age = _c("days_since_order")
    final_sale = F.coalesce(_c("is_final_sale"), F.lit(False))
    returnable = F.coalesce(_c("is_returnable"), F.lit(True))
    already = F.coalesce(_c("_filed"), F.lit(False))
    reason = (F.when(final_sale, F.lit("Item is a final sale and cannot be returned"))
              .when(~returnable, F.lit("This product category is non-returnable"))
              .when(age > window, F.concat(F.lit("Return window of "), window.cast("string"), F.lit(" days has expired")))
              .when(already, F.lit("A return has already been submitted for this item"))
              .otherwise(F.lit("Eligible for return")))
    fee = F.coalesce(_c("restocking_fee_pct"), F.lit(0))
    refund = F.round(_c("line_total") * (F.lit(100) - fee).cast("decimal(5,0)") / 100, 2)
    out = j.select("customer_id", "order_id", "order_item_id", "product_id", "category", "days_since_order",
                   window.alias("effective_return_window"), "restocking_fee_pct", "is_final_sale",
                   (reason == "Eligible for return").alias("is_eligible_for_return"),
                   reason.alias("eligibility_reason"),
                   F.coalesce(days_left(window, age), F.lit(0)).alias("days_remaining_to_return"),
                   refund.alias("estimated_refund_amount"))
    return conform(out, "customer_id STRING, order_id STRING, order_item_id STRING, product_id STRING, "
                        "category STRING, days_since_order INT, effective_return_window INT, "
                        "restocking_fee_pct INT, is_final_sale BOOLEAN, is_eligible_for_return BOOLEAN, "
                        "eligibility_reason STRING, days_remaining_to_return INT, "
                        "estimated_refund_amount DECIMAL(12,2)")


def policy_return_analysis(returns: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame,
                           policy: DataFrame) -> DataFrame:
    """Return analysis keyed by the category's policy (window, fee, final sale) and
    request month, with the mean days from order to request."""
    base = (returns.join(orders.select("order_id", "order_date"), "order_id")
            .join(items.select("order_item_id", "line_total"), "order_item_id")
            .join(products.select("product_id", "category", "brand", "return_window_days"), "product_id"))
    j = base.join(category_policy(policy), "category", "left")
    days = F.datediff(F.to_date("requested_at"), F.to_date("order_date"))
    g = j.groupBy(_c("category").alias("product_category"), "policy_window", "restocking_fee_pct", "is_final_sale",
                  F.date_trunc("month", "requested_at").alias("return_month")).agg(
        F.count_distinct("return_id").alias("total_returns"), F.count_distinct("order_id").alias("total_orders"),
        *reason_counters(_c("return_reason")), F.sum("refund_amount").alias("total_refund_cost"),
        mean_of_ints(days).alias("avg_days_to_request"),
        percent(F.count_if(_c("return_status") == "rejected"), F.count(F.lit(1))).alias("rejection_rate_pct"))
    out = g.withColumn("return_rate_pct", percent(_c("total_returns"), _c("total_orders")))
    counters = ", ".join(f"{name} BIGINT" for _, name in REASON_COUNTERS)
    return conform(out, "product_category STRING, policy_window INT, restocking_fee_pct INT, is_final_sale BOOLEAN, "
                        "return_month TIMESTAMP, total_returns BIGINT, total_orders BIGINT, return_rate_pct DOUBLE, "
                        f"{counters}, total_refund_cost DECIMAL(22,2), avg_days_to_request DOUBLE, "
                        "rejection_rate_pct DOUBLE")


def abuse_profile(customers: DataFrame, orders: DataFrame, returns: DataFrame, bronze_products: DataFrame) -> DataFrame:
    """Abuse signals extended with fast-request counters, the returned categories and
    the most returned category. Rows are orders with their returns, each joined to
    every landed product row of the returned product; all measures are taken over
    those rows and combined per customer before the customer join."""
    prod = bronze_products.filter(_c("product_id").isNotNull()).select("product_id", "category")
    rows = orders.select("order_id", "customer_id", "days_since_order").join(
        returns.select("order_id", "return_id", "refund_amount", "return_reason", "return_status", "product_id",
                       "days_in_process"), "order_id", "left").join(prod, "product_id", "left")
    per = rows.groupBy("customer_id").agg(
        F.count_distinct("return_id").alias("total_returns"), F.count_distinct("order_id").alias("total_orders"),
        F.sum("refund_amount").alias("total_refund_value"),
        F.count_if(_c("return_reason") == "CHANGED_MIND").alias("changed_mind_count"),
        F.count_if((_c("days_in_process") < 1) & (_c("return_status") == "requested")).alias("same_day_return_requests"),
        F.count_if((_c("days_since_order") <= 2) & _c("return_id").isNotNull()).alias("returns_within_2_days"),
        F.sort_array(F.collect_set("category")).alias("returned_categories"),
        F.mode("category", deterministic=True).alias("most_returned_category"))
    flagged = per.filter(_c("total_returns") >= 3)
    exact_rate = _c("total_returns").cast("decimal(18,0)") * 100 / _c("total_orders").cast("decimal(18,0)")
    out = flagged.join(customers.select("customer_id", "customer_name", "loyalty_tier", "signup_date"), "customer_id") \
        .select("*", F.round(exact_rate, 2).cast("double").alias("personal_return_rate_pct"),
                risk_tier(exact_rate).alias("abuse_risk_level"))
    return conform(out, "customer_id STRING, customer_name STRING, loyalty_tier STRING, signup_date DATE, "
                        "total_returns BIGINT, total_orders BIGINT, personal_return_rate_pct DOUBLE, "
                        "total_refund_value DECIMAL(22,2), changed_mind_count BIGINT, abuse_risk_level STRING, "
                        "same_day_return_requests BIGINT, returns_within_2_days BIGINT, "
                        "returned_categories ARRAY<STRING>, most_returned_category STRING")


def label_lookup(returns: DataFrame, policy: DataFrame) -> DataFrame:
    """Reason labels from the policy feed's default (``ALL``) rows instead of constants.

    Category rows are ignored because they reuse codes with unrelated labels; one
    label per code keeps every return row single."""
    labels = (policy.filter((_c("product_category") == "ALL") & _c("reason_code").isNotNull())
                       .groupBy("reason_code").agg(F.max("reason_label").alias("_label")))
    j = returns.join(labels, returns["return_reason"] == labels["reason_code"], "left")
    return j.select("return_id", "return_reason", F.coalesce(_c("_label"), _c("return_reason")).alias("reason_label"))


EMAIL_FORMAT = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"
INVOICE_NUMBER_FORMAT = r"^INV-[0-9]{4}-[0-9]+\z"


def format_checks(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Violations of two format rules on cleaned rows: email shape and invoice number
    shape (``INV-yyyy-n``)."""
    email = violation_counts(customers, [Rule("valid_email_format", _c("email").rlike(EMAIL_FORMAT))])
    number = violation_counts(invoices, [Rule("valid_invoice_number",
                                              _c("invoice_number").rlike(INVOICE_NUMBER_FORMAT))])
    out = email.unionByName(number).select(
        "rule", _c("checked_rows").alias("checked"), "violations",
        (_c("checked_rows") - _c("violations")).alias("passing"))
    return conform(out, "rule STRING, checked BIGINT, violations BIGINT, passing BIGINT")


def payment_timing(payments: DataFrame, invoices: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Days from invoice to payment and days since payment, per settled payment row."""
    first_invoice = invoices.filter(_c("invoice_id").isNotNull()).groupBy("invoice_id").agg(
        F.min("invoice_date").alias("invoice_date"))
    paid = payments.filter(_c("paid_at").isNotNull()).join(first_invoice, "invoice_id", "left")
    out = paid.select("payment_id", "invoice_id", "payment_status", "paid_at", "invoice_date",
                      F.datediff(F.to_date("paid_at"), F.to_date("invoice_date")).alias("days_to_pay"),
                      F.datediff(F.lit(as_of.date()), F.to_date("paid_at")).alias("days_since_payment"))
    return conform(out, "payment_id STRING, invoice_id STRING, payment_status STRING, paid_at TIMESTAMP, "
                        "invoice_date TIMESTAMP, days_to_pay INT, days_since_payment INT")


def transit_days(shipping: DataFrame, orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Days each tracking event's parcel has been under way: from the order for
    outbound parcels, from the return request for return parcels.

    Outbound events (most of them) have no return id; each kind is joined on its own
    key, so the NULL return ids never meet in one shuffle partition."""
    order_start = orders.filter(_c("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("order_date").alias("start_at"))
    return_start = returns.filter(_c("return_id").isNotNull()).groupBy("return_id").agg(
        F.min("requested_at").alias("start_at"))
    outbound = shipping.filter(_c("return_id").isNull()).join(order_start, "order_id", "left") \
        .withColumn("parcel_kind", F.lit("outbound"))
    back = shipping.filter(_c("return_id").isNotNull()).join(return_start, "return_id", "left") \
        .withColumn("parcel_kind", F.lit("return"))
    out = outbound.unionByName(back).withColumn(
        "transit_days", F.datediff(F.to_date("last_update"), F.to_date("start_at")))
    return conform(out, "tracking_id STRING, order_id STRING, return_id STRING, status STRING, parcel_kind STRING, "
                        "start_at TIMESTAMP, last_update TIMESTAMP, transit_days INT")


def money_display(amount: Column) -> Column:
    """``$1,234.50``; negative amounts as ``-$1,234.50``; NULL stays NULL."""
    text = F.concat(F.lit("$"), F.format_number(F.abs(amount).cast("decimal(38,2)"), 2))
    return F.when(amount < 0, F.concat(F.lit("-"), text)).otherwise(text)


def date_display(ts: Column) -> Column:
    """``March 15, 2025`` (English month, day without leading zero); NULL stays NULL."""
    return F.date_format(ts, "MMMM d, yyyy")


def format_for_display(customer_orders: DataFrame) -> DataFrame:
    """Order history with money and dates formatted for people."""
    return customer_orders.select("order_id", "customer_id", money_display(_c("order_total")).alias("order_total_display"),
                                  date_display(_c("order_date")).alias("order_date_display"),
                                  date_display(_c("paid_at")).alias("paid_display"))


def invoice_total_check(invoices: DataFrame) -> DataFrame:
    """Cleaned invoice rows whose total differs from subtotal + tax + shipping (all
    present), with the expected total and the difference."""
    expected = _c("subtotal") + _c("tax") + _c("shipping")
    rows = invoices.filter(_c("total").isNotNull() & expected.isNotNull() & (_c("total") != expected))
    out = rows.select("invoice_id", "invoice_number", "order_id", "subtotal", "tax", "shipping", "total",
                      expected.alias("expected_total"), (_c("total") - expected).alias("difference"))
    return conform(out, "invoice_id STRING, invoice_number STRING, order_id STRING, subtotal DECIMAL(12,2), "
                        "tax DECIMAL(10,2), shipping DECIMAL(10,2), total DECIMAL(12,2), "
                        "expected_total DECIMAL(14,2), difference DECIMAL(15,2)")
