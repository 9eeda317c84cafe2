"""Customer-support questions as set-based lookups.

Each function answers a support question for *every* customer (or id) at once:
the ids to ask about are a DataFrame, so one run serves any number of requests
and never loops over customers on the driver. Passing ``who=None`` asks for all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import add_months, ts_literal
from shoplake.functions.text import normalise_email
from shoplake.operators.conform import conform
from shoplake.operators.latest import latest_per_key

_c = F.col


def _ts(value: dt.datetime) -> Column:
    return F.lit(ts_literal(value)).cast("timestamp")


def customers_named(customers: DataFrame, ids_or_emails: list[str]) -> DataFrame:
    """``customer_id`` of the customers with one of the given ids or email addresses (in any
    letter case), to pass as ``who`` to the lookups below."""
    wanted = [w.strip() for w in ids_or_emails]
    return customers.filter(_c("customer_id").isin(wanted) | F.lower("email").isin([w.lower() for w in wanted])) \
        .select("customer_id").distinct()


def _asked(df: DataFrame, who: DataFrame | None, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among the requested ids (a semi join)."""
    return df if who is None else df.join(who.select(key).distinct(), key, "left_semi")


def recent_orders(customer_orders: DataFrame, as_of: dt.datetime, months: int = 6,
                  who: DataFrame | None = None) -> DataFrame:
    """Orders placed in the ``months`` before ``as_of``, with status and payment state."""
    start = add_months(as_of, -months)
    rows = _asked(customer_orders, who, "customer_id").filter(
        (_c("order_date") >= _ts(start)) & (_c("order_date") < _ts(as_of)))
    return rows.select("customer_id", "order_id", "order_date", "order_status", "order_total",
                       "payment_status").distinct()


def last_order_return_check(orders: DataFrame, return_eligibility: DataFrame, term: str,
                            who: DataFrame | None = None) -> DataFrame:
    """For each customer's latest order: can lines whose product name contains ``term``
    (any letter case) be returned, days left and refund.

    The latest order is found with a per-customer aggregate (greatest order date,
    then order id), which combines map-side even for a customer with many orders."""
    dated = _asked(orders, who, "customer_id").filter(
        _c("order_date").isNotNull() & _c("customer_id").isNotNull())
    latest = latest_per_key(dated, ["customer_id"], ["order_date", "order_id"], payload=["order_id"])
    lines = return_eligibility.filter(F.lower(_c("product_name")).contains(term.lower()))
    out = lines.join(latest, ["customer_id", "order_id"], "left_semi")
    return out.select("customer_id", "order_id", "order_item_id", "product_name", "is_eligible_for_return",
                      "eligibility_reason", "days_remaining_to_return", "estimated_refund_amount").distinct()


def return_status_lookup(customer_returns: DataFrame, ids: DataFrame | None = None,
                         status: str | None = None) -> DataFrame:
    """Status text, reason and return-parcel tracking per return, optionally one status only."""
    rows = _asked(customer_returns, ids, "return_id")
    if status is not None:
        rows = rows.filter(_c("return_status") == status)
    return rows.select("return_id", "customer_id", "return_status", "return_status_description",
                       "reason_label", "return_carrier", "return_tracking_number",
                       "return_shipment_status").distinct()


def refund_lookup(refund_status: DataFrame, who: DataFrame | None = None) -> DataFrame:
    """Refund amount, method, status and timeline message of each customer's returns."""
    return _asked(refund_status, who, "customer_id").select(
        "customer_id", "return_id", "refund_amount", "refund_method", "return_status",
        "refund_payment_status", "refund_processed_at", "refund_timeline_message").distinct()


def invoice_key(number: Column) -> Column:
    """An invoice number as a customer may type it: no surrounding white space, upper case."""
    return F.upper(F.regexp_replace(number, r"^\s+|\s+$", ""))


def invoice_lookup(invoice_details: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Invoice lines, payment status, overdue flag and document link by typed invoice number.

    ``ids`` holds typed numbers in a column ``invoice_number``; they are normalised
    the same way before matching."""
    rows = invoice_details.filter(_c("invoice_number").isNotNull()).withColumn(
        "invoice_key", invoice_key(_c("invoice_number")))
    if ids is not None:
        rows = rows.join(ids.select(invoice_key(_c("invoice_number")).alias("invoice_key")).distinct(),
                         "invoice_key", "left_semi")
    return rows.select("invoice_key", "invoice_id", "order_item_id", "product_name", "quantity", "line_total",
                       "invoice_total", "payment_status", "is_overdue", "pdf_url").distinct()


def payment_lookup(customer_orders: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Whether each order's payment went through: status, method, reference and time."""
    return _asked(customer_orders, ids, "order_id").select(
        "order_id", "invoice_id", "payment_id", "payment_status", "payment_method", "transaction_ref",
        "paid_at").distinct()


def eligible_items(return_eligibility: DataFrame, who: DataFrame | None = None) -> DataFrame:
    """Purchased lines that can still be returned, with days left and estimated refund."""
    return _asked(return_eligibility, who, "customer_id").filter(_c("is_eligible_for_return")).select(
        "customer_id", "order_id", "order_item_id", "product_name", "days_remaining_to_return",
        "estimated_refund_amount").distinct()


def monthly_spend(customer_orders: DataFrame, month: dt.datetime, who: DataFrame | None = None) -> DataFrame:
    """Spend per customer in the calendar month starting at ``month``, as the order
    metric view sums it (order totals over order rows)."""
    start = dt.datetime(month.year, month.month, 1)
    rows = _asked(customer_orders, who, "customer_id").filter(
        (_c("order_date") >= _ts(start)) & (_c("order_date") < _ts(add_months(start, 1))))
    out = rows.groupBy("customer_id").agg(F.max("customer_name").alias("customer_name"),
                                          F.count_distinct("order_id").alias("total_orders"),
                                          F.sum("order_total").alias("total_spend"))
    return conform(out, "customer_id STRING, customer_name STRING, total_orders BIGINT, total_spend DECIMAL(22,2)")


def invoices_in_range(customer_orders: DataFrame, start: dt.datetime, end: dt.datetime,
                      who: DataFrame | None = None) -> DataFrame:
    """Invoices dated in ``[start, end)`` with totals, overdue flag and payment status."""
    rows = _asked(customer_orders, who, "customer_id").filter(
        (_c("invoice_date") >= _ts(start)) & (_c("invoice_date") < _ts(end)))
    return rows.select("customer_id", "invoice_id", "invoice_number", "invoice_date", "invoice_total",
                       "is_overdue", "payment_status").distinct()


def returned_products(customer_returns: DataFrame, who: DataFrame | None = None) -> DataFrame:
    """Products each customer has returned, with the number of distinct returns."""
    return _asked(customer_returns, who, "customer_id").groupBy("customer_id", "product_id", "product_name") \
        .agg(F.count_distinct("return_id").alias("returns"))


def customers_asked_for(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """``request, customer_id, customer_name``: whom each typed ``request`` names, by exact id or
    by email in any letter case and padding. A request that names nobody keeps a row of NULLs."""
    known = customers.select("customer_id", "customer_name", "email")
    by_id = requests.select("request").join(known, _c("request") == _c("customer_id"))
    by_email = requests.select("request").join(known, normalise_email(_c("request")) == _c("email"))
    named = by_id.unionAll(by_email).select("request", "customer_id", "customer_name").distinct()
    return requests.select("request").distinct().join(named, "request", "left")


def customer_support_overview(requests: DataFrame, customers: DataFrame, customer_orders: DataFrame,
                              customer_returns: DataFrame, return_eligibility: DataFrame) -> DataFrame:
    """What a support agent sees first for each request: who it is, number of orders and the
    latest one, returns still open, lines that can go back and overdue invoices not paid."""
    # All rows of an invoice carry the same payment, its latest.
    unpaid = _c("is_overdue") & ~_c("payment_status").eqNullSafe(F.lit("completed"))
    orders = customer_orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"), F.max("order_date").alias("last_order_date"),
        F.count_distinct(F.when(unpaid, _c("invoice_id"))).alias("unpaid_overdue_invoices"))
    closed = F.bool_or(_c("return_status").isin("refund_processed", "rejected"))
    returns = (customer_returns.groupBy("customer_id", "return_id").agg(closed.alias("closed"))
               .groupBy("customer_id").agg(F.count_if(~_c("closed")).alias("open_returns")))
    items = return_eligibility.filter("is_eligible_for_return").groupBy("customer_id").agg(
        F.count_distinct("order_item_id").alias("returnable_items"))
    facts = (customers.select("customer_id").join(orders, "customer_id", "left").join(returns, "customer_id", "left")
             .join(items, "customer_id", "left"))
    named = customers_asked_for(requests, customers)
    found = named.filter("customer_id IS NOT NULL").join(facts, "customer_id")
    nobody = named.filter("customer_id IS NULL")
    out = found.unionByName(nobody, allowMissingColumns=True).fillna(
        0, ["orders", "open_returns", "returnable_items", "unpaid_overdue_invoices"])
    return conform(out, "request STRING, customer_id STRING, customer_name STRING, orders BIGINT, "
                        "last_order_date TIMESTAMP, open_returns BIGINT, returnable_items BIGINT, "
                        "unpaid_overdue_invoices BIGINT")
