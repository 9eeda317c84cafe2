"""Gold layer: the seven business tables, built from silver DataFrames only.

Join plans are written for large fact tables: facts are reduced (line aggregates,
newest payment per key) before they are joined, joins on ``order_id`` come first
so they share one partitioning, and the product catalog (a small dimension whose
size lets Spark broadcast it) is joined without shuffling the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.numeric import mean_of_tenths, percent
from shoplake.functions.text import REASON_COUNTERS, refund_timeline_message, return_status_description
from shoplake.operators.conform import conform
from shoplake.operators.latest import latest_per_key

_c = F.col

CUSTOMER_ORDERS_COLUMNS = (
    "customer_id STRING, customer_name STRING, email STRING, loyalty_tier STRING, order_id STRING, "
    "order_date TIMESTAMP, order_status STRING, order_total DECIMAL(12,2), shipping_cost DECIMAL(10,2), "
    "tax_amount DECIMAL(10,2), order_channel STRING, days_since_order INT, invoice_id STRING, "
    "invoice_number STRING, invoice_date TIMESTAMP, invoice_subtotal DECIMAL(12,2), "
    "invoice_tax DECIMAL(10,2), invoice_shipping DECIMAL(10,2), invoice_total DECIMAL(12,2), "
    "invoice_due_date DATE, is_overdue BOOLEAN, invoice_pdf_url STRING, payment_id STRING, "
    "payment_method STRING, payment_status STRING, transaction_ref STRING, "
    "payment_amount DECIMAL(12,2), paid_at TIMESTAMP, item_count BIGINT, items_total DECIMAL(22,2)")

CUSTOMER_RETURNS_COLUMNS = (
    "customer_id STRING, customer_name STRING, email STRING, return_id STRING, order_id STRING, "
    "product_id STRING, product_name STRING, product_category STRING, sku STRING, return_reason STRING, "
    "reason_label STRING, return_status STRING, refund_amount DECIMAL(12,2), refund_method STRING, "
    "requested_at TIMESTAMP, completed_at TIMESTAMP, days_in_process DOUBLE, order_date TIMESTAMP, "
    "order_status STRING, days_since_order INT, returned_quantity INT, original_price DECIMAL(10,2), "
    "original_line_total DECIMAL(12,2), return_carrier STRING, return_tracking_number STRING, "
    "return_shipment_status STRING, return_estimated_arrival DATE, return_shipment_delayed BOOLEAN, "
    "return_status_description STRING")

RETURN_ELIGIBILITY_COLUMNS = (
    "customer_id STRING, customer_name STRING, order_id STRING, order_date TIMESTAMP, "
    "days_since_order INT, order_item_id STRING, product_id STRING, product_name STRING, category STRING, "
    "sku STRING, quantity INT, line_total DECIMAL(12,2), return_window_days INT, "
    "is_product_returnable BOOLEAN, is_eligible_for_return BOOLEAN, eligibility_reason STRING, "
    "days_remaining_to_return INT, estimated_refund_amount DECIMAL(12,2)")

INVOICE_DETAILS_COLUMNS = (
    "invoice_id STRING, invoice_number STRING, invoice_date TIMESTAMP, customer_id STRING, "
    "customer_name STRING, email STRING, billing_address STRING, shipping_address STRING, order_id STRING, "
    "order_date TIMESTAMP, order_channel STRING, order_item_id STRING, product_name STRING, sku STRING, "
    "product_category STRING, brand STRING, quantity INT, unit_price DECIMAL(10,2), "
    "discount_amount DECIMAL(10,2), line_total DECIMAL(12,2), subtotal DECIMAL(12,2), tax DECIMAL(10,2), "
    "shipping DECIMAL(10,2), invoice_total DECIMAL(12,2), due_date DATE, is_overdue BOOLEAN, "
    "pdf_url STRING, payment_method STRING, payment_status STRING, transaction_ref STRING, "
    "paid_at TIMESTAMP")

REFUND_STATUS_COLUMNS = (
    "return_id STRING, customer_id STRING, customer_name STRING, email STRING, order_id STRING, "
    "product_name STRING, refund_amount DECIMAL(12,2), refund_method STRING, return_status STRING, "
    "requested_at TIMESTAMP, completed_at TIMESTAMP, days_in_process DOUBLE, "
    "refund_payment_status STRING, refund_processed_at TIMESTAMP, refund_transaction_ref STRING, "
    "refund_timeline_message STRING, original_payment_method STRING, original_payment_amount DECIMAL(12,2)")

RETURN_ANALYSIS_COLUMNS = (
    "product_category STRING, brand STRING, current_return_window INT, total_returns BIGINT, "
    "total_orders_in_category BIGINT, return_rate_pct DOUBLE, defective_returns BIGINT, "
    "wrong_item_returns BIGINT, not_as_described_returns BIGINT, changed_mind_returns BIGINT, "
    "size_fit_returns BIGINT, late_arrival_returns BIGINT, total_refund_cost DECIMAL(22,2), "
    "avg_refund_amount DECIMAL(16,2), avg_item_value DECIMAL(16,2), avg_processing_days DOUBLE, "
    "rejection_rate_pct DOUBLE, return_month TIMESTAMP")

ABUSE_SIGNALS_COLUMNS = (
    "customer_id STRING, customer_name STRING, loyalty_tier STRING, signup_date DATE, total_returns BIGINT, "
    "total_orders BIGINT, personal_return_rate_pct DOUBLE, total_refund_value DECIMAL(22,2), "
    "changed_mind_count BIGINT, abuse_risk_level STRING")

GOLD_COMMENTS = {
    "customer_orders": "Order history: each order of a known customer with invoice, latest payment and line totals",
    "customer_returns": "Return details with product, order, line and return-parcel facts",
    "return_eligibility": "Return eligibility of every line of a shipped or delivered order",
    "invoice_details": "One row per invoice line with product and latest payment",
    "refund_status": "Refund tracking with refund payment, original payment and timeline message",
    "return_analysis": "Return patterns per category, brand, return window and month",
    "abuse_signals": "Customers with three or more returns and their risk tier",
}


# Order that picks the newest payment: latest paid_at (NULL last), greatest payment_id,
# then greatest values of the remaining columns so repeated ids still resolve the same way.
PAYMENT_ORDER = ["paid_at", "payment_id", "amount", "payment_method", "payment_status", "transaction_ref",
                 "invoice_id", "order_id"]


def latest_payment(payments: DataFrame, key: str, statuses: list[str], columns: list[str]) -> DataFrame:
    """Per ``key``: the payment in ``statuses`` with the latest ``paid_at`` (NULL last),
    ties by greatest ``payment_id`` (then :data:`PAYMENT_ORDER`). Rows with a NULL key
    can never match and are skipped."""
    rows = payments.filter(_c("payment_status").isin(*statuses) & _c(key).isNotNull())
    payload = ["paid_at", "payment_id"] + [c for c in columns if c not in ("paid_at", "payment_id")]
    return latest_per_key(rows, [key], [c for c in PAYMENT_ORDER if c != key], payload=payload)


def order_line_totals(items: DataFrame) -> DataFrame:
    """Per order: number of line rows and the sum of their line totals."""
    return items.groupBy("order_id").agg(F.count(F.lit(1)).alias("item_count"),
                                         F.sum("line_total").alias("items_total"))


def customer_orders(customers: DataFrame, orders: DataFrame, invoices: DataFrame,
                    payments: DataFrame, items: DataFrame) -> DataFrame:
    """One row per order (of a known customer) and invoice, with the latest completed or
    pending payment of the invoice and the order's line count and total.

    Grain: silver order rows x invoice rows of the order (repeats multiply)."""
    inv = invoices.select(
        "order_id", "invoice_id", "invoice_number", "invoice_date",
        _c("subtotal").alias("invoice_subtotal"), _c("tax").alias("invoice_tax"),
        _c("shipping").alias("invoice_shipping"), _c("total").alias("invoice_total"),
        _c("due_date").alias("invoice_due_date"), "is_overdue", _c("pdf_url").alias("invoice_pdf_url"))
    pay = latest_payment(payments, "invoice_id", ["completed", "pending"],
                         ["payment_method", "payment_status", "transaction_ref", "amount"]) \
        .withColumnRenamed("amount", "payment_amount")
    o = orders.select("order_id", "customer_id", "order_date", _c("status").alias("order_status"),
                      _c("total_amount").alias("order_total"), "shipping_cost", "tax_amount",
                      _c("channel").alias("order_channel"), "days_since_order")
    # Payments meet invoices first: orders without an invoice then never shuffle by a NULL invoice id.
    joined = (o.join(order_line_totals(items), "order_id", "left")
              .join(inv.join(pay, "invoice_id", "left"), "order_id", "left")
              .join(customers.select("customer_id", "customer_name", "email", "loyalty_tier"), "customer_id"))
    return conform(joined, CUSTOMER_ORDERS_COLUMNS)


def customer_returns(returns: DataFrame, customers: DataFrame, products: DataFrame, orders: DataFrame,
                     items: DataFrame, shipping: DataFrame) -> DataFrame:
    """One row per return of a known customer, times each matching product row, order
    row, line row and return-parcel tracking event (all left joins multiply)."""
    prod = products.select("product_id", "product_name", _c("category").alias("product_category"), "sku")
    o = orders.select("order_id", "order_date", _c("status").alias("order_status"), "days_since_order")
    line = items.select("order_item_id", _c("quantity").alias("returned_quantity"),
                        _c("unit_price").alias("original_price"), _c("line_total").alias("original_line_total"))
    ship = shipping.filter(_c("return_id").isNotNull()).select(
        "return_id", _c("carrier").alias("return_carrier"), _c("tracking_number").alias("return_tracking_number"),
        _c("status").alias("return_shipment_status"), _c("estimated_delivery").alias("return_estimated_arrival"),
        _c("is_delayed").alias("return_shipment_delayed"))
    joined = (returns.join(o, "order_id", "left")
              .join(ship, "return_id", "left")
              .join(line, "order_item_id", "left")
              .join(prod, "product_id", "left")
              .join(customers.select("customer_id", "customer_name", "email"), "customer_id")
              .withColumn("return_status_description", return_status_description(_c("return_status"))))
    return conform(joined, CUSTOMER_RETURNS_COLUMNS)


def eligibility_verdict(returnable, window, age):
    """(is_eligible, reason) for the plain rule ladder; first match wins."""
    eligible = F.when(~returnable, F.lit(False)).when(age > window, F.lit(False)).otherwise(F.lit(True))
    reason = (F.when(~returnable, F.lit("This product category is non-returnable"))
              .when(age > window, F.concat(F.lit("Return window of "), window.cast("string"),
                                           F.lit(" days has expired")))
              .otherwise(F.lit("Eligible for return")))
    return eligible, reason


def days_left(window, age):
    """``max(0, window - age)``; NULL when either side is NULL."""
    return F.when(window.isNotNull() & age.isNotNull(), F.greatest(F.lit(0), window - age))


def sold_lines(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of shipped or delivered orders of known customers, with their products
    (inner joins; repeats on any side multiply)."""
    o = orders.filter(_c("status").isin("delivered", "shipped")).select(
        "order_id", "customer_id", "order_date", "days_since_order")
    line = items.select("order_item_id", "order_id", "product_id", "quantity", "line_total")
    prod = products.select("product_id", "product_name", "category", "sku", "return_window_days", "is_returnable")
    # Lines come last, so they are only ever shuffled by order.
    return (o.join(customers.select("customer_id", "customer_name"), "customer_id")
            .join(line, "order_id").join(prod, "product_id"))


def return_eligibility(customers: DataFrame, orders: DataFrame, items: DataFrame,
                       products: DataFrame) -> DataFrame:
    """Whether each line of a shipped or delivered order can still be returned, why,
    days left and the estimated refund (the whole line total)."""
    j = sold_lines(customers, orders, items, products)
    returnable = F.coalesce(_c("is_returnable"), F.lit(True))
    eligible, reason = eligibility_verdict(returnable, _c("return_window_days"), _c("days_since_order"))
    out = j.select("*", returnable.alias("is_product_returnable"), eligible.alias("is_eligible_for_return"),
                   reason.alias("eligibility_reason"),
                   days_left(_c("return_window_days"), _c("days_since_order")).alias("days_remaining_to_return"),
                   _c("line_total").alias("estimated_refund_amount"))
    return conform(out, RETURN_ELIGIBILITY_COLUMNS)


def invoice_details(invoices: DataFrame, customers: DataFrame, orders: DataFrame, items: DataFrame,
                    products: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per invoice line: invoices of known customers and orders, each order line
    (or one NULL line), its product rows and the latest completed or pending payment."""
    inv = invoices.select("invoice_id", "invoice_number", "invoice_date", "customer_id", "order_id",
                          "subtotal", "tax", "shipping", _c("total").alias("invoice_total"), "due_date",
                          "is_overdue", "pdf_url")
    o = orders.select("order_id", "order_date", _c("channel").alias("order_channel"))
    line = items.select("order_id", "order_item_id", "product_id", "quantity", "unit_price",
                        "discount_amount", "line_total")
    prod = products.select("product_id", "product_name", "sku", _c("category").alias("product_category"), "brand")
    pay = latest_payment(payments, "invoice_id", ["completed", "pending"],
                         ["payment_method", "payment_status", "transaction_ref"])
    # Lines come last, so they are only ever shuffled by order.
    joined = (inv.join(pay, "invoice_id", "left")
              .join(customers.select("customer_id", "customer_name", "email", "billing_address",
                                     "shipping_address"), "customer_id")
              .join(o, "order_id")
              .join(line, "order_id", "left")
              .join(prod, "product_id", "left"))
    return conform(joined, INVOICE_DETAILS_COLUMNS)


def refund_status(returns: DataFrame, customers: DataFrame, products: DataFrame,
                  payments: DataFrame) -> DataFrame:
    """One row per return of a known customer (times its product rows) with the order's
    latest refund payment, latest completed payment and a timeline message."""
    refund = latest_payment(payments, "order_id", ["refunded"], ["payment_status", "transaction_ref"]).select(
        "order_id", _c("payment_status").alias("refund_payment_status"),
        _c("paid_at").alias("refund_processed_at"), _c("transaction_ref").alias("refund_transaction_ref"))
    original = latest_payment(payments, "order_id", ["completed"], ["payment_method", "amount"]).select(
        "order_id", _c("payment_method").alias("original_payment_method"),
        _c("amount").alias("original_payment_amount"))
    joined = (returns.join(refund, "order_id", "left")
              .join(original, "order_id", "left")
              .join(products.select("product_id", "product_name"), "product_id", "left")
              .join(customers.select("customer_id", "customer_name", "email"), "customer_id")
              .withColumn("refund_timeline_message",
                          refund_timeline_message(_c("return_status"), _c("refund_method"))))
    return conform(joined, REFUND_STATUS_COLUMNS)


def returned_lines(returns: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Returns inner-joined to their orders, lines and product rows (every match multiplies)."""
    return (returns.join(orders.select("order_id"), "order_id")
            .join(items.select("order_item_id", "line_total"), "order_item_id")
            .join(products.select("product_id", "category", "brand", "return_window_days"), "product_id"))


def reason_counters(reason):
    return [F.count_if(reason == code).alias(name) for code, name in REASON_COUNTERS]


def return_analysis(returns: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Return patterns per category, brand, product return window and request month.

    The order count only covers orders with a return, so the rate is never below 100."""
    j = returned_lines(returns, orders, items, products)
    g = j.groupBy(_c("category").alias("product_category"), "brand",
                  _c("return_window_days").alias("current_return_window"),
                  F.date_trunc("month", "requested_at").alias("return_month")).agg(
        F.count_distinct("return_id").alias("total_returns"),
        F.count_distinct("order_id").alias("total_orders_in_category"),
        *reason_counters(_c("return_reason")),
        F.sum("refund_amount").alias("total_refund_cost"),
        F.round(F.avg("refund_amount"), 2).alias("avg_refund_amount"),
        F.round(F.avg("line_total"), 2).alias("avg_item_value"),
        mean_of_tenths(_c("days_in_process")).alias("avg_processing_days"),
        percent(F.count_if(_c("return_status") == "rejected"), F.count(F.lit(1))).alias("rejection_rate_pct"))
    g = g.withColumn("return_rate_pct", percent(_c("total_returns"), _c("total_orders_in_category")))
    return conform(g, RETURN_ANALYSIS_COLUMNS)


def risk_tier(rate):
    return (F.when(rate > 50, F.lit("high_risk")).when(rate > 30, F.lit("medium_risk"))
            .otherwise(F.lit("low_risk")))


def customer_return_activity(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Orders left-joined to their returns; returns are credited to the order's customer."""
    return orders.select("customer_id", "order_id").join(
        returns.select("order_id", "return_id", "refund_amount", "return_reason", "return_status",
                       "product_id", "days_in_process"), "order_id", "left")


def abuse_signals(customers: DataFrame, orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Customers with three or more distinct returns, their return rate over their
    orders, refund value and risk tier. Activity is aggregated per customer before
    the customer attributes are joined, so the join is one row per customer."""
    per_customer = customer_return_activity(orders, returns).groupBy("customer_id").agg(
        F.count_distinct("return_id").alias("total_returns"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("refund_amount").alias("total_refund_value"),
        F.count_if(_c("return_reason") == "CHANGED_MIND").alias("changed_mind_count"))
    flagged = per_customer.filter(_c("total_returns") >= 3)
    exact_rate = _c("total_returns").cast("decimal(18,0)") * 100 / _c("total_orders").cast("decimal(18,0)")
    out = flagged.join(customers.select("customer_id", "customer_name", "loyalty_tier", "signup_date"),
                       "customer_id").select(
        "*", F.round(exact_rate, 2).cast("double").alias("personal_return_rate_pct"),
        risk_tier(exact_rate).alias("abuse_risk_level"))
    return conform(out, ABUSE_SIGNALS_COLUMNS)
