"""Silver layer: cleaned feeds under named drop-row rules.

Each table has a *checked* form (the cleaned rows the rules are tested on) and
the silver form (checked rows that pass every rule, with the published columns).
``as_of`` replaces the wall clock so a rebuild is repeatable.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.parse import exact_date, money, utc_timestamp
from shoplake.functions.text import (ORDER_STATUSES, PAYMENT_STATUSES, RETURN_STATUSES, mask_phone,
                                     normalise_email, reason_label)
from shoplake.operators.latest import latest_per_key
from shoplake.operators.quality import Rule, expect_or_drop

_c = F.col


def _as_of_date(as_of: dt.datetime):
    return F.lit(as_of.date())


def _as_of_ts(as_of: dt.datetime):
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


# --- checked forms -----------------------------------------------------------------

CUSTOMER_TUPLE = ["customer_name", "email", "phone", "shipping_address", "billing_address",
                  "signup_date", "loyalty_tier", "region"]


def checked_customers(bronze: DataFrame, as_of: dt.datetime | None = None,
                      include_unkeyed: bool = True) -> DataFrame:
    """Newest profile per customer id, cleaned; NULL-id rows are kept one by one
    (``include_unkeyed``) so the rules can count them.

    Newest means latest ``file_mod_time``, then greatest ``source_file``, then the
    greatest profile tuple, so re-sent profiles resolve the same way on every run.
    """
    rows = latest_per_key(bronze.filter(_c("customer_id").isNotNull()), ["customer_id"],
                          ["file_mod_time", "source_file", *CUSTOMER_TUPLE], payload=CUSTOMER_TUPLE)
    if include_unkeyed:
        rows = rows.unionByName(bronze.filter(_c("customer_id").isNull()).select("customer_id", *CUSTOMER_TUPLE))
    return rows.select("customer_id", "customer_name", normalise_email(_c("email")).alias("email"),
                       mask_phone(_c("phone")).alias("phone_masked"), "shipping_address",
                       "billing_address", "signup_date", "loyalty_tier", "region")


def checked_products(bronze: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    return bronze.select("product_id", "product_name", "category", "subcategory", "brand",
                         money(_c("price"), 10, 2).alias("price"), "sku", "return_window_days",
                         "is_returnable")


def checked_orders(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    order_date = utc_timestamp(_c("order_date"))
    return bronze.select(
        "order_id", "customer_id", order_date.alias("order_date"), "status",
        money(_c("total_amount"), 12, 2).alias("total_amount"),
        money(_c("shipping_cost"), 10, 2).alias("shipping_cost"),
        money(_c("tax_amount"), 10, 2).alias("tax_amount"), "channel",
        F.datediff(_as_of_date(as_of), F.to_date(order_date)).alias("days_since_order"))


def checked_order_items(bronze: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    raw_total = _c("quantity") * _c("unit_price") - F.coalesce(_c("discount_amount"), F.lit(0.0))
    return bronze.select(
        "order_item_id", "order_id", "product_id", _c("quantity").try_cast("int").alias("quantity"),
        money(_c("unit_price"), 10, 2).alias("unit_price"),
        money(_c("discount_amount"), 10, 2).alias("discount_amount"),
        money(raw_total, 12, 2).alias("line_total"), "item_status")


def checked_invoices(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    due = exact_date(_c("due_date"))
    return bronze.select(
        "invoice_id", "order_id", "customer_id", "invoice_number",
        utc_timestamp(_c("invoice_date")).alias("invoice_date"),
        money(_c("subtotal"), 12, 2).alias("subtotal"), money(_c("tax"), 10, 2).alias("tax"),
        money(_c("shipping"), 10, 2).alias("shipping"), money(_c("total"), 12, 2).alias("total"),
        due.alias("due_date"), "pdf_url",
        F.coalesce(due < _as_of_date(as_of), F.lit(False)).alias("is_overdue"))


def checked_payments(bronze: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    return bronze.select(
        "payment_id", "invoice_id", "order_id", "payment_method", "payment_status",
        "transaction_ref", money(_c("amount"), 12, 2).alias("amount"),
        utc_timestamp(_c("paid_at")).alias("paid_at"))


def checked_returns(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    requested = utc_timestamp(_c("requested_at"))
    completed = utc_timestamp(_c("completed_at"))
    end = F.when(_c("completed_at").isNotNull(), completed).otherwise(_as_of_ts(as_of))
    hours = F.timestamp_diff("HOUR", requested, end)
    return bronze.select(
        "return_id", "order_id", "customer_id", "order_item_id", "product_id", "return_reason",
        reason_label(_c("return_reason")).alias("reason_label"), "return_status",
        money(_c("refund_amount"), 12, 2).alias("refund_amount"), "refund_method",
        requested.alias("requested_at"), completed.alias("completed_at"),
        F.round(hours.cast("double") / 24.0, 1).alias("days_in_process"))


def checked_shipping(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    est = exact_date(_c("estimated_delivery"))
    return bronze.select(
        "tracking_id", "order_id", "return_id", "carrier", "tracking_number", "status",
        est.alias("estimated_delivery"), utc_timestamp(_c("last_update")).alias("last_update"),
        F.coalesce((est < _as_of_date(as_of)) & (_c("status") != "delivered"), F.lit(False))
        .alias("is_delayed"))


# --- rules and published tables ------------------------------------------------------

@dataclass(frozen=True)
class SilverTable:
    name: str
    feed: str
    checked: Callable[[DataFrame, dt.datetime], DataFrame]
    rules: Callable[[], list[Rule]]
    comment: str


def _not_null(*cols: str):
    cond = None
    for c in cols:
        cond = _c(c).isNotNull() if cond is None else cond & _c(c).isNotNull()
    return cond


SILVER_TABLES: dict[str, SilverTable] = {t.name: t for t in [
    SilverTable("customers", "customers", checked_customers,
                lambda: [Rule("valid_customer_id", _not_null("customer_id")),
                         Rule("valid_email", _not_null("email"))],
                "Newest profile per customer with normalised email and masked phone"),
    SilverTable("products", "products", checked_products,
                lambda: [Rule("valid_product_id", _not_null("product_id"))],
                "Product catalog with decimal prices; re-sent rows are kept"),
    SilverTable("orders", "orders", checked_orders,
                lambda: [Rule("valid_order_id", _not_null("order_id")),
                         Rule("valid_status", _c("status").isin(*ORDER_STATUSES))],
                "Orders with parsed time, decimal money and age in days"),
    SilverTable("order_items", "order_items", checked_order_items,
                lambda: [Rule("valid_item", _not_null("order_item_id", "order_id"))],
                "Order lines with integer quantity, decimal money and line total"),
    SilverTable("invoices", "invoices", checked_invoices,
                lambda: [Rule("valid_invoice", _not_null("invoice_id", "order_id"))],
                "Invoices with parsed dates, decimal amounts and overdue flag"),
    SilverTable("payments", "payments", checked_payments,
                lambda: [Rule("valid_payment", _not_null("payment_id")),
                         Rule("valid_pay_status", _c("payment_status").isin(*PAYMENT_STATUSES))],
                "Payment attempts with decimal amount and parsed time"),
    SilverTable("returns", "returns", checked_returns,
                lambda: [Rule("valid_return", _not_null("return_id", "order_id")),
                         Rule("valid_ret_status", _c("return_status").isin(*RETURN_STATUSES))],
                "Returns with reason labels, decimal refund and processing days"),
    SilverTable("shipping", "shipping_tracking", checked_shipping,
                lambda: [Rule("valid_tracking", _not_null("tracking_id"))],
                "Parcel tracking events with parsed dates and delay flag"),
]}


def silver(name: str, bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The published silver table ``name`` built from its bronze feed.

    Customers skip the NULL-id rows up front: the id rule would drop them anyway, and
    leaving them out keeps the output hash-partitioned by ``customer_id`` for joins."""
    t = SILVER_TABLES[name]
    checked = checked_customers(bronze, as_of, include_unkeyed=False) if name == "customers" \
        else t.checked(bronze, as_of)
    return expect_or_drop(checked, t.rules())


def silver_customers(bronze: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Newest profile per id, normalised email, masked phone; rows without id or email dropped."""
    return silver("customers", bronze, as_of)


def silver_products(bronze: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Decimal prices; rows without id dropped; re-sent catalog rows kept."""
    return silver("products", bronze, as_of)


def silver_orders(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Parsed order time, decimal money, age in days; unknown status or missing id dropped."""
    return silver("orders", bronze, as_of)


def silver_order_items(bronze: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Integer quantity, decimal money, line total; lines without item or order id dropped."""
    return silver("order_items", bronze, as_of)


def silver_invoices(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Parsed dates, decimal amounts, overdue flag; rows without invoice or order id dropped."""
    return silver("invoices", bronze, as_of)


def silver_payments(bronze: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Decimal amount, parsed time; unknown status or missing id dropped."""
    return silver("payments", bronze, as_of)


def silver_returns(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Reason labels, decimal refund, parsed times, processing days; invalid rows dropped."""
    return silver("returns", bronze, as_of)


def silver_shipping(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Parsed dates and a delay flag per tracking event; rows without tracking id dropped."""
    return silver("shipping", bronze, as_of)
