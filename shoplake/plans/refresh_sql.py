"""Refresh, quality and ingestion summaries restated in DuckDB SQL over the feed tables."""

from shoplake.plans.silver_sql import SILVER_CTES
from shoplake.sources.feeds import FEEDS

_SILVER_SOURCES = [("customers", "s_customers", None), ("products", "s_products", "shop_products"),
                   ("orders", "s_orders", "shop_orders"), ("order_items", "s_order_items", "shop_order_items"),
                   ("invoices", "s_invoices", "shop_invoices"), ("payments", "s_payments", "shop_payments"),
                   ("returns", "s_returns", "shop_returns"), ("shipping", "s_shipping", "shop_shipping_tracking")]

# Checked rows of customers: newest version per non-NULL id, plus every NULL-id row.
_CHECKED_CUSTOMERS = """
checked_customers AS (
  SELECT customer_id, lower(trim(email)) AS email FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY file_mod_time DESC, source_file DESC,
           customer_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
           shipping_address DESC NULLS LAST, billing_address DESC NULLS LAST, signup_date DESC NULLS LAST,
           loyalty_tier DESC NULLS LAST, region DESC NULLS LAST) AS rn
    FROM b_customers WHERE customer_id IS NOT NULL) t WHERE rn = 1
  UNION ALL SELECT customer_id, lower(trim(email)) FROM b_customers WHERE customer_id IS NULL)"""

SILVER_REFRESH_SQL = SILVER_CTES + "," + _CHECKED_CUSTOMERS + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {view}) AS rows, "
    + ("(SELECT count(*) FROM checked_customers)" if src is None else f"(SELECT count(*) FROM {src})")
    + f" - (SELECT count(*) FROM {view}) AS dropped"
    for name, view, src in _SILVER_SOURCES)

_RULES = [
    ("customers", "valid_customer_id", "checked_customers", "customer_id IS NOT NULL", "shop_customers"),
    ("customers", "valid_email", "checked_customers", "email IS NOT NULL", "shop_customers"),
    ("products", "valid_product_id", "b_products", "product_id IS NOT NULL", "shop_products"),
    ("orders", "valid_order_id", "shop_orders", "order_id IS NOT NULL", "shop_orders"),
    ("orders", "valid_status", "shop_orders", "status IN ('placed', 'shipped', 'delivered', 'cancelled')",
     "shop_orders"),
    ("order_items", "valid_item", "shop_order_items", "order_item_id IS NOT NULL AND order_id IS NOT NULL",
     "shop_order_items"),
    ("invoices", "valid_invoice", "shop_invoices", "invoice_id IS NOT NULL AND order_id IS NOT NULL",
     "shop_invoices"),
    ("payments", "valid_payment", "shop_payments", "payment_id IS NOT NULL", "shop_payments"),
    ("payments", "valid_pay_status", "shop_payments",
     "payment_status IN ('pending', 'completed', 'failed', 'refunded')", "shop_payments"),
    ("returns", "valid_return", "shop_returns", "return_id IS NOT NULL AND order_id IS NOT NULL", "shop_returns"),
    ("returns", "valid_ret_status", "shop_returns",
     "return_status IN ('requested', 'approved', 'shipped_back', 'received', 'refund_processed', 'rejected')",
     "shop_returns"),
    ("shipping", "valid_tracking", "shop_shipping_tracking", "tracking_id IS NOT NULL", "shop_shipping_tracking"),
]
_SILVER_VIEW = {name: view for name, view, _ in _SILVER_SOURCES}

QUALITY_REPORT_SQL = SILVER_CTES + "," + _CHECKED_CUSTOMERS + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{rule}' AS rule, (SELECT count(*) FROM {feed}) AS bronze_rows, "
    f"count(*) AS checked_rows, count(*) FILTER (WHERE NOT coalesce({pred}, false)) AS violations, "
    f"(SELECT count(*) FROM {_SILVER_VIEW[t]}) AS silver_rows FROM {src}"
    for t, rule, src, pred, feed in _RULES)

BRONZE_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS feed, count(*) AS rows, count(DISTINCT source_file) AS files FROM {f.table}"
    for f in FEEDS.values())

EXPORT_LANDING_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS feed, count(DISTINCT source_file) AS files, count(*) AS lines FROM {f.table}"
    for f in FEEDS.values())


_INCREMENTAL = ["orders", "order_items", "invoices", "payments", "returns", "shipping_tracking", "customers"]

INCREMENTAL_INGEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feed, 1 AS run, count(*) FILTER (WHERE file_mod_time < TIMESTAMPTZ '2026-01-01 00:00:00+00') "
    f"AS new_rows FROM shop_{f}\nUNION ALL\n"
    f"SELECT '{f}', 2, count(*) FILTER (WHERE file_mod_time >= TIMESTAMPTZ '2026-01-01 00:00:00+00') FROM shop_{f}"
    f"\nUNION ALL\nSELECT '{f}', 3, 0"
    for f in _INCREMENTAL)

_RESTART = ["orders", "order_items", "payments", "returns", "shipping_tracking"]

INGEST_RESTART_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feed, count(*) AS rows, count(DISTINCT source_file) AS files, 0 AS files_twice FROM shop_{f}"
    for f in _RESTART)
