"""Runnable jobs: one function per published result, each ``(spark, tables_dir)``.

``tables_dir`` is a folder of feed tables (``shop_customers.parquet`` ...). Each job
builds a :class:`~shoplake.plans.lake.ShopLake` over it and returns a lazy
DataFrame; nothing is collected. Each call lists the folder anew, so newly landed files
count at once. ``as_of`` is the date that ages, windows and periods are reckoned from.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.dates import add_months, month_start
from shoplake.operators.conform import conform
from shoplake.operators.quality import set_aside
from shoplake.plans import analyst as A
from shoplake.plans import gold as G
from shoplake.plans import silver as S
from shoplake.plans import extended as X
from shoplake.plans import guests as H
from shoplake.plans import insights as I
from shoplake.plans import metrics as M
from shoplake.plans import money_flow as Y
from shoplake.plans import operations as O
from shoplake.plans import policy as P
from shoplake.plans import processing_times as T
from shoplake.plans import purchases as B
from shoplake.plans import refresh as R
from shoplake.plans import return_risk as K
from shoplake.plans import support as C
from shoplake.plans.lake import REPORT_DATE, ShopLake
from shoplake.session import new_run_dir, shared_work_dir
from shoplake.sources.feeds import FEEDS
from shoplake.sources.landing import export_landing
from shoplake.sources.tables import read_feed_table

SILVER_COLUMNS = {
    "customers": "customer_id STRING, customer_name STRING, email STRING, phone_masked STRING, "
                 "shipping_address STRING, billing_address STRING, signup_date DATE, loyalty_tier STRING, "
                 "region STRING",
    "products": "product_id STRING, product_name STRING, category STRING, subcategory STRING, brand STRING, "
                "price DECIMAL(10,2), sku STRING, return_window_days INT, is_returnable BOOLEAN",
    "orders": "order_id STRING, customer_id STRING, order_date TIMESTAMP, status STRING, "
              "total_amount DECIMAL(12,2), shipping_cost DECIMAL(10,2), tax_amount DECIMAL(10,2), "
              "channel STRING, days_since_order INT",
    "order_items": "order_item_id STRING, order_id STRING, product_id STRING, quantity INT, "
                   "unit_price DECIMAL(10,2), discount_amount DECIMAL(10,2), line_total DECIMAL(12,2), "
                   "item_status STRING",
    "invoices": "invoice_id STRING, order_id STRING, customer_id STRING, invoice_number STRING, "
                "invoice_date TIMESTAMP, subtotal DECIMAL(12,2), tax DECIMAL(10,2), shipping DECIMAL(10,2), "
                "total DECIMAL(12,2), due_date DATE, pdf_url STRING, is_overdue BOOLEAN",
    "payments": "payment_id STRING, invoice_id STRING, order_id STRING, payment_method STRING, "
                "payment_status STRING, transaction_ref STRING, amount DECIMAL(12,2), paid_at TIMESTAMP",
    "returns": "return_id STRING, order_id STRING, customer_id STRING, order_item_id STRING, product_id STRING, "
               "return_reason STRING, reason_label STRING, return_status STRING, refund_amount DECIMAL(12,2), "
               "refund_method STRING, requested_at TIMESTAMP, completed_at TIMESTAMP, days_in_process DOUBLE",
    "shipping": "tracking_id STRING, order_id STRING, return_id STRING, carrier STRING, tracking_number STRING, "
                "status STRING, estimated_delivery DATE, last_update TIMESTAMP, is_delayed BOOLEAN",
}


def _silver(name: str):
    def job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
        return conform(ShopLake(spark, tables_dir, as_of).silver(name), SILVER_COLUMNS[name])
    job.__name__ = f"silver_{name}_job"
    job.__doc__ = f"Silver {name}: {getattr(S, f'silver_{name}').__doc__.strip().splitlines()[0]}"
    return job


def _gold(name: str):
    def job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
        return ShopLake(spark, tables_dir, as_of).gold(name)
    job.__name__ = f"{name}_job"
    job.__doc__ = f"Gold {name}: {' '.join(getattr(G, name).__doc__.strip().split())}"
    return job


silver_customers_job = _silver("customers")
silver_products_job = _silver("products")
silver_orders_job = _silver("orders")
silver_order_items_job = _silver("order_items")
silver_invoices_job = _silver("invoices")
silver_payments_job = _silver("payments")
silver_returns_job = _silver("returns")
silver_shipping_job = _silver("shipping")

customer_orders_job = _gold("customer_orders")
customer_returns_job = _gold("customer_returns")
return_eligibility_job = _gold("return_eligibility")
invoice_details_job = _gold("invoice_details")
refund_status_job = _gold("refund_status")
return_analysis_job = _gold("return_analysis")
abuse_signals_job = _gold("abuse_signals")


# --- metric views --------------------------------------------------------------------

def order_metrics_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Order metric view by order month, channel and status."""
    return M.order_metrics(ShopLake(spark, tables_dir, as_of).gold("customer_orders"))


def return_metrics_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Return metric view by request month, category and reason."""
    return M.return_metrics(ShopLake(spark, tables_dir, as_of).gold("customer_returns"))


def invoice_metrics_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Invoice metric view by invoice month, category and overdue flag."""
    return M.invoice_metrics(ShopLake(spark, tables_dir, as_of).gold("invoice_details"))


def policy_metrics_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Policy metric view by category and request month."""
    return M.policy_metrics(ShopLake(spark, tables_dir, as_of).gold("return_analysis"))


def order_metrics_approx_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Monthly approximate distinct orders and customers with exact revenue."""
    return M.order_metrics_approx(ShopLake(spark, tables_dir, as_of).gold("customer_orders"))


METRIC_VIEWS = {"order_metrics": (M.ORDER_METRICS, "customer_orders"), "return_metrics": (M.RETURN_METRICS, "customer_returns"),
                "invoice_metrics": (M.INVOICE_METRICS, "invoice_details"), "policy_metrics": (M.POLICY_METRICS, "return_analysis")}


def metric_job(spark: SparkSession, tables_dir: str, view: str, dimensions: list[str],
               measures: list[str] | None = None, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Any measures of a metric view (all by default) by any of its dimensions."""
    metrics, source = METRIC_VIEWS[view]
    return metrics.query(ShopLake(spark, tables_dir, as_of).gold(source), dimensions, measures)


METRIC_REQUESTS = [
    {"view": "order_metrics", "dimensions": ["loyalty_tier", "payment_status"],
     "measures": ["total_orders", "unique_customers", "revenue_per_customer"]},
    {"view": "return_metrics", "dimensions": ["refund_method", "return_carrier"],
     "measures": ["total_returns", "avg_refund_amount", "rejection_rate"]},
    {"view": "invoice_metrics", "dimensions": ["brand"], "measures": ["total_invoices", "total_invoiced_amount"],
     "where": "payment_status = 'completed'"},
    {"view": "policy_metrics", "dimensions": [], "measures": ["total_refund_cost", "avg_return_rate", "defective_rate"]},
]


def metric_query_job(spark: SparkSession, tables_dir: str, requests: list[dict] = METRIC_REQUESTS,
                     as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Answers to several free metric questions in one table, numbered from 1. A request names a
    ``view``, its ``dimensions`` (up to two) and ``measures``, and optionally a condition
    ``where`` on the view's source columns."""
    lake = ShopLake(spark, tables_dir, as_of)
    answers = []
    for number, request in enumerate(requests, 1):
        view, source = METRIC_VIEWS[request["view"]]
        where = F.expr(request["where"]) if "where" in request else None
        answer = M.metric_answer(view, lake.gold(source), request["dimensions"], request["measures"], where)
        answers.append(answer.select(F.lit(number).alias("request"), "*"))
    return reduce(DataFrame.unionAll, answers)


# --- customer support ------------------------------------------------------------------

def recent_orders_job(spark: SparkSession, tables_dir: str, months: int = 6, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Every customer's orders of the last ``months`` months before the run date."""
    lake = ShopLake(spark, tables_dir, as_of)
    return C.recent_orders(lake.gold("customer_orders"), lake.as_of, months)


def last_order_return_check_job(spark: SparkSession, tables_dir: str, term: str = "kettle", as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """"Can I return the <term> from my last order?" answered for every customer."""
    lake = ShopLake(spark, tables_dir, as_of)
    return C.last_order_return_check(lake.silver("orders"), lake.gold("return_eligibility"), term)


def return_status_lookup_job(spark: SparkSession, tables_dir: str, status: str | None = "rejected", as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Status text, reason and return-parcel tracking of every return in ``status``."""
    return C.return_status_lookup(ShopLake(spark, tables_dir, as_of).gold("customer_returns"), status=status)


def refund_lookup_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Refund amount, method, status and timeline message of every return."""
    return C.refund_lookup(ShopLake(spark, tables_dir, as_of).gold("refund_status"))


def invoice_lookup_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Invoice lines by normalised invoice number, for every invoice."""
    return C.invoice_lookup(ShopLake(spark, tables_dir, as_of).gold("invoice_details"))


def payment_lookup_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Payment state of every order."""
    return C.payment_lookup(ShopLake(spark, tables_dir, as_of).gold("customer_orders"))


def eligible_items_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """"Which of my items are still eligible for return?" for every customer."""
    return C.eligible_items(ShopLake(spark, tables_dir, as_of).gold("return_eligibility"))


def monthly_spend_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Spend per customer in the last complete month before the run date."""
    lake = ShopLake(spark, tables_dir, as_of)
    return C.monthly_spend(lake.gold("customer_orders"), add_months(month_start(lake.as_of), -1))


def invoices_in_range_job(spark: SparkSession, tables_dir: str, start: dt.datetime = dt.datetime(2026, 1, 1),
                          end: dt.datetime = dt.datetime(2026, 2, 1), as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Every customer's invoices dated in ``[start, end)`` (by default January 2026)."""
    return C.invoices_in_range(ShopLake(spark, tables_dir, as_of).gold("customer_orders"), start, end)


def returned_products_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Products each customer returned, with return counts."""
    return C.returned_products(ShopLake(spark, tables_dir, as_of).gold("customer_returns"))


# --- return-policy analytics -------------------------------------------------------------

def _rate_inputs(lake: ShopLake):
    return lake.silver("orders"), lake.silver("order_items"), lake.silver("products"), lake.silver("returns")


def return_rate_by_category_job(spark: SparkSession, tables_dir: str, months: int = 6, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """True return rate per category over the ``months`` complete months before the run month."""
    lake = ShopLake(spark, tables_dir, as_of)
    end = month_start(lake.as_of)
    return P.return_rate_by_category(*_rate_inputs(lake), add_months(end, -months), end)


def refund_cost_ranking_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Categories ranked by refund cost."""
    return P.refund_cost_ranking(ShopLake(spark, tables_dir, as_of).gold("return_analysis"))


def defect_trend_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Defective and all returns per month."""
    return P.defect_trend(ShopLake(spark, tables_dir, as_of).gold("return_analysis"))


def reason_share_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Each return reason's share of all returns."""
    return P.reason_share(ShopLake(spark, tables_dir, as_of).gold("customer_returns"))


def brand_return_rate_job(spark: SparkSession, tables_dir: str, k: int = 10, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Top ``k`` brands by true return rate."""
    return P.brand_return_rate(*_rate_inputs(ShopLake(spark, tables_dir, as_of)), k)


def risk_level_counts_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Flagged customers per risk tier."""
    return P.risk_level_counts(ShopLake(spark, tables_dir, as_of).gold("abuse_signals"))


def processing_time_by_category_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Mean processing days per category."""
    return P.processing_time_by_category(ShopLake(spark, tables_dir, as_of).gold("customer_returns"))


def rejection_trend_job(spark: SparkSession, tables_dir: str, months: int = 6, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Monthly rejection rate over the ``months`` complete months before the run month."""
    lake = ShopLake(spark, tables_dir, as_of)
    return P.rejection_trend(lake.gold("customer_returns"), lake.as_of, months)


def window_tightening_candidates_job(spark: SparkSession, tables_dir: str, days: int = 14, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """What a ``days``-day return window would have excluded, per category."""
    return P.window_tightening_candidates(*_rate_inputs(ShopLake(spark, tables_dir, as_of)), days)


def reason_comparison_job(spark: SparkSession, tables_dir: str,
                          categories: tuple[str, ...] = ("Electronics", "Apparel"), as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Return reasons side by side for the chosen categories."""
    return P.reason_comparison(ShopLake(spark, tables_dir, as_of).gold("customer_returns"), list(categories))


def top_refund_customers_job(spark: SparkSession, tables_dir: str, k: int = 10, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """The ``k`` customers with the highest refunds."""
    return P.top_refund_customers(ShopLake(spark, tables_dir, as_of).gold("customer_returns"), k)


def defect_rate_by_brand_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Defective share per brand with an overall row."""
    return P.defect_rate_by_brand(ShopLake(spark, tables_dir, as_of).gold("return_analysis"))


# --- analyst lookups and report ----------------------------------------------------------

def _policy(lake: ShopLake) -> DataFrame:
    return conform(lake.bronze("return_policy"), A.POLICY_COLUMNS)


def get_return_analysis_job(spark: SparkSession, tables_dir: str, category: str = "Apparel", as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """One category's return analysis, newest month first."""
    return A.get_return_analysis(ShopLake(spark, tables_dir, as_of).gold("return_analysis"), category)


def get_abuse_signals_job(spark: SparkSession, tables_dir: str, category: str = "Apparel", as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Top 20 customers by return rate whose most returned category is ``category``."""
    return A.get_abuse_signals(abuse_profile_job(spark, tables_dir, as_of), category)


def get_current_policy_job(spark: SparkSession, tables_dir: str, category: str = "Garden", as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """The policy rows of one category."""
    return A.get_current_policy(_policy(ShopLake(spark, tables_dir, as_of)), category)


def log_policy_proposals_job(spark: SparkSession, tables_dir: str, proposed_window: int = 14,
                             history: str | None = None, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Propose a ``proposed_window``-day window for every category returned more than
    overall, append the proposals to the table at ``history`` (by default ``policy-history``
    in the shared work folder) and return the whole history."""
    lake = ShopLake(spark, tables_dir, as_of)
    candidates = P.window_tightening_candidates(*_rate_inputs(lake), proposed_window)
    drafts = A.window_proposals(candidates, proposed_window, "return-policy analytics")
    return A.log_policy_proposals(drafts, _policy(lake), history or f"{shared_work_dir(spark)}/policy-history", lake.as_of)


def category_return_trend_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Monthly true return rate per category for the six months before the run month."""
    lake = ShopLake(spark, tables_dir, as_of)
    return I.category_return_trend(*_rate_inputs(lake), lake.as_of)


def top_reasons_job(spark: SparkSession, tables_dir: str, k: int = 3, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Top ``k`` reasons per category."""
    return I.top_reasons(ShopLake(spark, tables_dir, as_of).gold("customer_returns"), k)


def refund_cost_qoq_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Refund cost per category, last complete quarter against the one before."""
    lake = ShopLake(spark, tables_dir, as_of)
    return I.refund_cost_qoq(lake.gold("customer_returns"), lake.as_of)


def abuse_exposure_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """High-risk customers' share of refund cost per category."""
    lake = ShopLake(spark, tables_dir, as_of)
    return I.abuse_exposure(lake.gold("customer_returns"), lake.gold("abuse_signals"))


def deadline_clustering_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Days to request and requests in the window's last three days, per category."""
    lake = ShopLake(spark, tables_dir, as_of)
    return I.deadline_clustering(lake.silver("returns"), lake.silver("orders"), lake.silver("products"))


def category_vs_overall_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Category true return rate against the overall rate."""
    return P.category_vs_overall(*_rate_inputs(ShopLake(spark, tables_dir, as_of)))


REPORT_COLUMNS = {
    "orders": ["order_id", "status", "order_date"], "order_items": ["order_id", "product_id"],
    "products": ["product_id", "category", "return_window_days"],
    "returns": ["return_id", "order_id", "product_id", "requested_at"],
}


def category_report_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """The numeric part of the analyst's report, one row per category."""
    lake = ShopLake(spark, tables_dir, as_of)
    # Many sections share these tables; the columns they use are built once and read back.
    root = new_run_dir(spark, "category-report")

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    inputs = [stored(name, lake.silver(name).select(columns)) for name, columns in REPORT_COLUMNS.items()]
    # The sections count each return once, so its rows per parcel and order line are not needed.
    customer_returns = lake.gold("customer_returns").select(
        "product_category", "customer_id", "return_id", "return_reason", "refund_amount", "requested_at").distinct()
    return I.category_report(*inputs, stored("customer_returns", customer_returns),
                             lake.gold("abuse_signals").select("customer_id", "abuse_risk_level"), _policy(lake), as_of)


# --- extended views ------------------------------------------------------------------------

def order_line_items_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Orders with their lines as a nested list."""
    lake = ShopLake(spark, tables_dir, as_of)
    return X.order_line_items(lake.silver("orders"), lake.silver("order_items"), lake.bronze("products"))


def policy_eligibility_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Return eligibility under the return policy."""
    lake = ShopLake(spark, tables_dir, as_of)
    return X.policy_eligibility(lake.silver("customers"), lake.silver("orders"), lake.silver("order_items"),
                                lake.products(), lake.silver("returns"), _policy(lake))


def policy_return_analysis_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Return analysis keyed by the category policy."""
    lake = ShopLake(spark, tables_dir, as_of)
    return X.policy_return_analysis(lake.silver("returns"), lake.silver("orders"), lake.silver("order_items"),
                                    lake.products(), _policy(lake))


def abuse_profile_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Abuse signals with fast-request counters and returned categories."""
    lake = ShopLake(spark, tables_dir, as_of)
    return X.abuse_profile(lake.silver("customers"), lake.silver("orders"), lake.silver("returns"),
                           lake.bronze("products"))


def label_lookup_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Reason labels from the policy feed's default rows."""
    lake = ShopLake(spark, tables_dir, as_of)
    return X.label_lookup(lake.silver("returns"), _policy(lake))


def format_checks_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Email and invoice-number format violations."""
    lake = ShopLake(spark, tables_dir, as_of)
    return X.format_checks(lake.silver("customers"), lake.silver("invoices"))


def payment_timing_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Days from invoice to payment and since payment."""
    lake = ShopLake(spark, tables_dir, as_of)
    return X.payment_timing(lake.silver("payments"), lake.silver("invoices"), lake.as_of)


def transit_days_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Days each parcel has been under way."""
    lake = ShopLake(spark, tables_dir, as_of)
    return X.transit_days(lake.silver("shipping"), lake.silver("orders"), lake.silver("returns"))


def invoice_total_check_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Invoices whose total disagrees with subtotal + tax + shipping."""
    return X.invoice_total_check(ShopLake(spark, tables_dir, as_of).silver("invoices"))


def format_for_display_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Order history formatted for people."""
    return X.format_for_display(ShopLake(spark, tables_dir, as_of).gold("customer_orders"))


# --- refresh and quality ----------------------------------------------------------------

def quality_report_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Rows per layer and violations per named silver rule."""
    return R.quality_report(ShopLake(spark, tables_dir, as_of))


def silver_refresh_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Rebuild the eight silver tables (in a new folder of the shared work folder), bucketed
    by join key into as many buckets as the session has shuffle partitions."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return R.silver_refresh(ShopLake(spark, tables_dir, as_of), new_run_dir(spark, "silver"), buckets)


def gold_refresh_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Rebuild the seven gold tables (in a new folder of the shared work folder) from silver
    tables that are refreshed and stored first."""
    silver_refresh_job(spark, tables_dir, as_of)
    stored = {name: spark.table(f"shop_silver.{name}") for name in S.SILVER_TABLES}
    return R.gold_refresh(ShopLake.from_silver(spark, stored, as_of), new_run_dir(spark, "gold"))


def export_landing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every feed table out as landing files (in a new folder of the shared work folder)."""
    tables = {name: read_feed_table(spark, tables_dir, name) for name in FEEDS}
    return export_landing(tables, new_run_dir(spark, "landing"))


# --- money flow ----------------------------------------------------------------------------

def payment_attempt_funnel_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Invoices by failed payment attempts and outcome, per payment method."""
    return Y.payment_attempt_funnel(ShopLake(spark, tables_dir, as_of).silver("payments"))


def order_settlement_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """What every invoiced order still owes, either way."""
    lake = ShopLake(spark, tables_dir, as_of)
    return Y.order_settlement(lake.silver("orders"), lake.silver("invoices"), lake.silver("payments"), lake.silver("returns"))


def masked_card_payments_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Write the payments with masked cards to a new folder of the shared work folder and read
    them back. Unreadable card rows are set aside beside it, without any digits of the card."""
    lake = ShopLake(spark, tables_dir, as_of)
    path = new_run_dir(spark, "card-payments")
    cards = set_aside(lake.bronze("payment_cards"), Y.card_digits(F.col("card_number")).isNotNull(), f"{path}/unreadable",
                      ["auth_id", "payment_id", "source_file", "file_mod_time"])
    masked = Y.masked_card_payments(lake.silver("payments"), cards)
    masked.write.parquet(f"{path}/payments")
    return spark.read.schema(masked.schema).parquet(f"{path}/payments")


# --- operations --------------------------------------------------------------------------

def carrier_delay_rates_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Delayed share of parcels per carrier and parcel kind (by each parcel's newest event)."""
    return O.carrier_delay_rates(ShopLake(spark, tables_dir, as_of).silver("shipping"))


def late_landing_report_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Rows landing more than a day after their event, per timed feed and landing month."""
    lake = ShopLake(spark, tables_dir, as_of)
    return O.late_landing_report({f: lake.bronze(f) for f in O.EVENT_TIME})


def delivery_times_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Days to dispatch, days in transit and punctuality per carrier and dispatch month."""
    lake = ShopLake(spark, tables_dir, as_of)
    return O.delivery_times(lake.bronze("dispatches"), lake.silver("shipping"), lake.silver("orders"), lake.silver("returns"))


def return_status_flow_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Every return's status history checked against the return process and the returns feed.
    Unusable changes are set aside in a new folder of the shared work folder."""
    lake = ShopLake(spark, tables_dir, as_of)
    usable = O.usable_change(F.col("return_id"), F.col("status"), F.col("changed_at"))
    changes = set_aside(lake.bronze("return_status_changes"), usable, new_run_dir(spark, "unusable-status-changes"))
    return O.return_status_flow(changes, lake.silver("returns"))


def processing_time_percentiles_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Percentiles of return processing times per month, quarter and overall. The monthly
    summaries they are made from stay in a new folder of the shared work folder."""
    path = new_run_dir(spark, "processing-times")
    summaries = T.monthly_summaries(ShopLake(spark, tables_dir, as_of).silver("returns"))
    summaries.repartition("month").write.partitionBy("month").parquet(path)
    return T.percentiles(spark.read.schema(summaries.schema).parquet(path))


# --- purchases and customers -----------------------------------------------------------------

def order_metrics_cube_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Order metrics for every subset of six dimensions."""
    return M.order_metrics_cube(ShopLake(spark, tables_dir, as_of).gold("customer_orders"))


def price_at_order_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Price charged on every order line against the catalog price of that time."""
    lake = ShopLake(spark, tables_dir, as_of)
    return B.price_at_order(lake.silver("order_items"), lake.silver("orders"), lake.bronze("products"))


def time_to_return_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Share of purchases kept by days after ordering, per category."""
    return B.time_to_return(*_rate_inputs(ShopLake(spark, tables_dir, as_of)), as_of)


def return_risk_job(spark: SparkSession, tables_dir: str, start: dt.datetime = dt.datetime(2026, 5, 1),
                    end: dt.datetime = dt.datetime(2026, 7, 1), as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Probability of a return for every line ordered from ``start`` until before ``end``."""
    return K.return_risk(*_rate_inputs(ShopLake(spark, tables_dir, as_of)), start, end)


def guest_customer_matches_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """The registered customer behind every guest contact, in spite of typing errors."""
    lake = ShopLake(spark, tables_dir, as_of)
    return H.guest_customer_matches(lake.bronze("guest_contacts"), lake.silver("customers"))
