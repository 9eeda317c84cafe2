"""Business tables over a few rows whose answers are worked out by hand."""

import os
from decimal import Decimal

import pytest

from shoplake import jobs
from shoplake.functions.parse import plain_int, utc_timestamp
from shoplake.plans import insights, policy, support
from shoplake.plans.lake import ShopLake
from shoplake.sources.feeds import FEEDS
from shoplake.sources.landing import export_landing
from shoplake.streaming.inferred import ingest_inferred
from shoplake.streaming.ingest import ingest_feeds, read_bronze_table
from tests.builders import AS_OF, bronze, feed_table

# All people, orders and payments here are made up for the tests.
ROWS = {
    "customers": [{"customer_id": "CUST-1", "customer_name": "Ann", "email": "ann@example.com"},
                  {"customer_id": "CUST-2", "customer_name": "Bob", "email": "bob@example.com"}],
    "products": [{"product_id": "PROD-1", "product_name": "Kettle", "category": "Kitchen", "brand": "Acme",
                  "price": "10.00", "return_window_days": "30", "is_returnable": "true"},
                 {"product_id": "PROD-2", "product_name": "Novel", "category": "Books", "brand": "Quill",
                  "price": "10.00", "return_window_days": "5", "is_returnable": "true"}],
    "orders": [
        {"order_id": "ORD-1", "customer_id": "CUST-1", "order_date": "2026-06-20T10:00:00", "status": "delivered", "total_amount": 30.0},
        {"order_id": "ORD-2", "customer_id": "CUST-2", "order_date": "2026-06-30T10:00:00", "status": "shipped", "total_amount": 10.0},
        {"order_id": "ORD-3", "customer_id": "CUST-9", "order_date": None, "status": "shipped", "total_amount": 10.0}],
    "order_items": [
        {"order_item_id": "OI-1", "order_id": "ORD-1", "product_id": "PROD-1", "quantity": 2, "unit_price": 10.0, "discount_amount": 0.0},
        {"order_item_id": "OI-2", "order_id": "ORD-1", "product_id": "PROD-2", "quantity": 1, "unit_price": 10.0, "discount_amount": 0.0},
        {"order_item_id": "OI-3", "order_id": "ORD-2", "product_id": "PROD-1", "quantity": 1, "unit_price": 10.0, "discount_amount": 0.0},
        {"order_item_id": "OI-4", "order_id": "ORD-3", "product_id": "PROD-2", "quantity": 1, "unit_price": 10.0, "discount_amount": 0.0}],
    "invoices": [{"invoice_id": "INV-1", "order_id": "ORD-1", "customer_id": "CUST-1", "invoice_number": "INV-2026-1",
                  "invoice_date": "2026-06-20T10:00:00", "subtotal": 30.0, "tax": 0.0, "shipping": 0.0, "total": 30.0}],
    "payments": [
        {"payment_id": "PAY-1", "invoice_id": "INV-1", "order_id": "ORD-1", "payment_status": "completed", "payment_method": "debit",
         "paid_at": "2026-06-20T11:00:00", "amount": 30.0},
        {"payment_id": "PAY-2", "invoice_id": "INV-1", "order_id": "ORD-1", "payment_status": "pending", "payment_method": "debit", "amount": 30.0},
        {"payment_id": "PAY-3", "invoice_id": "INV-1", "order_id": "ORD-1", "payment_status": "failed", "payment_method": "debit",
         "paid_at": "2026-06-21T11:00:00", "amount": 30.0}],
    "returns": [
        {"return_id": "RET-1", "order_id": "ORD-1", "order_item_id": "OI-1", "product_id": "PROD-1", "customer_id": "CUST-1",
         "return_reason": "DEFECTIVE", "return_status": "requested", "refund_amount": 20.0, "requested_at": "2026-06-25T10:00:00"},
        {"return_id": "RET-2", "order_id": "ORD-3", "order_item_id": "OI-4", "product_id": "PROD-2", "customer_id": "CUST-2",
         "return_reason": "DEFECTIVE", "return_status": "requested", "refund_amount": 10.0, "requested_at": "2026-06-25T10:00:00"}],
    "shipping_tracking": [], "return_policy": [],
}


@pytest.fixture(scope="module")
def lake(spark):
    return ShopLake.from_bronze(spark, {f: bronze(spark, f, rows) for f, rows in ROWS.items()}, AS_OF)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_orders_have_their_newest_open_or_completed_payment(lake):
    got = rows(lake.gold("customer_orders"), "order_id", "invoice_id", "payment_id", "item_count", "items_total")
    assert got == [("ORD-1", "INV-1", "PAY-1", 2, Decimal("30.00")), ("ORD-2", None, None, 1, Decimal("10.00"))]


def test_invoices_list_their_lines(lake):
    got = rows(lake.gold("invoice_details"), "invoice_id", "order_item_id", "product_name", "line_total", "payment_status")
    assert got == [("INV-1", "OI-1", "Kettle", Decimal("20.00"), "completed"), ("INV-1", "OI-2", "Novel", Decimal("10.00"), "completed")]


def test_lines_past_their_window_cannot_be_returned(lake):
    got = rows(lake.gold("return_eligibility"), "order_item_id", "is_eligible_for_return", "days_remaining_to_return")
    assert got == [("OI-1", True, 18), ("OI-2", False, 0), ("OI-3", True, 28)]


def test_return_analysis_counts_reasons_and_costs(lake):
    got = rows(lake.gold("return_analysis"), "product_category", "total_returns", "defective_returns", "total_refund_cost")
    assert got == [("Books", 1, 1, Decimal("10.00")), ("Kitchen", 1, 1, Decimal("20.00"))]


def test_true_return_rates_cover_orders_without_returns(lake):
    got = policy.category_vs_overall(*(lake.silver(n) for n in ("orders", "order_items", "products", "returns")))
    assert rows(got, "*") == [("Books", 50.0, 66.67, -16.67), ("Kitchen", 50.0, 66.67, -16.67)]


def test_returns_of_undated_orders_have_no_age(lake):
    tables = [lake.silver(n) for n in ("orders", "order_items", "products", "returns")]
    assert rows(policy.window_tightening_candidates(*tables), "category", "returns", "excluded_returns") == [("Kitchen", 1, 0)]
    late = insights.deadline_clustering(lake.silver("returns"), lake.silver("orders"), lake.silver("products"))
    assert rows(late, "category", "avg_days_to_request") == [("Kitchen", 5.0)]


def test_a_return_filed_under_two_customers_costs_its_refund_once(spark):
    returns = spark.createDataFrame([("Books", "CUST-1", "RET-1", Decimal(5)), ("Books", "CUST-2", "RET-1", Decimal(5))],
                                    "product_category string, customer_id string, return_id string, refund_amount decimal(12,2)")
    signals = spark.createDataFrame([("CUST-2", "high_risk")], "customer_id string, abuse_risk_level string")
    assert rows(insights.abuse_exposure(returns, signals), "*") == [("Books", 1, Decimal("5.00"), Decimal("5.00"), 100.0)]


def test_customers_are_found_by_id_or_email(lake):
    who = support.customers_named(lake.silver("customers"), ["BOB@example.com", "CUST-7"])
    assert rows(support.recent_orders(lake.gold("customer_orders"), AS_OF, who=who), "order_id") == [("ORD-2",)]


def test_strict_parsers_reject_a_trailing_line_break(spark):
    df = spark.createDataFrame([("30\n", "2026-01-01T00:00:00\n")], "n string, t string")
    assert tuple(df.select(plain_int(df.n), utc_timestamp(df.t)).first()) == (None, None)


def test_a_job_sees_files_that_landed_since_its_last_call(spark, scratch):
    def land(order_id: str) -> None:
        feed_table(spark, "orders", [{"order_id": order_id, "customer_id": "CUST-1", "status": "placed"}]) \
            .write.mode("append").parquet(f"{scratch}/shop_orders.parquet")

    land("ORD-1")
    assert rows(jobs.silver_orders_job(spark, scratch), "order_id") == [("ORD-1",)]
    land("ORD-2")
    assert rows(jobs.silver_orders_job(spark, scratch), "order_id") == [("ORD-1",), ("ORD-2",)]


NAME, ADDRESS = 'Ann "Bo", Lee', '1 Low Road, "The Mill"'


def test_standard_csv_is_read_exactly(spark, scratch):
    columns = FEEDS["customers"].column_names
    values = {"customer_id": "CUST-1", "customer_name": '"Ann ""Bo"", Lee"', "email": "ann@example.com",
              "shipping_address": '"1 Low Road, ""The Mill"""'}
    os.makedirs(f"{scratch}/landing/customers")
    with open(f"{scratch}/landing/customers/customers_2026-01-01.csv", "w", encoding="utf-8") as f:
        f.write(",".join(columns) + "\n" + ",".join(values.get(c, "") for c in columns) + "\n")
    run = ingest_feeds(spark, scratch, f"{scratch}/bronze", f"{scratch}/checkpoints", feeds=["customers"])["customers"]
    fields = "customer_name", "email", "shipping_address"
    assert rows(read_bronze_table(spark, run.output, "customers"), *fields) == [(NAME, "ann@example.com", ADDRESS)]
    ingest_inferred(spark, scratch, f"{scratch}/inferred", f"{scratch}/more-checkpoints", feeds=["customers"])
    assert rows(spark.read.parquet(f"{scratch}/inferred/customers"), *fields) == [(NAME, "ann@example.com", ADDRESS)]


def test_exported_csv_doubles_quotes(spark, scratch):
    export_landing({"customers": feed_table(spark, "customers", [{"customer_id": "CUST-1", "customer_name": NAME}])}, scratch)
    (name,) = os.listdir(f"{scratch}/landing/customers")
    with open(f"{scratch}/landing/customers/{name}", encoding="utf-8") as f:
        assert '"Ann ""Bo"", Lee"' in f.read()
