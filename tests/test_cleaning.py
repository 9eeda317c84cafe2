"""Strict feed parsing, rescued values and silver cleaning on hand-made rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from shoplake.functions.parse import exact_date, utc_timestamp
from shoplake.plans import silver as S
from shoplake.sources.bronze import type_json_lines
from shoplake.sources.feeds import FEEDS
from tests.builders import AS_OF, bronze


def test_csv_fields_parse_strictly_and_failures_are_rescued(spark):
    rows = [
        {"product_id": "P1", "price": "12.99", "return_window_days": "30", "is_returnable": "TRUE"},
        {"product_id": "P2", "price": "$12.99", "return_window_days": " 30 ", "is_returnable": "yes"},
        {"product_id": "P3", "price": "N/A", "return_window_days": None, "is_returnable": "False"},
        {"product_id": "P4", "price": "", "return_window_days": "7", "is_returnable": None},
        {"product_id": "P5", "price": "7", "return_window_days": "+7", "is_returnable": "false"},
    ]
    got = {r.product_id: r for r in bronze(spark, "products", rows).collect()}
    assert got["P1"].price == 12.99 and got["P1"].return_window_days == 30 and got["P1"].is_returnable is True
    assert got["P1"]._rescued_data is None
    assert got["P2"].price is None and got["P2"].return_window_days is None and got["P2"].is_returnable is None
    assert json.loads(got["P2"]._rescued_data) == {"price": "$12.99", "return_window_days": " 30 ",
                                                   "is_returnable": "yes"}
    assert got["P3"].is_returnable is False and json.loads(got["P3"]._rescued_data) == {"price": "N/A"}
    # An empty field is NULL, not a failure.
    assert got["P4"].price is None and got["P4"]._rescued_data is None
    assert got["P5"].price == 7.0 and got["P5"].return_window_days is None


def test_signup_date_only_from_exact_iso_text(spark):
    rows = [{"customer_id": "C1", "email": "a@b.c", "signup_date": "2025-03-15"},
            {"customer_id": "C2", "email": "a@b.c", "signup_date": "03/15/2025"},
            {"customer_id": "C3", "email": "a@b.c", "signup_date": "2025-02-30"}]
    got = {r.customer_id: r for r in bronze(spark, "customers", rows).collect()}
    assert got["C1"].signup_date == dt.date(2025, 3, 15)
    assert got["C2"].signup_date is None and json.loads(got["C2"]._rescued_data) == {"signup_date": "03/15/2025"}
    assert got["C3"].signup_date is None


def test_json_wrong_types_and_unknown_keys_are_rescued(spark):
    lines = spark.createDataFrame([
        ('{"order_item_id": "OI-1", "quantity": "two", "unit_price": 5.5, "coupon": "X1"}',),
        ('{"order_item_id": "OI-2", "quantity": 3, "unit_price": "5.50"}',),
        ('{"order_item_id": "OI-3", "quantity": 3}',),
        ('not json at all',)], "value string")
    got = type_json_lines(lines, FEEDS["order_items"]).collect()
    by_id = {r.order_item_id: r for r in got}
    assert by_id["OI-1"].quantity is None and by_id["OI-1"].unit_price == 5.5
    assert json.loads(by_id["OI-1"]._rescued_data) == {"coupon": "X1", "quantity": "two"}
    assert by_id["OI-2"].unit_price is None and json.loads(by_id["OI-2"]._rescued_data) == {"unit_price": "5.50"}
    assert by_id["OI-3"]._rescued_data is None
    assert json.loads(by_id[None]._rescued_data) == {"_line": "not json at all"}


def test_newest_customer_profile_wins_and_can_drop_the_customer(spark):
    early, late = dt.datetime(2025, 1, 1, 1), dt.datetime(2025, 6, 1, 1)
    rows = [
        {"customer_id": "C1", "customer_name": "Old", "email": " A@X.COM ", "phone": "555-0101",
         "file_mod_time": early, "source_file": "landing/customers/a.csv"},
        {"customer_id": "C1", "customer_name": "New", "email": " Ä@X.COM ", "phone": "(555) 010-9999",
         "file_mod_time": late, "source_file": "landing/customers/b.csv"},
        # Same file time: the greater file name wins; then the greater profile.
        {"customer_id": "C2", "customer_name": "Zed", "email": "z@x.com", "file_mod_time": late,
         "source_file": "landing/customers/a.csv"},
        {"customer_id": "C2", "customer_name": "Amy", "email": "a@x.com", "file_mod_time": late,
         "source_file": "landing/customers/b.csv"},
        # Newest version lost its email: the customer disappears.
        {"customer_id": "C3", "customer_name": "Kim", "email": "k@x.com", "file_mod_time": early},
        {"customer_id": "C3", "customer_name": "Kim", "email": None, "file_mod_time": late},
        {"customer_id": None, "customer_name": "No id", "email": "n@x.com"},
    ]
    got = {r.customer_id: r for r in S.silver_customers(bronze(spark, "customers", rows)).collect()}
    assert set(got) == {"C1", "C2"}
    assert got["C1"].customer_name == "New" and got["C1"].email == "ä@x.com"
    assert got["C1"].phone_masked == "***-***-9999"
    assert got["C2"].customer_name == "Amy"


def test_orders_keep_exact_statuses_and_parse_utc_times(spark):
    rows = [
        {"order_id": "O1", "status": "delivered", "order_date": "2026-06-30T23:30:00", "total_amount": 1.005},
        {"order_id": "O2", "status": "Delivered", "order_date": "2026-06-30T23:30:00"},
        {"order_id": "O3", "status": " delivered ", "order_date": "2026-06-30T23:30:00"},
        {"order_id": "O4", "status": "placed", "order_date": "2026-06-30 23:30:00Z"},
        {"order_id": "O5", "status": "shipped", "order_date": "not-a-date"},
        {"order_id": None, "status": "placed"},
    ]
    got = {r.order_id: r for r in S.silver_orders(bronze(spark, "orders", rows), AS_OF).collect()}
    assert set(got) == {"O1", "O4", "O5"}
    assert got["O1"].days_since_order == 2 and str(got["O1"].total_amount) == "1.01"
    assert got["O4"].order_date == dt.datetime(2026, 6, 30, 23, 30)
    assert got["O5"].order_date is None and got["O5"].days_since_order is None


def test_line_total_uses_feed_numbers_and_null_discount(spark):
    rows = [{"order_item_id": "L1", "order_id": "O1", "quantity": 3, "unit_price": 31.99, "discount_amount": 14.39},
            {"order_item_id": "L2", "order_id": "O1", "quantity": 2, "unit_price": 10.0, "discount_amount": None},
            {"order_item_id": "L3", "order_id": "O1", "quantity": None, "unit_price": 10.0},
            {"order_item_id": None, "order_id": "O1", "quantity": 1, "unit_price": 1.0}]
    got = {r.order_item_id: r for r in S.silver_order_items(bronze(spark, "order_items", rows)).collect()}
    assert set(got) == {"L1", "L2", "L3"}
    assert str(got["L1"].line_total) == "81.58" and str(got["L2"].line_total) == "20.00"
    assert got["L3"].line_total is None


def test_processing_days_truncate_hours_and_may_be_negative(spark):
    rows = [
        {"return_id": "R1", "order_id": "O", "return_status": "refund_processed",
         "requested_at": "2026-06-01T00:50:00", "completed_at": "2026-06-02T11:49:59"},
        {"return_id": "R2", "order_id": "O", "return_status": "requested", "requested_at": "2026-07-03T00:00:00"},
        {"return_id": "R3", "order_id": "O", "return_status": "received", "requested_at": "2026-07-01T18:00:00"},
        {"return_id": "R4", "order_id": "O", "return_status": "rejected", "requested_at": "2026-06-01T00:00:00",
         "completed_at": "06/02/2026 00:00:00"},
        {"return_id": "R5", "order_id": "O", "return_status": "Rejected", "requested_at": "2026-06-01T00:00:00"},
    ]
    got = {r.return_id: r for r in S.silver_returns(bronze(spark, "returns", rows), AS_OF).collect()}
    assert set(got) == {"R1", "R2", "R3", "R4"}
    assert got["R1"].days_in_process == 1.4      # 34 whole hours (34h59m59s truncated)
    assert got["R2"].days_in_process == -1.0     # requested after the run date
    assert got["R3"].days_in_process == 0.3      # 6 hours = 0.25 days, half up
    assert got["R4"].days_in_process is None     # completion text present but unreadable


def test_overdue_and_delay_flags_are_never_null(spark):
    inv = S.silver_invoices(bronze(spark, "invoices", [
        {"invoice_id": "I1", "order_id": "O", "due_date": "2026-07-01"},
        {"invoice_id": "I2", "order_id": "O", "due_date": "2026-07-02"},
        {"invoice_id": "I3", "order_id": "O", "due_date": "2026/07/01"}]), AS_OF)
    assert {r.invoice_id: r.is_overdue for r in inv.collect()} == {"I1": True, "I2": False, "I3": False}
    ship = S.silver_shipping(bronze(spark, "shipping_tracking", [
        {"tracking_id": "T1", "estimated_delivery": "2026-06-01", "status": "in_transit"},
        {"tracking_id": "T2", "estimated_delivery": "2026-06-01", "status": "delivered"},
        {"tracking_id": "T3", "estimated_delivery": "2026-06-01", "status": " delivered "},
        {"tracking_id": "T4", "estimated_delivery": "2026-06-01", "status": None},
        {"tracking_id": "T5", "estimated_delivery": None, "status": "in_transit"}]), AS_OF)
    assert {r.tracking_id: r.is_delayed for r in ship.collect()} == {
        "T1": True, "T2": False, "T3": True, "T4": False, "T5": False}


def test_reason_labels_match_codes_exactly(spark):
    rows = [{"return_id": f"R{i}", "order_id": "O", "return_status": "requested", "return_reason": reason}
            for i, reason in enumerate(["DEFECTIVE", "defective", "OTHER", None, "SIZE_FIT "])]
    got = {r.return_reason: r.reason_label for r in S.silver_returns(bronze(spark, "returns", rows), AS_OF).collect()}
    assert got == {"DEFECTIVE": "Product arrived defective or damaged", "defective": "defective",
                   "OTHER": "OTHER", None: None, "SIZE_FIT ": "SIZE_FIT "}


def test_silver_is_idempotent_and_partition_independent(spark, small_dir):
    from shoplake.plans.lake import ShopLake
    from tests.compare import spark_rows
    lake = ShopLake(spark, small_dir)
    shuffled = lake.bronze("customers").repartition(7, F.rand(3))
    first = spark_rows(S.silver_customers(lake.bronze("customers")))
    assert spark_rows(S.silver_customers(shuffled)) == first
    assert spark_rows(S.silver_customers(lake.bronze("customers"))) == first


def test_days_and_times_are_read_without_a_pattern(spark):
    texts = ["2024-02-29T23:59:59Z", "2025-02-29T10:00:00", "2025-01-01 24:00:00", "2025-01-01T10:00:00+01:00", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t STRING").select(
        utc_timestamp(F.col("t")).cast("string").alias("time"), exact_date(F.substring("t", 1, 10)).cast("string").alias("day"))
    assert [tuple(r) for r in rows.collect()] == [
        ("2024-02-29 23:59:59", "2024-02-29"), (None, None), (None, "2025-01-01"), (None, "2025-01-01"), (None, None)]
    # Both are casts, which need no formatter for every value.
    assert "gettimestamp" not in rows._jdf.queryExecution().executedPlan().toString()
