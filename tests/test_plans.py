"""Plan shape: built-in expressions only, pruned scans, no Cartesian products."""

import pytest

from shoplake import jobs
from shoplake.sources.bronze import type_json_lines
from shoplake.sources.feeds import FEEDS

HEADLINE = ["customer_orders", "return_eligibility", "invoice_details", "return_analysis", "abuse_signals",
            "order_metrics", "return_metrics", "brand_return_rate", "category_return_trend", "eligible_items"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HEADLINE)
def test_no_python_evaluation_and_no_cartesian_product(spark, small_dir, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan has {bad}"


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.eligible_items_job(spark, small_dir))
    assert "ReadSchema" in plan
    # The shipping and payment feeds are not part of eligibility at all.
    assert "shop_payments" not in plan and "shop_shipping_tracking" not in plan
    orders_scan = [line for line in plan.splitlines() if "shop_orders.parquet" in line][0]
    assert "total_amount" not in orders_scan and "tax_amount" not in orders_scan


def test_small_product_catalog_is_broadcast(spark, small_dir):
    plan = _plan(jobs.return_eligibility_job(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


FACT_LEVEL = ["silver_customers", "customer_orders", "customer_returns", "return_eligibility", "invoice_details",
              "refund_status", "return_analysis", "abuse_signals", "last_order_return_check", "order_line_items"]


@pytest.mark.parametrize("name", FACT_LEVEL)
def test_fact_level_queries_use_aggregates_not_windows(spark, small_dir, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, small_dir))
    assert "Window" not in plan, f"{name} ranks fact rows with a window"


def test_cube_does_not_shuffle_copies_of_orders_or_customers(spark, small_dir):
    shuffles = [line for line in _plan(jobs.order_metrics_cube_job(spark, small_dir)).splitlines() if "hashpartitioning(subset" in line]
    assert shuffles and not any(key in line for line in shuffles for key in ("customer_id", "order_id", "key#"))


def test_landed_line_is_parsed_once_per_schema(spark):
    lines = spark.createDataFrame([('{"order_id": "O1", "total_amount": "x"}',)], "value string")
    plan = type_json_lines(lines, FEEDS["orders"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 2
