"""Results that are estimated or inferred rather than exact."""

from pyspark.sql import functions as F

from shoplake.plans.lake import ShopLake
from shoplake.plans.metrics import order_metrics_approx
from shoplake.sources.feeds import FEEDS
from shoplake.sources.landing import export_landing
from shoplake.sources.tables import read_feed_table
from shoplake.streaming.inferred import ingest_inferred


def test_approximate_distinct_counts_stay_within_five_percent(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        orders = ShopLake(spark, tables).gold("customer_orders")
        exact = {r.m: r for r in orders.groupBy(F.date_trunc("month", "order_date").alias("m")).agg(
            F.count_distinct("order_id").alias("o"), F.count_distinct("customer_id").alias("c"),
            F.sum("order_total").alias("rev")).collect()}
        for r in order_metrics_approx(orders).collect():
            e = exact[r.order_month]
            assert abs(r.approx_orders - e.o) <= 0.05 * e.o
            assert abs(r.approx_customers - e.c) <= 0.05 * e.c
            assert r.revenue == e.rev


def test_inferred_ingestion_reads_every_line_with_json_types(spark, small_dir, scratch):
    feeds = ["orders", "returns", "products"]
    export_landing({f: read_feed_table(spark, small_dir, f) for f in feeds}, scratch)
    report = ingest_inferred(spark, scratch, f"{scratch}/bronze", f"{scratch}/cp", feeds)
    rows = {(r.feed, r.column_name): r for r in report.collect()}
    for f in feeds:
        assert rows[(f, FEEDS[f].column_names[0])].rows == read_feed_table(spark, small_dir, f).count()
    assert rows[("orders", "total_amount")].inferred_type == "double"
    assert rows[("returns", "requested_at")].inferred_type in ("string", "timestamp")
    assert rows[("products", "product_id")].inferred_type == "string"
    assert set(c for (f, c) in rows if f == "orders") >= set(FEEDS["orders"].column_names)
