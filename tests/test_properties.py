"""Properties checked on generated rows."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplake.functions.numeric import percent
from shoplake.functions.text import REASON_COUNTERS
from shoplake.operators.latest import latest_per_key
from shoplake.plans import gold as G
from shoplake.plans import silver as S
from tests.builders import AS_OF, bronze
from tests.compare import same_rows, spark_rows

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _half_up(num: int, den: int, places: int) -> float:
    q = Decimal(Fraction(num * 100, den).numerator) / Decimal(Fraction(num * 100, den).denominator)
    return float(q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**9)), min_size=1, max_size=40))
def test_percent_is_exact_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.p for r in df.select(percent(F.col("n"), F.col("d")).alias("p")).collect()]
    assert got == [_half_up(n, d, 2) for n, d in pairs]


_rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(0, 3)),
                           st.one_of(st.none(), st.sampled_from(["x", "y"])), st.integers(0, 2)),
                 min_size=1, max_size=30)


@SETTINGS
@given(_rows)
def test_latest_per_key_equals_row_number_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, t int, s string, v int").filter("k IS NOT NULL")
    fast = latest_per_key(df, ["k"], ["t", "s", "v"], payload=["t", "s", "v"])
    w = Window.partitionBy("k").orderBy(F.col("t").desc_nulls_last(), F.col("s").desc_nulls_last(),
                                        F.col("v").desc_nulls_last())
    brute = df.withColumn("rn", F.row_number().over(w)).filter("rn = 1").drop("rn")
    assert spark_rows(fast) == spark_rows(brute)


REASONS = [code for code, _ in REASON_COUNTERS]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(REASONS), st.sampled_from(["rejected", "requested", "received"]),
                          st.integers(0, 3)), min_size=1, max_size=25))
def test_reason_counters_add_up_to_rows(spark, returns):
    ret_rows = [{"return_id": f"R{i}", "order_id": f"O{i}", "order_item_id": f"L{i}", "product_id": f"P{p}",
                 "return_reason": reason, "return_status": status, "requested_at": "2026-03-01T00:00:00",
                 "refund_amount": 1.0} for i, (reason, status, p) in enumerate(returns)]
    orders = S.silver("orders", bronze(spark, "orders", [{"order_id": f"O{i}", "status": "delivered"}
                                                          for i in range(len(returns))]), AS_OF)
    items = S.silver("order_items", bronze(spark, "order_items", [
        {"order_item_id": f"L{i}", "order_id": f"O{i}", "quantity": 1, "unit_price": 2.0}
        for i in range(len(returns))]), AS_OF)
    products = S.silver("products", bronze(spark, "products", [
        {"product_id": f"P{p}", "category": "Toys", "brand": "B", "return_window_days": "30"} for p in range(4)]),
        AS_OF)
    ra = G.return_analysis(S.silver("returns", bronze(spark, "returns", ret_rows), AS_OF), orders, items, products)
    for r in ra.collect():
        assert sum(r[name] for _, name in REASON_COUNTERS) == r.total_returns


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.booleans()), min_size=1, max_size=20))
def test_refund_status_has_one_row_per_return_of_a_known_customer(spark, returns):
    customers = S.silver("customers", bronze(spark, "customers", [
        {"customer_id": f"C{c}", "email": None if c == 0 else f"c{c}@x.y"} for c in range(4)]), AS_OF)
    ret_rows = [{"return_id": f"R{i}", "order_id": f"O{i % 3}", "customer_id": f"C{c}", "product_id": "P1",
                 "return_status": "received" if paid else "requested"} for i, (c, paid) in enumerate(returns)]
    payments = S.silver("payments", bronze(spark, "payments", [
        {"payment_id": f"PAY-{i}", "order_id": f"O{i % 3}", "payment_status": "refunded" if i % 2 else "completed",
         "paid_at": f"2026-01-0{1 + i}T00:00:00"} for i in range(6)]), AS_OF)
    products = S.silver("products", bronze(spark, "products", [{"product_id": "P1"}]), AS_OF)
    rs = G.refund_status(S.silver("returns", bronze(spark, "returns", ret_rows), AS_OF), customers, products, payments)
    expected = sorted(f"R{i}" for i, (c, _) in enumerate(returns) if 1 <= c <= 3)
    assert sorted(r.return_id for r in rs.collect()) == expected


def test_invoice_grain_counts_each_header_once(spark, small_dir):
    from shoplake.plans.lake import ShopLake
    from shoplake.plans.metrics import invoice_metrics
    details = ShopLake(spark, small_dir).gold("invoice_details")
    got = invoice_metrics(details, invoice_grain=True).select(
        "invoice_month", "product_category", "is_overdue", "total_invoiced_amount", "total_tax_collected")
    brute = details.select(F.date_trunc("month", "invoice_date").alias("invoice_month"), "product_category",
                           F.col("is_overdue").cast("string").alias("is_overdue"), "invoice_id", "invoice_total",
                           "tax", "shipping").distinct().groupBy("invoice_month", "product_category", "is_overdue") \
        .agg(F.sum("invoice_total").alias("total_invoiced_amount"), F.sum("tax").alias("total_tax_collected"))
    assert same_rows(spark_rows(got), spark_rows(brute))
