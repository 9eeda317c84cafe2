"""Gold-table rules on hand-made rows with hand-computed answers."""

from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplake.operators.latest import latest_per_key
from shoplake.operators.metric_view import MetricView, count_if, distinct, mean_of, sum_of
from shoplake.plans import gold as G
from shoplake.plans import silver as S
from shoplake.plans.extended import policy_eligibility
from tests.builders import AS_OF, bronze
from tests.compare import same_rows, spark_rows


def _silver(spark, name, feed, rows):
    return S.silver(name, bronze(spark, feed, rows), AS_OF)


def test_eligibility_ladder(spark):
    customers = _silver(spark, "customers", "customers", [{"customer_id": "C", "email": "c@x.y"}])
    orders = _silver(spark, "orders", "orders", [
        {"order_id": "O1", "customer_id": "C", "status": "delivered", "order_date": "2026-06-02T10:00:00"},
        {"order_id": "O2", "customer_id": "C", "status": "shipped", "order_date": "2026-05-01T10:00:00"},
        {"order_id": "O3", "customer_id": "C", "status": "placed", "order_date": "2026-06-30T10:00:00"}])
    items = _silver(spark, "order_items", "order_items", [
        {"order_item_id": "L1", "order_id": "O1", "product_id": "P30", "quantity": 1, "unit_price": 10.0},
        {"order_item_id": "L2", "order_id": "O1", "product_id": "PNO", "quantity": 1, "unit_price": 10.0},
        {"order_item_id": "L3", "order_id": "O2", "product_id": "P30", "quantity": 1, "unit_price": 10.0},
        {"order_item_id": "L4", "order_id": "O2", "product_id": "PNULL", "quantity": 1, "unit_price": 10.0},
        {"order_item_id": "L5", "order_id": "O3", "product_id": "P30", "quantity": 1, "unit_price": 10.0}])
    products = _silver(spark, "products", "products", [
        {"product_id": "P30", "return_window_days": "30", "is_returnable": "true", "category": "Toys"},
        {"product_id": "PNO", "return_window_days": "30", "is_returnable": "false", "category": "Toys"},
        {"product_id": "PNULL", "return_window_days": None, "is_returnable": None, "category": "Toys"}])
    got = {r.order_item_id: r for r in G.return_eligibility(customers, orders, items, products).collect()}
    assert set(got) == {"L1", "L2", "L3", "L4"}          # placed orders are not eligible rows
    # Ordered 30 days before the run date: the last eligible day, 0 days left.
    assert got["L1"].is_eligible_for_return and got["L1"].days_remaining_to_return == 0
    assert got["L2"].eligibility_reason == "This product category is non-returnable"
    assert got["L2"].days_remaining_to_return == 0
    assert not got["L3"].is_eligible_for_return
    assert got["L3"].eligibility_reason == "Return window of 30 days has expired"
    # A NULL window is eligible, with no days-left figure; NULL returnable counts as returnable.
    assert got["L4"].is_eligible_for_return and got["L4"].days_remaining_to_return is None
    assert got["L4"].is_product_returnable is True

    returns = _silver(spark, "returns", "returns", [
        {"return_id": "R1", "order_id": "O1", "order_item_id": "L1", "return_status": "requested"}])
    policy = bronze(spark, "return_policy", [
        {"product_category": "Toys", "return_window_days": "14", "restocking_fee_pct": "15",
         "is_final_sale": "false"}])
    pe = {r.order_item_id: r for r in policy_eligibility(customers, orders, items, products, returns,
                                                           policy).collect()}
    assert pe["L1"].eligibility_reason == "A return has already been submitted for this item"
    assert pe["L4"].effective_return_window == 14 and not pe["L4"].is_eligible_for_return
    assert pe["L4"].estimated_refund_amount == Decimal("8.50")


def test_abuse_tiers_use_the_unrounded_rate(spark):
    customers = _silver(spark, "customers", "customers", [
        {"customer_id": c, "email": "e@x.y"} for c in ("A", "B", "C")])
    order_rows, return_rows = [], []
    # A: 3 returns over 6 orders = 50% -> medium (not above 50); B: 3/5 = 60% high; C: 3/10 = 30% low.
    for cust, n_orders in (("A", 6), ("B", 5), ("C", 10)):
        for i in range(n_orders):
            order_rows.append({"order_id": f"{cust}{i}", "customer_id": cust, "status": "cancelled"})
        for i in range(3):
            return_rows.append({"return_id": f"R{cust}{i}", "order_id": f"{cust}{i}", "return_status": "rejected",
                                "refund_amount": 1.0, "return_reason": "CHANGED_MIND"})
    got = {r.customer_id: r for r in G.abuse_signals(
        customers, _silver(spark, "orders", "orders", order_rows),
        _silver(spark, "returns", "returns", return_rows)).collect()}
    assert {k: v.abuse_risk_level for k, v in got.items()} == {"A": "medium_risk", "B": "high_risk", "C": "low_risk"}
    assert got["A"].personal_return_rate_pct == 50.0 and got["C"].changed_mind_count == 3


def test_return_details_repeat_per_parcel_event(spark):
    customers = _silver(spark, "customers", "customers", [{"customer_id": "C", "email": "e@x.y"}])
    returns = _silver(spark, "returns", "returns", [
        {"return_id": "R1", "order_id": "O1", "customer_id": "C", "return_status": "shipped_back"}])
    shipping = _silver(spark, "shipping", "shipping_tracking", [
        {"tracking_id": "T1", "return_id": "R1", "status": "picked_up"},
        {"tracking_id": "T1", "return_id": "R1", "status": "in_transit"},
        {"tracking_id": "T0", "return_id": None, "order_id": "O1", "status": "delivered"}])
    empty = _silver(spark, "orders", "orders", [])
    rows = G.customer_returns(returns, customers, _silver(spark, "products", "products", []), empty,
                              _silver(spark, "order_items", "order_items", []), shipping).collect()
    assert sorted(r.return_shipment_status for r in rows) == ["in_transit", "picked_up"]
    assert {r.return_status_description for r in rows} == {"Return in transit"}


def test_latest_completed_or_pending_payment(spark):
    t = "2026-01-01T10:00:00"
    payments = _silver(spark, "payments", "payments", [
        {"payment_id": "PAY-1", "invoice_id": "I1", "payment_status": "failed", "paid_at": None},
        {"payment_id": "PAY-2", "invoice_id": "I1", "payment_status": "pending", "paid_at": None},
        {"payment_id": "PAY-3", "invoice_id": "I1", "payment_status": "completed", "paid_at": t},
        {"payment_id": "PAY-4", "invoice_id": "I1", "payment_status": "completed", "paid_at": t},
        {"payment_id": "PAY-5", "invoice_id": "I1", "payment_status": "refunded", "paid_at": "2026-02-01T00:00:00"},
        {"payment_id": "PAY-6", "invoice_id": "I2", "payment_status": "pending", "paid_at": None}])
    got = {r.invoice_id: r.payment_id for r in
           G.latest_payment(payments, "invoice_id", ["completed", "pending"], ["payment_status"]).collect()}
    assert got == {"I1": "PAY-4", "I2": "PAY-6"}


def test_latest_per_key_matches_a_window_brute_force(spark, small_dir):
    from shoplake.plans.lake import ShopLake
    pay = ShopLake(spark, small_dir).silver("payments").filter(F.col("order_id").isNotNull())
    order = ["paid_at", "payment_id", "amount", "payment_method", "payment_status", "transaction_ref", "invoice_id"]
    fast = latest_per_key(pay, ["order_id"], order, payload=["payment_id", "paid_at", "amount"])
    w = Window.partitionBy("order_id").orderBy(*[F.col(c).desc_nulls_last() for c in order])
    brute = pay.withColumn("rn", F.row_number().over(w)).filter("rn = 1").select("order_id", "payment_id",
                                                                                  "paid_at", "amount")
    assert same_rows(spark_rows(fast), spark_rows(brute))


def test_metric_view_strategies_agree(spark):
    rows = [("a", "R1", "shipped_back", 1.5, None), ("a", "R1", "shipped_back", 2.5, 1), ("a", "R2", "rejected", None, 2),
            ("b", "R3", "rejected", 4.0, 3), ("b", None, "approved", 1.0, 4), ("b", "R3", "approved", 1.0, 5)]
    df = spark.createDataFrame(rows, "grp string, rid string, status string, amount double, n int")
    view = MetricView("t", {"grp": lambda: F.col("grp")}, {
        "returns": distinct("rid"), "rejected": distinct("rid", lambda: F.col("status") == "rejected"),
        "amount": sum_of("amount"), "mean_amount": mean_of("amount"),
        "approved_rows": count_if(lambda: F.col("status") == "approved")})
    two_level = view.query(df, ["grp"])
    one_level = view._one_level(df, [F.col("grp")], list(view.measures))
    assert same_rows(spark_rows(two_level), spark_rows(one_level))
    got = {r.grp: r for r in two_level.collect()}
    assert got["a"].returns == 2 and got["a"].rejected == 1 and got["a"].amount == 4.0
    assert got["a"].mean_amount == 2.0 and got["b"].approved_rows == 2 and got["b"].returns == 1
    view.measures["numbers"] = distinct("n", lambda: F.col("amount") > 1)  # a second key
    two_keys = view.query(df, ["grp"])
    assert same_rows(spark_rows(two_keys), spark_rows(view._one_level(df, [F.col("grp")], list(view.measures))))
    assert {r.grp: r.numbers for r in two_keys.collect()} == {"a": 1, "b": 1}
    total = view.query(df, [], ["returns", "amount"]).first()
    assert total.returns == 3 and total.amount == 10.0
