"""Settlement, delivery, status-flow, support and proposal reports on rows made up for these
tests, with answers worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.operators.quality import set_aside
from shoplake.plans import analyst as A
from shoplake.plans import insights as I
from shoplake.plans import money_flow as Y
from shoplake.plans import operations as O
from shoplake.plans import support as C
from shoplake.plans.lake import ShopLake
from shoplake.sources.tables import ALL_FEEDS
from tests.builders import AS_OF, bronze


def lake_of(spark, **feeds) -> ShopLake:
    """A lake over the given rows; feeds that are not given are empty."""
    return ShopLake.from_bronze(spark, {f: bronze(spark, f, feeds.get(f, [])) for f in ALL_FEEDS}, AS_OF)


def as_set(df):
    return {tuple(r) for r in df.collect()}


def payment(number, invoice, status, method="card", **more):
    return {"payment_id": f"P{number}", "invoice_id": invoice, "payment_status": status, "payment_method": method, **more}


def test_payment_attempts_count_per_final_method(spark):
    lake = lake_of(spark, payments=[
        payment(1, "I1", "failed", "paypal"), payment(1, "I1", "failed", "paypal"), payment(2, "I1", "failed"),
        payment(3, "I1", "completed", "card", paid_at="2026-01-02T00:00:00"),
        payment(4, "I1", "completed", "cash"), payment(5, "I1", "refunded", "gift", paid_at="2026-02-02T00:00:00"),
        payment(6, "I2", "pending", None), payment(7, "I3", "refunded"), payment(8, None, "failed")])
    assert as_set(Y.payment_attempt_funnel(lake.silver("payments"))) == {("card", True, 2, 1), (None, False, 0, 1)}


def test_settlement_counts_resent_documents_once(spark):
    money = lambda *v: tuple(Decimal(x) for x in v)
    lake = lake_of(
        spark, orders=[{"order_id": "O1", "status": "placed"}, {"order_id": "O1", "status": "cancelled"}],
        invoices=[{"invoice_id": "I1", "order_id": "O1", "total": 10.0}, {"invoice_id": "I1", "order_id": "O1", "total": 12.0},
                  {"invoice_id": "I2", "order_id": "O1", "total": 5.0}, {"invoice_id": "I3", "order_id": "O2"}],
        payments=[payment(1, "I1", "completed", order_id="O1", amount=12.0), payment(1, "I1", "completed", order_id="O1", amount=12.0),
                  payment(2, "I1", "completed", order_id="O1", amount=12.0), payment(3, None, "refunded", order_id="O1", amount=3.0),
                  payment(4, None, "completed", order_id="O9", amount=1.0), payment(5, None, "failed", order_id="O1", amount=9.0)],
        returns=[{"return_id": "R1", "order_id": "O1", "return_status": "refund_processed", "refund_amount": 4.0},
                 {"return_id": "R2", "order_id": "O1", "return_status": "received", "refund_amount": 8.0}])
    got = Y.order_settlement(*[lake.silver(t) for t in ("orders", "invoices", "payments", "returns")])
    assert as_set(got) == {("O1", True, *money("17", "24", "4", "3", "-7", "1")), ("O2", False, *money(*["0"] * 6))}


def test_cards_show_four_digits_of_the_newest_readable_number(spark):
    lake = lake_of(spark, payments=[payment(n, "I1", "completed") for n in (1, 1, 2, 3)], payment_cards=[
        {"payment_id": "P1", "auth_id": 1, "card_number": "9900 0000 0000 1111"},
        {"payment_id": "P1", "auth_id": 2, "card_number": "9900-0000-0000-222"},
        {"payment_id": "P1", "auth_id": 3, "card_number": "****-****-****-3333"},
        {"payment_id": "P2", "auth_id": 4, "card_number": "9900 0000 0000 4444\n"}, {"payment_id": "P9", "auth_id": 5}])
    got = Y.masked_card_payments(lake.silver("payments"), lake.bronze("payment_cards")).collect()
    assert sorted((r.payment_id, r.card_masked) for r in got if r.card_masked) == [("P1", "****-****-****-0222")] * 2
    assert len(got) == 4


def test_delivery_times_per_parcel(spark):
    parcel = lambda n, status, at, **more: {"tracking_id": f"T{n}", "carrier": "Fox", "status": status, "last_update": at,
                                            "order_id": "O1", "estimated_delivery": "2026-02-05", **more}
    lake = lake_of(
        spark, orders=[{"order_id": "O1", "status": "placed", "order_date": d} for d in ("2026-01-31T23:00:00", "2026-02-01T23:00:00")],
        returns=[{"return_id": "R1", "order_id": "O1", "return_status": "received", "requested_at": "2026-02-10T00:00:00"}],
        dispatches=[{"tracking_id": "T1", "dispatched_at": "2026-02-02 01:00:00"}, {"tracking_id": "T1", "dispatched_at": "2026-02-09T01:00:00"},
                    {"tracking_id": "T2", "dispatched_at": "2026-02-12T01:00:00"}, {"tracking_id": "T3", "dispatched_at": "2026-02-12T01:00:00"}],
        shipping_tracking=[parcel(1, "in_transit", "2026-02-03T00:00:00"), parcel(1, "delivered", "2026-02-05T20:00:00"),
                           parcel(2, "delivered", "2026-02-15T00:00:00", return_id="R1"), parcel(3, "in_transit", "2026-02-15T00:00:00"),
                           parcel(4, "delivered", "2026-02-15T00:00:00")])
    got = O.delivery_times(lake.bronze("dispatches"), *[lake.silver(t) for t in ("shipping", "orders", "returns")])
    month = dt.datetime(2026, 2, 1)
    assert as_set(got) == {("outbound", "Fox", month, 1, 2.0, 3.0, 100.0), ("return", "Fox", month, 1, 2.0, 3.0, 0.0)}


def test_status_flow_finds_steps_that_are_not_allowed(spark, scratch):
    flows = {"A": ["requested", "approved", "rejected"], "B": ["approved", "received", "refund_processed", "requested"],
             "C": ["requested"], "D": ["on_hold"]}
    changes = [{"return_id": r, "status": s, "changed_at": f"2026-01-0{i + 1}T00:00:00"} for r, f in flows.items() for i, s in enumerate(f)]
    lake = lake_of(spark, return_status_changes=changes + changes[:1] + [{"return_id": "C", "status": "approved", "changed_at": "soon"}],
                   returns=[{"return_id": "A", "order_id": "O", "return_status": s} for s in ("requested", "rejected")]
                   + [{"return_id": "B", "order_id": "O", "return_status": "received"}])
    usable = O.usable_change(F.col("return_id"), F.col("status"), F.col("changed_at"))
    kept = set_aside(lake.bronze("return_status_changes"), usable, f"{scratch}/unusable")
    got = {r.return_id: (r.statuses, r.illegal_steps, r.last_status, r.feed_agrees) for r in O.return_status_flow(kept, lake.silver("returns")).collect()}
    assert got == {"A": (flows["A"], 0, "rejected", True), "B": (flows["B"], 3, "requested", False), "C": (["requested"], 0, "requested", None)}
    assert spark.read.parquet(f"{scratch}/unusable").count() == 2


def test_support_overview_by_id_or_email(spark):
    lake = lake_of(
        spark, customers=[{"customer_id": "C1", "customer_name": "Ann", "email": "Ann@x.y"}, {"customer_id": "C2", "customer_name": "Bo", "email": "ann@x.y"}],
        orders=[{"order_id": "O1", "customer_id": "C1", "status": "delivered", "order_date": "2026-06-30T00:00:00"}],
        order_items=[{"order_item_id": "L1", "order_id": "O1", "product_id": "P", "quantity": 1, "unit_price": 1.0}],
        products=[{"product_id": "P", "return_window_days": "30"}],
        invoices=[{"invoice_id": f"I{n}", "order_id": "O1", "due_date": "2026-07-01"} for n in (1, 2)],
        payments=[payment(1, "I1", "completed"), payment(2, "I2", "pending")],
        returns=[{"return_id": r, "order_id": "O1", "customer_id": "C1", "return_status": s}
                 for r, s in (("R1", "requested"), ("R1", "rejected"), ("R2", "approved"))])
    requests = spark.createDataFrame([(" ANN@X.Y ",), ("C1",), ("c1",)], "request string")
    got = C.customer_support_overview(requests, lake.silver("customers"), *[lake.gold(t) for t in (
        "customer_orders", "customer_returns", "return_eligibility")])
    ann, day = ("C1", "Ann", 1, dt.datetime(2026, 6, 30), 1, 1, 1), None
    assert as_set(got) == {(" ANN@X.Y ", *ann), ("C1", *ann), (" ANN@X.Y ", "C2", "Bo", 0, day, 0, 0, 0), ("c1", None, None, 0, day, 0, 0, 0)}


def test_effects_of_a_shorter_window(spark):
    back = lambda n, day, reason, refund, product="P": {
        "return_id": f"R{n}", "order_id": "O1", "product_id": product, "return_status": "received", "return_reason": reason,
        "refund_amount": refund, "requested_at": f"2026-04-{day}T00:00:00"}
    lake = lake_of(
        spark, products=[{"product_id": "P", "category": "Toys"}, {"product_id": "P", "category": "Toys"}],
        orders=[{"order_id": "O1", "status": "delivered", "order_date": "2026-04-01T12:00:00"}],
        returns=[back(1, "11", "CHANGED_MIND", 10.1), back(2, "12", "DEFECTIVE", 20.0), back(2, "13", "DEFECTIVE", 21.0),
                 back(3, "05", "DEFECTIVE", 7.0), back(4, "30", "DEFECTIVE", 7.0, "unknown")])
    proposals = spark.createDataFrame([("Toys", 10, 15), ("Books", 10, 15)],
                                      "product_category string, proposed_return_window_days int, proposed_restocking_fee_pct int")
    run = lambda month: {r.product_category: (r.estimated_return_reduction_pct, r.estimated_cost_savings) for r in A.proposal_effects(
        proposals, lake.silver("returns"), lake.silver("orders"), lake.silver("products"), dt.datetime(2026, month, 1)).collect()}
    # One of three returns came after ten days (21.00); the changed mind would have paid 1.515.
    assert run(5) == {"Toys": (Decimal("33.33"), Decimal("22.52")), "Books": (None, Decimal(0))}
    assert run(4) == {"Toys": (None, Decimal(0)), "Books": (None, Decimal(0))}


def test_products_returned_under_one_id_are_requests_of_their_own(spark):
    back = lambda order, product, time: {"return_id": "R1", "order_id": order, "product_id": product, "return_status": "received",
                                         "requested_at": f"2026-04-{time}:00:00"}
    lake = lake_of(
        spark, products=[{"product_id": p, "category": "Toys", "return_window_days": "10"} for p in ("P", "Q")],
        orders=[{"order_id": o, "status": "delivered", "order_date": f"2026-04-0{d}T12:00:00"} for o, d in (("O1", 1), ("O2", 2))],
        returns=[back("O1", "P", "10T01"), back("O1", "P", "10T05"), back("O1", "Q", "10T01"), back("O2", "P", "04T01")])
    # 9, 9 and 2 days; the request sent twice on one day counts once.
    got = I.deadline_clustering(lake.silver("returns"), lake.silver("orders"), lake.silver("products"))
    assert as_set(got) == {("Toys", 1, 6.7, 66.67)}
