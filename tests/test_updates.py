"""Runs that pick up where the last one stopped: invoice alerts and daily gold updates."""

import datetime as dt
import os

import pytest
from shoplake.sources.landing import export_landing
from shoplake.sources.tables import read_feed_table
from shoplake.streaming.invoice_alerts import FACT_COLUMNS, sent_alerts, watch_unpaid_invoices
from shoplake.streaming.invoice_alerts_sql import UNPAID_INVOICE_ALERTS_SQL
from tests.builders import AS_OF, feed_table
from tests.compare import diff, duck, duck_rows, same_rows, spark_rows


def _land(spark, root, feeds, day, **rows):
    """Land one file per feed that has rows; every feed has a folder."""
    for feed in feeds:
        os.makedirs(os.path.join(root, "landing", feed), exist_ok=True)
    ends = {"customers": "csv", "products": "csv"}
    export_landing({f: feed_table(spark, f, r, f"landing/{f}/{f}_2026-01-0{day}_s00.{ends.get(f, 'json')}",
                                  dt.datetime(2026, 1, day, 1)) for f, r in rows.items()}, root)


def _invoice(i, due="2026-03-01", **more):
    return {"invoice_id": f"I{i}", "order_id": f"O{i}", "customer_id": "C1", "total": 10.0 + i, "due_date": due} | more


def _payment(i, paid_at, status="completed"):
    return {"payment_id": f"P{i}{paid_at}", "invoice_id": f"I{i}", "payment_status": status, "paid_at": paid_at}


def test_alerts_for_invoices_unpaid_on_their_due_date(spark, scratch):
    _land(spark, scratch, FACT_COLUMNS, 1,
          invoices=[_invoice(1), _invoice(2), _invoice(3), _invoice(4), _invoice(5), _invoice(6, due="2026-07-02"),
                    _invoice(7, due=None), _invoice(8), _invoice(8, due="2026-04-01", total=None, customer_id="C2")],
          payments=[_payment(1, "2026-03-01T23:59:59"), _payment(2, "2026-03-02T00:00:00"),
                    _payment(3, "2026-02-01T00:00:00", "failed"), _payment(4, None)],
          orders=[{"order_id": "O5", "status": "delivered"}, {"order_id": "O5", "status": "cancelled"}])
    got = {tuple(r) for r in watch_unpaid_invoices(spark, scratch, f"{scratch}/watch", AS_OF).collect()}
    assert {(r[0], r[1], str(r[2]), float(r[3])) for r in got} == {
        ("I2", "C1", "2026-03-01", 12.0), ("I3", "C1", "2026-03-01", 13.0), ("I8", "C2", "2026-04-01", 18.0)}


def test_an_alert_is_given_once_and_late_files_correct_the_result(spark, scratch):
    watch = f"{scratch}/watch"
    _land(spark, scratch, FACT_COLUMNS, 1, invoices=[_invoice(1), _invoice(2)])
    assert watch_unpaid_invoices(spark, scratch, watch, AS_OF).count() == 2
    assert watch_unpaid_invoices(spark, scratch, watch, AS_OF).count() == 2
    assert sent_alerts(spark, watch).count() == 2
    _land(spark, scratch, FACT_COLUMNS, 2, invoices=[_invoice(3)], payments=[_payment(1, "2026-02-01T00:00:00")])
    assert {r.invoice_id for r in watch_unpaid_invoices(spark, scratch, watch, AS_OF).collect()} == {"I2", "I3"}
    assert sorted(r.invoice_id for r in sent_alerts(spark, watch).collect()) == ["I1", "I2", "I3"]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_alerts_equal_their_sql(spark, scratch, request, tables):
    tables = request.getfixturevalue(tables)
    export_landing({f: read_feed_table(spark, tables, f) for f in FACT_COLUMNS}, scratch)
    got = spark_rows(watch_unpaid_invoices(spark, scratch, f"{scratch}/watch", AS_OF))
    want = duck_rows(duck(tables), UNPAID_INVOICE_ALERTS_SQL)
    assert got and same_rows(got, want), diff(got, want)
