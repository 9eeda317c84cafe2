"""Prices, keeping times, percentiles, the metrics cube, return risk and guest matching, on rows
made up for these tests."""

import datetime as dt
import itertools
import random
from collections import defaultdict
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.plans import guests, metrics, processing_times, purchases, return_risk
from tests.builders import AS_OF
from tests.test_reports import as_set, lake_of


def test_lines_meet_the_price_of_their_time(spark):
    day = lambda d: dt.datetime(2026, 3, d)
    entry = lambda d, price, file="a", **more: {"product_id": "P", "price": price, "file_mod_time": day(d), "source_file": file, **more}
    lake = lake_of(
        spark, products=[entry(2, "10.00"), entry(5, "12"), entry(5, "13", "b"), entry(9, "N/A"), entry(12, "99", product_id=None)],
        orders=[{"order_id": f"O{d}", "status": "placed", "order_date": f"2026-03-{d:02}T00:00:00"} for d in (1, 2, 6, 10)]
        + [{"order_id": "O6", "status": "shipped", "order_date": "2026-03-20T00:00:00"}],
        order_items=[{"order_item_id": f"L{d}", "order_id": f"O{d}", "product_id": "P", "unit_price": 12.5} for d in (1, 2, 6, 10, 30)]
        + [{"order_item_id": "L0", "order_id": "O2", "unit_price": 1.0}])
    got = purchases.price_at_order(lake.silver("order_items"), lake.silver("orders"), lake.bronze("products"))
    assert {(r.order_item_id, r.catalog_price, r.price_difference) for r in got.collect()} == {
        ("L1", None, None), ("L2", Decimal("10.00"), Decimal("2.50")), ("L6", Decimal("13.00"), Decimal("-0.50")),
        ("L10", None, None), ("L30", None, None), ("L0", None, None)}


def test_recent_purchases_count_only_while_they_are_watched(spark):
    # Bought on June 1 (returned after 10 days), June 2 (kept), June 30 (watched for two days) and,
    # by an order that was never sent, June 1.
    orders = [("O1", "delivered", "06-01"), ("O2", "delivered", "06-02"), ("O3", "shipped", "06-30"), ("O4", "placed", "06-01")]
    lake = lake_of(
        spark, products=[{"product_id": "P", "category": "Toys"}, {"product_id": "P", "category": "Toys"}],
        orders=[{"order_id": o, "status": s, "order_date": f"2026-{d}T09:00:00"} for o, s, d in orders],
        order_items=[{"order_item_id": f"L{n}{i}", "order_id": f"O{n}", "product_id": "P"} for n in (1, 2, 3, 4) for i in (1, 2)],
        returns=[{"return_id": f"R{line}", "order_item_id": line, "order_id": "O1", "return_status": "rejected", "requested_at": f"2026-{d}T00:00:00"}
                 for line, d in (("L11", "06-11"), ("L11", "06-20"), ("L31", "06-29"))])
    got = purchases.time_to_return(*[lake.silver(t) for t in ("orders", "order_items", "products", "returns")], AS_OF)
    rows = sorted(tuple(r) for r in got.collect())
    assert [r[:4] for r in rows] == [("Toys", 0, 6, 1), ("Toys", 10, 4, 1)]
    assert [round(r[4], 9) for r in rows] == [round(5 / 6, 9), round(5 / 6 * 3 / 4, 9)]


def test_percentiles_come_from_monthly_counts(spark):
    start = dt.datetime(2026, 1, 1)
    rows = [(f"R{i}", start + dt.timedelta(days=i % 150), float(i % 97)) for i in range(3000)]
    returns = spark.createDataFrame(rows + rows[:50] + [("X", None, 5.0), ("Y", start, None)], "return_id string, completed_at timestamp, days_in_process double")
    got = {(r.period, r.period_start): r for r in processing_times.percentiles(processing_times.monthly_summaries(returns)).collect()}
    assert len(got) == 5 + 2 + 1
    for (period, begin), row in got.items():
        months = {"month": 1, "quarter": 3, "all": 12}[period]
        first = begin.month if begin else 1
        days = [d for _, done, d in rows if first <= done.month < first + months]
        assert row.returns == len(days)
        for share, value in ((.5, row.median_days), (.9, row.p90_days), (.99, row.p99_days)):
            assert sum(d < value for d in days) <= share * len(days) <= sum(d <= value for d in days)


def test_cube_counts_orders_and_customers_once_per_cell(spark):
    rng = random.Random(2)
    day = lambda m: dt.datetime(2026, m, 5)
    rows = [(f"O{rng.randint(1, 25)}", rng.choice(["C1", "C2", "C3", None]), day(rng.randint(1, 2)), rng.choice(["web", None]), "placed",
             rng.choice(["gold", "basic"]), rng.choice(["card", None]), "completed", rng.choice([Decimal("1.50"), None]), rng.choice([1, None]),
             rng.choice([True, False, None])) for _ in range(40)]
    names = ["order_id", "customer_id", "order_date", "order_channel", "order_status", "loyalty_tier", "payment_method", "payment_status",
             "order_total", "item_count", "is_overdue"]
    table = spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in zip(names, ["string"] * 2 + ["timestamp"] + ["string"] * 5 + [
        "decimal(12,2)", "int", "boolean"])))
    want = set()
    for chosen in itertools.chain(*[itertools.combinations(range(6), n) for n in range(7)]):
        cells = defaultdict(list)
        for row in rows:
            values = (row[2].replace(day=1), *row[3:8])
            cells[tuple(v if i in chosen else None for i, v in enumerate(values))].append(row)
        by = ",".join(metrics.CUBE_DIMENSIONS[i] for i in chosen)
        add = lambda values: sum(known) if (known := [v for v in values if v is not None]) else None
        for key, group in cells.items():
            want.add((by, *key, len({r[0] for r in group}), add(r[8] for r in group), add(r[9] for r in group),
                      len({r[1] for r in group if r[1]}), len({r[0] for r in group if r[10]})))
    cube = metrics.order_metrics_cube(table)
    assert as_set(cube.drop("avg_order_value", "revenue_per_customer")) == want


def test_cube_marks_the_first_row_of_each_cell_across_batches():
    # Made-up rows: one customer with two months and two channels, split over batches.
    values = [("a", 1), ("a", 2), ("b", 1), ("b", 2), ("b", None)]
    table = pa.table({"counted": ["customers"] * 6, "key": ["C"] * 5 + ["D"], "order_month": [m for _, m in values] + [1],
                      "order_channel": [c for c, _ in values] + ["a"], **{d: pa.nulls(6, "string") for d in metrics.CUBE_DIMENSIONS[2:]}})
    first = pa.Table.from_batches(metrics._mark_first(iter(table.to_batches(max_chunksize=2))))["first"].to_pylist()
    seen = lambda subset: [mark >> subset & 1 for mark in first]
    assert (seen(0), seen(1), seen(2), seen(3)) == ([1, 0, 0, 0, 0, 1], [1, 1, 0, 0, 1, 1], [1, 0, 1, 0, 0, 1], [1] * 6)


def test_risk_of_serial_returners_is_higher(spark):
    # Customers C0 to C4 return everything, the others nothing; lines ordered in August are scored.
    rows = [(c, m, n) for c in range(40) for m in range(1, 9) for n in (1, 2)]
    lake = lake_of(
        spark, products=[{"product_id": "P", "category": "Toys"}],
        orders=[{"order_id": f"O{c}-{m}", "customer_id": f"C{c}", "status": "delivered", "order_date": f"2026-0{m}-02T00:00:00"} for c, m, n in rows if n == 1],
        order_items=[{"order_item_id": f"L{c}-{m}-{n}", "order_id": f"O{c}-{m}", "product_id": "P" if n == 1 else None} for c, m, n in rows],
        returns=[{"return_id": f"R{c}-{m}-{n}", "order_id": f"O{c}-{m}", "order_item_id": f"L{c}-{m}-{n}", "return_status": "received",
                  "requested_at": f"2026-0{m}-09T00:00:00"} for c, m, n in rows if c < 5])
    tables = [lake.silver(t) for t in ("orders", "order_items", "products", "returns")]
    period = dt.datetime(2026, 8, 1), dt.datetime(2026, 9, 1)
    scores = {r.order_item_id: r.return_probability for r in return_risk.return_risk(*tables, *period).collect()}
    assert set(scores) == {f"L{c}-8-{n}" for c in range(40) for n in (1, 2)}
    risky = {line for line in scores if int(line[1:].split("-")[0]) < 5}
    assert min(scores[line] for line in risky) > max(score for line, score in scores.items() if line not in risky)
    earlier = [*tables[:3], tables[3].filter(F.col("requested_at") < F.lit(period[0]))]
    assert {r.order_item_id: r.return_probability for r in return_risk.return_risk(*earlier, *period).collect()} == scores
    # The feeds are joined once, however often their lines are used.
    plan = return_risk.return_risk(*tables, *period)._jdf.queryExecution().executedPlan().toString()
    assert "ordered-lines" in plan and "requested_at" not in plan
    none = return_risk.return_risk(*tables[:3], tables[3].limit(0), *period)
    assert {r.return_probability for r in none.collect()} == {0.001}


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_guests_are_matched_as_by_comparing_everybody(spark):
    rng = random.Random(6)

    def typo(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(text))
            text = text[:at] + rng.choice(["", "x", "é"]) + text[at + rng.randint(0, 1):]
        return text

    word = lambda n: "".join(rng.choice("ab ") for _ in range(rng.randint(0, n))).strip()
    known = [(f"C{i}", word(9), word(14)) for i in range(60)] + [("N", None, "a"), ("M", "a", None)]
    typed = [(i, typo(n or "").upper(), typo(a or "").replace(" ", " \t ")) for i, (_, n, a) in enumerate(known * 3)] + [(900, None, "a"), (900, None, "a")]
    contacts = spark.createDataFrame(typed, "contact_id long, contact_name string, postal_address string")
    customers = spark.createDataFrame(known, "customer_id string, customer_name string, shipping_address string")
    plain = lambda text: " ".join(text.lower().split())
    want = set()
    for number, name, address in typed:
        near = [(distance(plain(name), plain(n)), distance(plain(address), plain(a)), c) for c, n, a in known if None not in (n, a, name)]
        best = min([(x + y, c) for x, y, c in near if x <= 2 and y <= 2], default=(None, None))
        want.add((number, name, address, best[1], best[0]))
    assert sum(w[3] is not None for w in want) > 60
    assert sorted(guests.guest_customer_matches(contacts, customers).collect(), key=str) == sorted(want, key=str)


def test_neighbours_of_one_surname_are_told_apart_before_their_texts_meet(spark):
    # Made-up addresses: the second is the first with two edits, the others are neighbours in its street.
    home, *others = ["4821 birch rd, ostrava falls, il 87189", "4281 birch rd, ostrava falls, il 87189",
                     "917 birch rd, ostrava falls, il 30265", "3350 birch rd, ostrava falls, il 41127"]
    table = spark.createDataFrame([(home, other) for other in others] + [("", "ab"), ("a", "bé")], "a string, b string")
    bits = F.bit_count(guests.letter_pairs(F.col("a")).bitwiseXOR(guests.letter_pairs(F.col("b"))))
    assert [row[0] <= 4 * guests.MOST_EDITS for row in table.select(bits).collect()] == [True, False, False, True, True]
    # An address between two edits needs few lookups.
    assert table.limit(1).select(F.size(guests._lookups(F.col("a"), guests.ADDRESS_CUTS))).first()[0] < 15


def test_jobs_run_on_odd_rows(spark, odd_dir):
    for job in (jobs.price_at_order_job, jobs.time_to_return_job, jobs.processing_time_percentiles_job, jobs.guest_customer_matches_job,
                jobs.return_risk_job):
        assert job(spark, odd_dir).count() > 0
