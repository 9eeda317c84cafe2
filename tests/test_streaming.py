"""Landing files and file-stream ingestion: round trip, reruns, late files, restart."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F
from shoplake.sources.bronze import bronze_from_table, type_json_lines
from shoplake.sources.feeds import FEEDS
from shoplake.sources.landing import _file_number, export_landing
from shoplake.streaming.ingest import ingest_feeds, start_feed
from tests.builders import feed_table
from tests.compare import same_rows, spark_rows

DAY1, DAY2 = dt.datetime(2026, 1, 1, 1, 7, 37), dt.datetime(2026, 1, 2, 1, 7, 37)


def _customers(spark):
    rows = [
        # Padding, accents, a comma and a quote must survive the CSV round trip.
        {"customer_id": "C1", "customer_name": "  Darén, \"Jr\"  ", "email": " A@X.COM ", "signup_date": "2025-01-02",
         "source_file": "landing/customers/customers_2026-01-01_s00.csv", "file_mod_time": DAY1},
        {"customer_id": "C2", "customer_name": None, "email": "b@x.y", "signup_date": "03/15/2025",
         "source_file": "landing/customers/customers_2026-01-01_s00.csv", "file_mod_time": DAY1},
        {"customer_id": "C1", "customer_name": "Darén", "email": "a@x.com", "signup_date": None,
         "source_file": "landing/customers/customers_2026-01-02_s00.csv", "file_mod_time": DAY2},
        {"customer_id": "C1", "customer_name": "Darén", "email": "a@x.com", "signup_date": None,
         "source_file": "landing/customers/customers_2026-01-02_s00.csv", "file_mod_time": DAY2},
    ]
    return feed_table(spark, "customers", rows)


def _orders(spark, days=4):
    rows = []
    for d in range(days):
        mod = dt.datetime(2026, 1, 1 + d, 1, 1, 2)
        for i in range(3):
            rows.append({"order_id": f"O{d}{i}", "status": "delivered" if i else None, "total_amount": 10.0 + i,
                         "quantity": None, "order_date": f"2026-01-0{1 + d}T10:00:00",
                         "source_file": f"landing/orders/orders_2026-01-0{1 + d}_s00.json", "file_mod_time": mod})
    return feed_table(spark, "orders", rows)


def _bronze_view(df):
    """Bronze rows without the run-dependent columns, landing name relative."""
    return df.withColumn("source_file", F.regexp_extract("source_file", r"(landing/.*)$", 1)).drop("ingested_at")


def test_landing_round_trip_keeps_names_times_and_rows(spark, scratch):
    tables = {"customers": _customers(spark), "orders": _orders(spark)}
    summary = {r.feed: r for r in export_landing(tables, scratch).collect()}
    assert (summary["customers"].files, summary["customers"].lines) == (2, 4)
    assert (summary["orders"].files, summary["orders"].lines) == (4, 12)
    path = os.path.join(scratch, "landing/customers/customers_2026-01-02_s00.csv")
    assert os.path.isfile(path)
    assert dt.datetime.fromtimestamp(os.path.getmtime(path), dt.timezone.utc).replace(tzinfo=None) == DAY2
    with open(path, encoding="utf-8") as f:
        assert f.readline().startswith("customer_id,customer_name,email")
    back = spark.read.schema(FEEDS["customers"].text_schema).option("header", "true").option("escape", '"').csv(
        os.path.join(scratch, "landing/customers"))
    want = tables["customers"].select(*FEEDS["customers"].column_names)
    assert spark_rows(back) == spark_rows(want)


def test_stream_bronze_equals_batch_bronze(spark, scratch):
    tables = {"customers": _customers(spark), "orders": _orders(spark)}
    export_landing(tables, scratch)
    runs = ingest_feeds(spark, scratch, f"{scratch}/bronze", f"{scratch}/cp", feeds=list(tables))
    for name, table in tables.items():
        streamed = _bronze_view(spark.read.parquet(runs[name].output))
        batch = _bronze_view(bronze_from_table(table, FEEDS[name]))
        assert streamed.columns == batch.columns
        assert same_rows(spark_rows(streamed), spark_rows(batch)), name
    rescued = spark.read.parquet(runs["customers"].output).filter("customer_id = 'C2'").first()._rescued_data
    assert rescued == '{"signup_date":"03/15/2025"}'


def test_gzipped_landing_files_give_the_same_bronze_rows(spark, scratch):
    tables = {"customers": _customers(spark), "orders": _orders(spark)}
    export_landing(tables, scratch, gzipped=True)
    with open(os.path.join(scratch, "landing/customers/customers_2026-01-02_s00.csv.gz"), "rb") as f:
        assert f.read(2) == b"\x1f\x8b"
    runs = ingest_feeds(spark, scratch, f"{scratch}/bronze", f"{scratch}/cp", feeds=list(tables))
    for name, table in tables.items():
        streamed = _bronze_view(spark.read.parquet(runs[name].output)).withColumn(
            "source_file", F.regexp_replace("source_file", r"\.gz$", ""))
        assert same_rows(spark_rows(streamed), spark_rows(_bronze_view(bronze_from_table(table, FEEDS[name])))), name


def test_rerun_adds_only_new_files(spark, scratch):
    orders = _orders(spark, days=4)
    first = orders.filter(F.col("file_mod_time") < F.lit("2026-01-03").cast("timestamp"))
    export_landing({"orders": first}, scratch)
    out = f"{scratch}/bronze/orders"
    ingest_feeds(spark, scratch, f"{scratch}/bronze", f"{scratch}/cp", feeds=["orders"])
    assert spark.read.parquet(out).count() == 6
    ingest_feeds(spark, scratch, f"{scratch}/bronze", f"{scratch}/cp", feeds=["orders"])
    assert spark.read.parquet(out).count() == 6
    export_landing({"orders": orders.filter(F.col("file_mod_time") >= F.lit("2026-01-03").cast("timestamp"))},
                   scratch)
    ingest_feeds(spark, scratch, f"{scratch}/bronze", f"{scratch}/cp", feeds=["orders"])
    assert spark_rows(_bronze_view(spark.read.parquet(out))) == spark_rows(
        _bronze_view(bronze_from_table(orders, FEEDS["orders"])))


def test_restart_after_a_stop_neither_loses_nor_repeats_files(spark, scratch):
    orders = _orders(spark, days=6)
    export_landing({"orders": orders}, scratch)
    folder, out, cp = f"{scratch}/landing/orders", f"{scratch}/bronze/orders", f"{scratch}/cp/orders"
    first = start_feed(spark, folder, "orders", out, cp, max_files_per_trigger=1)
    while first.query.isActive and not first.query.recentProgress:
        time.sleep(0.05)
    first.query.stop()
    start_feed(spark, folder, "orders", out, cp).query.awaitTermination()
    counts = spark.read.parquet(out).groupBy("source_file").count().collect()
    assert len(counts) == 6 and all(r["count"] == 3 for r in counts)


def test_blank_json_lines_are_not_records(spark, scratch):
    import os
    from shoplake.streaming.ingest import ingest_json
    folder = os.path.join(scratch, "landing", "orders")
    os.makedirs(folder)
    with open(os.path.join(folder, "orders_2026-01-01_s00.json"), "w", encoding="utf-8") as f:
        f.write('{"order_id": "O1", "total_amount": 5}\n\n   \n{"order_id": "O2", "total_amount": "five"}\n')
    q = ingest_json(spark, folder, "orders").writeStream.format("memory").queryName("blank_lines_orders") \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    rows = {r.order_id: r for r in spark.table("blank_lines_orders").collect()}
    assert set(rows) == {"O1", "O2"}
    assert rows["O1"].total_amount == 5.0 and rows["O2"].total_amount is None
    assert rows["O2"]._rescued_data == '{"total_amount":"five"}'


def test_only_lines_with_something_to_rescue_are_read_key_by_key(spark):
    # Lines made up for this test, some of them broken on purpose.
    lines = {
        '{"order_id":"O1","total_amount":5.5}': ("O1", 5.5, None),
        '{ "total_amount" : 5.5, "order_id" : "O1" }': ("O1", 5.5, None),
        '{"order_id":"O1","total_amount":null}': ("O1", None, None),
        '{"order_id":"O1","total_amount":"five"}': ("O1", None, '{"total_amount":"five"}'),
        '{"order_id":"O1","colour":"red"}': ("O1", None, '{"colour":"red"}'),
        '{"order_id":"O1","total_amount":"five","colour":null}': ("O1", None, '{"colour":null,"total_amount":"five"}'),
        '{}': (None, None, None),
        'no object': (None, None, '{"_line":"no object"}'),
        '[1]': (None, None, '{"_line":"[1]"}'),
    }
    typed = type_json_lines(spark.createDataFrame([(line,) for line in lines], "value STRING"), FEEDS["orders"])
    got = [(r.order_id, r.total_amount, r._rescued_data) for r in typed.collect()]
    assert got == list(lines.values())
    plan = typed._jdf.queryExecution().executedPlan().toString()
    assert "from_json(MapType(StringType,StringType,true), CASE WHEN" in plan


def test_colons_in_texts_hide_no_unknown_key(spark):
    # Lines made up for this test.
    lines = {
        '{"order_date":"2026-01-01T10:00:00","order_id":"O:1"}': ("O:1", None),
        '{"order_date":"2026-01-01T10:00:00","order_id":"O1","colour":"red"}': ("O1", '{"colour":"red"}'),
        '{"order_id":"O\\u003a1"}': ("O:1", None),
        '{"order_id":"O\\u003A1","colour":"red"}': ("O:1", '{"colour":"red"}'),
        '{"order_id":{"a":1},"colour":"red"}': ('{"a":1}', '{"colour":"red"}'),
    }
    typed = type_json_lines(spark.createDataFrame([(line,) for line in lines], "value STRING"), FEEDS["orders"])
    assert [(r.order_id, r._rescued_data) for r in typed.collect()] == list(lines.values())
    # A line is parsed once, not a second time to list its keys.
    assert "json_object_keys" not in typed._jdf.queryExecution().executedPlan().toString()


def test_landing_names_with_equal_hashes_stay_apart(spark):
    files = spark.createDataFrame([("landing/orders/a.json",), ("landing/orders/b.json",)], "source_file STRING")
    number = _file_number(files, lambda seed, name: F.when(seed > 1, F.xxhash64(seed, name)).otherwise(F.lit(7)))
    assert files.select(number).distinct().count() == 2
