"""Alerts for invoices that weren't paid by their due date, from the live feeds.

Each triggered run reads only files it hasn't seen. Three streams clean the invoices,
payments and orders feeds and keep the few columns that decide about an alert. Files may
land in any order and years late, so nothing is decided by a watermark: once the streams
have caught up, the kept facts of every invoice are weighed anew, and an invoice that has
no alert yet gets one. File sinks commit each batch once, and an alert is recorded only
where none is, so a run started again after a failure neither loses nor repeats one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.conform import conform, schema_of
from shoplake.plans.silver import silver
from shoplake.session import ensure_utc
from shoplake.sources.feeds import FEEDS
from shoplake.streaming.ingest import MAX_FILES_PER_TRIGGER, feed_stream

_c = F.col

ALERT_COLUMNS = "invoice_id STRING, customer_id STRING, due_date DATE, amount_due DECIMAL(12,2)"
SENT_COLUMNS = f"{ALERT_COLUMNS}, alerted_on DATE"
FACT_COLUMNS = {
    "invoices": "invoice_id STRING, order_id STRING, customer_id STRING, due_date DATE, total DECIMAL(12,2)",
    "payments": "invoice_id STRING, paid_on DATE",
    "orders": "order_id STRING",
}


def alert_facts(feed: str, bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """What the rows of a feed say about alerts: invoices with their terms, completed payments
    with their UTC date, cancelled orders. Works on streams and on tables."""
    rows = silver(feed, bronze, as_of)
    if feed == "payments":
        rows = (rows.filter((_c("payment_status") == "completed") & _c("invoice_id").isNotNull())
                .withColumn("paid_on", F.to_date("paid_at")))
    elif feed == "orders":
        rows = rows.filter(_c("status") == "cancelled")
    return conform(rows, FACT_COLUMNS[feed])


def unpaid_invoices(invoices: DataFrame, payments: DataFrame, cancelled: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Invoices due before ``as_of`` without a completed payment up to their due date, unless one
    of their orders was cancelled.

    Rows with one invoice id are one invoice: its latest due date, greatest total and greatest
    customer id count. Invoices without a due date are never due. A completed payment without a
    readable time counts as made in time."""
    due = (invoices.groupBy("invoice_id").agg(F.max("customer_id").alias("customer_id"), F.max("due_date").alias("due_date"),
                                              F.max("total").alias("amount_due"))
           .filter(_c("due_date") < F.lit(as_of.date())))
    paid = payments.groupBy("invoice_id").agg(F.min("paid_on").alias("paid_on"),
                                              F.bool_or(_c("paid_on").isNull()).alias("undated"))
    void = invoices.join(cancelled.distinct(), "order_id", "left_semi").select("invoice_id").distinct()
    in_time = _c("undated") | (_c("paid_on") <= _c("due_date"))
    late = due.join(paid, "invoice_id", "left").filter(~F.coalesce(in_time, F.lit(False)))
    return conform(late.join(void, "invoice_id", "left_anti"), ALERT_COLUMNS)


def sent_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every alert given so far, with the date of the run that gave it; empty before the first run."""
    schema = schema_of(SENT_COLUMNS)
    try:
        return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/alerts")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def watch_unpaid_invoices(spark: SparkSession, landing_root: str, root: str, as_of: dt.datetime,
                          max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """One triggered run over the files below ``landing_root``: record new alerts under ``root`` and
    return all invoices that are unpaid by what has landed so far.

    The result is the same in whatever order and however late the files land. Alerts stay
    recorded (:func:`sent_alerts`) when a payment made in time lands after them; the invoice
    then only leaves the result."""
    ensure_utc(spark)
    root = root.rstrip("/")
    streams = {}
    for feed in FACT_COLUMNS:
        rows = feed_stream(spark, f"{landing_root.rstrip('/')}/landing/{feed}", FEEDS[feed], max_files_per_trigger)
        streams[feed] = (alert_facts(feed, rows, as_of).writeStream.format("parquet").outputMode("append")
                         .option("checkpointLocation", f"{root}/_checkpoints/{feed}")
                         .trigger(availableNow=True).start(f"{root}/facts/{feed}"))
    for stream in streams.values():
        stream.awaitTermination()
    facts = [spark.read.schema(schema_of(columns)).parquet(f"{root}/facts/{feed}") for feed, columns in FACT_COLUMNS.items()]
    # Stored, so that the alerts and the result come from one computation.
    path = f"{root}/unpaid/run-{uuid.uuid4().hex[:12]}"
    unpaid_invoices(*facts, as_of).write.parquet(path)
    unpaid = spark.read.schema(schema_of(ALERT_COLUMNS)).parquet(path)
    new = unpaid.join(sent_alerts(spark, root).select("invoice_id"), "invoice_id", "left_anti")
    conform(new.withColumn("alerted_on", F.lit(as_of.date())), SENT_COLUMNS).write.mode("append").parquet(f"{root}/alerts")
    return unpaid
