"""The four metric views over the gold tables, and the published metric queries.

Measures are never rounded. Grain caveats are kept on purpose and documented per
view: the invoice view sums header amounts over line rows, and the policy view
averages per-group rates without weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.numeric import percent
from shoplake.operators.conform import conform
from shoplake.operators.metric_view import MetricView, distinct, mean_of, sum_of

_c = F.col


def _month(col: str):
    return lambda: F.date_trunc("month", _c(col))


def _field(col: str):
    return lambda: _c(col)


def _status_in(col: str, *values: str):
    return lambda: _c(col).isin(*values)


ORDER_METRICS = MetricView(
    "order_metrics",
    dimensions={
        "customer_id": _field("customer_id"), "customer_name": _field("customer_name"),
        "loyalty_tier": _field("loyalty_tier"), "order_month": _month("order_date"),
        "order_date": lambda: F.to_date("order_date"), "order_status": _field("order_status"),
        "payment_status": _field("payment_status"), "payment_method": _field("payment_method"),
        "order_channel": _field("order_channel"),
    },
    measures={
        "total_orders": distinct("order_id"),
        "total_revenue": sum_of("order_total"),
        "avg_order_value": mean_of("order_total"),
        "total_items_sold": sum_of("item_count"),
        "unique_customers": distinct("customer_id"),
        "overdue_invoices": distinct("order_id", lambda: _c("is_overdue")),
    },
    derived={"revenue_per_customer": (("total_revenue", "unique_customers"),
                                      lambda rev, cust: (rev / F.nullif(cust, F.lit(0))).cast("double"))},
    comment="Orders, revenue, items, customers and overdue invoices over order history "
            "(a row per order and invoice, so an order with two invoices counts twice in sums)")

RETURN_METRICS = MetricView(
    "return_metrics",
    dimensions={
        "customer_id": _field("customer_id"), "customer_name": _field("customer_name"),
        "return_status": _field("return_status"), "return_reason": _field("return_reason"),
        "reason_label": _field("reason_label"), "product_category": _field("product_category"),
        "product_name": _field("product_name"), "refund_method": _field("refund_method"),
        "return_month": _month("requested_at"), "return_carrier": _field("return_carrier"),
    },
    measures={
        "total_returns": distinct("return_id"),
        "total_refund_amount": sum_of("refund_amount"),
        "avg_refund_amount": mean_of("refund_amount"),
        "avg_days_to_process": mean_of("days_in_process"),
        "returns_in_transit": distinct("return_id", _status_in("return_status", "shipped_back")),
        "pending_refunds": distinct("return_id", _status_in("return_status", "received", "shipped_back",
                                                            "approved")),
        "completed_refunds": distinct("return_id", _status_in("return_status", "refund_processed")),
        "rejected_returns": distinct("return_id", _status_in("return_status", "rejected")),
    },
    derived={"rejection_rate": (("rejected_returns", "total_returns"),
                                lambda rej, tot: percent(rej, tot, None))},
    comment="Returns, refunds, processing time and status counts over return details "
            "(a row per return and parcel event, so sums count a return once per event)")

INVOICE_METRICS = MetricView(
    "invoice_metrics",
    dimensions={
        "customer_id": _field("customer_id"), "customer_name": _field("customer_name"),
        "invoice_month": _month("invoice_date"), "invoice_date": lambda: F.to_date("invoice_date"),
        "payment_status": _field("payment_status"), "payment_method": _field("payment_method"),
        "product_category": _field("product_category"), "brand": _field("brand"),
        "order_channel": _field("order_channel"), "is_overdue": lambda: _c("is_overdue").cast("string"),
    },
    measures={
        "total_invoices": distinct("invoice_id"),
        "total_invoiced_amount": sum_of("invoice_total"),
        "total_tax_collected": sum_of("tax"),
        "total_shipping_revenue": sum_of("shipping"),
        "avg_invoice_value": mean_of("invoice_total"),
        "overdue_invoice_count": distinct("invoice_id", lambda: _c("is_overdue")),
        "total_line_items": distinct("order_item_id"),
    },
    comment="Invoiced amounts, tax, shipping and overdue invoices over invoice lines "
            "(header amounts are summed over line rows, so a 3-line invoice counts 3 times)")

POLICY_METRICS = MetricView(
    "policy_metrics",
    dimensions={
        "product_category": _field("product_category"), "brand": _field("brand"),
        "return_month": _field("return_month"), "current_return_window": _field("current_return_window"),
    },
    measures={
        "total_returns": sum_of("total_returns"),
        "total_refund_cost": sum_of("total_refund_cost"),
        "avg_return_rate": mean_of("return_rate_pct"),
        "avg_processing_days": mean_of("avg_processing_days"),
        "defective_returns": sum_of("defective_returns"),
        "changed_mind_returns": sum_of("changed_mind_returns"),
        "wrong_item_returns": sum_of("wrong_item_returns"),
        "size_fit_returns": sum_of("size_fit_returns"),
        "avg_rejection_rate": mean_of("rejection_rate_pct"),
    },
    derived={"defective_rate": (("defective_returns", "total_returns"),
                                lambda d, t: percent(d, t, None))},
    comment="Returns, refund cost, unweighted average rates and reason totals over return analysis")

ORDER_METRICS_COLUMNS = (
    "order_month TIMESTAMP, order_channel STRING, order_status STRING, total_orders BIGINT, "
    "total_revenue DECIMAL(22,2), avg_order_value DOUBLE, total_items_sold BIGINT, unique_customers BIGINT, "
    "revenue_per_customer DOUBLE, overdue_invoices BIGINT")
RETURN_METRICS_COLUMNS = (
    "return_month TIMESTAMP, product_category STRING, return_reason STRING, total_returns BIGINT, "
    "total_refund_amount DECIMAL(22,2), avg_refund_amount DOUBLE, avg_days_to_process DOUBLE, "
    "returns_in_transit BIGINT, pending_refunds BIGINT, completed_refunds BIGINT, rejected_returns BIGINT, "
    "rejection_rate DOUBLE")
INVOICE_METRICS_COLUMNS = (
    "invoice_month TIMESTAMP, product_category STRING, is_overdue STRING, total_invoices BIGINT, "
    "total_invoiced_amount DECIMAL(22,2), total_tax_collected DECIMAL(20,2), "
    "total_shipping_revenue DECIMAL(20,2), avg_invoice_value DOUBLE, overdue_invoice_count BIGINT, "
    "total_line_items BIGINT")
POLICY_METRICS_COLUMNS = (
    "product_category STRING, return_month TIMESTAMP, total_returns BIGINT, total_refund_cost DECIMAL(32,2), "
    "avg_return_rate DOUBLE, avg_processing_days DOUBLE, defective_returns BIGINT, changed_mind_returns BIGINT, "
    "wrong_item_returns BIGINT, size_fit_returns BIGINT, avg_rejection_rate DOUBLE, defective_rate DOUBLE")


def order_metrics(customer_orders: DataFrame) -> DataFrame:
    """Order metrics per order month, channel and status."""
    out = ORDER_METRICS.query(customer_orders, ["order_month", "order_channel", "order_status"])
    return conform(out, ORDER_METRICS_COLUMNS)


def return_metrics(customer_returns: DataFrame) -> DataFrame:
    """Return metrics per request month, product category and return reason."""
    out = RETURN_METRICS.query(customer_returns, ["return_month", "product_category", "return_reason"])
    return conform(out, RETURN_METRICS_COLUMNS)


HEADER_AMOUNTS = {"total_invoiced_amount": "invoice_total", "total_tax_collected": "tax",
                  "total_shipping_revenue": "shipping", "avg_invoice_value": "invoice_total"}


def invoice_metrics(invoice_details: DataFrame, invoice_grain: bool = False) -> DataFrame:
    """Invoice metrics per invoice month, product category and overdue flag (as text).

    By default header amounts are summed over line rows, as the view defines them. With
    ``invoice_grain`` each invoice's amounts count once per group: the header measures
    are taken over one row per (group, invoice) and joined back on the group."""
    dims = ["invoice_month", "product_category", "is_overdue"]
    out = INVOICE_METRICS.query(invoice_details, dims)
    if invoice_grain:
        keyed = invoice_details.select("invoice_date", "product_category", "is_overdue", "invoice_id",
                                       "invoice_total", "tax", "shipping",
                                       F.date_trunc("month", "invoice_date").alias("_month")).dropDuplicates(
            ["_month", "product_category", "is_overdue", "invoice_id", "invoice_total", "tax", "shipping"])
        headers = INVOICE_METRICS.query(keyed, dims, list(HEADER_AMOUNTS))
        cond = None
        for d in dims:
            c = out[d].eqNullSafe(headers[d])
            cond = c if cond is None else cond & c
        out = out.drop(*HEADER_AMOUNTS).join(headers, cond).select(
            *[out[d] for d in dims], *[c for c in out.columns if c not in dims and c not in HEADER_AMOUNTS],
            *[headers[m] for m in HEADER_AMOUNTS])
    return conform(out, INVOICE_METRICS_COLUMNS)


def policy_metrics(return_analysis: DataFrame) -> DataFrame:
    """Policy metrics per product category and return month."""
    out = POLICY_METRICS.query(return_analysis, ["product_category", "return_month"])
    return conform(out, POLICY_METRICS_COLUMNS)


def order_metrics_approx(customer_orders: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Monthly distinct orders and customers with HyperLogLog++ estimates (one pass, no
    per-value shuffle) and the exact revenue. ``relative_error`` is the estimator's
    relative standard deviation."""
    return conform(customer_orders.groupBy(F.date_trunc("month", "order_date").alias("order_month")).agg(
        F.approx_count_distinct("order_id", relative_error).alias("approx_orders"),
        F.approx_count_distinct("customer_id", relative_error).alias("approx_customers"),
        F.sum("order_total").alias("revenue")),
        "order_month TIMESTAMP, approx_orders BIGINT, approx_customers BIGINT, revenue DECIMAL(22,2)")


def metric_answer(view: MetricView, source: DataFrame, dimensions: list[str], measures: list[str],
                  where: Column | None = None) -> DataFrame:
    """A metric query in long form: ``dimension_1, dimension_2, measure, value``, a row per group
    and measure, so that answers of different views can be stacked. Takes up to two dimensions."""
    if len(dimensions) > 2:
        raise ValueError(f"{view.name}: at most two dimensions fit the long form, got {dimensions}")
    names = [_c(d).cast("string") for d in dimensions] + [F.lit(None).cast("string")] * (2 - len(dimensions))
    values = F.array(*[F.struct(F.lit(m).alias("measure"), _c(m).cast("double").alias("value")) for m in measures])
    return view.query(source, dimensions, measures, where).select(
        names[0].alias("dimension_1"), names[1].alias("dimension_2"), F.inline(values))


CUBE_DIMENSIONS = ["order_month", "order_channel", "order_status", "loyalty_tier", "payment_method", "payment_status"]
ORDER_METRICS_CUBE_COLUMNS = ORDER_METRICS_COLUMNS.replace(
    "order_month TIMESTAMP, order_channel STRING, order_status STRING",
    "grouped_by STRING, order_month TIMESTAMP, order_channel STRING, order_status STRING, loyalty_tier STRING, "
    "payment_method STRING, payment_status STRING")


FIGURES = ["total", "totals", "items"]


def _first_seen(rows: pa.Table) -> pa.Table:
    """``rows`` with a column ``first``, whose bit ``s`` is set where the row is the first of its key
    with its values of the dimensions in subset ``s``. Rows of one key must follow each other."""
    group = np.zeros(len(rows), "int64")
    for column in ("counted", "key"):
        group = group * (len(rows) + 1) + pc.fill_null(pc.dictionary_encode(rows[column].combine_chunks()).indices, -1).to_numpy(False) + 1
    size = np.unique(group, return_inverse=True, return_counts=True)
    several = np.flatnonzero(size[2][size[1]] > 1)
    first = np.full(len(rows), -1, "int64")
    first[several] = 0
    codes = [group[several]]
    values = [pc.fill_null(pc.dictionary_encode(rows[d].combine_chunks()).indices, -1).to_numpy(False).astype("int64")[several] + 1
              for d in CUBE_DIMENSIONS]
    for subset in range(2 ** len(CUBE_DIMENSIONS)):
        if subset:
            # The cells of a subset divide those of the subset without its last dimension.
            last = subset.bit_length() - 1
            codes.append(codes[subset - (1 << last)] * (len(rows) + 1) + values[last])
        _, at, codes[subset] = np.unique(codes[subset], return_index=True, return_inverse=True)
        first[several[at]] |= np.uint64(1 << subset).astype("int64")
    return rows.append_column("first", pa.array(first))


def _mark_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by key; the last key of a batch waits for its other rows."""
    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if waiting is None else pa.concat_tables([waiting, rows])
        if not len(rows):
            continue
        end = rows.slice(len(rows) - 1).select(["counted", "key"]).to_pylist()[0]
        same = pc.equal(rows["counted"], end["counted"])
        same = pc.and_(same, pc.is_null(rows["key"]) if end["key"] is None else pc.fill_null(pc.equal(rows["key"], end["key"]), False))
        cut = len(rows) - pc.sum(same).as_py()
        if cut:
            yield from _first_seen(rows.slice(0, cut)).combine_chunks().to_batches()
        waiting = rows.slice(cut)
    if waiting is not None and len(waiting):
        yield from _first_seen(waiting).combine_chunks().to_batches()


def order_metrics_cube(customer_orders: DataFrame) -> DataFrame:
    """The order metrics for every subset of six dimensions, the grand total included.

    ``grouped_by`` names the subset's dimensions; the others are null. Sums add up across cells, but
    distinct orders and customers don't. So each order and customer marks, among its rows, the first in
    every cell of each subset. Marks do add up: rows are summed by all six dimensions and their marks,
    and only these sums are copied to the subsets."""
    rows = customer_orders.select(
        F.date_trunc("month", "order_date").alias("order_month"), *CUBE_DIMENSIONS[1:], F.inline(F.array(
            F.struct(F.lit("orders").alias("counted"), _c("order_id").alias("key"), _c("order_total").alias("total"),
                     _c("order_total").isNotNull().cast("long").alias("totals"), _c("item_count").cast("long").alias("items")),
            *[F.struct(F.lit(counted).alias("counted"), key.alias("key"), F.lit(None).cast("decimal(12,2)").alias("total"),
                       F.lit(0).cast("long").alias("totals"), F.lit(None).cast("long").alias("items"))
              for counted, key in (("customers", _c("customer_id")), ("overdue", F.when(_c("is_overdue"), _c("order_id"))))])))
    # A key has one row per combination of values from here on, however many orders a customer placed.
    rows = rows.filter("counted = 'orders' or key is not null").groupBy("counted", "key", *CUBE_DIMENSIONS).agg(
        *[F.sum(figure).alias(figure) for figure in FIGURES])
    marked = rows.repartition("counted", "key").sortWithinPartitions("counted", "key").mapInArrow(
        _mark_first, T.StructType([*rows.schema.fields, T.StructField("first", T.LongType())]))
    sums = marked.groupBy("counted", "first", *CUBE_DIMENSIONS).agg(
        *[F.sum(figure).alias(figure) for figure in FIGURES], F.count("key").alias("keys"))
    subset = {d: F.getbit(_c("subset"), F.lit(i)) == 1 for i, d in enumerate(CUBE_DIMENSIONS)}
    cells = (sums.withColumn("subset", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(CUBE_DIMENSIONS) - 1))))
             .withColumns({d: F.when(kept, _c(d)) for d, kept in subset.items()}).groupBy("subset", *CUBE_DIMENSIONS).agg(
        *[F.sum(figure).alias(figure) for figure in FIGURES],
        *[F.sum(F.when(_c("counted") == counted, _c("keys") * F.getbit("first", _c("subset"))).otherwise(0)).alias(name)
          for counted, name in (("orders", "total_orders"), ("customers", "unique_customers"), ("overdue", "overdue_invoices"))]))
    names = F.concat_ws(",", *[F.when(kept, F.lit(d)) for d, kept in subset.items()])
    return conform(cells.withColumns({
        "grouped_by": names, "total_revenue": _c("total"), "total_items_sold": _c("items"),
        "avg_order_value": _c("total").cast("double") / F.nullif("totals", F.lit(0)),
        "revenue_per_customer": (_c("total") / F.nullif("unique_customers", F.lit(0))).cast("double")}), ORDER_METRICS_CUBE_COLUMNS)
