"""Operations views: delivery times, the flow of returns, and how late the feeds land."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.numeric import percent
from shoplake.functions.parse import utc_timestamp
from shoplake.functions.text import RETURN_STATUSES
from shoplake.operators.conform import conform
from shoplake.operators.latest import latest_per_key

_c = F.col

# Event-time column of each timed feed, as landed text.
EVENT_TIME = {"orders": "order_date", "invoices": "invoice_date", "payments": "paid_at", "returns": "requested_at",
              "shipping_tracking": "last_update"}
LATE_AFTER_SECONDS = 86_400


def newest_parcel_events(shipping: DataFrame) -> DataFrame:
    """One row per parcel: its newest tracking event (latest update, NULL last), as an
    aggregate so a parcel with many events stays a map-side combine."""
    rows = shipping.filter(_c("tracking_id").isNotNull())
    return latest_per_key(rows, ["tracking_id"],
                          ["last_update", "status", "is_delayed", "carrier", "estimated_delivery", "return_id",
                           "order_id", "tracking_number"],
                          payload=["carrier", "return_id", "status", "is_delayed"])


def carrier_delay_rates(shipping: DataFrame) -> DataFrame:
    """Per carrier and parcel kind (outbound or return): parcels, parcels whose newest
    event is delayed, their share, and parcels delivered."""
    newest = newest_parcel_events(shipping).withColumn(
        "parcel_kind", F.when(_c("return_id").isNull(), F.lit("outbound")).otherwise(F.lit("return")))
    g = newest.groupBy("carrier", "parcel_kind").agg(
        F.count(F.lit(1)).alias("parcels"), F.count_if("is_delayed").alias("delayed_parcels"),
        F.count_if(_c("status") == "delivered").alias("delivered_parcels"))
    out = g.withColumn("delayed_pct", percent(_c("delayed_parcels"), _c("parcels")))
    return conform(out, "carrier STRING, parcel_kind STRING, parcels BIGINT, delayed_parcels BIGINT, "
                        "delayed_pct DOUBLE, delivered_parcels BIGINT")


def late_landing_report(bronze: dict[str, DataFrame]) -> DataFrame:
    """Per timed feed and landing month: landed rows, rows with a readable event time,
    rows that landed more than a day after their event, their share and the longest
    delay in whole days. Sizes how far back a refresh must look for late files."""
    out = None
    for feed, col in EVENT_TIME.items():
        df = bronze[feed].select(F.lit(feed).alias("feed"), "file_mod_time",
                                 utc_timestamp(_c(col)).alias("event_at"))
        delay = F.unix_seconds("file_mod_time") - F.unix_seconds("event_at")
        g = df.groupBy("feed", F.date_trunc("month", "file_mod_time").alias("landing_month")).agg(
            F.count(F.lit(1)).alias("rows"), F.count("event_at").alias("timed_rows"),
            F.count_if(delay > LATE_AFTER_SECONDS).alias("late_rows"),
            F.max(F.floor(delay / 86_400)).cast("int").alias("max_delay_days"))
        out = g if out is None else out.unionByName(g)
    out = out.withColumn("late_pct", percent(_c("late_rows"), _c("timed_rows")))
    return conform(out, "feed STRING, landing_month TIMESTAMP, rows BIGINT, timed_rows BIGINT, late_rows BIGINT, "
                        "late_pct DOUBLE, max_delay_days INT")


def delivery_times(dispatches: DataFrame, shipping: DataFrame, orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Per parcel kind, carrier and dispatch month: parcels, mean days until dispatch and in
    transit, and the share delivered by the promised date. Counts parcels that were both
    dispatched and delivered; outbound ones start with their order, others with the request."""
    parcel = ["tracking_id", "carrier"]
    facts = ["delivered", "promised", "is_return", "ordered", "requested"]
    missing = {"delivered": "timestamp", "promised": "date", "is_return": "boolean", "ordered": "timestamp",
               "requested": "timestamp"}

    def known(df: DataFrame, **columns) -> DataFrame:
        return df.select(*parcel, *[columns.get(n, F.lit(None).cast(missing[n])).alias(n) for n in facts])

    # Orders and requests meet only the events that name them, and everything is then reduced
    # per parcel at once: outbound events have no return id and never shuffle by it.
    events = known(shipping, delivered=F.when(_c("status") == "delivered", _c("last_update")),
                   promised=_c("estimated_delivery"), is_return=_c("return_id").isNotNull())
    ordered = known(shipping.select(*parcel, "order_id").join(orders.select("order_id", "order_date"), "order_id"),
                    ordered=_c("order_date"))
    requested = known(shipping.select(*parcel, "return_id").join(returns.select("return_id", "requested_at"), "return_id"),
                      requested=_c("requested_at"))
    parcels = events.unionAll(ordered).unionAll(requested).groupBy(*parcel).agg(
        F.min("delivered").alias("delivered"), F.max("promised").alias("promised"), F.bool_or("is_return").alias("is_return"),
        F.min("ordered").alias("ordered"), F.min("requested").alias("requested")).filter("delivered IS NOT NULL")
    left = (dispatches.select("tracking_id", utc_timestamp(_c("dispatched_at")).alias("at"))
            .filter(_c("tracking_id").isNotNull() & _c("at").isNotNull())
            .groupBy("tracking_id").agg(F.min("at").alias("dispatched")))
    start = F.when(_c("is_return"), _c("requested")).otherwise(_c("ordered"))
    days = lambda a, b: F.datediff(F.to_date(b), F.to_date(a))
    out = parcels.join(left, "tracking_id").groupBy(
        F.when(_c("is_return"), "return").otherwise("outbound").alias("parcel_kind"), "carrier",
        F.date_trunc("month", "dispatched").alias("dispatch_month")).agg(
        F.count("*").alias("parcels"), F.avg(days(start, _c("dispatched"))).alias("avg_days_to_dispatch"),
        F.avg(days(_c("dispatched"), _c("delivered"))).alias("avg_transit_days"),
        percent(F.count_if(F.to_date("delivered") <= _c("promised")), F.count("promised"), None).alias("on_time_pct"))
    return conform(out, "parcel_kind STRING, carrier STRING, dispatch_month TIMESTAMP, parcels BIGINT, "
                        "avg_days_to_dispatch DOUBLE, avg_transit_days DOUBLE, on_time_pct DOUBLE")


def usable_change(return_id: Column, status: Column, changed_at: Column) -> Column:
    """True for a status change with a return, a known status and a readable time."""
    return return_id.isNotNull() & status.isin(*RETURN_STATUSES) & utc_timestamp(changed_at).isNotNull()


def return_status_flow(changes: DataFrame, returns: DataFrame) -> DataFrame:
    """Per return: its statuses in order of time, steps that the return process does not allow,
    the last status, and whether the returns feed agrees with it.

    A return starts as requested and moves one status at a time, or to rejected, until it is
    refunded or rejected. ``changes`` holds usable rows only; repeated ones count once."""
    order = F.array(*[F.lit(s) for s in RETURN_STATUSES])
    received, rejected = RETURN_STATUSES.index("received") + 1, RETURN_STATUSES.index("rejected") + 1
    step = F.struct(utc_timestamp(_c("changed_at")).alias("at"), F.array_position(order, _c("status")).alias("place"), "status")
    flow = changes.groupBy("return_id").agg(F.sort_array(F.collect_set(step)).alias("steps"))
    places = _c("steps.place")
    allowed = lambda a, b: (a <= received) & ((b == a + 1) | (b == rejected))
    moves = F.zip_with(F.slice(places, F.lit(1), F.size(places) - 1), F.slice(places, F.lit(2), F.size(places) - 1), allowed)
    illegal = F.size(F.filter(moves, lambda ok: ~ok)) + (places[0] != 1).cast("int")
    feed = returns.groupBy("return_id").agg(F.collect_set("return_status").alias("in_feed"))
    last = F.element_at("steps", -1)
    out = flow.join(feed, "return_id", "left").select(
        "return_id", _c("steps.status").alias("statuses"), illegal.alias("illegal_steps"), last["status"].alias("last_status"),
        last["at"].alias("last_changed_at"), F.array_contains("in_feed", last["status"]).alias("feed_agrees"))
    return conform(out, "return_id STRING, statuses ARRAY<STRING>, illegal_steps BIGINT, last_status STRING, "
                        "last_changed_at TIMESTAMP, feed_agrees BOOLEAN")
