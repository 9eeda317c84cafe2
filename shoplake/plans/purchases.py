"""What became of single purchases: the price charged, and how soon goods come back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.parse import money
from shoplake.operators.conform import conform
from shoplake.plans.policy import SOLD_STATUSES

_c = F.col


def price_at_order(items: DataFrame, orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every order line with the catalog price that was valid when its order was placed.

    ``catalog`` is the bronze products table: each row is valid from the time its file landed
    until a later row of the product. A row whose price cannot be read is valid too, and gives
    no price. The entries of a product, one for each time it was sent, travel as one list, so
    the lines are joined to the catalog once and never sorted by time."""
    entry = F.struct("file_mod_time", "source_file", money(_c("price"), 10, 2).alias("price"))
    entries = (catalog.filter(_c("product_id").isNotNull()).groupBy("product_id", "file_mod_time").agg(F.max(entry).alias("entry"))
               .groupBy("product_id").agg(F.collect_list("entry").alias("entries")))
    placed = orders.groupBy("order_id").agg(F.min("order_date").alias("order_date"))
    valid = F.array_max(F.filter("entries", lambda e: e["file_mod_time"] <= _c("order_date")))
    lines = (items.select("order_item_id", "order_id", "product_id", "unit_price").join(placed, "order_id", "left")
             .join(entries, "product_id", "left").withColumn("catalog_price", valid["price"]))
    return conform(lines.withColumn("price_difference", _c("unit_price") - _c("catalog_price")),
                   "order_item_id STRING, order_id STRING, product_id STRING, order_date TIMESTAMP, unit_price DECIMAL(10,2), "
                   "catalog_price DECIMAL(10,2), price_difference DECIMAL(11,2)")


def time_to_return(orders: DataFrame, items: DataFrame, products: DataFrame, returns: DataFrame,
                   as_of: dt.datetime) -> DataFrame:
    """Per category and day after ordering, the share of purchases that have not been returned
    by then, as a product-limit estimate: purchases that may still come back count as watched
    up to ``as_of`` only, so recent orders do not make the share look better than it is.

    One row per day on which something came back; ``at_risk`` are the purchases not returned and
    still watched at the start of that day."""
    categories = products.filter(_c("category").isNotNull()).select("product_id", "category").distinct()
    sold = orders.groupBy("order_id").agg(F.min("order_date").alias("bought"), F.bool_or(_c("status").isin(*SOLD_STATUSES)).alias("sold"))
    back = returns.filter(_c("order_item_id").isNotNull()).groupBy("order_item_id").agg(F.min("requested_at").alias("requested"))
    purchases = (items.select("order_item_id", "order_id", "product_id").join(categories, "product_id")
                 .select("order_item_id", "order_id", "category").distinct()
                 .join(sold.filter(_c("sold") & _c("bought").isNotNull()), "order_id").join(back, "order_item_id", "left"))
    last_day = F.coalesce(F.to_date("requested"), F.lit(as_of.date()))
    ends = purchases.groupBy("category", F.greatest(F.datediff(last_day, F.to_date("bought")), F.lit(0)).alias("day")).agg(
        F.count("requested").alias("returned"), F.count("*").alias("ended"))
    by_day = Window.partitionBy("category").orderBy("day")
    at_risk = ends.withColumn("at_risk", F.sum("ended").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    kept = F.product(1 - _c("returned") / _c("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return conform(at_risk.filter("returned > 0").withColumn("kept_share", kept),
                   "category STRING, day INT, at_risk BIGINT, returned BIGINT, kept_share DOUBLE")
