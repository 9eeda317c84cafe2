"""How likely each newly ordered line is to be returned.

A logistic regression weighs what the past says about the line: the return rates of its
product, its category and its customer, each drawn towards the overall rate while there are few
lines to go by. The model is fitted on orders whose outcome is known by then, with rates taken
from the time before them, as they will be when new orders are scored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import add_months, ts_literal
from shoplake.operators.conform import conform
from shoplake.plans.policy import SOLD_STATUSES
from shoplake.session import new_run_dir

_c = F.col
# Lines at the overall rate that every product, category and customer starts with.
PRIOR_LINES = {"product_id": 20, "category": 50, "customer_id": 4}
# Months of orders that the model is fitted on, and days after which an outcome counts as known.
FITTED_MONTHS, OUTCOME_DAYS = 4, 30


def _before(column: str, time: dt.datetime) -> Column:
    return _c(column) < F.lit(ts_literal(time)).cast("timestamp")


def ordered_lines(orders: DataFrame, items: DataFrame, products: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per order line: ``order_item_id, product_id, category, customer_id, ordered, sold`` and
    ``returned_at``, when its first return was requested."""
    placed = orders.groupBy("order_id").agg(F.min("order_date").alias("ordered"), F.max("customer_id").alias("customer_id"),
                                            F.bool_or(_c("status").isin(*SOLD_STATUSES)).alias("sold"))
    categories = products.groupBy("product_id").agg(F.max("category").alias("category"))
    back = returns.filter(_c("order_item_id").isNotNull()).groupBy("order_item_id").agg(F.min("requested_at").alias("returned_at"))
    lines = (items.join(placed, "order_id").filter("ordered is not null")
             .groupBy("order_item_id").agg(F.max(F.struct("ordered", "customer_id", "sold", "product_id")).alias("line"))
             .select("order_item_id", "line.*"))
    return lines.join(categories, "product_id", "left").join(back, "order_item_id", "left")


def _known_at(lines: DataFrame, time: dt.datetime) -> DataFrame:
    """``lines`` with ``returned``: 1 where a return was requested before ``time``, else 0."""
    return lines.withColumn("returned", F.coalesce(_before("returned_at", time), F.lit(False)).cast("double"))


def _with_rates(lines: DataFrame, past: DataFrame) -> DataFrame:
    """``lines`` with a ``features`` vector: log odds of each return rate in the past."""
    past = past.filter("sold")
    overall = past.agg(F.coalesce(F.avg("returned"), F.lit(0.0))).first()[0]
    overall = min(max(overall, 0.001), 0.999)
    for key, prior in PRIOR_LINES.items():
        rates = past.filter(_c(key).isNotNull()).groupBy(key).agg(
            ((F.sum("returned") + prior * overall) / (F.count("*") + prior)).alias("rate"))
        rate = F.coalesce("rate", F.lit(overall))
        lines = lines.join(rates, key, "left").withColumn(f"{key}_odds", F.log(rate / (1 - rate))).drop("rate")
    return VectorAssembler(inputCols=[f"{key}_odds" for key in PRIOR_LINES], outputCol="features").transform(lines)


def return_risk(orders: DataFrame, items: DataFrame, products: DataFrame, returns: DataFrame, start: dt.datetime,
                end: dt.datetime) -> DataFrame:
    """``order_item_id, return_probability`` of the lines ordered from ``start`` until before ``end``.
    Nothing that happened from ``start`` on has a part in them. Without past orders every line gets
    the same small probability."""
    # Rates, the fit and the scores all read the lines, so they are joined once and stored.
    path = new_run_dir(orders.sparkSession, "ordered-lines")
    ordered_lines(orders, items, products, returns).filter(_before("ordered", end)).write.parquet(path)
    stored = orders.sparkSession.read.parquet(path)
    lines = _known_at(stored, start)
    fitted_from, fitted_to = add_months(start, -FITTED_MONTHS), start - dt.timedelta(days=OUTCOME_DAYS)
    earlier = _known_at(stored, fitted_from).filter(_before("ordered", fitted_from))
    fitted = lines.filter(~_before("ordered", fitted_from) & _before("ordered", fitted_to) & _c("sold"))
    new = _with_rates(lines.filter(~_before("ordered", start) & _before("ordered", end)), lines.filter(_before("ordered", start)))
    if fitted.select("returned").distinct().count() < 2:
        return conform(new.withColumn("return_probability", F.lit(0.001)), "order_item_id STRING, return_probability DOUBLE")
    outcomes = _with_rates(fitted, earlier).select("features", _c("returned").alias("label"))
    model = LogisticRegression(regParam=1e-4, maxIter=30).fit(outcomes)
    return conform(model.transform(new).withColumn("return_probability", vector_to_array("probability")[1]),
                   "order_item_id STRING, return_probability DOUBLE")
