"""One place that knows how to build every layer from a folder of feed tables.

A ``ShopLake`` reads each feed once as bronze, builds silver and gold lazily and
memoises the DataFrames, so a job that needs several tables shares their plans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans import gold as G
from shoplake.plans.silver import SILVER_TABLES, silver
from shoplake.session import ensure_utc
from shoplake.sources.tables import read_bronze


# Date of the reports unless a job names another; fixed, so that a rerun gives the same figures.
REPORT_DATE = dt.datetime(2026, 7, 2)


class ShopLake:
    """Lazily built bronze, silver and gold DataFrames over one tables folder.

    ``as_of`` is the run date that the clock-dependent columns use.
    """

    def __init__(self, spark: SparkSession, tables_dir: str | None, as_of: dt.datetime = REPORT_DATE):
        ensure_utc(spark)
        self.spark = spark
        self.tables_dir = tables_dir
        self.as_of = as_of
        self._memo: dict[tuple, DataFrame] = {}

    @classmethod
    def from_bronze(cls, spark: SparkSession, bronze: dict[str, DataFrame], as_of: dt.datetime) -> "ShopLake":
        """A lake whose bronze layer is given (e.g. tables written by the file streams)."""
        lake = cls(spark, None, as_of)
        for feed, df in bronze.items():
            lake._memo[("bronze", feed)] = df
        return lake

    @classmethod
    def from_silver(cls, spark: SparkSession, silver: dict[str, DataFrame], as_of: dt.datetime) -> "ShopLake":
        """A lake whose silver tables are given (e.g. read back after a refresh)."""
        lake = cls(spark, None, as_of)
        for name, df in silver.items():
            lake._memo[("silver", name)] = df
        return lake

    def _get(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def bronze(self, feed: str) -> DataFrame:
        return self._get(("bronze", feed), lambda: read_bronze(self.spark, self.tables_dir, feed))

    def silver(self, name: str) -> DataFrame:
        return self._get(("silver", name),
                         lambda: silver(name, self.bronze(SILVER_TABLES[name].feed), self.as_of))

    def products(self) -> DataFrame:
        """Silver products. Spark broadcasts the catalog while it is below its size limit."""
        return self.silver("products")

    def register_views(self, prefix: str = "") -> list[str]:
        """Expose every silver and gold table as a temporary view (``silver_orders``,
        ``gold_customer_orders``, ...) so SQL written against the tables runs as is."""
        names = []
        for name in SILVER_TABLES:
            self.silver(name).createOrReplaceTempView(f"{prefix}silver_{name}")
            names.append(f"{prefix}silver_{name}")
        for name in G.GOLD_COMMENTS:
            self.gold(name).createOrReplaceTempView(f"{prefix}gold_{name}")
            names.append(f"{prefix}gold_{name}")
        return names

    def gold(self, name: str) -> DataFrame:
        s = self.silver
        builders = {
            "customer_orders": lambda: G.customer_orders(s("customers"), s("orders"), s("invoices"),
                                                         s("payments"), s("order_items")),
            "customer_returns": lambda: G.customer_returns(s("returns"), s("customers"), self.products(),
                                                          s("orders"), s("order_items"), s("shipping")),
            "return_eligibility": lambda: G.return_eligibility(s("customers"), s("orders"), s("order_items"),
                                                              self.products()),
            "invoice_details": lambda: G.invoice_details(s("invoices"), s("customers"), s("orders"),
                                                        s("order_items"), self.products(), s("payments")),
            "refund_status": lambda: G.refund_status(s("returns"), s("customers"), self.products(),
                                                    s("payments")),
            "return_analysis": lambda: G.return_analysis(s("returns"), s("orders"), s("order_items"),
                                                        self.products()),
            "abuse_signals": lambda: G.abuse_signals(s("customers"), s("orders"), s("returns")),
        }
        return self._get(("gold", name), builders[name])
