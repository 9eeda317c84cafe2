"""Batch access to a folder of feed tables (one Parquet table per feed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.sources.bronze import bronze_from_table
from shoplake.sources.feeds import FEEDS, SIDE_FEEDS

ALL_FEEDS = FEEDS | SIDE_FEEDS


def read_feed_table(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """The raw feed table ``shop_<feed>`` of ``tables_dir`` (one row per landed line).

    The schema is given, so no job is spent inferring it from the files."""
    f = ALL_FEEDS[feed]
    return spark.read.schema(f.table_schema).parquet(f"{tables_dir.rstrip('/')}/{f.table}.parquet")


def read_bronze(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """The feed table typed as bronze (declared types, rescued values, lineage)."""
    return bronze_from_table(read_feed_table(spark, tables_dir, feed), ALL_FEEDS[feed])

