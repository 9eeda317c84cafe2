"""Build small feed tables in a test, shaped like landed feed rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplake.sources.bronze import bronze_from_table
from shoplake.sources.tables import ALL_FEEDS

LANDED = dt.datetime(2026, 1, 1, 1, 0, 0)
AS_OF = dt.datetime(2026, 7, 2)


def feed_table(spark: SparkSession, feed: str, rows: list[dict], source_file: str | None = None,
               mod_time: dt.datetime = LANDED) -> DataFrame:
    """A raw feed table: text columns for CSV feeds, JSON types otherwise, plus lineage.
    Missing keys are NULL; a row may override ``source_file`` / ``file_mod_time``."""
    f = ALL_FEEDS[feed]
    fields = (f.text_schema if f.fmt == "csv" else f.schema).fields
    schema = T.StructType(list(fields) + [T.StructField("source_file", T.StringType()),
                                          T.StructField("file_mod_time", T.TimestampType())])
    name = source_file or f"landing/{feed}/{feed}_2026-01-01_s00.{f.fmt}"
    data = [tuple(r.get(c.name) for c in fields) + (r.get("source_file", name), r.get("file_mod_time", mod_time))
            for r in rows]
    return spark.createDataFrame(data, schema)


def bronze(spark: SparkSession, feed: str, rows: list[dict], **kw) -> DataFrame:
    return bronze_from_table(feed_table(spark, feed, rows, **kw), ALL_FEEDS[feed])
