"""Bronze ingestion with column types inferred from the landing files.

The schema is inferred once by a batch read of the feed folder (optionally over
a sample of the rows), then the folder is streamed with that schema, exactly as
a declared schema would be used. Useful when onboarding a feed whose types are
not yet agreed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.sources.bronze import with_file_lineage
from shoplake.sources.feeds import FEEDS
from shoplake.streaming.ingest import MAX_FILE_AGE, MAX_FILES_PER_TRIGGER


def infer_schema(spark: SparkSession, folder: str, fmt: str, sampling_ratio: float = 1.0) -> T.StructType:
    """Column types as Spark infers them from the files of ``folder``."""
    reader = spark.read.option("samplingRatio", str(sampling_ratio))
    if fmt == "csv":
        return reader.option("header", "true").option("escape", '"').option("inferSchema", "true").csv(folder).schema
    return reader.json(folder).schema


def inferred_stream(spark: SparkSession, folder: str, fmt: str, schema: T.StructType) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE) \
        .option("maxFilesPerTrigger", str(MAX_FILES_PER_TRIGGER))
    raw = reader.option("header", "true").option("escape", '"').csv(folder) if fmt == "csv" else reader.json(folder)
    return with_file_lineage(raw)


def ingest_inferred(spark: SparkSession, landing_root: str, bronze_root: str, checkpoint_root: str,
                    feeds: list[str] | None = None, sampling_ratio: float = 1.0) -> DataFrame:
    """Ingest each feed folder with inferred types into ``<bronze_root>/<feed>`` and return
    one row per feed column: ``feed, column_name, inferred_type, declared_type, rows``."""
    report = []
    for name in feeds or list(FEEDS):
        feed = FEEDS[name]
        folder = f"{landing_root.rstrip('/')}/landing/{name}"
        schema = infer_schema(spark, folder, feed.fmt, sampling_ratio)
        q = (inferred_stream(spark, folder, feed.fmt, schema).writeStream.format("parquet")
             .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{name}")
             .trigger(availableNow=True).start(f"{bronze_root.rstrip('/')}/{name}"))
        q.awaitTermination()
        declared = {f.name: f.dataType.simpleString() for f in feed.schema.fields}
        rows = spark.read.parquet(f"{bronze_root.rstrip('/')}/{name}").agg(F.count(F.lit(1)).alias("rows"))
        cols = spark.createDataFrame(
            [(name, f.name, f.dataType.simpleString(), declared.get(f.name)) for f in schema.fields],
            "feed STRING, column_name STRING, inferred_type STRING, declared_type STRING")
        report.append(cols.join(rows.withColumn("feed", F.lit(name)), "feed"))
    out = report[0]
    for part in report[1:]:
        out = out.unionByName(part)
    return out
