"""Bronze ingestion: one file stream per feed, appended to a Parquet bronze table.

A triggered run (``availableNow``) reads every file the feed's checkpoint has not
seen and stops, so repeated runs pick up late files without re-reading old ones.
The file sink commits each batch in its metadata log, so a run that is stopped
and restarted from the same checkpoint neither loses nor duplicates a file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplake.sources.bronze import CORRUPT_COLUMN, type_csv_columns, type_json_lines, with_file_lineage
from shoplake.sources.feeds import FEEDS, LINEAGE_COMMENTS, Feed

# Files older than this relative to the newest seen file are still read: late
# files land with old names but must not be skipped.
MAX_FILE_AGE = "36500d"
# Files per micro-batch. A triggered run still reads everything available, but in
# batches that each commit on their own, so a lost executor or a failed task only
# redoes one bounded batch of a large backfill.
MAX_FILES_PER_TRIGGER = 1000


def feed_stream(spark: SparkSession, folder: str, feed: Feed,
                max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Streaming bronze rows of one feed folder (declared schema, rescued data, lineage)."""
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if feed.fmt == "csv":
        schema = T.StructType(feed.text_schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
        raw = (reader.schema(schema).option("header", "true").option("escape", '"').option("mode", "PERMISSIVE")
               .option("columnNameOfCorruptRecord", CORRUPT_COLUMN).option("enforceSchema", "false")
               .csv(folder))
        typed = type_csv_columns(with_file_lineage(raw), feed, corrupt=F.col(CORRUPT_COLUMN))
    else:
        # A blank line is not a record (as for Spark's JSON reader).
        lines = reader.text(folder).filter(F.trim(F.col("value")) != "")
        typed = type_json_lines(with_file_lineage(lines), feed)
    return with_comments(typed, feed)


def with_comments(df: DataFrame, feed: Feed) -> DataFrame:
    """Attach column comments (kept in the Parquet schema of the bronze table)."""
    comments = {c: f"{feed.name} feed field {c}" for c in feed.column_names} | LINEAGE_COMMENTS
    return df.select(*[F.col(c).alias(c, metadata={"comment": comments.get(c, c)}) for c in df.columns])


@dataclass
class FeedRun:
    feed: str
    query: StreamingQuery
    output: str


def start_feed(spark: SparkSession, folder: str, feed: str, output: str, checkpoint: str,
               max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> FeedRun:
    """Start a triggered (``availableNow``) append of one feed folder to its bronze table."""
    stream = feed_stream(spark, folder, FEEDS[feed], max_files_per_trigger)
    q = (stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).queryName(f"bronze_{feed}_{abs(hash(checkpoint)) % 10**8}").start(output))
    return FeedRun(feed, q, output)


def ingest_feeds(spark: SparkSession, landing_root: str, bronze_root: str, checkpoint_root: str,
                 feeds: list[str] | None = None,
                 max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> dict[str, FeedRun]:
    """Run one triggered stream per feed concurrently and wait until all have stopped.

    ``landing_root`` holds ``landing/<feed>/`` folders; bronze tables go to
    ``<bronze_root>/<feed>`` with one checkpoint per feed under ``checkpoint_root``.
    """
    runs = {}
    for name in feeds or list(FEEDS):
        runs[name] = start_feed(spark, f"{landing_root.rstrip('/')}/landing/{name}", name,
                                f"{bronze_root.rstrip('/')}/{name}", f"{checkpoint_root.rstrip('/')}/{name}",
                                max_files_per_trigger)
    for run in runs.values():
        run.query.awaitTermination()
        if run.query.exception() is not None:
            raise RuntimeError(f"bronze {run.feed} failed: {run.query.exception()}")
    return runs


def read_bronze_table(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """A bronze table written by the file sink (only committed files are visible); a
    feed that has not delivered any file yet reads as an empty table."""
    return spark.read.schema(FEEDS[feed].bronze_schema).parquet(path)


def ingest_csv(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Stream a folder of CSV files with a header row as bronze rows of ``feed``."""
    assert FEEDS[feed].fmt == "csv", f"{feed} is not a CSV feed"
    return feed_stream(spark, folder, FEEDS[feed])


def ingest_json(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Stream a folder of JSON-lines files as bronze rows of ``feed``."""
    assert FEEDS[feed].fmt == "json", f"{feed} is not a JSON feed"
    return feed_stream(spark, folder, FEEDS[feed])


def ingest_incremental(spark: SparkSession, folder: str, feed: str, output: str, checkpoint: str) -> int:
    """One triggered run: append the files of ``folder`` the checkpoint has not seen to
    the bronze table at ``output``; returns the number of rows appended."""
    before = read_bronze_table(spark, output, feed).count() if _has_table(spark, output) else 0
    run = start_feed(spark, folder, feed, output, checkpoint)
    run.query.awaitTermination()
    return read_bronze_table(spark, output, feed).count() - before


def _has_table(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
