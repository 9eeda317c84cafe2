"""Landing files: write feed tables out as the CSV / JSON-lines files a shop delivers.

Spark writes the rows, hash-partitioned by landing name so each name is written by
exactly one task as one file; the driver then moves each file to its landing name
and stamps the landing time as its modification time (file-system metadata only,
through the Hadoop FileSystem API, so it works on any cluster file system that
supports it).
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources.feeds import FEEDS, Feed

MOVES_AT_ONCE = 16
CSV_WRITE_OPTIONS = {
    "header": "true",
    # Keep text exactly, padding included; NULL becomes an empty field.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    # Standard CSV: a quote inside a quoted field is doubled.
    "escape": '"',
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm.org.apache.hadoop.fs.Path


def _local_path(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` resolves to the local file system (a path without a scheme
    resolves against the cluster's default file system, which may not be local)."""
    fs, _ = _fs(spark, path)
    return fs.getScheme() == "file"


def _strip_scheme(path: str) -> str:
    return path[len("file://"):] if path.startswith("file://") else path[len("file:"):] \
        if path.startswith("file:") else path


def _place_local(folder: str, target: str, mtime: float | None) -> None:
    """Move a written part file to its landing name on a local file system."""
    folder, target = _strip_scheme(folder), _strip_scheme(target)
    part = next(n for n in sorted(os.listdir(folder)) if n.startswith("part-"))
    os.makedirs(os.path.dirname(target), exist_ok=True)
    os.replace(os.path.join(folder, part), target)
    if mtime is not None:
        os.utime(target, (mtime, mtime))


def _place_hadoop(spark: SparkSession, folder: str, target: str, mtime: float | None) -> None:
    """The same through the Hadoop FileSystem API (HDFS, object stores, ...)."""
    fs, Path = _fs(spark, folder)
    part = next(s.getPath() for s in fs.listStatus(Path(folder)) if s.getPath().getName().startswith("part-"))
    dest = Path(target)
    fs.mkdirs(dest.getParent())
    fs.rename(part, dest)
    if mtime is not None:
        fs.setTimes(dest, int(mtime * 1000), -1)


def _file_number(files: DataFrame, hashed=F.xxhash64) -> Column:
    """A number for each ``source_file`` that no other name in ``files`` has. Rows are sorted much faster by
    numbers than by names. Should two names share a hash, the next seed is tried."""
    for seed in count():
        number = F.when(F.col("source_file").isNotNull(), hashed(F.lit(seed), F.col("source_file")))
        if files.groupBy(number.alias("number")).count().filter("count > 1").isEmpty():
            return number


def export_feed(table: DataFrame, feed: Feed, root: str, stamp_times: bool = True,
                gzipped: bool = False) -> DataFrame:
    """Write one feed table as landing files under ``root``.

    Each distinct ``source_file`` (a relative landing name such as
    ``landing/orders/orders_2025-01-23_s00.json``) becomes the file
    ``<root>/<source_file>`` holding that file's rows, without lineage columns. With
    ``gzipped``, files are compressed and their names end in ``.gz``, by which Spark's readers know them.
    Returns ``feed, files, lines`` for the feed.
    """
    spark = table.sparkSession
    root = root.rstrip("/")
    staging = f"{root}/_staging/{feed.name}-{uuid.uuid4().hex[:8]}"
    files = table.groupBy("source_file").agg(F.max("file_mod_time").alias("mtime"))
    number = _file_number(files)
    # An explicit count keeps adaptive execution from merging the write into one task.
    parts = max(1, spark.sparkContext.defaultParallelism * 2)
    rows = table.select(*feed.column_names, number.alias("_name")).repartition(parts, "_name")
    writer = rows.write.mode("error").partitionBy("_name").option(
        "mapreduce.fileoutputcommitter.algorithm.version", "2").option("compression", "gzip" if gzipped else "none")
    if feed.fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(staging)
    else:
        writer.option("ignoreNullFields", "true").json(staging)
    ending = ".gz" if gzipped else ""
    placements = ((f"{staging}/_name={f['_name']}", f"{root}/{f['source_file']}{ending}",
                   None if f["mtime"] is None or not stamp_times else f["mtime"].timestamp())
                  for f in files.withColumn("_name", number).toLocalIterator())
    place = _place_local if _local_path(spark, root) else lambda *file: _place_hadoop(spark, *file)
    # The driver holds a batch of file names at a time, and moves its files side by side.
    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        for batch in batched(placements, 1000):
            list(pool.map(lambda file: place(*file), batch))
    fs, Path = _fs(spark, staging)
    fs.delete(Path(staging), True)
    return table.agg(F.count_distinct("source_file").alias("files"), F.count(F.lit(1)).alias("lines")) \
        .select(F.lit(feed.name).alias("feed"), "files", "lines")


def export_landing(tables: dict[str, DataFrame], root: str, gzipped: bool = False) -> DataFrame:
    """Write every given feed table (by feed name) as landing files under ``root``, compressed if ``gzipped``.

    Feeds are written concurrently (one Spark job each). Returns one row per feed:
    ``feed, files, lines``."""
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = [pool.submit(export_feed, table, FEEDS[name], root, gzipped=gzipped) for name, table in tables.items()]
        parts = [f.result() for f in futures]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def landing_folder(root: str, feed: Feed) -> str:
    """Folder of a feed's landing files under an export root."""
    return f"{root.rstrip('/')}/landing/{feed.name}"
