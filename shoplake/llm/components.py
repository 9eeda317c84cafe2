"""Connected components of a graph of integer nodes, as repeated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import new_run_dir


def _toward_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """One star operation: every node hands its smallest neighbour (or itself) to its larger
    neighbours, or to its smaller ones and itself. Minima are combined before the shuffle."""
    if larger_only:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    handed = both.join(smallest, "a")
    if larger_only:
        moved = handed.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = (handed.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(smallest.select("a", F.col("least").alias("b"))))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node with an edge; ``root`` is its component's smallest node.

    ``edges`` has two integer columns ``a`` and ``b``. Large-star and small-star rounds turn
    the graph into stars around the roots, in a number of rounds that grows with the
    logarithm of its size. Each round is written to the shared work folder, so a lost
    executor costs one round at most.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame) -> tuple[DataFrame, tuple]:
        path = new_run_dir(spark, "components")
        df.write.parquet(path)
        kept = spark.read.schema(df.schema).parquet(path)
        # Equal counts and hash sums of two rounds mean equal edges: nothing moved.
        return kept, tuple(kept.select(F.count("*"), F.sum(F.hash("a", "b").cast("long")),
                                       F.sum(F.crc32(F.concat_ws(" ", "a", "b")))).first())

    now, mark = stored(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct())
    while mark[0]:
        before = mark
        now, mark = stored(_toward_smallest(_toward_smallest(now, True), False))
        if mark == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
