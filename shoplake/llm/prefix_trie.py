"""The prefix tree of a set of conversations, with totals for every subtree.

Conversations that start with the same turns share the nodes of those turns, so a model that
keeps a node's state needs each shared turn only once. Every node tells how many conversations
run through it and how many bytes of text its subtree saves.

Subtree totals are rolled up in bands of a fixed height. A node adds its own figures to its
ancestors within its band only; then the finished totals of the band's topmost nodes go on to
their parents in the band above, as if they were figures of the parents. A chain of d turns
thus costs d / height rounds, and no row is copied more than height times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import new_run_dir

BAND_HEIGHT = 16
ROOT = "root"


def _steps(conversations: DataFrame, conv_column: str, turn_column: str, role_column: str, text_column: str,
           height: int) -> DataFrame:
    """One row per conversation and depth from 1: the ``node`` reached, its ``parent``, the nodes
    from the top of its band down to it (``above``), the turn's ``bytes`` and whether it is the ``last``.

    A node's name is made of running sums of the turns' digests, each of which covers the turn's
    place, so rows are named while they stream by and texts never leave the first stage.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (text_column, role_column))
    said = F.sha2(F.concat_ws("\n", F.length(role).cast("string"), F.concat(role, text)), 256)
    turns = conversations.select(F.col(conv_column).cast("long").alias("conv"), F.col(turn_column).alias("turn"),
                                 said.alias("said"), F.octet_length(text).cast("long").alias("bytes")).where("conv is not null")
    by_turn = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "said")
    digest = F.sha2(F.concat_ws(" ", F.col("depth").cast("string"), "said"), 256)
    parts = [F.conv(F.substring(F.col("digest"), 1 + 15 * i, 15), 16, 10).cast("decimal(20,0)") for i in range(3)]
    in_order = Window.partitionBy("conv").orderBy("depth")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    named = (turns.withColumn("depth", F.row_number().over(by_turn)).withColumn("digest", digest)
             .select("conv", "depth", "bytes", F.concat_ws("-", *[F.sum(p).over(so_far).cast("string") for p in parts]).alias("node")))
    in_band = F.collect_list("node").over(in_order.rowsBetween(1 - height, 0))
    return named.select("conv", "depth", "bytes", "node", F.coalesce(F.lag("node").over(in_order), F.lit(ROOT)).alias("parent"),
                        in_band.alias("above"), F.lead("node").over(in_order).isNull().alias("last"))


def _digest_of_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids. Rows arrive sorted by node and id, and only one
    digest is open at a time, however many ids a node has."""
    node, digest = None, None
    row = lambda: pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        nodes, ids = batch.column("node"), batch.column("conv").to_pylist()
        runs = nodes.cast(pa.string()).to_pylist()
        done, start = [], 0
        for at in range(1, len(runs) + 1):
            if at < len(runs) and runs[at] == runs[start]:
                continue
            joined = ",".join(map(str, ids[start:at])).encode()
            if runs[start] == node:
                digest.update(b"," + joined)
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = runs[start], hashlib.sha256(joined)
            start = at
        yield pa.RecordBatch.from_pydict({"node": [n for n, _ in done], "ends_sha256": [d for _, d in done]},
                                         schema=pa.schema([("node", pa.string()), ("ends_sha256", pa.string())]))
    if node is not None:
        yield row()


def _subtree_totals(nodes: DataFrame, height: int) -> DataFrame:
    """``node, n_leaves, saved_tokens``: the sums of ``leaf`` and ``saved`` over every subtree."""
    spark, path = nodes.sparkSession, new_run_dir(nodes.sparkSession, "trie-bands")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    own = nodes.withColumn("band", F.floor(F.col("depth") / height))
    below, parts = None, []
    for band in range(deepest // height, -1, -1):
        figures = own.where(F.col("band") == band).select("node", "above", "leaf", "saved")
        if below is not None:
            # Finished subtrees of the band below count as figures of the nodes they hang on.
            figures = figures.join(below, "node", "left").select(
                "node", "above", (F.col("leaf") + F.coalesce("leaves_below", F.lit(0))).alias("leaf"),
                (F.col("saved") + F.coalesce("saved_below", F.lit(0))).alias("saved"))
        parts.append(f"{path}/{band}")
        (figures.select(F.explode("above").alias("node"), "leaf", "saved").groupBy("node")
         .agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens")).write.parquet(parts[-1]))
        below = (own.where(F.col("depth") == band * height).select("node", "parent").join(spark.read.parquet(parts[-1]), "node")
                 .groupBy(F.col("parent").alias("node")).agg(F.sum("n_leaves").alias("leaves_below"), F.sum("saved_tokens").alias("saved_below")))
    return spark.read.parquet(*parts)


def prefix_trie(conversations: DataFrame, conv_column: str = "conv_id", turn_column: str = "turn",
                role_column: str = "role", text_column: str = "text", turnless: DataFrame | None = None,
                height: int = BAND_HEIGHT) -> DataFrame:
    """One row per node of the prefix tree, from the root, which stands for no turn yet.

    ``conv_id`` is the smallest conversation through the node, ``depth`` its number of turns,
    ``parent_conv_id`` the ``conv_id`` of its parent (null for the root), ``n_convs`` and
    ``n_children`` count conversations and child nodes. Over the node's subtree, itself
    included, ``n_leaves`` counts nodes without children and ``saved_tokens`` adds up the text
    bytes that conversations share. ``ends_sha256`` is the SHA-256 digest of the ids of all
    conversations that end at the node, ascending and joined by commas.

    Turns are ordered by number, null first, and by a digest of role and text among equal
    numbers, so repeated rows are repeated turns. Null roles and texts are empty. Turns without
    a conversation id take no part. ``turnless`` may list (in ``conv_column``) the ids of conversations
    that have no turn; they end at the root. Without any conversation the result is empty.
    """
    spark = conversations.sparkSession
    steps = _steps(conversations, conv_column, turn_column, role_column, text_column, height)
    # The root is the top of the first band, so paths in that band have room for one node less.
    start = F.col("depth") % height
    above = F.when(F.col("depth") < height, F.concat(F.array(F.lit(ROOT)), "above")).otherwise(
        F.slice("above", F.size("above") - start.cast("int"), start.cast("int") + 1))
    steps = steps.withColumn("above", above)
    roots = steps.where("depth = 1").select("conv", F.lit(False).alias("last"))
    if turnless is not None:
        roots = roots.union(turnless.select(F.col(conv_column).cast("long"), F.lit(True)).where(F.col(conv_column).isNotNull()).distinct())
    columns = ["conv", "depth", "bytes", "node", "parent", "above", "last"]
    steps = steps.select(columns).union(roots.select(
        "conv", F.lit(0), F.lit(0).cast("long"), F.lit(ROOT), F.lit(None).cast("string"), F.array(F.lit(ROOT)), "last"))
    path = new_run_dir(spark, "trie-steps")
    steps.write.parquet(path)
    steps = spark.read.parquet(path)

    nodes = steps.groupBy("node").agg(
        F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.max("depth").alias("depth"), F.max("bytes").alias("bytes"),
        F.max("parent").alias("parent"), F.max("above").alias("above"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"]).withColumns({
        "leaf": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("bytes")})
    path = new_run_dir(spark, "trie-nodes")
    nodes.write.parquet(path)
    nodes = spark.read.parquet(path)

    ends = (steps.where("last").select("node", "conv").repartition("node").sortWithinPartitions("node", "conv")
            .mapInArrow(_digest_of_ids, "node string, ends_sha256 string"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(_subtree_totals(nodes, height), "node").join(ends, "node", "left").join(parents, "parent", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
