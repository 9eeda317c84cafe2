"""Exact n-gram Jaccard self-join of texts through banded MinHash values.

1. Every text becomes its set of hashed five-word shingles. Texts with equal sets form one
   node, so copies cost no comparisons.
2. Each tree gives every node an own sequence of MinHash values. Nodes whose sequences start
   alike are candidates. The compared prefix has one length for all nodes, the longest at which
   a pair at the threshold is found with the target recall (``prefix_length``).
3. Candidates that hang together are compared exactly, all with all, in cells of bounded
   size. Tasks return link counts and a spanning tree, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.components import components
from shoplake.session import new_run_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 32
LONGEST_PREFIX = 12
TARGET_RECALL = 0.999
# Most nodes, and shingles of them, on average on each side of a cell of exact comparisons.
CELL_NODES = 1000
CELL_SHINGLES = 4_000_000


def prefix_length(similarity: float, trees: int = TREES, target: float = TARGET_RECALL,
                  longest: int = LONGEST_PREFIX) -> int:
    """The longest matched prefix that still finds a pair of this similarity in at least one
    tree with the target probability."""
    length = longest
    while length > 1 and 1 - (1 - similarity ** length) ** trees < target:
        length -= 1
    return length


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word n-grams, in lower case. A shorter text
    is one shingle; a text without words has none."""
    found = (text or "").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), "uint64", len(found))
    count = max(1, len(found) - words + 1) if found else 0
    rolled = np.zeros(count, "uint64")
    for part in (hashes[i:i + count] for i in range(min(words, len(found)))):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + part
    rolled ^= rolled >> np.uint64(32)
    rolled *= np.uint64(0xD6E8FEB86659FD93)
    rolled ^= rolled >> np.uint64(32)
    return np.unique(rolled)


class Forest:
    """MinHash prefixes of shingle sets, one 64-bit value per tree."""

    def __init__(self, trees: int, length: int):
        random = np.random.default_rng(20)
        self.shape = trees, length
        self.factors = random.integers(0, 2 ** 31, (trees * length, 1)).astype("uint32") * np.uint32(2) + np.uint32(1)
        self.offsets = random.integers(0, 2 ** 32, (trees * length, 1)).astype("uint32")
        self.joins = random.integers(0, 2 ** 63, (trees, length)).astype("uint64") * np.uint64(2) + np.uint64(1)

    def prefixes(self, elements: np.ndarray) -> np.ndarray:
        low = elements.astype("uint32")
        least = np.full(len(self.factors), 2 ** 32 - 1, "uint32")
        for at in range(0, len(low), 1024):  # so that intermediate values stay in cache
            hashed = self.factors * low[None, at:at + 1024]
            hashed += self.offsets
            np.minimum(least, hashed.min(axis=1), out=least)
        joined = ((least.reshape(self.shape).astype("uint64") + np.uint64(1)) * self.joins).sum(axis=1, dtype="uint64")
        joined ^= joined >> np.uint64(29)
        return (joined * np.uint64(0xBF58476D1CE4E5B9)).view("int64")


def links_within(sets: list[np.ndarray], similarity: float, left: int | None = None) -> np.ndarray:
    """Boolean matrix of the pairs whose exact Jaccard similarity reaches the threshold.

    Only shingles of two or more sets can be shared; their incidence matrix times its
    transpose counts the shared ones, a slice of columns at a time. With ``left``, the first
    so many sets are compared with the others only.
    """
    sizes = np.array([len(s) for s in sets])
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = often[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    a, b = (slice(None), slice(None)) if left is None else (slice(0, left), slice(left, None))
    common = np.zeros((len(sizes[a]), len(sizes[b])), "float32")
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, (start, start + width)))
        incidence = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), "float32")
        incidence[row[part], column[part] - start] = 1
        common += incidence[a] @ incidence[b].T
    union = sizes[a][:, None] + sizes[b][None, :] - common
    linked = common >= similarity * union - 1e-3
    if left is None:
        np.fill_diagonal(linked, False)
    return linked


def roots_of(linked: np.ndarray) -> np.ndarray:
    """Index of the first member of each row's component in a symmetric link matrix."""
    root = np.arange(len(linked))
    while True:
        new = np.minimum(root, np.where(linked, root[None, :], len(linked)).min(axis=1, initial=len(linked)))
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _sketches(docs: DataFrame, trees: int, length: int) -> DataFrame:
    """Per document row: its key, node (hash of its shingle set) and forest prefixes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = Forest(trees, length)
        for batch in batches:
            nodes, sizes, prefixes = [], [], []
            for text in batch.column("text"):
                elements = shingles(text.as_py())
                some = len(elements) > 0
                nodes.append(int.from_bytes(blake2b(elements.tobytes(), digest_size=8).digest(), "little", signed=True)
                             if some else None)
                sizes.append(len(elements))
                prefixes.append(forest.prefixes(elements) if some else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("row_key"), pa.array(nodes, pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(prefixes, pa.list_(pa.int64()))],
                names=["doc", "row_key", "node", "size", "prefixes"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"doc {kind}, row_key long, node long, size long, prefixes array<long>")


def _compare(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Compare the nodes of each cell; the rows of a cell arrive one after another."""
    names = ["low", "high", "component", "side", "node", "copies", "elements"]
    rows = (row for batch in batches for row in zip(*(batch.column(n).to_pylist() for n in names)))
    out: list[tuple[int, int, int]] = []

    def result() -> pa.RecordBatch:
        columns = zip(*out) if out else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["node", "root", "links"])

    for (low, high, _), cell in groupby(rows, key=lambda r: r[:3]):
        found = {r[4]: r for r in cell}  # repeated rows of one node count once
        members = sorted(found.values(), key=lambda r: (r[3], r[4]))
        nodes = np.array([r[4] for r in members])
        copies = np.array([r[5] for r in members])
        sets = [np.frombuffer(r[6], "uint64") for r in members]
        left = None if low == high else sum(r[3] == low for r in members)
        linked = links_within(sets, similarity, left)
        if left is not None:
            whole = np.zeros((len(members), len(members)), bool)
            whole[:left, left:], whole[left:, :left] = linked, linked.T
            linked = whole
        out += zip(nodes.tolist(), nodes[roots_of(linked)].tolist(), (linked @ copies).tolist())
        if len(out) > 10_000:
            yield result()
            out.clear()
    yield result()


def similarity_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       similarity: float = SIMILARITY, trees: int = TREES, target_recall: float = TARGET_RECALL,
                       cell_nodes: int = CELL_NODES) -> DataFrame:
    """A row per document: ``doc, row_key, class_id, links, first``.

    ``links`` counts the other documents whose shingle sets have a Jaccard similarity of at
    least ``similarity``; ``class_id`` is the smallest id of those connected by links, and
    ``first`` marks the row that stands for its class. Repeated rows are documents of their
    own with equal ``row_key``. A text without words has no links and is its own class.
    Shingle sets count as equal when their 64-bit hashes are.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text")).withColumn(
        "row_key", F.xxhash64("doc", "text"))
    path = new_run_dir(spark, "shingle-sketches")
    _sketches(keyed, trees, prefix_length(similarity, trees, target_recall)).write.parquet(path)
    rows = spark.read.parquet(path)

    prefixes = rows.where("node IS NOT NULL").select("node", F.explode("prefixes").alias("prefix"))
    shared = (prefixes.groupBy("prefix").agg(F.min("node").alias("b"), F.max("node").alias("last"))
              .where("b <> last").drop("last"))
    candidates = components(prefixes.join(shared, "prefix").select(F.col("node").alias("a"), "b"))

    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(
        F.count("*").alias("copies"), F.max("size").alias("size"), F.min("doc").alias("least"),
        F.coalesce(F.min_by("row_key", "doc"), F.min("row_key")).alias("row_key"))
    members = candidates.join(nodes.drop("least"), "node")
    sides = F.ceil(F.greatest(F.count("*") / cell_nodes, F.sum("size") / CELL_SHINGLES)).cast("int")
    chosen = (members.join(members.groupBy("root").agg(sides.alias("sides")), "root")
              .select("node", F.col("root").alias("component"), "copies", "row_key", "sides",
                      F.pmod(F.xxhash64("node"), F.col("sides")).cast("int").alias("side")))

    @F.pandas_udf("binary")
    def elements(texts):
        return texts.map(lambda t: shingles(t).tobytes())

    cells = (keyed.select("row_key", "text").join(chosen, "row_key").withColumn("elements", elements("text"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
             .select(F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "component",
                     "side", "node", "copies", "elements"))
    cell = ["component", "low", "high"]
    compared = (cells.repartition(*cell).sortWithinPartitions(*cell)
                .mapInArrow(lambda batches: _compare(batches, similarity), "node long, root long, links long"))
    path = new_run_dir(spark, "similarity-links")
    compared.write.parquet(path)
    compared = spark.read.parquet(path)

    linked = components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    known = (nodes.join(links, "node", "left").join(linked, "node", "left")
             .select("node", "least", "row_key", F.coalesce("root", "node").alias("root"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    heads = known.groupBy("root").agg(F.min(F.struct("least", "node")).alias("head"))
    classes = known.join(heads, "root").select(
        "node", "links", F.col("head.least").alias("class_id"),
        F.when(F.col("head.node") == F.col("node"), F.col("row_key")).alias("head_key"))
    alone = F.col("class_node").isNull()
    return (rows.select("doc", "row_key", "node")
            .join(classes.withColumnRenamed("node", "class_node"), F.col("node") == F.col("class_node"), "left")
            .select("doc", "row_key", F.when(alone, F.col("doc")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("links", F.lit(0)).cast("long").alias("links"),
                    (alone | F.coalesce(F.col("head_key") == F.col("row_key"), F.lit(False))).alias("first")))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         **options) -> DataFrame:
    """One document of every similarity class, all columns kept. Of equal rows one stays."""
    key = "_row_key"
    while key in map(str.lower, docs.columns):
        key = f"_{key}"
    stays = (similarity_classes(docs, id_column, text_column, **options).where("first")
             .select(F.col("row_key").alias(key)).distinct())
    return (docs.withColumn(key, F.xxhash64(id_column, text_column)).join(stays, key, "left_semi")
            .dropDuplicates([key, id_column, text_column]).drop(key))
