"""Nearest neighbours by inner product from randomly rotated one-bit codes.

Every vector is rotated at random and reduced to the signs of its components, packed to one
bit each, with two scalars that correct the estimate: its length and how well the signs
follow it. The estimated inner product has a known error bound, so each query reranks exactly
those vectors whose upper bound reaches the k-th best score known so far. Queries and
candidates meet in cells of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
# Code bits per dimension: more bits narrow the error bound, so fewer vectors are reranked.
CODE_BITS = 8
# Half width of the error bound in standard deviations of the estimate.
BOUND_WIDTH = 2.5
CELL_CANDIDATES, CELL_QUERIES = 16_384, 8_192
# Queries estimated at once within a task.
SLICE = 128


def rotation(size: int, bits: int) -> np.ndarray:
    """A random rotation into ``bits`` dimensions, which keeps inner products; the same in
    every task."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(bits, size)))[0].T.astype("float32")


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, lengths, and the inner product of each unit vector with its code."""
    lengths = np.linalg.norm(vectors, axis=1)
    turned = (vectors / lengths[:, None]).astype("float32") @ turn
    return np.packbits(turned > 0, axis=1), lengths, np.abs(turned).sum(axis=1) / np.sqrt(turn.shape[1])


class Codes:
    """Estimates inner products with a block of vectors from their codes."""

    def __init__(self, vectors: np.ndarray):
        size = vectors.shape[1]
        bits = CODE_BITS * size
        self.turn = rotation(size, bits)
        codes, lengths, agreement = encode(vectors, self.turn)
        signs = np.unpackbits(codes, axis=1, count=bits).astype("float32") * 2 - 1
        self.signs = (signs * (lengths / agreement / np.sqrt(bits)).astype("float32")[:, None]).T
        spread = lengths * np.sqrt(np.maximum(1 - agreement ** 2, 0)) / agreement / np.sqrt(max(bits - 1, 1))
        self.bound = (BOUND_WIDTH * spread).astype("float32")

    def estimate(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products (queries by rows) and the upper bounds of the true ones."""
        found = (queries.astype("float32") @ self.turn) @ self.signs
        return found, found + np.linalg.norm(queries, axis=1).astype("float32")[:, None] * self.bound


def best_of_cell(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> list[tuple[int, list[int], list[float]]]:
    """The k best candidates of every query: ids and exact scores, best first, ties to smaller ids."""
    # Equal vectors tie everywhere, so only the k + 1 smallest ids of each can be among k results.
    _, kind = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, kind.ravel()))
    kinds = kind.ravel()[order]
    rank = np.arange(len(order)) - np.searchsorted(kinds, kinds)
    order = order[rank <= k]
    ids, vectors = ids[order], vectors[order]
    codes, best = Codes(vectors), []
    # One more than k, because the query itself may be among the candidates.
    most = min(k + 1, len(ids))
    for at in range(0, len(queries), SLICE):
        found, upper = codes.estimate(queries[at:at + SLICE])
        likely = np.argpartition(found, len(ids) - most, axis=1)[:, len(ids) - most:]
        for i, own in enumerate(query_ids[at:at + SLICE]):
            query = queries[at + i]
            # The exact scores of the best estimates set the mark that an upper bound must reach.
            mark = (vectors[likely[i]] * query).sum(axis=1).min()
            near = np.flatnonzero(upper[i] >= mark - 1e-5 * abs(mark))
            near = np.union1d(near, likely[i])
            near = near[ids[near] != own]
            scores = (vectors[near] * query).sum(axis=1)
            first = np.lexsort((ids[near], -scores))[:k]
            best.append((int(own), ids[near][first].tolist(), scores[first].tolist()))
    return best


def usable(vector: Column) -> Column:
    """True for vectors that are not null or zero and hold finite components only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, id_column: str = "vec_id", vector_column: str = "embedding",
            k: int = NEIGHBOURS, cell_candidates: int = CELL_CANDIDATES, cell_queries: int = CELL_QUERIES) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` largest inner products for every query.

    ``is_query`` is a condition on a column named ``id``. A query's own row is no candidate.
    Vectors that are null, zero or not finite, and rows without an id, take no part; of
    several rows with one id the smallest vector counts. Vectors of different sizes never meet.
    """
    known = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
             .where(F.col("id").isNotNull() & usable(F.col("vector"))).groupBy("id").agg(F.min("vector").alias("vector"))
             .withColumn("query", is_query))
    counts = known.agg(F.count("*"), F.count_if("query")).first()
    sides = max(1, -(-counts[0] // cell_candidates)), max(1, -(-counts[1] // cell_queries))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = known.select("id", "vector", F.lit(False).alias("query"), own(sides[0]).alias("row"), every(sides[1]).alias("column"))
    queries = known.where("query").select("id", "vector", "query", every(sides[0]).alias("row"), own(sides[1]).alias("column"))

    def search(cell: pa.Table) -> pa.Table:
        asks = cell.column("query").to_numpy()
        ids = cell.column("id").to_numpy()
        matrix = cell.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        best = best_of_cell(ids[asks], matrix[asks], ids[~asks], matrix[~asks], k) if asks.any() and not asks.all() else []
        query, found, scores = zip(*best) if best else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "found": pa.array(found, pa.list_(pa.int64())),
                         "scores": pa.array(scores, pa.list_(pa.float64()))})

    best = (candidates.union(queries).withColumn("size", F.size("vector")).groupBy("row", "column", "size")
            .applyInArrow(search, "query_id long, found array<long>, scores array<double>")
            .select("query_id", F.inline(F.arrays_zip(F.col("found").alias("vec_id"), F.col("scores").alias("score")))))
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
