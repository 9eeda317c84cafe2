"""Whitening of embeddings: projections on the principal components, scaled to unit variance.

Every partition updates the eigendecomposition of its own covariance with each of its vectors,
partitions' spectra are combined a few hundred at a time, and a last pass over all vectors
computes their exact covariance within the space found and solves that small problem, which
removes what rounding errors have added up (a Rayleigh-Ritz step).

Vectors are used as whole numbers, ``floor(64 * c) + 1,000,000`` for an entry c, so sums and
squared distances from the mean are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.eigen_update import Spectrum

COMPONENTS = 32
STEPS_PER_UNIT, OFFSET = 64, 1_000_000
# Entries beyond this are no embedding; whole-number sums of smaller ones are exact for 10^9 rows.
LARGEST_ENTRY = 2.0 ** 24
# Partial results are combined in so many groups, then in fewer, and the last ones by the caller.
GROUPS = 1024, 32
PARTIAL = "part long, count long, sums array<long>, numbers array<double>"


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST_ENTRY))


def _whole(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as rows of whole numbers."""
    entries = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return np.floor(entries * STEPS_PER_UNIT).astype("int64").reshape(len(batch), -1) + OFFSET


def _partial(count: int, sums: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"part": pa.array([0], pa.int64()), "count": pa.array([count], pa.int64()),
                                       "sums": pa.array([sums.tolist()], pa.list_(pa.int64())),
                                       "numbers": pa.array([numbers.ravel()], pa.list_(pa.float64()))})


def _total(vectors: DataFrame, size: int, start: Callable[[], np.ndarray], take: Callable[[np.ndarray, np.ndarray], np.ndarray],
           join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, sums and numbers of all vectors: every partition starts with ``start()`` and hands
    its batches to ``take``; ``join`` puts the numbers of two parts together."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, numbers = 0, np.zeros(size, "int64"), start()
        for batch in batches:
            whole = _whole(batch)
            count, sums, numbers = count + len(whole), sums + whole.sum(axis=0), take(numbers, whole)
        if count:
            yield _partial(count, sums, numbers)

    def joined(rows: list[tuple]) -> tuple[int, np.ndarray, np.ndarray]:
        count, sums, numbers = 0, np.zeros(size, "int64"), start()
        for more, added, others in rows:
            count, sums, numbers = count + more, sums + np.array(added, "int64"), join(numbers, np.array(others, "float64"))
        return count, sums, numbers

    def combine(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_partial(*joined(list(zip(*[group.column(c).to_pylist() for c in ("count", "sums", "numbers")]))))])

    parts = vectors.select("vector").mapInArrow(summed, PARTIAL).withColumn("part", F.spark_partition_id().cast("long"))
    for groups in GROUPS:
        parts = parts.groupBy(F.pmod("part", F.lit(groups))).applyInArrow(combine, PARTIAL).withColumn(
            "part", F.spark_partition_id().cast("long"))
    return joined(parts.select("count", "sums", "numbers").collect())


def _packed(spectrum: Spectrum) -> np.ndarray:
    return np.concatenate(([spectrum.count], spectrum.mean, spectrum.values, spectrum.vectors.ravel()))


def _unpacked(numbers: np.ndarray, size: int) -> Spectrum:
    return Spectrum(int(numbers[0]), numbers[1:size + 1].copy(), numbers[size + 1:2 * size + 1].copy(),
                    numbers[2 * size + 1:].reshape(size, size).copy())


@dataclass
class Whitening:
    """The principal components of ``count`` vectors, the one with the largest variance first."""
    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``count`` times the distance from the mean as whole numbers, and the distance itself."""
        apart = self.count * whole - self.sums
        return apart, apart / self.count

    def apply(self, whole: np.ndarray) -> np.ndarray:
        return self.centred(whole)[1] @ (self.components / np.sqrt(self.variances))


def prepared(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id, vector`` of the rows that take part: those whose vector is not null and has only
    finite entries below 2^24, as many as the most common usable vector."""
    known = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where(_usable(F.col("vector")))
    size = known.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return known.where(F.size("vector") == (size["size"] if size else -1))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The leading principal components of prepared vectors; None if there are no vectors.
    Directions in which the vectors do not differ are no components."""
    first = vectors.first()
    if first is None:
        return None
    size = len(first["vector"])

    def grow(numbers: np.ndarray, whole: np.ndarray) -> np.ndarray:
        spectrum = _unpacked(numbers, size)
        for vector in (whole - OFFSET).astype("float64"):
            spectrum.add(vector)
        return _packed(spectrum)

    def merge(numbers: np.ndarray, others: np.ndarray) -> np.ndarray:
        spectrum = _unpacked(numbers, size)
        spectrum.merge(_unpacked(others, size))
        return _packed(spectrum)

    count, sums, numbers = _total(vectors, size, lambda: _packed(Spectrum.empty(size)), grow, merge)
    basis = np.linalg.qr(_unpacked(numbers, size).vectors)[0]

    plain = Whitening(count, sums, basis, np.ones(size), np.ones(size))
    within = lambda numbers, whole: numbers + (found := plain.apply(whole)).T @ found
    _, _, covariance = _total(vectors, size, lambda: np.zeros((size, size)), within, lambda a, b: a + b.reshape(size, size))
    variances, turn = np.linalg.eigh(covariance / count)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > variances.max() * size * np.finfo("float64").eps]
    return Whitening(count, sums, basis @ turn[:, order], variances[order], variances[order] / variances.sum())


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest absolute difference between the covariance of the whitened vectors and the identity."""
    many, size = len(model.variances), len(model.sums)

    def moments(numbers: np.ndarray, whole: np.ndarray) -> np.ndarray:
        found = np.column_stack((np.ones(len(whole)), model.apply(whole)))
        return numbers + found.T @ found

    _, _, sums = _total(vectors, size, lambda: np.zeros((many + 1, many + 1)), moments, lambda a, b: a + b.reshape(many + 1, many + 1))
    mean = sums[0, 1:] / model.count
    return float(np.abs(sums[1:, 1:] / model.count - np.outer(mean, mean) - np.eye(many)).max(initial=0))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``id, deviation, whitened`` of every prepared vector: its exact squared distance from the
    mean, times the squared number of vectors (null where that exceeds a long), and its
    coordinates along the components, which have mean 0 and variance 1 over all vectors."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart, _ = model.centred(whole := _whole(batch))
            fits = (apart.astype("float64") ** 2).sum(axis=1) < 2.0 ** 63
            ends = np.arange(len(whole) + 1, dtype="int32") * len(model.variances)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array((apart * apart).sum(axis=1), mask=~fits), pa.ListArray.from_arrays(ends, model.apply(whole).ravel())],
                ["id", "deviation", "whitened"])
    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(project, f"id {kind}, deviation long, whitened array<double>")
