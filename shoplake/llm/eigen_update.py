"""Eigendecomposition of a covariance that grows by one vector, or by another covariance, at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PRECISION = np.finfo("float64").eps


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of 1 + sum(weights / (poles - x)), one above each pole, and the matrix
    ``poles - root`` with a row for each root.

    A root is kept as its distance from the nearest pole, so small gaps keep their precision.
    Steps follow a function with the two neighbouring poles; one that leaves the known
    bracket is replaced by halving it.
    """
    size = len(poles)
    upper = np.append(poles[1:], poles[-1] + 1.01 * weights.sum())
    middle = (upper - poles) / 2
    right = 1 + (weights / ((poles[None, :] - poles[:, None]) - middle[:, None])).sum(axis=1) < 0
    near_upper = right.copy()
    near_upper[-1] = False
    origin = np.where(near_upper, upper, poles)
    gaps = poles[None, :] - origin[:, None]
    shift = np.where(near_upper, poles - upper, 0)
    low, high = shift + np.where(right, middle, 0), shift + np.where(right, upper - poles, middle)
    x, at = (low + high) / 2, np.arange(size)
    below = np.tril(np.ones((size, size)))
    next_gap = np.append(gaps[at[:-1], at[1:]], np.inf)
    for _ in range(60):
        distance = gaps - x[:, None]
        terms = weights / distance
        value = 1 + terms.sum(axis=1)
        noise = PRECISION * size * (1 + np.abs(terms).sum(axis=1))
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        terms /= distance
        slope = terms.sum(axis=1)
        if (np.abs(value) <= noise + 4 * PRECISION * np.abs(x) * slope).all():
            break
        slope_below = np.einsum("ij,ij->i", terms, below)
        slope_above = slope - slope_below
        p, q = gaps[at, at] - x, next_gap - x
        with np.errstate(all="ignore"):
            rest = value - p * slope_below - q * slope_above
            b = rest * (p + q) + p * p * slope_below + q * q * slope_above
            root = np.sqrt(np.maximum(b * b - 4 * rest * p * q * value, 0))
            step = np.where(b > 0, 2 * p * q * value / (b + root), (b - root) / (2 * rest))
            step[-1] = p[-1] + p[-1] ** 2 * slope_below[-1] / (value[-1] - p[-1] * slope_below[-1])
            moved = x + step
            moved = np.where((moved > low) & (moved < high) | (moved == x), moved, (low + high) / 2)
        x = moved
    return origin + x, gaps - x[:, None]


@dataclass
class Spectrum:
    """``count`` vectors with their mean, and the eigenvalues (ascending) and eigenvectors (columns)
    of their scatter matrix, the covariance times ``count``."""
    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def _grow(self, vector: np.ndarray) -> None:
        """Add the product of a vector with itself to the scatter matrix."""
        part = vector @ self.vectors
        total = self.values[-1] + part @ part
        if total <= 0:
            return
        close = 8 * PRECISION * total
        # Deflation: of equal eigenvalues all but one are turned out of the vector's way, and
        # directions in which it has nothing to add stay as they are.
        run = np.flatnonzero(np.diff(self.values, prepend=-np.inf, append=np.inf) > close)
        for start, end in zip(run[:-1], run[1:]):
            if end - start > 1:
                group = part[start:end]
                length = np.linalg.norm(group)
                if length:
                    mirror = group.copy()
                    mirror[-1] += length if group[-1] >= 0 else -length
                    turned = self.vectors[:, start:end]
                    turned -= np.outer(turned @ mirror, 2 * mirror / (mirror @ mirror))
                    part[start:end] = 0
                    part[end - 1] = -length if group[-1] >= 0 and mirror[-1] > 0 else length
        moving = np.flatnonzero(np.abs(part) * np.sqrt(total) > close)
        if not len(moving):
            return
        poles, part = self.values[moving], part[moving]
        roots, distance = _secular_roots(poles, part * part)
        # The vector for which these roots are exact gives orthogonal eigenvectors.
        ratio = -distance
        apart = poles[:, None] - poles[None, :]
        np.fill_diagonal(apart, 1)
        exact = np.sqrt(np.abs((ratio / apart).prod(axis=0))) * np.where(part < 0, -1, 1)
        turn = exact[None, :] / distance
        turn /= np.linalg.norm(turn, axis=1)[:, None]
        self.values[moving] = roots
        self.vectors[:, moving] = self.vectors[:, moving] @ turn.T
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def add(self, vector: np.ndarray) -> None:
        """Take in one more vector."""
        apart = vector - self.mean
        self._grow(apart * np.sqrt(self.count / (self.count + 1)))
        self.count += 1
        self.mean = self.mean + apart / self.count

    def merge(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum, one of its eigenvectors at a time."""
        if not other.count:
            return
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self._grow(vector * np.sqrt(value))
        total = self.count + other.count
        apart = other.mean - self.mean
        self._grow(apart * np.sqrt(self.count * other.count / total))
        self.mean = self.mean + apart * (other.count / total)
        self.count = total
