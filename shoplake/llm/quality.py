"""Ordinal quality model: which grade would a reader give this text?

Grades 0 < 1 < ... < top follow a cumulative-link (proportional odds) regression: one score
per text, the sum of the weights of its distinct hashed tokens, is compared with ordered
thresholds, P(grade > k) = sigmoid(score - threshold[k]). An L1 penalty keeps only tokens
that tell grades apart, so long texts do not collect noise from thousands of rare words.
The model is fitted on a bounded, hash-ordered sample of the rated texts and then scores
every text where it lies, without a shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rated texts used for fitting, at most. Their hashed tokens (about 1 kB each) are the only
# rows that reach the driver.
FIT_TEXTS = 12_000
# Selection asks for at least this probability of the top grade.
MIN_TOP_PROBABILITY = 0.5
HASH_BITS = 18
TOKEN = re.compile(r"[^\W_]+|[^\w\s]+|_+")
# Tokens among which repeated ones are counted in long texts.
WINDOW = 400
# Remembered tokens per process; the table starts over beyond it, which costs time only.
MEMO_ENTRIES = 400_000


def tokens(text: str | None) -> set[str]:
    """Distinct lower-case words and symbol runs, plus a mark per tenth of repeated ones.

    Long texts repeat more words by nature, so theirs are counted in windows that cover the
    whole text, and averaged."""
    found = TOKEN.findall((text or "").lower())
    distinct = set(found)
    if len(found) >= WINDOW:
        starts = [*range(0, len(found) - WINDOW, WINDOW), len(found) - WINDOW]
        different = sum(len(set(found[at:at + WINDOW])) for at in starts)
        distinct.add(f" long repeated {10 - 10 * different // (WINDOW * len(starts))}")
    elif found:
        distinct.add(f" repeated {10 - 10 * len(distinct) // len(found)}")
    return distinct


def bucket(token: str) -> int:
    return zlib.crc32(token.encode("utf-8", "replace")) & ((1 << HASH_BITS) - 1)


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for every score (rows) and k from 0 (columns)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -40, 40)))


def fit(texts: list[np.ndarray], grades: np.ndarray, top: int, penalty: float = 2e-4, steps: int = 200) -> OrdinalModel:
    """Maximum likelihood with an L1 penalty, by accelerated proximal gradient steps.

    ``texts`` holds each text's distinct buckets. Without rated texts the model gives every
    text the top grade, so nothing is rejected on no evidence.
    """
    weights = np.zeros(1 << HASH_BITS)
    if not len(texts):
        return OrdinalModel(weights, np.full(top, -10.0))
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    used, columns = np.unique(np.concatenate(texts), return_inverse=True)
    n, above = len(texts), grades[:, None] > np.arange(top)[None, :]
    # Steps no longer than the curvature allows: a token's bound is the token count of its texts.
    sizes = np.bincount(rows, minlength=n)
    step = 2 * n / np.bincount(columns, sizes[rows])
    rate = np.clip((above.sum(0) + 0.5) / (n + 1), 1e-3, 1 - 1e-3)
    cuts = np.log((1 - rate) / rate)
    w = ahead = np.zeros(len(used))
    pace = 1.0
    for _ in range(steps):
        score = np.bincount(rows, ahead[columns], n)
        # Gradient of the cumulative link: neighbouring cut probabilities bound the grade.
        p = 1 / (1 + np.exp(np.clip(cuts[None, :] - score[:, None], -40, 40)))
        low = np.where(grades > 0, np.take_along_axis(np.c_[np.ones(n), p], grades[:, None], 1)[:, 0], 1.0)
        high = np.take_along_axis(np.c_[p, np.zeros(n)], grades[:, None], 1)[:, 0]
        toward = 1 - low - high
        gradient = -np.bincount(columns, toward[rows], len(used)) / n
        moved = ahead - step * gradient
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, w, pace = new + (pace - 1) / faster * (new - w), new, faster
        # The thresholds follow by a damped step each, and stay in order.
        cuts = np.maximum.accumulate(cuts + 2.0 * (p.mean(0) - above.mean(0)))
    weights[used] = w
    return OrdinalModel(weights, cuts)


def fit_on(docs: DataFrame, ratings: DataFrame, top: int, id_column: str = "doc_id", text_column: str = "text",
           fit_texts: int = FIT_TEXTS) -> OrdinalModel:
    """Fit on at most ``fit_texts`` rated texts, chosen by a hash of their ids.

    ``ratings`` has the id column and an integer ``grade`` from 0 to ``top``. Rows with a
    null are left out; the lowest of several grades of one id counts.
    """
    key = F.col("key")
    chosen = (ratings.select(F.col(id_column).alias("key"), F.col("grade").cast("int").alias("grade"))
              .where(key.isNotNull() & F.col("grade").between(0, top))
              .groupBy("key").agg(F.min("grade").alias("grade")).orderBy(F.xxhash64("key"), key).limit(fit_texts))

    @F.pandas_udf("binary")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.fromiter(map(bucket, tokens(t)), "int32").tobytes())

    # The limit above bounds the broadcast side.
    rated = (docs.select(F.col(id_column).alias("key"), F.col(text_column).alias("text"))
             .join(F.broadcast(chosen), "key").groupBy("key", "grade").agg(F.min("text").alias("text"))
             .select("key", "grade", hashed("text").alias("buckets")).toPandas().sort_values("key"))
    texts = [np.unique(np.frombuffer(b, "int32")) for b in rated["buckets"]]
    return fit(texts, rated["grade"].to_numpy("int64"), top)


def score(model: OrdinalModel, text: Column | str) -> Column:
    """The model's score of a text column; a null text scores as an empty one."""
    kept = np.flatnonzero(model.weights)
    weights = dict(zip(kept.tolist(), model.weights[kept].tolist()))

    class TokenWeights(dict):
        def __missing__(self, token: str) -> float:
            if len(self) > MEMO_ENTRIES:
                self.clear()
            self[token] = weight = weights.get(bucket(token), 0.0)
            return weight

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weight = TokenWeights().__getitem__
        for texts in batches:
            yield pd.Series([sum(map(weight, sorted(tokens(t)))) for t in texts], dtype="float64")

    return scores(text)


def grade(docs: DataFrame, model: OrdinalModel, id_column: str = "doc_id", text_column: str = "text",
          min_top_probability: float = MIN_TOP_PROBABILITY) -> DataFrame:
    """A row per document: its id, ``expected_grade``, ``top_probability`` and ``keep``.

    Every row is graded, repeated ones alike; null and empty texts score zero.
    """
    above = [1 / (1 + F.exp(F.lit(float(t)) - F.col("score"))) for t in model.thresholds]
    expected = above[0]
    for p in above[1:]:
        expected = expected + p
    return (docs.select(F.col(id_column), score(model, F.col(text_column)).alias("score"))
            .select(F.col(id_column), expected.alias("expected_grade"), above[-1].alias("top_probability"))
            .withColumn("keep", F.col("top_probability") >= min_top_probability))


def select(docs: DataFrame, model: OrdinalModel, text_column: str = "text",
           min_top_probability: float = MIN_TOP_PROBABILITY) -> DataFrame:
    """The documents whose probability of the top grade is high enough, all columns kept."""
    limit = float(model.thresholds[-1] + np.log(min_top_probability / (1 - min_top_probability)))
    return docs.where(score(model, F.col(text_column)) >= limit)
