"""Suffix array of a byte string by the difference cover modulo 3, and runs of equal prefixes."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order; ``text`` holds non-negative integers.

    Suffixes that start at 1 or 2 modulo 3 are the sample: their first three symbols are sorted
    and named, and while names repeat, the string of names is sorted the same way. The other
    suffixes are one symbol followed by a sampled suffix, so one more sort orders them, and
    the two orders merge by comparing a symbol or two and a rank. Needs at most 2,000,000 symbols.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: tuple(text[i:])), "int64")
    symbols = np.concatenate((text.astype("int64") + 1, np.zeros(3, "int64")))
    # Where n is 1 modulo 3 the empty suffix joins the sample, so that the names of both
    # residues never run into each other.
    end = n + (n % 3 == 1)
    sample = np.concatenate((np.arange(1, end, 3), np.arange(2, end, 3)))
    base = symbols.max() + 1
    triples = (symbols[sample] * base + symbols[sample + 1]) * base + symbols[sample + 2]
    distinct, names = np.unique(triples, return_inverse=True)
    if len(distinct) < len(sample):
        names[suffix_array(names)] = np.arange(len(sample))
    ordered = np.empty(len(sample), "int64")
    ordered[names] = sample
    rank = np.zeros(n + 3, "int64")
    rank[sample] = names + 1
    ordered = ordered[ordered < n]

    ranks = len(sample) + 1
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(symbols[rest] * ranks + rank[rest + 1], kind="stable")]
    one, two = ordered[ordered % 3 == 1], ordered[ordered % 3 == 2]
    by_one = lambda i: symbols[i] * ranks + rank[i + 1]
    by_two = lambda i: (symbols[i] * base + symbols[i + 1]) * ranks + rank[i + 2]
    place = np.arange(len(rest)) + np.searchsorted(by_one(one), by_one(rest)) + np.searchsorted(by_two(two), by_two(rest))
    merged, sampled = np.empty(n, "int64"), np.ones(n, bool)
    sampled[place] = False
    merged[place], merged[sampled] = rest, ordered
    return merged


def prefix_runs(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """A number for each suffix in ``order``, equal for neighbours whose first ``length`` bytes
    are equal. All suffixes must have that many."""
    width = 8 if length >= 8 else 1
    words = np.ndarray((max(len(text) - width + 1, 0),), f"<u{width}", np.ascontiguousarray(text), strides=(1,))
    same = np.ones(max(len(order) - 1, 0), bool)
    for at in [*range(0, length - width, width), length - width]:
        compared = np.flatnonzero(same)
        same[compared] = words[order[compared] + at] == words[order[compared + 1] + at]
    return np.concatenate((np.zeros(min(len(order), 1), "int64"), np.cumsum(~same)))
