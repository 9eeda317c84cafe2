"""Repeated passages, the conversation tree and whitened vectors, each against a plain computation."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import whitening
from shoplake.llm.eigen_update import Spectrum
from shoplake.llm.prefix_trie import prefix_trie
from shoplake.llm.repeats import without_repeats
from shoplake.llm.suffix_array import suffix_array


def test_suffix_array_equals_sorting():
    rng = random.Random(1)
    for _ in range(500):
        text = np.array([rng.randint(0, rng.choice([0, 1, 4])) for _ in range(rng.randint(0, 40))], "uint8")
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: tuple(text[i:]))


def what_stays(texts: list[str | None], length: int) -> list[bytes]:
    seen, found = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - length + 1):
            if data[at:at + length] in seen:
                gone.update(range(at, at + length))
            seen.add(data[at:at + length])
        found.append(bytes(b for i, b in enumerate(data) if i not in gone))
    return found


@pytest.mark.parametrize("length, many_contexts", [(20, 2000), (20, 3), (100, 2000)])
def test_repeated_passages_equal_brute_force(documents, length, many_contexts):
    # Made-up letters: shared passages, runs of one letter, copies, null and empty texts.
    rng = random.Random(length)
    passages = ["".join(rng.choice("abcé ") for _ in range(150)) for _ in range(5)]
    part = lambda: rng.choice([rng.choice(passages)[rng.randint(0, 60):rng.randint(60, 150)], "a" * rng.randint(0, 300),
                               "".join(rng.choice("abcdefgh") for _ in range(rng.randint(0, 50)))])
    texts = ["".join(part() for _ in range(rng.randint(0, 6))) for _ in range(60)]
    texts += [None, "", texts[3], texts[3]]
    docs = documents(enumerate(texts)).withColumn("anchor", F.lit(1)).repartition(3)
    rows = sorted(without_repeats(docs, length=length, many_contexts=many_contexts).collect())
    assert [bytes(r.kept) for r in rows] == what_stays(texts, length)
    for row, text in zip(rows, texts):
        data = (text or "").encode()
        spans = [(s["start"], s["start"] + s["length"]) for s in row.removed]
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
        assert b"".join(data[a:b] for a, b in zip([0] + [e for _, e in spans], [s for s, _ in spans] + [len(data)])) == row.kept


def test_repeats_within_one_stretch_of_periodic_text(documents):
    # Made-up separators; no other text shares their strings.
    texts = ["a" * 150, "b" * 299, "-=" * 80, "abc" * 60 + "end", "c" * 100, "d" * 101, "x" + "<br/> " * 30]
    rows = sorted(without_repeats(documents(enumerate(texts))).collect())
    assert [bytes(r.kept) for r in rows] == what_stays(texts, 100)


def test_repeats_of_documents_without_or_with_equal_ids(documents):
    text = "".join(random.Random(5).choices("abcdefgh", k=200))
    rows = without_repeats(documents([(None, text), (4, text), (4, text), (4, "short")])).collect()
    assert sorted((r.id or -1, bytes(r.kept)) for r in rows) == [(-1, text.encode()), (4, b""), (4, b""), (4, b"short")]
    assert without_repeats(documents([])).count() == 0


def tree_of(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children, totals = defaultdict(list), defaultdict(list), {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(totals[c][0] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = leaves, own + sum(totals[c][1] for c in children[node])
        if node:
            children[node[:-1]].append(node)
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return sorted((min(members[n]), len(n), min(members[n[:-1]]) if n else -1, len(members[n]), len(children[n]), *totals[n],
                   hashlib.sha256(ends(n).encode()).hexdigest()) for n in members)


@pytest.mark.parametrize("height", [16, 3])
def test_conversation_tree_equals_plain_tree(spark, height):
    # Made-up turns that differ rarely, so that branches are long.
    rng = random.Random(height)
    talks = {i: [("a" if rng.random() < .95 else "b", rng.choice(["é"] * 9 + [""])) for _ in range(rng.randint(1, 25))] for i in range(40)}
    rows = [(c, d, r or None, t or None, "x") for c, turns in talks.items() for d, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows + [(None, 0, "a", "b", "x")], "conv_id long, turn int, role string, text string, node string")
    tree = prefix_trie(table, turnless=spark.createDataFrame([(90,), (90,), (None,)], "conv_id long"), height=height)
    assert sorted(tuple(-1 if v is None else v for v in r) for r in tree.collect()) == tree_of(talks | {90: []})
    assert prefix_trie(table.limit(0)).count() == 0


@pytest.mark.parametrize("kind", ["varied", "repeated", "equal", "few"])
def test_spectra_of_growing_sets(kind):
    random = np.random.default_rng(3)
    rows = {"varied": random.normal(size=(200, 12)), "repeated": np.repeat(random.normal(size=(4, 8)), 9, axis=0),
            "equal": np.ones((5, 4)), "few": random.normal(size=(3, 9))}[kind]
    first, second = Spectrum.empty(rows.shape[1]), Spectrum.empty(rows.shape[1])
    for i, row in enumerate(rows):
        (first if i % 3 else second).add(row)
    first.merge(second)
    apart = rows - rows.mean(axis=0)
    assert np.allclose(first.vectors * first.values @ first.vectors.T, apart.T @ apart)
    assert np.allclose(first.vectors.T @ first.vectors, np.eye(rows.shape[1]))


def test_whitened_vectors_equal_direct_computation(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(300, 6)) * [1, 2, 3, 4, 5, 0]
    odd = [(900, None), (901, [1.0, None, 1.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, []), (905, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    known = whitening.prepared(table.withColumn("vector", F.lit(1)).repartition(5))
    model = whitening.fit(known, components=10)
    rows = sorted(whitening.whiten(known, model).collect())

    whole = np.floor(vectors * 64).astype("int64") + 1_000_000
    apart = len(whole) * whole - whole.sum(axis=0)
    variances, axes = np.linalg.eigh((apart / 300).T @ (apart / 300) / 300)
    want = (apart / 300) @ axes[:, :0:-1] / np.sqrt(variances[:0:-1])
    assert [r.id for r in rows] == list(range(300)) and [r.deviation for r in rows] == (apart ** 2).sum(axis=1).tolist()
    assert np.allclose(np.abs([r.whitened for r in rows]), np.abs(want))
    assert np.allclose(model.explained, variances[:0:-1] / variances.sum()) and whitening.identity_error(known, model) < 1e-9
    assert whitening.fit(whitening.prepared(table.where("vec_id > 899 and vec_id < 905"))) is None
    same = whitening.prepared(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], table.schema))
    assert [list(r.whitened) for r in whitening.whiten(same, whitening.fit(same)).collect()] == [[], []]
