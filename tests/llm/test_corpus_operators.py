"""Near duplicates, sharding, vector search, licences and web archives."""

import hashlib
import random
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import functions as F

from shoplake.llm import licenses, near_duplicates, sharding, vector_search, warc
from shoplake.llm.components import components


def varied(text: str, changes: int, seed: int) -> str:
    """A copy with some words replaced."""
    words, rng = text.split(), random.Random(seed)
    for at in rng.sample(range(len(words)), changes):
        words[at] = f"new{seed}"
    return " ".join(words)


def similar(a: str, b: str) -> bool:
    x, y = ({tuple(t.lower().split()[i:i + 5]) for i in range(max(1, len(t.split()) - 4))} for t in (a, b))
    return len(x & y) >= 0.8 * len(x | y)


def test_links_equal_brute_force(documents):
    rng = random.Random(1)
    bases = [" ".join(f"w{rng.randint(0, 5000)}" for _ in range(150)) for _ in range(12)]
    texts = [varied(b, k % 6, i * 10 + k) for i, b in enumerate(bases) for k in range(8)] + bases + ["one two", "One  two", "one three"]
    docs = documents(enumerate(texts)).withColumn("node", F.lit(1))
    want = [sum(similar(a, b) for j, b in enumerate(texts) if i != j) for i, a in enumerate(texts)]
    for cell_nodes in (1000, 3):  # one cell for each group, and groups spread over many cells
        got = near_duplicates.similarity_classes(docs, cell_nodes=cell_nodes).orderBy("doc").collect()
        assert [r.links for r in got] == want
        label = {r.doc: r.class_id for r in got}
        assert all(label[i] == label[j] for i, a in enumerate(texts) for j, b in enumerate(texts) if similar(a, b))
        assert all(label[c] == c <= d for d, c in label.items())
        assert sum(r["first"] for r in got) == len(set(label.values()))


def test_one_document_of_each_class_stays(documents):
    text = " ".join(f"w{i}" for i in range(60))
    docs = documents([(5, text), (3, text), (3, text), (None, text), (7, varied(text, 1, 1)), (8, "other words"), (9, None), (10, "")])
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 8, 9, 10]
    assert near_duplicates.drop_near_duplicates(documents([])).count() == 0
    named = docs.withColumn("_Row_key", F.col("doc_id") * 2)
    kept = near_duplicates.drop_near_duplicates(named)
    assert kept.columns == named.columns
    assert sorted(r["_Row_key"] for r in kept.collect()) == [6, 16, 18, 20]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    got = {r.node: r.root for r in components(edges).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_shards_have_equal_bytes_and_gapless_slots(documents):
    rng = random.Random(2)
    docs = documents([(i, "é" * rng.randint(0, 200)) for i in range(3000)] + [(None, None), (1, None)]).withColumn("slot", F.lit("x"))
    rows = sharding.kd_shards(docs, ["source", "lang", "n_chars"], shards=5).withColumn("size", sharding.text_bytes("text")).collect()
    assert len(rows) == 3002
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(5)]
    assert max(sizes) - min(sizes) < 1500 and sum(sizes) == sum(r["size"] for r in rows)
    for s in range(5):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))


def test_target_bytes_set_the_number_of_shards(documents):
    docs = documents([(i, "a" * 99) for i in range(400)])
    assert sharding.kd_shards(docs, ["source"], target_bytes=10_000).select("shard").distinct().count() == 4
    assert sharding.kd_shards(documents([]), ["source"], shards=4).count() == 0


def test_search_finds_the_true_neighbours(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(1500, 24)).round(3)
    matrix[700:760] = matrix[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    odd = [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] + [1.0] * 23), (2060, [None] + [1.0] * 23), (None, [1.0] * 24),
           (2080, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, F.col("id") % 20 == 0, k=10, cell_candidates=400, cell_queries=30).collect()
    assert len(found) == 75 * 10
    hits = 0
    for query in range(0, 1500, 20):
        scores = matrix @ matrix[query]
        scores[query] = -np.inf
        got = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert np.allclose([r.score for r in got], [scores[r.vec_id] for r in got])
        assert all((-a.score, a.vec_id) < (-b.score, b.vec_id) for a, b in zip(got, got[1:]))
        hits += len({r.vec_id for r in got} & set(np.lexsort((np.arange(1500), -scores.round(9)))[:10].tolist()))
    assert hits / len(found) > 0.98
    assert vector_search.nearest(table.limit(0), F.col("id") % 20 == 0).count() == 0


def test_files_inherit_from_the_nearest_licence(spark):
    files = spark.createDataFrame([
        ("a", "LICENSE", "Released under the MIT License."), ("a", "lib/COPYING", "Licensed under the Apache License, Version 2.0."),
        ("a", "main.c", "int main"), ("a", "lib/deep/er/x.c", "int x"), ("a", "/lib/own.c", "code\nLicensed under CC BY-NC 4.0.\nmore"),
        ("a", "lib2/y.c", None), ("b", "main.c", "the license plate of a car"), (None, "z.c", ""), ("a", None, "text"),
    ], "repository string, path string, text string").withColumn("license", F.lit("clash"))
    got = {(r.repository, r.path): (r.license, r.inherited_from) for r in licenses.file_licenses(files).collect()}
    assert got == {
        ("a", "LICENSE"): ("MIT", None), ("a", "lib/COPYING"): ("Apache-2.0", None), ("a", "main.c"): ("MIT", "LICENSE"),
        ("a", "lib/deep/er/x.c"): ("Apache-2.0", "lib/COPYING"), ("a", "/lib/own.c"): ("CC-BY-NC-4.0", None),
        ("a", "lib2/y.c"): ("MIT", "LICENSE"), ("b", "main.c"): (None, None), (None, "z.c"): (None, None), ("a", None): (None, None)}
    assert licenses.file_licenses(files.limit(0)).count() == 0


def license_of(text):
    found = licenses.Templates(licenses.TEMPLATES, licenses.MIN_COSINE).of_text(text)
    return found and found["license"]


def test_close_relatives_get_their_own_labels():
    header = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
              "published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version.")
    for text, name in [
        ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"), ("CC BY-ND 4.0", "CC-BY-ND-4.0"), ("Licensed under CC BY 3.0.", "CC-BY-3.0"),
        ("Licensed under a Creative Commons Attribution-Share Alike 3.0 Unported License.", "CC-BY-SA-3.0"),
        (header.format("program", ";", "General", ";", "2"), "GPL-2.0"), (header.format("program", ":", "General", ",", "3"), "GPL-3.0"),
        (header.format("program", ":", "Affero General", ",", "3"), "AGPL-3.0"),
        (header.format("library", ";", "Lesser General", ";", "2.1"), "LGPL-2.1"),
        (header.format("library", ":", "Lesser General", ",", "3"), "LGPL-3.0"), ("Licensed under the GPLv2.", "GPL-2.0"),
        ("Licensed under the Apache License, Version 1.1.", "Apache-1.1"),
        ("Licensed under the GNU General Public License, version 4.", "unknown"), (licenses.BSD_START, "BSD-3-Clause"),
    ]:
        assert license_of(text) == name, text
    for names in licenses.TEMPLATES.items():
        assert {license_of(text) for text in names[1]} == {names[0]}


def test_notices_are_found_among_other_words():
    prose = "the river runs north past a quiet table and a green lamp " * 40
    # A copyright line made up for the test.
    apache = "Copyright 2020 Google Inc. Licensed under the Apache License, Version 2.0."
    for text, name in [
        (apache, "Apache-2.0"), (prose + apache + prose, "Apache-2.0"), (prose + "released under the MIT\nLicense " + prose, "MIT"),
        (prose + licenses.TEMPLATES["GPL-2.0"][-2] + prose, "GPL-2.0"), (prose, None), ("Some rights reserved.", None),
        ("# SPDX-License-Identifier: MIT", "MIT"), ("/* SPDX-License-Identifier: GPL-2.0-or-later */", "GPL-2.0"),
        ("// SPDX-License-Identifier: (Apache-2.0 OR ISC)\n// All rights reserved.", "(Apache-2.0 OR ISC)"),
    ]:
        assert license_of(text) == name, text[:200]


def test_reserved_rights_are_not_replaced_by_an_inherited_licence(spark):
    files = spark.createDataFrame([
        ("a", "LICENSE", "Released under the MIT License."), ("a", "kept.txt", "prose\nAll rights reserved.\nprose"),
        ("a", "given.txt", "All rights reserved.\nLicensed under CC BY 4.0."),
    ], "repository string, path string, text string")
    got = {r.path: (r.license, r.inherited_from) for r in licenses.file_licenses(files).collect()}
    assert got == {"LICENSE": ("MIT", None), "kept.txt": ("all-rights-reserved", None), "given.txt": ("CC-BY-4.0", None)}


def test_an_unlisted_licence_file_decides_for_its_folder(spark):
    files = spark.createDataFrame([
        ("a", "LICENSE", "Released under the MIT License."), ("a", "main.c", ""), ("a", "tools/license.py", "import re"),
        ("a", "tools/x.py", ""), ("a", "vendor/LICENSE.txt", "You may use this with the consent of its makers."),
        ("a", "vendor/deep/x.c", ""), ("a", "both/COPYING", None), ("a", "both/LICENSE", "Licensed under CC BY 4.0."), ("a", "both/x.c", ""),
    ], "repository string, path string, text string")
    got = {r.path: (r.license, r.inherited_from) for r in licenses.file_licenses(files).collect()}
    assert got == {
        "LICENSE": ("MIT", None), "main.c": ("MIT", "LICENSE"), "tools/license.py": ("MIT", "LICENSE"), "tools/x.py": ("MIT", "LICENSE"),
        "vendor/LICENSE.txt": ("unknown", None), "vendor/deep/x.c": ("unknown", "vendor/LICENSE.txt"),
        "both/COPYING": ("unknown", None), "both/LICENSE": ("CC-BY-4.0", None), "both/x.c": ("CC-BY-4.0", "both/LICENSE")}


def test_archived_records_come_back(spark, scratch):
    long, short = "<p>é</p>" * 200, "<p>hi</p>"
    pages = [(1, "http://a/1", long), (2, "http://a/2\r\nX: y", long), (3, None, short), (4, "http://a/4", short), (5, "http://a/5", None),
             (None, "http://a/6", long + "!"), (7, "http://a/7", "WARC/1.1\r\n\r\n" * 200)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    warc.write_archive(table, f"{scratch}/archive")
    records = warc.read_archive(spark, f"{scratch}/archive")
    got = {r.id: r for r in records.collect()}
    for i, url, html in pages:
        payload = (html or "").encode()
        assert bytes(got[i].payload) == payload and got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == hashlib.sha1(payload).hexdigest()
        header, _, body = bytes(got[i].record).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and body == (b"" if i == 1 else payload) + b"\r\n\r\n"
        assert f"Content-Length: {len(body) - 4}".encode() in header.split(b"\r\n")
    assert {i: (r.record_type, r.refers_to) for i, r in got.items() if r.record_type == "revisit"} == {1: ("revisit", 2)}
    assert got[2].url == "http://a/2X: y"
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 5
    warc.export_warc(records.where("id = 4").coalesce(1), f"{scratch}/warc")
    assert "".join(r.value for r in spark.read.text(f"{scratch}/warc", wholetext=True).collect()).encode() == bytes(got[4].record)
    warc.write_archive(table.limit(0), f"{scratch}/empty")
    assert warc.read_archive(spark, f"{scratch}/empty").count() == 0


def test_texts_of_whole_licences_are_known():
    known = licenses.Templates(licenses.TEMPLATES, licenses.MIN_COSINE)
    of = lambda text: (known.of_text(text) or {}).get("license")
    apache = "\n   Apache License\n  Version 2.0, January 2004\n http://www.apache.org/licenses/\n\n1. Definitions.\n"
    assert of(apache) == "Apache-2.0"
    assert of("GNU Free Documentation License\nVersion 1.3, 3 November 2008\n\nYou may relicense under CC-BY-SA 3.0.") == "GFDL-1.3"
    assert of("This is free and unencumbered software released into the public domain.") == "Unlicense"
    # What is bundled follows the licence of the whole, and so do the tags of parts.
    filler = "one more line of terms\n" * 300
    assert of(apache + filler + "This part: SPDX-License-Identifier: MIT\n" + filler + "Released under the ISC License.") == "Apache-2.0"
    assert of(filler + "SPDX-License-Identifier: MIT") == "MIT"


def test_licence_columns_in_capitals_are_replaced(spark):
    files = spark.createDataFrame([("r", "a.py", "Released under the MIT License.", "x")], "repository string, path string, text string, License string")
    row = licenses.file_licenses(files).first()
    assert row.asDict() == {"repository": "r", "path": "a.py", "license": "MIT", "cosine": 1.0, "inherited_from": None} or abs(row.cosine - 1) < 1e-9


def test_shards_of_rows_with_odd_numbers_and_names(spark):
    rows = [(i, f"text {i}", [1.5, float("nan"), float("inf"), None][i % 4], i, -i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, weight double, _start int, _size int")
    got = sharding.kd_shards(docs, ["weight"], shards=4)
    assert got.columns == [*docs.columns, "shard", "slot"]
    assert {(r.doc_id, r._start, r._size) for r in got.collect()} == {(i, i, -i) for i in range(40)}
    assert {r["count"] for r in got.groupBy("shard").count().collect()} <= {9, 10, 11}


def test_archive_dates_are_utc(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    pages = spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        warc.write_archive(pages, f"{scratch}/archive")
        record = bytes(warc.read_archive(spark, f"{scratch}/archive").first().record).decode()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    written = datetime.strptime(record.split("WARC-Date: ")[1][:20], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)
    assert abs((datetime.now(timezone.utc) - written).total_seconds()) < 600
