"""Quality grades, page rendering, token counts, packing and leak search."""

import random
import time
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm import decontamination, html_text, packing, quality, token_counts
from shoplake.llm.word_encoding import WordEncoder

ODD_TEXTS = [None, "", " ", "  a\n\nb \t", "▁x ▁▁", "É́ ß ÖL", "don't 'S 1234 ...!!", "<s> <|endoftext|> </s>", "日本語 text ٣",
             "word " * 30_000, "x" * 20_000]
WORDS = "river stone lamp green walk table quiet north paper glass".split()


def sentences(count, seed, spoiled=()):
    """Made-up sentences; some of them hold one of the given words."""
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=30) + ([rng.choice(spoiled)] if spoiled else [])) for _ in range(count)]


def test_held_out_texts_get_their_grades(spark, documents):
    texts = [*sentences(150, 1), *sentences(150, 2, ["###", "%%%"]), *sentences(150, 3, ["dreadful", "vile"])]
    docs = documents(enumerate(texts)).withColumn("key", F.lit("clash"))
    grades = {i: 2 - i // 150 for i in range(len(texts))}
    rated = spark.createDataFrame([(i, g) for i, g in grades.items() if i % 2] + [(None, 1), (3, None)], "doc_id long, grade int")
    model = quality.fit_on(docs, rated, top=2)
    assert model.thresholds[0] <= model.thresholds[1]
    got = {r.doc_id: r for r in quality.grade(docs, model).collect()}
    unseen = [i for i in grades if i % 2 == 0]
    assert np.mean([got[i].keep == (grades[i] == 2) for i in unseen]) > 0.95
    assert np.mean([abs(got[i].expected_grade - grades[i]) < 0.5 for i in unseen]) > 0.9
    selected = quality.select(docs, model)
    assert selected.columns == docs.columns
    assert {r.doc_id for r in selected.collect()} == {i for i, r in got.items() if r.keep}


def test_without_ratings_every_text_is_kept(spark, documents):
    docs = documents([(1, None), (1, None), (None, "a"), (3, "")])
    model = quality.fit_on(docs, spark.createDataFrame([], "doc_id long, grade int"), top=2)
    assert [r.keep for r in quality.grade(docs, model).collect()] == [True] * 4
    assert quality.grade(documents([]), model).count() == 0


PAGE = """<!doctype html><html><head><title>Title</title><style>p{}</style><body><h1>Big  news</h1><p>One<p>two <b>bold</b><br>line
<ul><li>a<li>b<ol start=3><li>x</ol></ul><table><tr><th>Name<th>Price<tr><td>Tea<td>1.50</table>
<div hidden>secret</div><span style="display:none">secret</span><script>secret("<p>")</script>&lt;end&gt;"""


def test_page_text_is_laid_out_as_shown():
    assert html_text.visible_text(PAGE) == (
        "Big news\n\nOne\n\ntwo bold\nline\n\n- a\n- b\n  3. x\n\nName  Price\nTea   1.50\n\n<end>")


def test_formulas_and_drawings_keep_their_text():
    assert html_text.visible_text("so <math><mfrac><mrow><mi>a</mi><mo>+</mo><mn>1</mn></mrow> <msup><mi>b</mi><mn>2</mn></msup></mfrac>"
                                  "<annotation>TeX</annotation></math>.") == "so (a+1)/b^2."
    assert html_text.visible_text("<svg><title>tip</title><g><path d='M0'/><text>North</text><text>South</text></g></svg>end") == "North South end"
    assert html_text.visible_text("<div><svg class='icon'/>after</div><p>next") == "after\n\nnext"
    assert html_text.visible_text("<svg><defs/><text>Label</text></svg>") == "Label"


def test_text_ends_an_unclosed_head():
    assert html_text.visible_text("<head><title>T</title><body>Hello") == "Hello"
    assert html_text.visible_text("<head><title>T</title>\nHello <b>you</b>") == "Hello you"
    assert html_text.visible_text("<head><noscript><link><body>Hello") == "Hello"


def test_code_and_cells_keep_their_lines():
    code = "<pre><code>def f():\n    <span>return</span> 1\n\n\nf()\n</code></pre>"
    shown = "def f():\n    return 1\n\n\nf()"
    assert html_text.visible_text(f"a{code}b") == f"a\n\n{shown}\n\nb"
    assert html_text.visible_text(f"<table><tr><td>{code}</table>") == shown
    assert html_text.visible_text("<table><tr><td><ul><li>Home<li>News</ul><td><p>One<p>Two<tr><td>x<td>y</table>") == (
        "- Home  One\n- News\n        Two\nx       y")
    wide = "word " * 20
    assert html_text.visible_text(f"<table><tr><td><p>{wide}<p>b<td>c</table>") == f"{wide.strip()}\n\nb\n\nc"


def test_list_items_start_beside_their_mark():
    assert html_text.visible_text("<ul><li><p>One</p><p>more</p></li><li><div>Two</div></li><li></li></ul>end") == "- One\n\nmore\n\n- Two\n-\n\nend"
    assert html_text.visible_text("<ul><li><ul><li>deep</ul></ul>") == "-\n  - deep"


def test_double_breaks_leave_an_empty_line():
    assert html_text.visible_text("a<br><br>b<br>c<br></p>d") == "a\n\nb\nc\nd"


def test_spanning_cells_keep_the_columns():
    assert html_text.visible_text("<table><tr><th rowspan=2>Day<th colspan=2>Tea<th>Sum<tr><td>hot<td>cold<td>all<tr><td>Mon<td>1<td>2<td>3</table>") == (
        "Day  Tea        Sum\n     hot  cold  all\nMon  1    2     3")
    assert html_text.visible_text("<table><tr><td colspan=9999>a<td>b<tr><td>c<td rowspan=x>d</table>") == "a    b\nc  d"


def test_only_what_is_visible_is_shown():
    assert html_text.visible_text("<details><summary>More</summary>folded</details><details open><summary>S</summary>open</details>") == "More\nS\nopen"
    hidden = "<div style='visibility: hidden'>no <b style='visibility:visible'>yes</b><ul><li>no</ul><table><tr><td>no</table></div>"
    assert html_text.visible_text(hidden) == "yes"


@pytest.mark.parametrize("part", ["<a ", "<", "</a ", "<!-- ", "<a b='", "<?", "<![CDATA[", "&", "<a>"])
@pytest.mark.parametrize("end", ["", ">"])
def test_a_megabyte_of_broken_tags_renders_quickly(part, end):
    start = time.process_time()
    html_text.visible_text(part * (1_000_000 // len(part)) + end)
    assert time.process_time() - start < 10


def test_odd_pages_render():
    assert html_text.visible_text(None) == html_text.visible_text("") == ""
    assert html_text.visible_text("<div>" * 5000 + "deep") == "deep"
    assert html_text.visible_text("<table><tr><td>" * 2000 + "deep<td>er") == "deep er"
    assert html_text.visible_text("<ul><li>" * 2000 + "deep").endswith("- deep")
    assert html_text.visible_text("</p></table>a<td>b<li>c") == "ab\n- c"
    assert html_text.visible_text("<pre>a\n  b</pre>") == "a\n  b"


def test_token_counts_equal_the_library(spark, tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "i long, t string").select(
        "i", token_counts.token_count("t", path).alias("n")).collect()
    assert {r.i: r.n for r in got} == {i: len(model.encode(t or "")) for i, t in enumerate(ODD_TEXTS)}


def test_word_ids_equal_the_tokenizer(tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    encoder, tokenizer = WordEncoder(path), Tokenizer.from_file(path)
    rng = random.Random(4)
    strings = [s.removesuffix("</w>") for s in sorted(tokenizer.get_vocab()) if s.isascii()]
    mixed = [" ".join("".join(rng.choices(strings, k=3)) for _ in range(3000))]
    for text in [t for t in ODD_TEXTS if t] + mixed:
        assert np.frombuffer(encoder.encode(text), "uint32").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_pieces_restore_the_documents(documents, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    texts = [*ODD_TEXTS, *(" ".join(WORDS * k) for k in range(1, 40))]
    docs = documents([*enumerate(texts), (None, "a"), (None, "a")])
    rows = packing.pack(docs, path, sequence_tokens=64, open_sequences=8).collect()
    tokenizer, by_doc, by_sequence = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(p.ids for p in pieces), "uint32").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(p.length == 64 for p in pieces[:-1]) and [p.start for p in pieces] == [64 * k for k in range(len(pieces))]
    assert len(by_doc[None]) == 2
    for places in by_sequence.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 64
    assert packing.pack(documents([]), path).count() == 0


def test_tightest_open_sequence_is_filled_and_the_fullest_closes():
    bins = packing.OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7)] == [(0, 0), (1, 0)]
    assert bins.place(3) == (1, 7)  # fits exactly
    assert bins.place(9) == (2, 0)
    assert bins.place(8) == (3, 0)  # a third open one: sequence 2, the fullest, closes
    assert bins.place(1) == (3, 8)


def edits(a, b):
    """Least edit distance of ``a`` to any substring of ``b``."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(5)
    for _ in range(300):
        a, b = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (12, 30))
        assert decontamination.best_match(a, b)[0] == edits(a, b)


def test_leaks_are_found_despite_edits(spark, documents):
    item = "The quick brown fox jumps over the lazy dog while seven green lamps glow above a quiet northern river."
    edited = item.replace("quick", "quikc").upper().replace(" ", "\n", 3)
    other = " ".join(sentences(3, 6))
    docs = documents([(1, f"{other} {item} {other}"), (2, f"İ {edited}"), (3, other), (4, None), (5, ""), (1, item),
                      (6, item[:50] + other)]).withColumn("item", F.lit(0))
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, ""), (None, item)], "item_id long, text string")
    found = sorted(decontamination.find_leaks(docs, items, block_characters=1).collect())
    assert [(r.doc_id, r.item, r.distance) for r in found] == [(1, 7, 0), (1, 7, 0), (2, 7, 2)]
    assert found[1].start == len(other) + 1 and found[1].end == len(other) + 1 + len(item)
    clean = decontamination.drop_leaks(docs, items)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6]
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0
    assert decontamination.drop_leaks(docs, items.limit(0)).count() == docs.count()


def test_very_short_items_count_only_as_whole_texts(spark, documents):
    docs = documents([(1, "My eyes say yes."), (2, " Yes\n"), (3, "Wo liegt 北京是中国的首都城市 denn?"), (4, "yes yes")])
    items = spark.createDataFrame([(1, "yes"), (2, "北京是中国的首都城市")], "item_id long, text string")
    assert sorted((r.doc_id, r.item) for r in decontamination.find_leaks(docs, items).collect()) == [(2, 1), (3, 2)]
