"""Removal of long byte strings that the corpus holds more than once.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier: in a document
with a smaller id, or further up in the same one. Strings with equal bytes are brought together
by their content, sorted as suffixes, and compared with their neighbours in that order:

1. Every string has an anchor, the least hash among its short substrings. Successive strings
   with one anchor form a context, at most twice the length. Equal contexts repeat as a whole,
   so only the earliest of them is looked at further. Each task first does this for its own rows.
2. Where one anchor has different contexts, or a context may hold a string twice, as "-=-=-=" does,
   their suffixes are sorted with the difference-cover algorithm, a block of anchors at a time,
   and neighbours with an equal prefix are repeats.
   An anchor with very many contexts is left to a grouping by the strings themselves.
3. The strings found to repeat cover the bytes to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.suffix_array import prefix_runs, suffix_array
from shoplake.session import new_run_dir

LENGTH = 100
# Bytes hashed at once, so that they stay in the processor's cache, and bytes sorted at once.
HASHED, BLOCK = 1 << 16, 1 << 20
# An anchor with more contexts than this is spread over tasks, string by string.
MANY_CONTEXTS = 2_000
NO_ID = -(1 << 63)

SCATTER = np.random.default_rng(7).integers(0, 1 << 63, 256).astype("uint64")
BASE, FIRST_ODD, SECOND_ODD = np.uint64(0x2545F4914F6CDD1D), np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
PLACE = "doc long, twin long, first long, count int"


def _scattered(hashes: np.ndarray) -> np.ndarray:
    """Hashes with all bits depending on each other."""
    mixed = hashes * FIRST_ODD
    mixed ^= mixed >> np.uint64(32)
    mixed *= SECOND_ODD
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _hashes(data: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """For each size, the polynomial hash of the substring of that size at every start, made of
    those of substrings whose sizes are powers of two."""
    power, level, factor = 1, SCATTER[data], BASE
    found, done = [np.zeros(len(data) + 1, "uint64") for _ in sizes], [0] * len(sizes)
    while True:
        for i, size in enumerate(sizes):
            if size & power:
                part = level[done[i]:]
                found[i] = found[i][:len(part)] * factor + part
                done[i] += power
        if power * 2 > max(sizes):
            return found
        level = level[:-power] * factor + level[power:]
        factor, power = np.uint64(int(factor) ** 2 % (1 << 64)), power * 2


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every window of that many values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def contexts(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, start and number of strings of every context in ``data``, which
    holds documents that end at ``ends``, and whether it may hold a string twice."""
    if len(data) < length:
        return (np.zeros(0, "uint64"),) * 2 + (np.zeros(0, "int64"),) * 2 + (np.zeros(0, bool),)
    key_size = max(1, length // 4)
    keys, whole = _hashes(data, key_size, length)
    keys = _scattered(keys)
    anchor = _least(keys, length - key_size + 1)
    # Between equal strings the anchor's first place is passed, and a later one takes over.
    passed = np.cumsum(np.append(False, (anchor[1:] == anchor[:-1]) & (keys[:len(anchor) - 1] == anchor[:-1])))
    starts = np.arange(len(anchor))
    document = np.searchsorted(ends, starts, side="right")
    inside = starts + length <= ends[document]
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (document[1:] != document[:-1])
    # Text such as a row of equal letters has one anchor throughout; it is cut into pieces.
    new |= (starts - np.maximum.accumulate(np.where(new, starts, 0))) % length == 0
    starts, new = starts[inside], new[inside]
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    first = starts[first]
    content = _scattered(_scattered(whole[first]) + whole[first + count - 1]) + count.astype("uint64")
    return anchor[first], content, first, count, passed[first + count - 1] > passed[first]


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column and where each value ends in them."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], "int64")[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", "uint8")[offsets[0]:offsets[-1]]
    return data, offsets[1:] - offsets[0]


def _find_contexts(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = _bytes_of(batch.column("text"))
            parts = []
            for at in range(0, len(data), HASHED):
                anchor, content, first, count, within = contexts(data[at:at + HASHED + length - 1], np.maximum(ends - at, 0), length)
                parts.append((anchor, content, first + at, count, within))
            if not parts:
                continue
            anchor, content, first, count, within = map(np.concatenate, zip(*parts))
            row = np.searchsorted(ends, first, side="right")
            starts = np.concatenate(([0], ends[:-1])).astype("int64")
            doc, twin = batch.column("doc").to_numpy(), batch.column("twin").to_numpy()
            rank = np.empty(len(batch), "int64")
            rank[np.lexsort((twin, doc))] = np.arange(len(batch))
            order = np.lexsort((first, rank[row], content))
            repeats = np.zeros(len(order), bool)
            repeats[order[1:]] = (content[order[1:]] == content[order[:-1]]) & (anchor[order[1:]] == anchor[order[:-1]])
            # Known repeats need no comparison; they travel under keys of their own.
            anchor = np.where(repeats, _scattered(content + first.astype("uint64")), anchor)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view("int64")), pa.array(content.view("int64")), pa.array(doc[row]), pa.array(twin[row]),
                 pa.array(first - starts[row]), pa.array(count.astype("int32")), pa.array(repeats), pa.array(within)],
                ["anchor", "content", "doc", "twin", "first", "count", "repeats", "within"])
    return find


def new_strings(block: pa.Table, length: int) -> pa.RecordBatch:
    """The strings of a block of contexts that no earlier one equals, as contexts again."""
    data, ends = _bytes_of(block.column("text").combine_chunks())
    doc, twin, first, count = (block.column(c).to_numpy() for c in ("doc", "twin", "first", "count"))
    begins = np.concatenate(([0], ends[:-1])).astype("int64")
    context = np.repeat(np.arange(len(ends)), ends - begins)
    order = suffix_array(data)
    order = order[order + length <= ends[context[order]]]
    run = prefix_runs(data, order, length)
    row = context[order]
    earliest = np.lexsort((first[row] + order - begins[row], twin[row], doc[row], run))
    kept = np.sort(order[earliest[np.diff(run[earliest], prepend=-1) != 0]])
    row = context[kept]
    start = np.flatnonzero((np.diff(kept, prepend=-2) != 1) | (np.diff(row, prepend=-1) != 0))
    many, kept, row = np.diff(np.append(start, len(kept))), kept[start], row[start]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[row]), pa.array(twin[row]), pa.array(first[row] + kept - begins[row]), pa.array(many.astype("int32"))],
        ["doc", "twin", "first", "count"])


def _compare(length: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by anchor; blocks end between two anchors."""
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if waiting is None else pa.concat_tables([waiting, rows])
            anchor = rows.column("anchor").to_numpy()
            size = np.cumsum(rows.column("count").to_numpy().astype("int64") + length - 1)
            cuts = np.flatnonzero(np.diff(anchor)) + 1
            at = 0
            while len(cuts) and size[-1] - (size[at - 1] if at else 0) > BLOCK:
                ahead = cuts[cuts > at]
                if not len(ahead):
                    break
                fitting = ahead[size[ahead - 1] - (size[at - 1] if at else 0) <= BLOCK]
                cut = int(fitting[-1] if len(fitting) else ahead[0])
                yield new_strings(rows.slice(at, cut - at), length)
                at = cut
            waiting = rows.slice(at)
        if waiting is not None and len(waiting):
            yield new_strings(waiting, length)
    return compare


def _removed(found: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Start and length of the maximal runs of bytes to remove, given start and number of successive
    strings that repeat; a negative number takes back so many of them."""
    at = np.concatenate((found[:, 0], found[:, 0] + np.abs(found[:, 1])))
    order = np.argsort(at, kind="stable")
    change = np.concatenate((np.sign(found[:, 1]), -np.sign(found[:, 1])))[order]
    at, open_ = at[order], np.cumsum(change) > 0
    begin = np.flatnonzero(open_[:-1] & (at[1:] > at[:-1])) if len(at) else at
    begin, end = at[begin], at[begin + 1] + length - 1 if len(at) else at
    apart = begin[1:] > end[:-1]
    begin, end = begin[np.concatenate(([True], apart))[:len(begin)]], end[np.concatenate((apart, [True]))[:len(end)]]
    return list(zip(begin.tolist(), (end - begin).tolist()))


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for text, at, many in zip(*(batch.column(c).to_pylist() for c in ("text", "firsts", "counts"))):
                spans.append(_removed(np.array([at, many], "int64").T, length) if at else [])
                start, pieces = 0, []
                for begin, size in spans[-1]:
                    pieces.append(text[start:begin])
                    start = begin + size
                kept.append(b"".join([*pieces, text[start:]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(kept, pa.binary()),
                 pa.array([[{"start": s, "length": n} for s, n in found] for found in spans],
                          pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))],
                ["doc", "kept", "removed"])
    return cut


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH,
                    many_contexts: int = MANY_CONTEXTS) -> DataFrame:
    """``id, kept, removed`` for every row: the UTF-8 bytes that stay, and start and length of
    each maximal run of bytes that go.

    Ids are integers; a row without one counts as the earliest. Rows that share an id are ordered
    by a hash of their texts, and rows equal in both are one document: each returns the same.
    A null text is empty. Texts shorter than ``length`` bytes stay whole. Other columns are not read.
    """
    doc = F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID))
    shared = not docs.groupBy(doc).count().where("count > 1").isEmpty()
    twin = F.xxhash64(text_column) if shared else F.lit(0).cast("long")
    texts = docs.select(doc.alias("doc"), twin.alias("twin"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))

    place = ["doc", "twin", "first", "count"]
    by_anchor = Window.partitionBy("anchor")
    copies = Window.partitionBy("anchor", "content").orderBy("doc", "twin", "first")
    found = (texts.mapInArrow(_find_contexts(length), f"anchor long, content long, {PLACE}, repeats boolean, within boolean").repartition("anchor")
             .withColumn("repeats", F.col("repeats") | (F.row_number().over(copies) > 1))
             .withColumn("contexts", F.count_if(~F.col("repeats")).over(by_anchor)).where("repeats or contexts > 1 or within"))
    path = new_run_dir(docs.sparkSession, "repeats")
    found.select("anchor", "contexts", "repeats", *place).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)

    differing = found.where("not repeats").join(texts, ["doc", "twin"]).select(
        "anchor", "contexts", *place, F.substring("text", F.col("first") + 1, F.col("count") + (length - 1)).alias("text"))
    sorted_out = (differing.where(F.col("contexts") <= many_contexts).drop("contexts").repartition("anchor")
                  .sortWithinPartitions("anchor").mapInArrow(_compare(length), PLACE))
    string = F.substring("text", F.col("at") + 1, F.lit(length))
    grouped = (differing.where(F.col("contexts") > many_contexts)
               .withColumn("at", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
               .groupBy(string.alias("string"))
               .agg(F.min(F.struct("doc", "twin", (F.col("first") + F.col("at")).alias("first"), F.lit(1).alias("count"))).alias("place"))
               .select("place.*"))
    # Contexts under comparison count as repeats but for the strings that turned out to be new.
    new = sorted_out.union(grouped).withColumn("count", -F.col("count"))
    found = (found.select(place).union(new).groupBy("doc", "twin")
             .agg(F.collect_list("first").alias("firsts"), F.collect_list("count").alias("counts")))
    return (texts.join(found, ["doc", "twin"], "left").select("doc", "text", "firsts", "counts")
            .mapInArrow(_cut(length), "doc long, kept binary, removed array<struct<start: long, length: long>>")
            .select(F.when(F.col("doc") != NO_ID, F.col("doc")).alias("id"), "kept", "removed"))
