"""Best-fit packing of tokenised documents into sequences of a fixed length.

Every task packs the documents it reads as they come. A fixed number of sequences stay
open, held by their free space; a bitset of the occupied free spaces gives the tightest
one that fits with two integer operations. When too many are open, the fullest closes.
Only free spaces are kept, never tokens, so a task's memory does not grow with its input.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.word_encoding import encoder

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 2048
# First id after the documents' own tokens: it ends every document.
END_OF_DOCUMENT = (0).to_bytes(4, "little")


class OpenSequences:
    """The open sequences of one task, keyed by free space."""

    def __init__(self, capacity: int, most: int, first_id: int = 0):
        self.capacity, self.most, self.next_id = capacity, most, first_id
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.occupied = 0  # bit f is set when a sequence with f free tokens is open
        self.count = 0

    def place(self, length: int) -> tuple[int, int]:
        """(sequence id, offset) for a piece: the open sequence with the least free
        space that holds it, or a new one."""
        fitting = self.occupied >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = free - length
        if left:
            self.by_free[left].append(sequence)
            self.occupied |= 1 << left
            self.count += 1
            if self.count > self.most:
                self._take((self.occupied & -self.occupied).bit_length() - 1)
        return sequence, self.capacity - free

    def _take(self, free: int) -> int:
        sequences = self.by_free[free]
        sequence = sequences.pop()
        if not sequences:
            self.occupied ^= 1 << free
        self.count -= 1
        return sequence


def pack(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
         sequence_tokens: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Pack every document's tokens into sequences of at most ``sequence_tokens``.

    A document is its token ids followed by id 0; a null text counts as empty, so it is
    that one id. Only documents longer than a sequence are cut: into full pieces and a
    last, shorter one. Returns a row per piece: the document's id, ``piece`` (from 0),
    ``start`` (tokens of the document before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``sequence_id`` and ``offset`` (its place in that sequence).
    Repeated rows are packed as often as they occur, a null id stays null, and an empty
    table gives no rows. The longest pieces of each batch are placed first, which leaves
    the short ones to fill gaps.
    """
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), *(
        T.StructField(n, t) for n, t in (("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()),
                                         ("ids", T.BinaryType()), ("sequence_id", T.LongType()),
                                         ("offset", T.LongType())))])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        # Each task numbers its sequences in a range of its own.
        bins = OpenSequences(sequence_tokens, open_sequences, TaskContext.get().partitionId() << 36)
        size = 4 * sequence_tokens
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = encode(text.as_py() or "") + END_OF_DOCUMENT
                rows += [(doc, at // size, at // 4, ids[at:at + size]) for at in range(0, len(ids), size)]
            rows.sort(key=lambda r: -len(r[3]))
            places = [bins.place(len(r[3]) // 4) for r in rows]
            yield pa.RecordBatch.from_arrays([
                pa.array([r[0].as_py() for r in rows], batch.schema.field(0).type),
                pa.array([r[1] for r in rows], pa.int32()), pa.array([r[2] for r in rows], pa.int64()),
                pa.array([len(r[3]) // 4 for r in rows], pa.int64()), pa.array([r[3] for r in rows], pa.binary()),
                pa.array([p[0] for p in places], pa.int64()), pa.array([p[1] for p in places], pa.int64()),
            ], names=schema.names)

    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(packed, schema)
