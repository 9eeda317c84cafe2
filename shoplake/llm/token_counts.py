"""Exact SentencePiece token counts of whole texts.

A BPE piece never continues past a space that follows another character, so the text
between such points is encoded on its own. Most of these pre-tokens are single
vocabulary entries; ``whole_tokens`` proves which ones by encoding every vocabulary
string alone once per process. Only the remaining pre-tokens are merged, and their
counts are remembered for the following texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

# A pre-token: one or more spaces and what follows up to the next space.
PRE_TOKEN = re.compile(" +[^ ]*")
# SentencePiece writes a space as this character.
SPACE = "▁"
# Remembered pre-tokens per process; the table starts over beyond it, which costs time only.
MEMO_ENTRIES = 600_000


def whole_tokens(model: sentencepiece.SentencePieceProcessor) -> set[str]:
    """Pre-tokens that the model provably encodes as exactly one token."""
    strings = {}
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i).replace(SPACE, " ")
        if PRE_TOKEN.fullmatch(piece) and len(piece) > 1 and not model.is_control(i) and not model.is_byte(i):
            strings[piece] = i
    alone = model.encode([s[1:] for s in strings])
    return {s for (s, i), ids in zip(strings.items(), alone) if ids == [i]}


def splits_at_spaces(model: sentencepiece.SentencePieceProcessor) -> bool:
    """True when no vocabulary entry holds a space after another character and texts get
    exactly one leading space, so that pre-tokens can be encoded independently."""
    if any(SPACE in model.id_to_piece(i).lstrip(SPACE) for i in range(model.vocab_size())):
        return False
    return all("".join(model.encode(s, out_type=str)) == f"{SPACE}{s.replace(' ', SPACE)}" for s in ("a  b ", " a"))


class TokenCounter:
    """Counts tokens of whole texts with one SentencePiece model."""

    def __init__(self, model_path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.whole = whole_tokens(self.model) if splits_at_spaces(self.model) else None
        # A space that ends a text is a pre-token which cannot be encoded alone.
        last_space = len(self.model.encode("a ")) - len(self.model.encode("a"))
        self.known = dict.fromkeys(self.whole or (), 1) | {" ": last_space}
        self.memo = dict(self.known)

    def count(self, texts: Iterable[str | None]) -> list[int]:
        """Tokens of each text; None counts as an empty text, which has none."""
        if self.whole is None:
            return [len(ids) for ids in self.model.encode([t or "" for t in texts], num_threads=1)]
        return [self._count(t) if t else 0 for t in texts]

    def _count(self, text: str) -> int:
        parts = PRE_TOKEN.findall(" " + text.replace(SPACE, " "))
        memo = self.memo
        rest = list(set(parts).difference(memo))
        if rest:
            if len(memo) + len(rest) > MEMO_ENTRIES:
                memo = self.memo = dict(self.known)
                rest = list(set(parts).difference(memo))
            merged = self.model.encode([p[1:] for p in rest], num_threads=1)
            memo.update(zip(rest, map(len, merged)))
        return sum(map(memo.__getitem__, parts))


@lru_cache(maxsize=1)
def counter(model_path: str) -> TokenCounter:
    return TokenCounter(model_path)


def token_count(text: Column | str, model_path: str) -> Column:
    """Column with the exact number of tokens of a text column, without begin or end
    tokens. ``model_path`` must be readable on every executor."""

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter(model_path).count
        for texts in batches:
            yield pd.Series(count(texts), dtype="int64")

    return counts(text)
