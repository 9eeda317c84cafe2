"""Fast, exact token ids for a BPE tokenizer whose words carry an end mark.

The tokenizer (a ``tokenizers`` file) lower-cases, splits a text at white space into
letter runs, digits and symbol runs, and merges each on its own. So every distinct word is
encoded once and remembered. New words are merged by ``tiktoken``, which joins any two
neighbours whose joint string is in the vocabulary, the lowest rank first. That equals the
tokenizer's own merge list once strings are left out which the list cannot build on their
own; ``reachable`` finds these. Words beyond Latin letters go to the tokenizer itself.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

# Remembered words per process; the table starts over beyond it, which costs time only.
MEMO_ENTRIES = 500_000
# How the vocabulary marks the end of a word, and the byte that stands for it here:
# white space never gets into a word, so a line feed is free.
WORD_END, END_BYTE = "</w>", b"\n"
# Lower-case words for which the split below equals the tokenizer's own.
LATIN_WORD = re.compile(r"[!-@\[-~ß-öø-ÿ]+")
PRE_TOKEN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def reachable(merges: list[tuple[str, str]], vocabulary: dict[str, int]) -> set[str]:
    """Vocabulary strings that the merge list builds when they stand alone."""
    order = {tuple(m): i for i, m in enumerate(merges)}
    found = set()
    for string in vocabulary:
        body = string.removesuffix(WORD_END)
        parts = list(body)
        if not parts:
            continue
        parts[-1] += string[len(body):]
        while len(parts) > 1:
            rank, at = min((order.get(pair, len(order)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(order):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 1:
            found.add(string)
    return found


class WordEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        in_order = [model["vocab"]["".join(m)] for m in merges]
        if in_order != sorted(in_order):
            raise ValueError("the vocabulary's ids do not follow its merges")
        byte_of = byte_characters()
        ranks = {}
        for string in reachable(merges, model["vocab"]):
            body = string.removesuffix(WORD_END)
            ranks[bytes(byte_of[c] for c in body) + END_BYTE * (body != string)] = model["vocab"][string]
        self.latin = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        self.memo: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if any(a in text for a in self.added):  # these strings are matched before the split
            return self._by_tokenizer(text)
        words = text.replace("\n", " ").split(" ")
        memo = self.memo
        new = set(words).difference(memo)
        if new:
            if len(memo) + len(new) > MEMO_ENTRIES:
                memo = self.memo = {}
                new = set(words)
            for word in new:
                memo[word] = self._word(word)
        return b"".join(map(memo.__getitem__, words))

    def _word(self, word: str) -> bytes:
        lower = word.lower()
        if LATIN_WORD.fullmatch(lower):
            return array("I", self.latin.encode_ordinary("\n".join(PRE_TOKEN.findall(lower)) + "\n")).tobytes()
        return self._by_tokenizer(word) if word else b""

    def _by_tokenizer(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)
