"""Find benchmark items inside documents, allowing for a share of edits.

With an error budget of ``k`` edits, an item is cut into ``k + 1`` pieces: wherever the item
occurs with at most ``k`` edits, one piece is untouched. One automaton finds all pieces of
all items in a single pass over a text, and Myers' bit-parallel algorithm verifies the edit
distance around each hit. The items travel with the code in blocks of bounded size, so the
documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Edits allowed per character of an item.
ERROR_RATE = 0.06
# Items of fewer UTF-8 bytes, such as "yes", occur in texts of any origin.
TELLING_BYTES = 20
# Characters of benchmark items that travel to the tasks at once; more items take more passes.
BLOCK_CHARACTERS = 8_000_000
FOUND = "array<struct<item:long,start:int,end:int,distance:int>>"


def plain(text: str | None) -> str:
    """Lower case with every white space character as a space, as long as the text itself."""
    text = text or ""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return lower.replace("\n", " ").replace("\t", " ").replace("\r", " ")


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """(distance, end) of the substring of ``text`` nearest to ``pattern`` in edits; the first
    end wins ties. Python's integers hold one bit per pattern character (Myers 1999)."""
    size = len(pattern)
    mask, last = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    rises, falls, distance = mask, 0, size
    best = size, 0
    for end, c in enumerate(text, 1):
        equal = places.get(c, 0)
        vertical = equal | falls
        across = (((equal & rises) + rises) ^ rises) | equal
        up = falls | ~(across | rises) & mask
        down = rises & across
        if up & last:
            distance += 1
        elif down & last:
            distance -= 1
        up, down = up << 1 & mask, down << 1 & mask
        rises = down | ~(vertical | up) & mask
        falls = up & vertical
        if distance < best[0]:
            best = distance, end
    return best


class Finder:
    """Searches texts for a block of items."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items, self.budgets = items, []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for index, (_, text) in enumerate(items):
            budget = int(len(text) * error_rate)
            self.budgets.append(budget)
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((index, start))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[dict]:
        """Matches in order of item and place: item, start and end in the text, distance."""
        text = plain(text)
        begins: dict[int, set[int]] = {}
        for end, (length, places) in self.automaton.iter(text):
            for index, start in places:
                begins.setdefault(index, set()).add(end + 1 - length - start)
        found = []
        for index, starts in begins.items():
            item, pattern = self.items[index]
            budget, done = self.budgets[index], -1
            for begin in sorted(starts):
                if begin + len(pattern) <= done:  # lies in the match before
                    continue
                low = max(0, begin - budget)
                distance, end = best_match(pattern, text[low:begin + len(pattern) + budget])
                if distance <= budget:
                    back = best_match(pattern[::-1], text[low:low + end][::-1])[1]
                    done = low + end
                    if len(pattern.encode("utf-8", "replace")) < TELLING_BYTES and (text[:done - back] + text[done:]).strip():
                        continue
                    found.append({"item": item, "start": done - back, "end": done, "distance": distance})
        return sorted(found, key=lambda m: (m["item"], m["start"]))


def item_blocks(benchmark: DataFrame, id_column: str, text_column: str,
                block_characters: int) -> Iterator[list[tuple[int, str]]]:
    """The distinct items in blocks of at most ``block_characters`` (or one item), which are
    read one after another. Items without text are left out."""
    block, size = [], 0
    items = benchmark.select(F.col(id_column).cast("long").alias("item"), F.col(text_column).alias("text"))
    for item, text in items.where("item IS NOT NULL AND text IS NOT NULL").distinct().toLocalIterator():
        text = plain(text).strip()
        if not text:
            continue
        if block and size + len(text) > block_characters:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    if block:
        yield block


def matches(text: Column | str, items: list[tuple[int, str]], error_rate: float = ERROR_RATE) -> Column:
    """Array column with the matches of one block of items in a text column."""

    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = Finder(items, error_rate).find
        for texts in batches:
            yield pd.Series([find(t) for t in texts], dtype="object")

    return found(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", error_rate: float = ERROR_RATE,
               block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """A row per match: the document's id, ``item``, ``start`` and ``end`` (characters of the
    document) and ``distance`` (edits).

    Case and kinds of white space do not count as edits. An item of fewer than ``TELLING_BYTES``
    bytes counts only where it is a document's whole text. Null and empty texts match nothing;
    repeated documents are reported as often as they occur.
    """
    parts = [docs.select(F.col(id_column), F.inline(matches(F.col(text_column), items, error_rate)))
             for items in item_blocks(benchmark, item_column, "text", block_characters)]
    if not parts:
        parts = [docs.select(F.col(id_column), F.inline(F.array().cast(FOUND)))]
    return reduce(DataFrame.unionAll, parts)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
               error_rate: float = ERROR_RATE, block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept."""
    for items in item_blocks(benchmark, item_column, "text", block_characters):
        docs = docs.where(F.size(matches(F.col(text_column), items, error_rate)) == 0)
    return docs
