"""Finding benchmark passages in documents.

A benchmark item is searched for as windows of ten consecutive words. All
windows are looked up together with the Wu-Manber algorithm, on words instead
of letters: the shift table tells from the two words at the end of the current
place how far the search can jump without missing a window. Where the shift is
zero, the windows that end in these two words are compared directly.

The windows of about ``BLOCK_WORDS`` benchmark words are sent to a task. A larger
benchmark is searched in blocks, each by tasks of its own, and only the places
found are brought together.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.texts import durable, map_texts

# Words are runs of ASCII letters and digits and of all characters beyond
# ASCII. Upper-case ASCII letters are lower-cased first.
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
WINDOW = 10
BLOCK_WORDS = 300_000
FOUND_PLACES = "spans array<struct<start: int, end: int>>, items array<string>"


def words_of(text: bytes | None) -> list[bytes]:
    return WORDS.findall(text.lower()) if text else []


class WindowSearch:
    """Wu-Manber tables for windows of ``width`` words. The blocks that index
    the tables are the last two words of a place (one for one-word windows)."""

    def __init__(self, width: int, windows: dict[tuple, set]) -> None:
        self.width = width
        self.block = min(2, width)
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set]] = {}
        for window, items in windows.items():
            for end in range(self.block, width + 1):
                block = window[end - self.block:end]
                self.shifts[block] = min(self.shifts.get(block, width), width - end)
            self.buckets.setdefault(window[-self.block:], {})[window] = items

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """(start, items) of every window that occurs in ``words``."""
        width, block, shifts = self.width, self.block, self.shifts
        jump, end, n = width - block + 1, width, len(words)
        while end <= n:
            last = tuple(words[end - block:end])
            shift = shifts.get(last, jump)
            if shift:
                end += shift
                continue
            items = self.buckets[last].get(tuple(words[end - width:end]))
            if items:
                yield end - width, items
            end += 1


def searches(items: Iterable[tuple[str, bytes]], width: int = WINDOW) -> list[WindowSearch]:
    """One search for each width that the items need: ``width``, and the length
    of every item that is shorter."""
    by_width: dict[int, dict[tuple, set]] = {}
    for item, text in items:
        words = words_of(text)
        size = min(width, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            by_width.setdefault(size, {}).setdefault(tuple(words[start:start + size]), set()).add(item)
    return [WindowSearch(size, windows) for size, windows in sorted(by_width.items())]


def find_passages(text: bytes | None, tables: list[WindowSearch]) -> tuple[int, list[tuple[int, int]], set]:
    """Number of words, merged spans of hit words (end exclusive) and the items
    found in one text."""
    words = words_of(text)
    hits, found = [], set()
    for table in tables:
        for start, items in table.occurrences(words):
            hits.append((start, start + table.width))
            found |= items
    return len(words), merged(hits), found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text",
                      block_words: int = BLOCK_WORDS) -> DataFrame:
    """The columns ``keep`` of every row of ``docs``, then ``n_words``,
    ``spans`` (the hit words, as merged spans of word positions, end exclusive)
    and ``items`` (ids of the items found, sorted as text).

    A null or empty text has no words. Items without a word or without an id
    are never found. An id that comes with several texts is found by any.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"),
                             F.col("text").cast("binary").alias("text")).dropna()
    # A word takes two bytes at least, with the character that ends it.
    most_words = items.agg(F.coalesce(F.sum(F.length("text") / 2 + 1), F.lit(0))).first()[0]
    passes = max(1, math.ceil(most_words / block_words))
    if passes == 1:
        return search_block(docs, keep, text, items)
    rows = durable(docs.select(F.struct(*keep).alias("_kept"), F.col(text).alias("_body"),
                               F.monotonically_increasing_id().alias("_place")))
    blocks = [items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number) for number in range(passes)]
    first = search_block(rows, ["_kept", "_place"], "_body", blocks[0])
    others = [search_block(rows, ["_place"], "_body", block).where(F.size("items") > 0) for block in blocks[1:]]
    more = reduce(DataFrame.union, others).groupBy("_place").agg(
        F.flatten(F.collect_list("spans")).alias("more_spans"), F.flatten(F.collect_list("items")).alias("more_items"))
    found = map_texts(first.join(more, "_place", "left"), ["_kept", "n_words"], "spans", FOUND_PLACES,
                      lambda: combined, binary=False, also=["more_spans", "items", "more_items"])
    return found.select(*[F.col(f"_kept.`{c}`").alias(c) for c in keep], "n_words", "spans", "items")


def search_block(docs: DataFrame, keep: list[str], text: str, items: DataFrame) -> DataFrame:
    """What ``benchmark_matches`` returns, for ``items`` whose windows fit a task."""
    tables = docs.sparkSession.sparkContext.broadcast(searches((r["item"], bytes(r["text"])) for r in items.collect()))

    def search(texts: list[bytes | None]) -> tuple[list, list, list]:
        found = [find_passages(body, tables.value) for body in texts]
        return [n for n, _, _ in found], [spans for _, spans, _ in found], [sorted(own) for _, _, own in found]

    return map_texts(docs, keep, text, f"n_words long, {FOUND_PLACES}", lambda: search)


def combined(spans: list, more_spans: list, items: list, more_items: list) -> tuple[list, list]:
    """Spans and items of each text from the first block and, if any, all others."""
    return ([merged([(s["start"], s["end"]) for s in a + (b or [])]) for a, b in zip(spans, more_spans, strict=True)],
            [sorted({*a, *(b or [])}) for a, b in zip(items, more_items, strict=True)])


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs, with all their
    columns."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    rows = docs.select(row, F.col(text).alias("_body"))
    clean = benchmark_matches(rows, benchmark, ["_row"], "_body").where(F.size("items") == 0)
    return clean.select(*[F.col(f"_row.`{c}`").alias(c) for c in docs.columns])
