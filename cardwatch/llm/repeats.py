"""Removing passages that stand in more than one place of a corpus.

Each document is parsed into factors: stretches of words that also stand in the
reference, which is made of all documents. A factor of ``WINDOW`` words or more is a
duplicate. This is relative Lempel-Ziv parsing with a reference that is spread over
the cluster, so a document is not compared with every block of it:

1. A document is cut into phrases at places that its own words decide, so the same
   passage is cut alike wherever it stands. A phrase is a run of windows that share
   one anchor, the eight-word sequence with the lowest hash.
2. The reference is indexed by phrase. A phrase that stands elsewhere too is a factor
   as a whole, and neighbouring factors join into longer ones.
3. At the ends of factors, a phrase agrees with others in part. There the windows
   themselves are looked up, among the phrases with the same anchor.

Every repeated window is found, as equal windows have equal anchors. Sequences of
words are compared by two 64-bit hashes, of the anchor and of the words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.texts import durable, map_texts
from cardwatch.session import new_run_dir

WINDOW = 35
ANCHOR = 8
# Words worked on at a time; a longer text is worked on alone.
SLICE = 1 << 20
# Anchors worth another look are marked in a bitmap of this many bits (16 MB). In a
# corpus that fills it, more phrases are looked up than need be.
MARKS = 1 << 27
BITMAP_BITS = 32_768
# Odd numbers that mix the bits of a hash.
MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of pairs of hashes."""
    mixed = (first * MIX[0]) ^ second
    mixed ^= mixed >> np.uint64(32)
    mixed *= MIX[1]
    mixed ^= mixed >> np.uint64(29)
    return mixed


class Phrases(NamedTuple):
    """Phrases of several texts that stand one after the other. ``start`` is the
    first of a phrase's ``n`` windows, as a word of all texts together."""
    text: np.ndarray
    start: np.ndarray
    n: np.ndarray
    anchor: np.ndarray
    words: np.ndarray
    windows: np.ndarray


def phrases(texts: list[list[bytes]]) -> Phrases | None:
    """None if no text has a whole window."""
    sizes = np.array([len(words) for words in texts])
    digest = xxhash.xxh3_64_intdigest
    one = np.fromiter((digest(w) for words in texts for w in words), np.uint64, sizes.sum())
    n_windows = len(one) - WINDOW + 1
    ends = np.cumsum(sizes)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    valid = np.flatnonzero(np.arange(n_windows) + WINDOW <= ends[text_of[:n_windows]]) if n_windows > 0 else []
    if not len(valid):
        return None
    # Hashes of 2, 4, 8, 16 and 32 words in succession.
    long, anchors = one, one
    for width in (1, 2, 4, 8, 16):
        long = joined(long[:-width], long[width:])
        anchors = long if 2 * width == ANCHOR else anchors
    # The first place of the lowest anchor in each window, by doubling the reach.
    places, reach, places_in_window = np.arange(len(anchors)), 1, WINDOW - ANCHOR + 1
    while reach < places_in_window:
        step = min(reach, places_in_window - reach)
        left, right = places[:-step], places[step:]
        places = np.where(anchors[right] < anchors[left], right, left)
        reach += step
    place = places[valid]
    new = np.ones(len(valid), bool)
    new[1:] = place[1:] != place[:-1]
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(valid)))
    start = valid[first]
    # Any 33 to 64 words are covered by the first and the last 32 of them.
    last = start + n - 1 + WINDOW - 32
    words = joined(joined(long[start], long[last]), n.astype(np.uint64) << np.uint64(8) | (place[first] - start).astype(np.uint64))
    return Phrases(text_of[start], start - (ends - sizes)[text_of[start]], n, anchors[place[first]], words,
                   joined(long[valid], long[valid + WINDOW - 32]))


def map_phrases(rows: DataFrame, schema: str, make: Callable[[np.ndarray, Phrases], dict]) -> DataFrame:
    """Rows made from the phrases of (row, body); ``make`` gets the number of each
    phrase's row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            part, first, size = [], 0, 0
            for i, text in enumerate(batch.column(1).to_pylist(), 1):
                part.append(text.split() if text else [])
                size += len(part[-1])
                if size >= SLICE or i == len(numbers):
                    found = phrases(part)
                    if found:
                        yield pa.RecordBatch.from_pydict(make(numbers[first:i][found.text], found))
                    part, first, size = [], i, 0

    return rows.mapInArrow(run, schema)


def marked(anchor: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether the bitmap has the mark of each anchor."""
    mark = (anchor & np.uint64(MARKS - 1)).astype(np.int64)
    return bits[mark >> 3] >> (mark & 7).astype(np.uint8) & 1 == 1


def bitmap(anchors: DataFrame) -> np.ndarray:
    """The marks of the column ``anchor``. Their size is fixed, so the driver may
    hold them."""
    mark = F.col("anchor").bitwiseAND(MARKS - 1)
    parts = (anchors.select(mark.alias("mark")).groupBy(F.floor(F.col("mark") / BITMAP_BITS).cast("int").alias("part"))
             .agg(F.bitmap_construct_agg(F.col("mark") % BITMAP_BITS).alias("bits")).collect())
    bits = np.zeros(MARKS // 8, np.uint8)
    for row in parts:
        first = row["part"] * BITMAP_BITS // 8
        bits[first:first + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return bits


def repeated_spans(rows: DataFrame) -> DataFrame:
    """(row, start, end): stretches of words of (row, body) in which every window
    stands in another place too. They may overlap."""
    spark = rows.sparkSession
    path = new_run_dir(spark, "repeats")
    anchors = map_phrases(rows, "anchor long", lambda row, p: {"anchor": p.anchor.view(np.int64)})
    shared = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    common = spark.sparkContext.broadcast(bitmap(shared))

    def narrow(row: np.ndarray, p: Phrases) -> dict:
        chosen = marked(p.anchor, common.value)
        return {"row": row[chosen], "start": p.start[chosen].astype(np.int32), "n": p.n[chosen].astype(np.int32),
                "anchor": p.anchor[chosen].view(np.int64), "words": p.words[chosen].view(np.int64)}

    schema = "row long, start int, n int, anchor long, words long"
    map_phrases(rows, schema, narrow).write.parquet(f"{path}/phrases")
    stored = spark.read.schema(schema).parquet(f"{path}/phrases")
    forms = durable(stored.groupBy("anchor", "words").agg(F.count(F.lit(1)).alias("copies")))
    whole = (stored.join(forms.where("copies > 1").select("anchor", "words"), ["anchor", "words"])
             .select("row", "start", (F.col("start") + F.col("n") + WINDOW - 1).alias("end")))
    several = forms.groupBy("anchor").agg(F.count(F.lit(1)).alias("forms")).where("forms > 1")
    bits = spark.sparkContext.broadcast(bitmap(several))

    def with_windows(row: np.ndarray, p: Phrases) -> dict:
        chosen = marked(p.anchor, bits.value)
        windows = p.windows[np.repeat(chosen, p.n)].view(np.int64)
        cuts = np.concatenate([[0], np.cumsum(p.n[chosen])]).astype(np.int32)
        return {"row": row[chosen], "start": p.start[chosen].astype(np.int32), "anchor": p.anchor[chosen].view(np.int64),
                "words": p.words[chosen].view(np.int64),
                "windows": pa.ListArray.from_arrays(pa.array(cuts), pa.array(windows))}

    # One row for each form of a phrase. Where it stands matters only if it is the only copy.
    edges = durable(map_phrases(rows, "row long, start int, anchor long, words long, windows array<long>", with_windows)
                    .groupBy("anchor", "words").agg(F.count(F.lit(1)).alias("copies"), F.min("row").alias("row"),
                                                    F.min("start").alias("start"), F.first("windows").alias("windows")))
    windows = edges.select("anchor", "copies", "row", "start", F.posexplode("windows").alias("place", "window"))
    again = durable(windows.groupBy("anchor", "window").agg(F.sum("copies").alias("n")).where("n > 1")
                    .select("anchor", "window"))
    first = F.col("start") + F.col("place")
    partly = windows.where("copies = 1").join(again, ["anchor", "window"]).select(
        "row", first.alias("start"), (first + WINDOW).alias("end"))
    return whole.union(partly)


def factors(spans: list[dict]) -> list[tuple[int, int]]:
    """The longest stretches of words that the spans cover, from left to right."""
    found: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if found and start <= found[-1][1]:
            found[-1] = found[-1][0], max(end, found[-1][1])
        else:
            found.append((start, end))
    return found


def remove_repeats(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, then ``n_words``, ``n_removed`` and
    ``kept``: the words of no duplicate passage, joined by single spaces.

    All copies of a passage go, the first one too. Windows are judged on the texts as
    given. A null text has no words, and repeated rows are copies of each other.
    Rows are told apart by their place in the input, so ``docs`` must be read from
    storage or a checkpoint.
    """
    row = F.monotonically_increasing_id().alias("row")
    body = F.col(f"`{text}`").cast("binary").alias("body")
    spans = repeated_spans(docs.select(row, body)).groupBy("row").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("_kept"), row, body).join(spans, "row", "left")

    def cut(texts: list[bytes | None], spans: list[list[dict] | None]) -> list[list]:
        n_words, n_removed, kept = [], [], []
        for body, found in zip(texts, spans, strict=True):
            words = body.split() if body else []
            n_words.append(len(words))
            for start, end in reversed(factors(found or [])):
                del words[start:end]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return [n_words, n_removed, kept]

    return map_texts(rows, ["_kept"], "body", "n_words long, n_removed long, kept string", lambda: cut,
                     also=["spans"]).select(*[F.col(f"_kept.`{c}`").alias(c) for c in keep], "n_words", "n_removed", "kept")
