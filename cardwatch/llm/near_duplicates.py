"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit for each of 64 hash bits: 1 if it is set in over half
of the hashes of the text's three-word shingles. Documents are linked if their
fingerprints differ in at most two bits.

Pairs are found without comparing all of them. A fingerprint is cut into three
segments. If two fingerprints differ in two bits at most, some segment is equal
and the next one differs in one bit at most. The equal segment is a key as it
stands. For the other, the binary Golay code gives keys that allow an error:
every 23-bit word lies within three bits of exactly one codeword, and two words
one bit apart share a codeword among those of their one-bit neighbours. That
makes about six keys for a segment. Documents that share a key are then
compared bit by bit.

All of this works on distinct fingerprints, so a group of exact copies is one
row, however large it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.components import connected_components
from cardwatch.llm.texts import durable, map_texts

SHINGLE = 3
SEED = 42
MAX_DISTANCE = 2
# Shingle hashes counted at a time, however long the text is.
PIECE = 1 << 16
# Lowest bit and width of the three segments, and which of them is the equal
# one and which the one that may have an error.
SEGMENTS = [(0, 22), (22, 21), (43, 21)]
PAIRS = [(0, 1), (1, 2), (2, 0)]
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the (23, 12) Golay code.
GENERATOR = 0b110001110101
# A key shared by more fingerprints than this is not expanded into pairs; see
# ``midpoint_links``.
LARGE_BUCKET = 64


def fingerprint(text: bytes | None) -> int:
    """64-bit fingerprint as a signed number; 0 for a text without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    size, digest = min(SHINGLE, len(words)), xxhash.xxh64_digest
    n = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for first in range(0, n, PIECE):
        last = min(first + PIECE, n)
        hashes = b"".join([digest(joined[a:b - 1], SEED)
                           for a, b in zip(ends[first:last], ends[first + size:last + size], strict=True)])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, then ``fingerprint`` as a number."""
    return map_texts(docs, keep, text, "fingerprint long",
                     lambda: lambda texts: [[fingerprint(t) for t in texts]])


def codeword_indexes() -> np.ndarray:
    """For every 22-bit word, padded with a zero to 23 bits, the number of the
    codeword at most three bits away."""
    errors = np.zeros(2048, np.uint32)
    for a in range(23):
        for b in range(a, 23):
            for c in range(b, 23):
                error = (1 << a) | (1 << b) | (1 << c)
                errors[int(remainders(np.array([error], np.uint32))[0])] = error
    words = np.arange(1 << 22, dtype=np.uint32)
    return ((words ^ errors[remainders(words)]) >> 11).astype(np.uint16)


def remainders(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words, as polynomials, by the generator."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, np.uint32(GENERATOR << bit - 11), np.uint32(0))
    return rest


def golay_keys(values: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, position in ``values``) of all distinct keys of each fingerprint."""
    bits = values.view(np.uint64)
    cut = [(bits >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.uint32) for low, width in SEGMENTS]
    keys, owners = [], []
    for number, (equal, near) in enumerate(PAIRS):
        flips = np.array([0] + [1 << b for b in range(SEGMENTS[near][1])], np.uint32)
        codes = np.sort(index[cut[near][:, None] ^ flips], axis=1).astype(np.int64)
        new = np.ones(codes.shape, bool)
        new[:, 1:] = codes[:, 1:] != codes[:, :-1]
        row, _ = np.nonzero(new)
        keys.append(number << 34 | cut[equal].astype(np.int64)[row] << 12 | codes[new])
        owners.append(row)
    return np.concatenate(keys), np.concatenate(owners)


def keyed(prints: DataFrame) -> DataFrame:
    """(key, fingerprint) for each key of each fingerprint in ``prints``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in batches:
            index = codeword_indexes() if index is None else index
            values = batch.column(0).to_numpy()
            keys, owners = golay_keys(values, index)
            yield pa.RecordBatch.from_pydict({"key": keys, "fingerprint": values[owners]})

    return prints.select("fingerprint").mapInArrow(run, "key long, fingerprint long")


def distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def midpoint_links(prints: DataFrame) -> DataFrame:
    """Links within a set in which very many fingerprints may be alike.

    Two fingerprints differ in at most two bits exactly if some word is at most
    one bit away from both. So each fingerprint goes to its 65 such words, and
    the fingerprints at a word are linked to the smallest of them. The links
    grow with the set, not with its square.
    """
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(64)])
    near = prints.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("word"))
    first = near.groupBy("word").agg(F.min("fingerprint").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return near.join(first, "word").where("fingerprint > a").select("a", F.col("fingerprint").alias("b")).distinct()


def close_pairs(prints: DataFrame) -> DataFrame:
    """Links (a, b), a < b, between distinct fingerprints that differ in at
    most two bits. Every such pair is linked, or joined through others."""
    keys = keyed(prints)
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = durable(keys.join(shared, "key"))
    small = members.where(F.col("n") <= LARGE_BUCKET).select("key", "fingerprint")
    pairs = (small.withColumnRenamed("fingerprint", "a").join(small.withColumnRenamed("fingerprint", "b"), "key")
             .where((F.col("a") < F.col("b")) & (distance("a", "b") <= MAX_DISTANCE)).select("a", "b").distinct())
    large = members.where(F.col("n") > LARGE_BUCKET).select("fingerprint").distinct()
    return pairs.union(midpoint_links(large))


def duplicate_groups(rows: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """One row for each distinct ``fingerprint`` of ``rows``, with ``component``
    (the smallest fingerprint reachable over links) and ``component_id`` (the
    smallest document id reachable; null if all ids in the group are null)."""
    prints = durable(rows.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id")))
    groups = connected_components(close_pairs(prints))
    grouped = prints.join(groups, prints.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.where("component != fingerprint").groupBy("component").agg(F.min("first_id").alias("other_id"))
    named = (grouped.where("component = fingerprint").join(smallest, "component", "left")
             .select("component", F.least("first_id", "other_id").alias("component_id")))
    return grouped.join(named, "component").select("fingerprint", "component", "component_id")


def with_component(docs: DataFrame, keep: list[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, ``fingerprint`` and ``component_id``.
    Rows without words have fingerprint 0 and are linked like any other."""
    columns = list(dict.fromkeys([*keep, doc_id]))
    rows = durable(fingerprints(docs, columns, text))
    return rows.join(duplicate_groups(rows, doc_id), "fingerprint").select(*keep, "fingerprint", "component_id")


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The row with the smallest id of each group of near copies, with all its
    columns. Of rows that share this id, or without any id, the first stays.

    Rows are told apart by their place in the input, so ``docs`` must be read
    from storage or a checkpoint.
    """
    row, place = F.monotonically_increasing_id(), max(docs.columns, key=len) + "_"
    narrow = docs.select(row.alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("body"))
    rows = durable(fingerprints(narrow, ["row", "id"], "body"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"]
    chosen = (rows.join(duplicate_groups(rows, "id"), "fingerprint").groupBy("component").agg(first.alias(place))
              .select(f"`{place}`"))
    return (docs.withColumn(place, row).join(chosen, place, "left_semi")
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
