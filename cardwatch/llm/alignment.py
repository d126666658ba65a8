"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut a text into tokens that cover its bytes one after the other.
Two tokens are linked if their byte ranges overlap. Wherever a token of each ends
at the same byte, a group ends: it holds the shortest stretches of tokens that
stand for the same bytes.

The links come from sparse matrices kept by rows: A has a row for each token of the
first tokenizer and a column for each byte, B likewise for the second. A row of
A·Bᵀ has an entry for each token of the second tokenizer that shares a byte. The
product of the two token-group matrices holds the pairs within groups. A group of n
and m tokens has n·m pairs, so this product is made some rows at a time.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.texts import map_texts
from cardwatch.session import new_run_dir

BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
# How the byte-level vocabulary cuts a text into words before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes of text aligned at a time. A longer text is aligned alone.
SLICE = 1 << 20
# Entries of the product of the token-group matrices made at a time.
BLOCK = 1 << 20
# Up to so many pairs, their counts are sent to all executors (about 40 MB).
BROADCAST_PAIRS = 1_000_000
STORED = ("n_a long, n_b long, n_groups long, n_links long, n_shared long, groups_sha256 string, "
          "pairs array<long>, times array<int>")


class Tokenizer(NamedTuple):
    """``encode`` gives the ids of a text, ``pieces`` the bytes of each id."""
    encode: Callable[[str], list[int]]
    pieces: list[bytes]


def byte_tokenizer(ranks_file: str) -> Tokenizer:
    """A byte-level vocabulary given as ranks. It takes a space before the text."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    return Tokenizer(lambda text: encoding.encode_ordinary(" " + text), pieces)


def piece_tokenizer(model_file: str) -> Tokenizer:
    """A SentencePiece model, which puts a space before the text by itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = []
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        pieces.append(bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    return Tokenizer(model.encode, pieces)


class Rows(NamedTuple):
    """A matrix of zeros and ones by rows: row r has its ones at the columns
    ``columns[starts[r]:starts[r + 1]]``."""
    starts: np.ndarray
    columns: np.ndarray


def product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each entry of left · right, row by row: a row joins the
    rows of ``right`` that its ones point to. The ones of both matrices must
    ascend, so that an entry found several times in a row is found in succession."""
    sizes = np.diff(right.starts)[left.columns]
    before = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum()) + np.repeat(right.starts[left.columns] - before, sizes)
    columns = right.columns[places]
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])
    return rows[new], columns[new]


def row_sizes(left: Rows, right: Rows, block: int = BLOCK) -> np.ndarray:
    """How many entries each row of left · right has. Rows are multiplied together as
    long as they have about ``block`` entries; a row with more is multiplied alone."""
    made = starts_of(np.diff(right.starts)[left.columns])[left.starts]
    sizes, first, n_rows = [np.zeros(0, np.int64)], 0, len(left.starts) - 1
    while first < n_rows:
        last = max(first + 1, int(np.searchsorted(made, made[first] + block, "right")) - 1)
        starts = left.starts[first:last + 1]
        rows, _ = product(Rows(starts - starts[0], left.columns[starts[0]:starts[-1]]), right)
        sizes.append(np.bincount(rows, minlength=last - first))
        first = last
    return np.concatenate(sizes)


def starts_of(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


class Aligner:
    """Aligns batches of texts; see ``align_tokens`` for what it gives."""

    def __init__(self, first: Tokenizer, second: Tokenizer) -> None:
        self.first, self.second = first, second
        self.sizes = [np.array([len(p) for p in t.pieces]) for t in (first, second)]
        # The text of each id with each of the two marks that can follow it.
        self.labels = [b"%d%s" % (i, mark) for t, marks in ((first, (b",", b"|")), (second, (b",", b";")))
                       for mark in marks for i in range(len(t.pieces))]

    def __call__(self, texts: list[str | None]) -> list[list]:
        rows: list[tuple] = [(0, 0, 0, 0, 0, "", [], [])] * len(texts)
        for part in self.slices(texts):
            for (number, _, _), row in zip(part, self.align(part), strict=True):
                rows[number] = row
        return [list(column) for column in zip(*rows, strict=True)] if rows else [[]] * 8

    def slices(self, texts: list[str | None]) -> Iterator[list[tuple[int, list[int], list[int]]]]:
        """(number, first ids, second ids) of the texts that both tokenizers give
        back whole, about ``SLICE`` bytes at a time."""
        part, size = [], 0
        for number, text in enumerate(texts):
            if not text:
                continue
            a, b, whole = self.first.encode(text), self.second.encode(text), b" " + text.encode()
            if any(b"".join(map(t.pieces.__getitem__, ids)) != whole
                   for t, ids in ((self.first, a), (self.second, b))):
                continue
            part.append((number, a, b))
            size += len(whole)
            if size >= SLICE:
                yield part
                part, size = [], 0
        if part:
            yield part

    def align(self, part: list[tuple[int, list[int], list[int]]]) -> Iterator[tuple]:
        """All texts of a slice stand one after the other, as one row of bytes."""
        of_a = starts_of(np.array([len(a) for _, a, _ in part]))
        of_b = starts_of(np.array([len(b) for _, _, b in part]))
        a, b = (np.fromiter((i for ids in part for i in ids[k]), np.int64, n[-1]) for k, n in ((1, of_a), (2, of_b)))
        ends_a, ends_b = starts_of(self.sizes[0][a]), starts_of(self.sizes[1][b])
        n_bytes = int(ends_a[-1])
        by_byte = Rows(np.arange(n_bytes + 1), np.repeat(np.arange(len(b)), self.sizes[1][b]))
        link_a, link_b = product(Rows(ends_a, np.arange(n_bytes)), by_byte)
        # Groups, by the bytes where tokens of both end.
        both = np.zeros(n_bytes + 1, np.int64)
        both[ends_a[1:]] += 1
        both[ends_b[1:]] += 1
        ended = np.cumsum(both == 2)
        last_a, last_b = both[ends_a[1:]] == 2, both[ends_b[1:]] == 2
        group_a, group_b = ended[ends_a[1:]] - last_a, ended[ends_b[1:]] - last_b
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        shared = starts_of(row_sizes(Rows(np.arange(len(a) + 1), group_a), Rows(starts_of(size_b), np.arange(len(b)))))
        # In the text of the groups, a group's first tokens come before its second ones.
        codes = np.empty(len(a) + len(b), np.int64)
        n_a, n_b = len(self.first.pieces), len(self.second.pieces)
        codes[np.arange(len(a)) + starts_of(size_b)[group_a]] = a + n_a * last_a
        codes[np.arange(len(b)) + starts_of(size_a)[group_b + 1]] = 2 * n_a + b + n_b * last_b
        # Links of a text by the pair of ids they join.
        text_of = np.repeat(np.arange(len(part)), np.diff(of_a))
        found, times = np.unique((text_of[link_a] * n_a + a[link_a]) * n_b + b[link_b], return_counts=True)
        pairs, cuts = found % (n_a * n_b), np.searchsorted(found, np.arange(len(part) + 1) * (n_a * n_b))
        n_links = np.bincount(text_of[link_a], minlength=len(part))
        for i in range(len(part)):
            (a0, a1), (b0, b1), (c0, c1) = of_a[i:i + 2], of_b[i:i + 2], cuts[i:i + 2]
            groups = b"".join(map(self.labels.__getitem__, codes[a0 + b0:a1 + b1].tolist()))[:-1]
            yield (a1 - a0, b1 - b0, group_a[a1 - 1] - group_a[a0] + 1, n_links[i], shared[a1] - shared[a0],
                   hashlib.sha256(groups).hexdigest(), pairs[c0:c1], times[c0:c1])


def align_tokens(docs: DataFrame, keep: list[str], folder: str | None = None, text: str = "text",
                 broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """The columns ``keep`` of every row, then

    - ``n_a``, ``n_b``: tokens of the byte-level and of the SentencePiece vocabulary
      in ``folder`` (by default the one that TOKENIZER_DIR names)
    - ``n_groups``, ``n_links``, and ``n_shared``, the pairs within groups
    - ``n_best``: links whose pair of ids no other first id beats: it is linked
      most often, over all texts, with the second id (ties included)
    - ``count_sum``: over the links, how often their pair is linked in all texts
    - ``groups_sha256``: digest of the groups as ``a1,a2|b1;a3|b2,b3``.

    A text that is null, empty or changed by a tokenizer has no tokens: its numbers
    are 0 and its digest is empty. The work of each text is stored once; its links
    are then looked up by pair.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = f"{folder}/{BYTE_RANKS}", f"{folder}/{PIECE_MODEL}"
    n_second = len(piece_tokenizer(files[1]).pieces)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("_kept"), F.col(f"`{text}`").alias("_body"),
                       F.monotonically_increasing_id().alias("_row"))
    aligned = map_texts(rows, ["_kept", "_row"], "_body", STORED,
                        lambda: Aligner(byte_tokenizer(files[0]), piece_tokenizer(files[1])), binary=False)
    path = new_run_dir(docs.sparkSession, "alignment")
    aligned.write.parquet(f"{path}/texts")
    stored = docs.sparkSession.read.schema(aligned.schema).parquet(f"{path}/texts")
    links = stored.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select(
        "_row", F.col("l.pairs").alias("pair"), F.col("l.times").alias("n"))
    pair_counts(links, n_second).write.parquet(f"{path}/pairs")
    counts = docs.sparkSession.read.parquet(f"{path}/pairs")
    if counts.count() <= broadcast_pairs:
        counts = F.broadcast(counts)
    sums = links.join(counts, "pair").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return stored.join(sums, "_row", "left").select(
        *[F.col(f"_kept.`{c}`").alias(c) for c in keep], "n_a", "n_b", "n_groups", "n_links", "n_shared",
        or_zero("n_best"), or_zero("count_sum"), "groups_sha256")


def or_zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)


def pair_counts(links: DataFrame, n_second: int) -> DataFrame:
    """(pair, count, best): how many links join each pair of ids, and whether none
    joins its second id more often."""
    second = F.col("pair") % n_second
    counts = links.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("second", second)
    most = counts.groupBy("second").agg(F.max("count").alias("most"))
    return counts.join(most, "second").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
