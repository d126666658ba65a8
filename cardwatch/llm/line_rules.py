"""Quality rules with the frequency of lines across the documents of a host.

Lines that stand in many documents of one host are menus, notices and other
boilerplate. Lines are normalised and hashed, and the distinct documents of the
host that have a line are counted. Lines above the limit are taken out of the
texts. A document that loses too many of its words that way is rejected, as is one
that fails the rules on its own, whole or by what is left of it.

Exact copies count as one document, so a text is not rejected for having been
copied.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.texts import durable, map_texts

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\x0b\f\r"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 0.3

# A line goes if more than this number of its host's documents have it, however
# many documents the host has.
LINE_DOCUMENTS = 6
MIN_LEFT = 0.5
# Frequent lines are broadcast up to so many (about 50 bytes each).
BROADCAST_ROWS = 200_000


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words in windows that occur twice or more, the first time included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolling = np.zeros(n, np.uint64)
    for i in range(window):
        rolling = rolling * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    order = rolling.argsort(kind="stable")
    same = rolling[order[1:]] == rolling[order[:-1]]
    if not same.any():
        return 0
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, np.flatnonzero(repeated), 1)
    np.add.at(covered, np.flatnonzero(repeated) + window, -1)
    return int((covered.cumsum() > 0).sum())


def line_key(line: bytes) -> tuple[int, int]:
    """The hash and the number of words of a line. Lines are normalised to their
    lower-cased words."""
    parts = line.lower().split()
    return xxhash.xxh64_intdigest(b" ".join(parts)) - (1 << 63), len(parts)


def line_keys(text: bytes | None) -> list[int]:
    """The distinct lines with a word."""
    return list({key for key, n_words in map(line_key, (text or b"").split(b"\n")) if n_words})


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    words = text.split()
    chars = len(text.decode("utf-8", "replace")) - (len(text) - len(text.translate(None, BLANKS)))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), chars, len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words))


def fails(n_words: int, n_repeat_words: int) -> bool:
    """Whether a text is too short or too repetitive."""
    return n_words < MIN_WORDS or 100 * n_repeat_words > int(100 * MAX_REPEATED) * n_words


def judge(text: bytes | None, frequent: list[int] | None) -> tuple:
    """The measures of a text, the text without its ``frequent`` lines, the number of
    words these had, and the verdicts on the whole text and on what is left."""
    text = text or b""
    measures = measure(text)
    n_words, failed = measures[0], fails(measures[0], measures[4])
    if not frequent:
        return (*measures, text.decode("utf-8", "replace"), 0, failed, not failed)
    gone = set(frequent)
    left = b"\n".join(line for line in text.split(b"\n") if line_key(line)[0] not in gone)
    words = left.split()
    kept = not failed and len(words) >= MIN_LEFT * n_words and not fails(len(words), repeated_words(words))
    return (*measures, left.decode("utf-8", "replace"), n_words - len(words), failed, kept)


def frequent_lines(texts: DataFrame) -> DataFrame:
    """(host, line) of the lines above the limit. ``texts`` has host and lines of
    each distinct text."""
    return (texts.select("host", F.explode("lines").alias("line")).groupBy("host", "line")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LINE_DOCUMENTS).select("host", "line"))


def apply_line_rules(docs: DataFrame, keep: list[str], host: str = "source", text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, then the measures of ``measure``,
    ``left_text`` (the text without frequent lines), ``removed_words`` (in those
    lines), ``base_failed`` (too short or too repetitive) and ``kept``.

    A null or empty text has no words and fails. Rows without a host are taken
    as one host.
    """
    rows = docs.select(F.struct(*keep).alias("_kept"), F.col(host).alias("host"), F.col(text).alias("_body"),
                       F.xxhash64(F.col(text)).alias("digest"))
    lines = map_texts(rows, ["host", "digest"], "_body", "lines array<long>", lambda: lambda texts: [list(map(line_keys, texts))])
    distinct = durable(lines.groupBy("host", "digest").agg(F.first("lines").alias("lines")))
    frequent = durable(frequent_lines(distinct))
    if frequent.count() <= BROADCAST_ROWS:
        frequent = F.broadcast(frequent)
    found = (distinct.select(F.col("host").alias("of_host"), F.col("digest").alias("of_digest"), F.explode("lines").alias("of_line"))
             .join(frequent, F.col("of_host").eqNullSafe(F.col("host")) & (F.col("of_line") == F.col("line")))
             .groupBy("of_host", "of_digest").agg(F.collect_list("of_line").alias("frequent")))
    judged = map_texts(
        rows.join(found, F.col("host").eqNullSafe(F.col("of_host")) & (F.col("digest") == F.col("of_digest")), "left"),
        ["_kept"], "_body",
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, left_text string, "
        "removed_words long, base_failed boolean, kept boolean",
        lambda: lambda texts, frequent: zip(*map(judge, texts, frequent), strict=True) if texts else [[]] * 9,
        also=["frequent"])
    return judged.select(*[F.col(f"_kept.`{c}`").alias(c) for c in keep], *judged.columns[1:])
