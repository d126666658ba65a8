"""Language identification for texts that may mix languages.

A text is seen as a bag of letter trigrams drawn from a mixture of languages.
Expectation-maximisation estimates the share of each language. Which languages
the mixture holds is decided by penalised likelihood: a further language must
raise the likelihood by more than the price of its share.

Trigrams are taken over the lower-cased UTF-8 bytes and hashed into
``BUCKETS`` classes, so a model is ``BUCKETS`` numbers for each language,
whatever the size of the corpus. Training counts cover every labelled text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 4096
UNDETERMINED = "und"
SMOOTHING = 0.5
# Texts are counted in groups of so many, which bounds a task's memory.
GROUP = 256
# Bytes hashed at a time within one text, however long it is.
PIECE = 1 << 22
# Neighbouring trigrams share two of three bytes, so a text of n trigrams says
# about as much as n / 3 independent draws. The price of a language is scaled
# by that factor.
OVERLAP = 3.0
EM_STEPS = 30
# A text is taken for noise if more than this share of it fits no known language.
MAX_NOISE = 0.7
FEW_TRIGRAMS = 30

# Non-letters of ASCII become blanks; bytes of other characters stay.
LETTERS = np.full(256, 32, np.uint8)
LETTERS[97:123] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    """Trigram probabilities of each language, and its share of the training
    trigrams. ``probabilities`` is (languages, BUCKETS)."""

    languages: tuple[str, ...]
    probabilities: np.ndarray
    shares: np.ndarray


def trigram_counts(text: bytes) -> np.ndarray:
    """Hashed trigram counts of one lower-cased text, blanks at both ends.
    Only trigrams with a letter in the middle count."""
    total = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text), PIECE):
        left = text[start - 1:start] or b" "
        piece = left + text[start:start + PIECE] + (text[start + PIECE:start + PIECE + 1] or b" ")
        letters = LETTERS[np.frombuffer(piece, np.uint8)].astype(np.uint32)
        middle = letters[1:-1]
        grams = (letters[:-2] << 16 | middle << 8 | letters[2:]) * np.uint32(2654435761)
        total += np.bincount((grams >> 20)[middle != 32], minlength=BUCKETS)
    return total


def lowered(texts: pa.Array) -> list:
    return pc.utf8_lower(texts).cast(pa.binary()).to_pylist()


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learns a model from every row with both a text and a language. What is
    collected has at most BUCKETS rows for each language."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_lang: dict[str, np.ndarray] = {}
        for batch in batches:
            for body, name in zip(lowered(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                counts = trigram_counts(body)
                by_lang[name] = by_lang[name] + counts if name in by_lang else counts
        for name, counts in by_lang.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(seen), pa.string()),
                                              "bucket": seen.astype(np.int32), "n": counts[seen]})

    totals = (rows.mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect())
    names = tuple(sorted({r["lang"] for r in totals}))
    counts = np.zeros((len(names), BUCKETS))
    place = {name: i for i, name in enumerate(names)}
    for r in totals:
        counts[place[r["lang"]], r["bucket"]] = r["n"]
    per_lang = counts.sum(axis=1, keepdims=True)
    return LanguageModel(names, (counts + SMOOTHING) / (per_lang + SMOOTHING * BUCKETS),
                         per_lang[:, 0] / max(per_lang.sum(), 1))


def mixture(counts: np.ndarray, probabilities: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages and log-likelihood, for each row of
    ``counts``. A language whose share starts at zero stays at zero."""
    n = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(EM_STEPS):
        shares = shares * ((counts / (shares @ probabilities)) @ probabilities.T) / n
    return shares, (counts * np.log(shares @ probabilities)).sum(axis=1)


def estimate(counts: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """(shares, score) for each row of ``counts``: the shares of the chosen
    languages, and how sure the leading one is, between 0 and 1.

    Languages are tried in the order of their share in the full mixture. The
    set grows while the penalised likelihood does. The score is the leading
    language's share times its posterior against the other single languages.
    """
    n_docs, k = len(counts), len(model.languages)
    single = counts @ np.log(model.probabilities).T + np.log(np.maximum(model.shares, 1e-12))
    posterior = np.exp(single - single.max(axis=1, keepdims=True))
    posterior /= posterior.sum(axis=1, keepdims=True)
    best = single.argmax(axis=1)
    shares = np.zeros((n_docs, k))
    shares[np.arange(n_docs), best] = 1.0
    price = OVERLAP * 0.5 * np.log(np.maximum(counts.sum(axis=1), 2))
    alone = (counts * np.log(model.probabilities[best])).sum(axis=1)
    full, upper = mixture(counts, model.probabilities, np.ones((n_docs, k)))
    # No set of languages beats the full mixture, so most texts end here.
    open_rows = np.flatnonzero(upper - alone > price)
    if k > 1 and len(open_rows):
        ranks = (-full[open_rows]).argsort(axis=1, kind="stable").argsort(axis=1)
        reached = alone[open_rows]
        for size in range(2, k + 1):
            found, likelihood = mixture(counts[open_rows], model.probabilities, (ranks < size).astype(float))
            better = likelihood - (size - 1) * price[open_rows] > reached
            shares[open_rows[better]] = found[better]
            reached = np.where(better, likelihood - (size - 1) * price[open_rows], reached)
    top = shares.argmax(axis=1)
    mixed = shares.max(axis=1) < 1
    sure = np.where(mixed, 1.0, posterior[np.arange(n_docs), top])
    return shares, np.clip(shares.max(axis=1) * sure, 0, 1)


def identify(texts: pa.Array, model: LanguageModel) -> tuple[list, list, list]:
    """Language, score and all shares (largest first) of each text. A text that
    is null or has no letter is undetermined, with score 0 and no shares."""
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False).to_pylist()
    langs, scores, mixes = [UNDETERMINED] * len(texts), [0.0] * len(texts), [[] for _ in range(len(texts))]
    rows = [i for i, letter in enumerate(has_letter) if letter and model.languages]
    for start in range(0, len(rows), GROUP):
        group = rows[start:start + GROUP]
        counts = np.stack([trigram_counts(t) for t in lowered(texts.take(pa.array(group)))]).astype(float)
        shares, score = estimate(counts, model)
        for i, share, value in zip(group, shares, score, strict=True):
            order = [j for j in (-share).argsort(kind="stable") if share[j] > 0]
            langs[i], scores[i] = model.languages[order[0]], float(value)
            mixes[i] = [{"lang": model.languages[j], "share": float(share[j])} for j in order]
    return langs, scores, mixes


def infer_languages(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, then ``lang_pred``, ``score`` and
    ``languages``, the share of each language found in the text."""
    rows = docs.select(*keep, F.col(text).alias("_text"))
    schema = T.StructType(rows.schema.fields[:len(keep)] + T.StructType.fromDDL(
        "lang_pred string, score double, languages array<struct<lang: string, share: double>>").fields)
    names, n_kept = schema.fieldNames(), len(keep)
    mixes = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, score, found = identify(batch.column(n_kept), model)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:n_kept], pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                 pa.array(found, mixes)], names=names)

    return rows.mapInArrow(run, schema)


def noise_shares(texts: pa.Array, model: LanguageModel) -> list[float | None]:
    """The share of each text that none of its languages explains: that of equally
    likely trigrams, mixed with the languages chosen for the text. None for a text
    that is null or has no letter, 0 for one of fewer than ``FEW_TRIGRAMS`` different
    trigrams, which says too little."""
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False).to_pylist()
    probabilities = np.vstack([model.probabilities, np.full((1, BUCKETS), 1 / BUCKETS)])
    noise: list[float | None] = [None] * len(texts)
    rows = [i for i, letter in enumerate(has_letter) if letter]
    for start in range(0, len(rows), GROUP):
        group = rows[start:start + GROUP]
        counts = np.stack([trigram_counts(t) for t in lowered(texts.take(pa.array(group)))]).astype(float)
        chosen, _ = estimate(counts, model)
        shares, _ = mixture(counts, probabilities, np.hstack([chosen > 0, np.ones((len(group), 1))]))
        told = (counts > 0).sum(axis=1) >= FEW_TRIGRAMS
        for i, share in zip(group, np.where(told, shares[:, -1], 0), strict=True):
            noise[i] = float(share)
    return noise


def keep_identified(docs: DataFrame, model: LanguageModel, max_noise: float = MAX_NOISE,
                    text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language can be told, with all their columns.

    Rows without a text or without any letter go, and so do texts of which the known
    languages leave more than ``max_noise`` unexplained. Texts that mix known languages
    stay. A model without languages only looks for letters."""
    if not model.languages:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            noise = noise_shares(batch.column(place), model)
            yield batch.filter(pa.array([n is not None and n <= max_noise for n in noise], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
