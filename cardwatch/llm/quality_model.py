"""Text quality learned without labels.

Several simple rules each vote for or against a text, or abstain. Expectation-
maximisation estimates from their agreement how often each rule is right, and
from that how likely each pattern of votes is a good text. A linear model over
hashed words and word shapes then learns these likelihoods, so that it also
scores texts on which the rules say little.

The votes of all texts enter the estimate, as counts of vote patterns (at most
3 to the power of the number of rules). The linear model is fitted on about
``TRAINING_TEXTS`` texts drawn at random.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from operator import eq
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.texts import map_texts

GOOD, BAD, ABSTAIN = "1", "0", "-"
TRAINING_TEXTS = 3000
FEATURES = 1 << 14
EM_STEPS = 100
DESCENT_STEPS = 200
LEARNING_RATE = 0.3
PENALTY = 1e-5
# Rules on shares of words abstain on texts of fewer words.
FEW_WORDS = 20

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(w.encode() for w in """
the and of to in is that der die das und ist nicht le la les des et est que el los las una por
""".split())
# First bytes of kana and Chinese characters in UTF-8, each of three bytes. Texts made
# up of them have no blanks between words.
UNSPACED = bytes(range(0xE3, 0xEA))
# Letters, capitals and digits by kind; all else as it stands. A character
# beyond ASCII is taken as a letter.
SHAPES = bytes(ord("a") if chr(b).islower() or b > 127 else ord("A") if chr(b).isupper()
               else ord("0") if chr(b).isdigit() else b for b in range(256))


def vote(bad: bool, good: bool) -> str:
    return BAD if bad else GOOD if good else ABSTAIN


def votes(text: bytes, words: list[bytes]) -> str:
    """One character for each rule: good, bad or abstain. In Chinese and Japanese two
    characters are taken as a word, and rules that compare words abstain."""
    n, size = max(len(words), 1), max(len(text), 1)
    unspaced = not text.isascii() and 6 * (size - len(text.translate(None, UNSPACED))) > size
    if unspaced:
        n = size // 6 + 1
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    stops = sum(map(STOP_WORDS.__contains__, words))
    ends = text.count(b".") + text.count(b"?") + text.count(b"!")
    repeats = sum(map(eq, words, words[1:]))
    pairs = len(set(zip(words, words[1:])))
    lines = text.split(b"\n")
    few = unspaced or n < FEW_WORDS
    return "".join((
        vote(symbols > 0.2 * n, symbols == 0),
        vote(capitals > 0.3 * size, capitals < 0.1 * size),
        vote(not few and stops < 0.05 * n, not few and stops > 0.12 * n),
        vote(not few and not 0.01 * n < ends < 0.5 * n, not few and 0.02 * n < ends < 0.3 * n),
        vote(repeats > 0.1 * n, repeats <= 0.03 * n),
        vote(not few and pairs < 0.6 * n, not unspaced and pairs > 0.8 * (n - 1)),
        vote(len(set(lines)) < 0.7 * len(lines), not few and len(set(lines)) == len(lines)),
        vote(size > 12 * n, 3 * n < size < 9 * n),
    ))


def features(text: bytes, words: list[bytes], cast: str) -> tuple[np.ndarray, np.ndarray]:
    """(places, values) of a text: hashed words, hashed shapes of words (kind of
    the first and the last two characters), and the votes as terms of their
    own. Values are roots of shares, so their squares add up to one for words
    and for shapes."""
    shaped = text.translate(SHAPES).split()
    shapes = Counter([s[:1] + s[-2:] for s in shaped])
    own = Counter(words)
    hashes = [crc32(w) for w in own] + [crc32(b" " + s) for s in shapes] + [
        crc32(b" vote %d %s" % (i, v.encode())) for i, v in enumerate(cast)]
    n = max(len(words), 1)
    values = np.sqrt(np.array([*own.values(), *shapes.values(), *[0.1 * n] * len(cast)]) / n)
    return np.array(hashes, np.int64) % FEATURES, values


def weak_labels(patterns: dict[str, int]) -> dict[str, float]:
    """Probability of a good text for each pattern of votes, given how many
    texts have it.

    Each rule has its own rates of good votes, bad votes and abstentions among
    good and among bad texts. The start is the share of good votes.
    """
    names = sorted(patterns)
    counts = np.array([patterns[p] for p in names], float)
    cast = np.array([[[c == v for v in (GOOD, BAD, ABSTAIN)] for c in p] for p in names], float)
    for_it, against = cast[:, :, 0].sum(axis=1), cast[:, :, 1].sum(axis=1)
    good = (for_it + 0.5) / (for_it + against + 1)
    for _ in range(EM_STEPS):
        logs = []
        for share in (good, 1 - good):
            weight = counts * share
            rates = (np.einsum("p,prv->rv", weight, cast) + 1) / (weight.sum() + 3)
            logs.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + np.einsum("prv,rv->p", cast, np.log(rates)))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return dict(zip(names, good.tolist(), strict=True))


def fit_weights(places: list[np.ndarray], values: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Logistic regression on soft labels by Adam; the last weight is the
    constant term."""
    owner = np.repeat(np.arange(len(places)), [len(p) for p in places])
    at, value = np.concatenate(places), np.concatenate(values)
    weights, mean, spread = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(1, DESCENT_STEPS + 1):
        logits = np.bincount(owner, value * weights[at], len(places)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(logits, -50, 50))) - good) / len(places)
        slope = np.append(np.bincount(at, value * error[owner], FEATURES), error.sum()) + PENALTY * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights -= LEARNING_RATE / step ** 0.5 * (mean / (1 - 0.9 ** step)) / (
            np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return weights


def per_text(work: Callable[[bytes, list[bytes]], tuple], empty: tuple) -> Callable[[list], list]:
    """Applies ``work`` to each text and its lower-cased words; texts without a
    word get ``empty``."""
    def run(texts: list[bytes | None]) -> list:
        found = []
        for text in texts:
            words = text.lower().split() if text else []
            found.append(work(text, words) if words else empty)
        return list(zip(*found, strict=True)) if found else [[] for _ in empty]
    return run


def fit_quality(docs: DataFrame, text: str = "text", training_texts: int = TRAINING_TEXTS,
                seed: int = 42) -> np.ndarray | None:
    """Weights of the linear model learned from ``docs``; None if no text has a
    word."""
    voted = map_texts(docs, [], text, "votes string", lambda: per_text(lambda t, w: (votes(t, w),), (None,)))
    patterns = {r["votes"]: r["count"] for r in voted.dropna().groupBy("votes").count().collect()}
    if not patterns:
        return None
    labels = weak_labels(patterns)

    def example(body: bytes, words: list[bytes]) -> tuple:
        cast = votes(body, words)
        return (cast, *features(body, words, cast))

    drawn = docs.where(F.rand(seed) < training_texts / sum(patterns.values()))
    rows = map_texts(drawn, [], text, "votes string, places array<long>, values array<double>",
                     lambda: per_text(example, (None, None, None))).dropna().toArrow()
    if not rows.num_rows:
        return None
    return fit_weights([p.values.to_numpy() for p in rows.column("places")],
                       [v.values.to_numpy() for v in rows.column("values")],
                       np.array([labels[v] for v in rows.column("votes").to_pylist()]))


def score_quality(docs: DataFrame, weights: np.ndarray | None, keep: list[str], text: str = "text",
                  threshold: float = 0.5) -> DataFrame:
    """The columns ``keep`` of every row, then ``votes``, ``score`` (0 to 1) and
    ``kept``. A text without a word, or without a model, has score 0 and is not
    kept."""
    def score(body: bytes, words: list[bytes]) -> tuple:
        cast = votes(body, words)
        places, values = features(body, words, cast)
        logit = float(values @ weights[places] + weights[-1])
        return cast, float(1 / (1 + np.exp(-np.clip(logit, -500, 500))))

    empty = (ABSTAIN * len(votes(b"", [])), 0.0)
    scored = map_texts(docs.select(F.struct(*keep).alias("_kept"), text), ["_kept"], text, "votes string, score double",
                       lambda: per_text(score if weights is not None else lambda t, w: empty, empty))
    return scored.select(*[F.col(f"_kept.`{c}`").alias(c) for c in keep], "votes", "score",
                         ((F.col("score") > 0) & (F.col("score") >= threshold)).alias("kept"))
