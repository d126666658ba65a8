"""Secrets in texts: fixed patterns, and formats learned from what they find.

Three patterns find the plain cases. What they find serves as labelled examples
of credentials. For each kind, the examples form a prefix tree, and states of
the tree that continue alike are merged (the ALERGIA test), which leaves a
small probabilistic automaton. Every other word-like run of characters with a
letter and a digit is then scored by each automaton. A run counts as a further
secret if a format makes it about as likely as it makes its own examples. Short
runs can also be words such as "version2". They count only if the format makes
them likelier than the ordinary words of the texts do.

Automata read characters by kind: digits, hexadecimal letters, other
lower-case letters, capitals, and each mark. They are learned from all examples
of a kind, or from about ``MAX_EXAMPLES`` drawn by hash if there are more.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.texts import durable, map_texts

KINDS = ("assign", "access", "hex")
LEARNED = "format"
# An assignment to a telling name, an access key id and a long hexadecimal run.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_ASSIGN, MIN_ACCESS = 8, 16

RUN = r"[A-Za-z0-9+/_=-]"
# Runs of fewer characters are compared with ordinary words.
WORD_LENGTH = 16
MAX_EXAMPLES = 2000
# Confidence of the test that two states differ.
ALPHA = 0.05
# This share of a kind's own examples scores below its threshold.
BELOW = 0.02
DIGITS, HEX_LETTERS = frozenset("0123456789"), frozenset("abcdef")
STOP = "$"
SYMBOLS = "0azA+/_=-"


def pattern_spans(text: str) -> list[tuple[int, int, str, int]]:
    """(start, end, kind, start of the secret) of the fixed patterns, in order
    of start and then of kind."""
    found = [(m.start(), m.end(), "assign", m.start(2)) for m in ASSIGN.finditer(text)
             if m.end(2) - m.start(2) >= MIN_ASSIGN]
    found += [(m.start(), m.end(), "access", m.start()) for m in ACCESS.finditer(text)
              if m.end() - m.start() >= MIN_ACCESS]
    found += [(m.start(), m.end(), "hex", m.start()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def symbols(secret: str) -> str:
    """The secret with each character replaced by its kind."""
    return "".join("0" if c in DIGITS else "a" if c in HEX_LETTERS else "z" if "a" <= c <= "z"
                   else "A" if "A" <= c <= "Z" else c for c in secret)


@dataclass
class State:
    """Where to go after a symbol, and how often each symbol followed."""

    counts: dict[str, int] = field(default_factory=dict)
    next: dict[str, State] = field(default_factory=dict)

    def total(self) -> int:
        return sum(self.counts.values())


def prefix_tree(examples: list[str]) -> State:
    root = State()
    for example in examples:
        state = root
        for symbol in example:
            state.counts[symbol] = state.counts.get(symbol, 0) + 1
            state = state.next.setdefault(symbol, State())
        state.counts[STOP] = state.counts.get(STOP, 0) + 1
    return root


def alike(a: State, b: State) -> bool:
    """Whether what follows in two states may come from one distribution, by
    Hoeffding's bound, for all that follows in both."""
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        n, m = a.total(), b.total()
        if not n or not m:
            continue
        bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
        for symbol in a.counts.keys() | b.counts.keys():
            if abs(a.counts.get(symbol, 0) / n - b.counts.get(symbol, 0) / m) > bound:
                return False
            if symbol in a.next and symbol in b.next:
                pairs.append((a.next[symbol], b.next[symbol]))
    return True


def fold(into: State, tree: State) -> None:
    """Adds the counts of a tree to the automaton from state ``into`` on."""
    pairs = [(into, tree)]
    while pairs:
        state, other = pairs.pop()
        for symbol, n in other.counts.items():
            state.counts[symbol] = state.counts.get(symbol, 0) + n
        for symbol, target in other.next.items():
            if symbol in state.next:
                pairs.append((state.next[symbol], target))
            else:
                state.next[symbol] = target


def infer_automaton(examples: list[str]) -> list[tuple[dict[str, float], dict[str, int]]]:
    """States as (log10 probability of each symbol, next state of each symbol);
    state 0 is the first. A state is compared with all kept ones and merged with
    the first that is alike, or else kept."""
    kept = [prefix_tree(examples)]
    place = 0
    while place < len(kept):
        state = kept[place]
        for symbol in sorted(state.next):
            target = state.next[symbol]
            if any(target is k for k in kept):
                continue
            same = next((k for k in kept if alike(k, target)), None)
            if same is None:
                kept.append(target)
            else:
                state.next[symbol] = same
                fold(same, target)
        place += 1
        if place == len(kept):
            # Folding may have hung new subtrees on states that were done.
            place = next((i for i, k in enumerate(kept)
                          if any(not any(t is x for x in kept) for t in k.next.values())), place)
    number = {id(s): i for i, s in enumerate(kept)}
    return [({c: math.log10(n / s.total()) for c, n in s.counts.items()},
             {c: number[id(t)] for c, t in s.next.items()}) for s in kept]


def likelihood(automaton: list, example: str) -> float:
    """Mean log10 probability of a symbol of the example, its end included;
    minus infinity if the format does not allow it."""
    state, total = 0, 0.0
    for symbol in (*example, STOP):
        logs, following = automaton[state]
        if symbol not in logs:
            return -math.inf
        total += logs[symbol]
        state = following.get(symbol, 0)
    return total / (len(example) + 1)


def word_pairs(text: str | None) -> Counter:
    """Counts of neighbouring symbols in the ordinary words of a text, those
    with a letter that are no part of a fixed pattern. A word starts and ends
    with ``STOP``."""
    pairs: Counter = Counter()
    if text:
        place = 0
        for start, end in [*(s[:2] for s in pattern_spans(text)), (len(text), len(text))]:
            for run in re.findall(RUN + "+", text[place:start]):
                if any(map(str.isalpha, run)):
                    shape = STOP + symbols(run) + STOP
                    pairs.update(map(str.__add__, shape, shape[1:]))
            place = max(place, end)
    return pairs


def word_automaton(pairs: dict[str, int]) -> list[tuple[dict[str, float], dict[str, int]]]:
    """Ordinary words in the form of ``infer_automaton``, with a state for each
    symbol before. Each pair of symbols counts half a time more than it was seen."""
    following = {symbol: i + 1 for i, symbol in enumerate(SYMBOLS)}
    states = []
    for before in STOP + SYMBOLS:
        counts = {symbol: pairs.get(before + symbol, 0) + 0.5 for symbol in SYMBOLS + STOP}
        total = sum(counts.values())
        states.append(({symbol: math.log10(n / total) for symbol, n in counts.items()}, following))
    return states


def learn_formats(examples: dict[str, list[str]]) -> list[tuple[list, float, int, int]]:
    """(automaton, threshold, shortest, longest) of each kind with examples. The
    lengths are those of its examples."""
    formats = []
    for kind in sorted(examples):
        known = [symbols(e) for e in examples[kind]]
        automaton = infer_automaton(known)
        scores = sorted(likelihood(automaton, e) for e in known)
        sizes = [len(e) for e in known]
        formats.append((automaton, scores[int(BELOW * len(scores))], min(sizes), max(sizes)))
    return formats


def find_secrets(text: str | None, formats: list) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets: those of the patterns, and runs in a
    learned format that touch none of them. A format may end with the automaton
    of ordinary words."""
    if not text:
        return []
    base = pattern_spans(text)
    starts = [s[0] for s in base]
    reach = [0, *accumulate((s[1] for s in base), max)]
    more = []
    shortest = min((f[2] for f in formats), default=0)
    for m in re.finditer(f"{RUN}{{{shortest},}}", text) if formats else ():
        run = m[0]
        # The furthest end of the spans that start before the run's end.
        if reach[bisect_left(starts, m.end())] > m.start():
            continue
        if not (any(c in DIGITS for c in run) and any(c.isalpha() for c in run)):
            continue
        shape = symbols(run)
        if any(low <= len(run) <= high and (score := likelihood(automaton, shape)) >= least
               and (len(run) >= WORD_LENGTH or not words or score > likelihood(words[0], shape))
               for automaton, least, low, high, *words in formats):
            more.append((m.start(), m.end(), LEARNED))
    order = {kind: i for i, kind in enumerate((*KINDS, LEARNED))}
    return sorted([s[:3] for s in base] + more, key=lambda s: (s[0], order[s[2]]))


def fit_formats(docs: DataFrame, text: str = "text", max_examples: int = MAX_EXAMPLES) -> list:
    """Formats learned from the secrets that the patterns find in ``docs``."""
    def examples(texts: list[str | None]) -> list[list]:
        return [[[{"kind": kind, "secret": t[inner:end]} for _, end, kind, inner in pattern_spans(t)] if t else []
                 for t in texts]]

    found = durable(map_texts(docs, [], text, "found array<struct<kind: string, secret: string>>", lambda: examples,
                              binary=False).select(F.inline("found")).distinct())
    by_kind: dict[str, list[str]] = {}
    for kind, n in sorted(found.groupBy("kind").count().collect()):
        drawn = F.pmod(F.xxhash64("secret"), F.lit(n)) < max_examples
        by_kind[kind] = sorted(r["secret"] for r in found.where((F.col("kind") == kind) & drawn).collect())
    formats = learn_formats(by_kind)
    if all(f[2] >= WORD_LENGTH for f in formats):
        return formats
    counted = map_texts(docs, [], text, "pairs map<string, long>", lambda: lambda texts: [[
        list(word_pairs(t).items()) for t in texts]], binary=False).select(F.explode("pairs").alias("pair", "n"))
    words = word_automaton({r["pair"]: r["n"] for r in counted.groupBy("pair").agg(F.sum("n").alias("n")).collect()})
    return [(*f, words) for f in formats]


def scan_secrets(docs: DataFrame, formats: list, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, then ``secrets``: start and end in
    code points (end exclusive) and kind, in order. None in a null text."""
    shared = docs.sparkSession.sparkContext.broadcast(formats)

    def scan(texts: list[str | None]) -> list[list]:
        return [[[{"start": a, "end": b, "kind": kind} for a, b, kind in find_secrets(t, shared.value)]
                 for t in texts]]

    return map_texts(docs, keep, text, "secrets array<struct<start: int, end: int, kind: string>>", lambda: scan,
                     binary=False)


def redacted(text: str | None, formats: list, mark: str = "[secret]") -> str | None:
    """``text`` with each secret, overlapping ones together, replaced by
    ``mark``. Null stays null."""
    if not text:
        return text
    out, place = [], 0
    for start, end, _ in find_secrets(text, formats):
        if start >= place:
            out += [text[place:start], mark]
        place = max(place, end)
    return "".join([*out, text[place:]])


def redact_secrets(docs: DataFrame, formats: list) -> DataFrame:
    """All rows and columns of ``docs``, with the secrets in ``text`` replaced.
    ``n_chars``, where there is one, follows the text."""
    shared = docs.sparkSession.sparkContext.broadcast(formats)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_row")
    done = map_texts(docs.select(row, "text"), ["_row"], "text", "body string",
                     lambda: lambda texts: [[redacted(t, shared.value) for t in texts]], binary=False)
    changed = {"text": F.col("body")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("body").cast(docs.schema["n_chars"].dataType)
    return done.select(*[changed.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])
