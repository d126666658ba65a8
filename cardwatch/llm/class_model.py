"""A class-based n-gram language model after Brown et al.

Words belong to classes. The probability of a text is the product, over its
tokens, of the probability of a token's class after the class before it and of
the token within its class. An end token closes every text and stands before
the next one.

Learning has six steps, each over all training texts:

1. Count every word. The full table of counts stays in Spark; the
   ``FREQUENT`` most frequent words also go to the tasks.
2. Count pairs of neighbouring units. A unit is one of the ``OWN_UNITS`` most
   frequent words, or all other words with the same last three bytes. So a word
   that was never seen has a unit, and the table of pairs is bounded.
3. Exchange clustering: each unit in turn moves to the class that raises the
   likelihood of the pairs most, until none moves. This gives a first set of classes.
4. Exchange every frequent word on its own. For each word, Spark counts the classes
   before and after it in all texts, and the word moves to the class that makes these
   neighbours most likely. This runs over all words at once, ``WORD_SWEEPS`` times.
5. Place every other word that was seen ``OWN_CLASS_COUNT`` times or more in the class
   that makes the classes before it most likely. These words stay in Spark, however
   many they are. Only words seen less often, or never, keep the class of their suffix.
6. Count pairs of classes, and tokens and distinct words of each class.

Scoring looks up frequent words in the task. Only the others are shuffled, to meet
their counts and classes. As their own classes are not known in the task, they stand
before the next word with the class of their suffix, in learning and in scoring alike.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm.texts import durable
from cardwatch.session import new_run_dir

FREQUENT = 200_000
OWN_UNITS = 1000
SUFFIX_UNITS = 500
CLASSES = 48
MAX_SWEEPS = 20
WORD_SWEEPS = 2
OWN_CLASS_COUNT = 3
SMOOTHING = 0.1
# A word cannot hold a space, so this is no word.
END = b" end"
# A task hands on its word counts whenever it holds so many different words.
COUNTER_SIZE = 500_000
# Texts worked on at a time.
TEXTS = 1000


class Units(dict):
    """Numbers of the frequent words. A word that is not among them gets the
    negative number of its suffix unit, less one."""

    def __init__(self, words: list[bytes], suffixes: list[bytes]) -> None:
        super().__init__(zip(words, range(len(words)), strict=True))
        # The last unit takes all suffixes that are not listed.
        self.suffixes = {s: -1 - i for i, s in enumerate(suffixes)}
        self.other = -1 - len(suffixes)

    def __missing__(self, word: bytes) -> int:
        return self.suffixes.get(word[-3:], self.other)

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


@dataclass(frozen=True)
class ClassModel:
    """``counts`` has the count of each frequent word and ``unit_of`` its unit.
    ``class_of`` has the classes of frequent words, then those of suffix units from
    the last to the first, so that numbers from ``Units`` are its indexes.
    ``transition`` holds log10 probabilities between classes, ``emission`` the log10
    of what a smoothed count in a class is divided by."""

    words: list[bytes]
    suffixes: list[bytes]
    counts: np.ndarray
    unit_of: np.ndarray
    class_of: np.ndarray
    transition: np.ndarray
    emission: np.ndarray
    train_tokens: int
    vocabulary: int


def tokens_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words (A-Z only) and the end token."""
    words = text.lower().split() if text else []
    words.append(END)
    return words


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over the single column of ``texts``, the end token included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            out = pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.binary()),
                                              "n": pa.array(counts.values(), pa.int64())})
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(tokens_of(text))
                if len(counts) > COUNTER_SIZE:
                    yield counted()
        yield counted()

    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def number_texts(texts: DataFrame, model: ClassModel) -> DataFrame:
    """The texts as lists of word numbers, and the words among them that are not
    frequent, stored once for all the counts that follow."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = Units(shared.value.words, shared.value.suffixes)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                tokens = [tokens_of(text) for text in batch.column(0).slice(start, TEXTS).to_pylist()]
                found = [numbers.of(t) for t in tokens]
                others = [[t[i] for i in np.flatnonzero(f < 0)] for t, f in zip(tokens, found, strict=True)]
                yield pa.RecordBatch.from_pydict({"numbers": pa.array(found, pa.list_(pa.int32())),
                                                  "others": pa.array(others, pa.list_(pa.binary()))})

    path = new_run_dir(texts.sparkSession, "numbered-texts")
    schema = "numbers array<int>, others array<binary>"
    texts.mapInArrow(run, schema).write.parquet(path)
    return texts.sparkSession.read.schema(schema).parquet(path)


def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The numbers of some texts in a row. An end token, which is number 0, closes each
    text, so one more before the first makes every text follow an end."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS):
            yield np.concatenate([[0], batch.column(0).slice(start, TEXTS).flatten().to_numpy()])


def count_pairs(numbered: DataFrame, model: ClassModel) -> np.ndarray:
    """Matrix of counts of neighbouring units over all texts."""
    size = OWN_UNITS + len(model.suffixes) + 1
    # Like the classes, the units of suffixes stand at the end, for negative numbers.
    shared = numbered.sparkSession.sparkContext.broadcast(
        np.concatenate([model.unit_of, np.arange(size - 1, OWN_UNITS - 1, -1)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for numbers in streams(batches):
            units = shared.value[numbers]
            np.add.at(pairs, units[:-1] * size + units[1:], 1)
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_pydict({"pair": seen, "n": pairs[seen]})

    found = numbered.select("numbers").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(size * size)
    matrix[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return matrix.reshape(size, size)


def count_neighbours(numbered: DataFrame, model: ClassModel, k: int) -> DataFrame:
    """(word, slot, n): how often each class stands after (slots 0 to k - 1) and
    before (k to 2k - 1) each frequent word, by its number. The pairs of classes come
    as words of their own, numbered from -1 down."""
    shared, n_words = numbered.sparkSession.sparkContext.broadcast(model.class_of), len(model.words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(n_words * 2 * k, np.int32)
        between = np.zeros(k * k, np.int64)

        def counted() -> Iterator[pa.RecordBatch]:
            seen = np.flatnonzero(table)
            for start in range(0, len(seen), COUNTER_SIZE):
                part = seen[start:start + COUNTER_SIZE]
                yield pa.RecordBatch.from_pydict({"word": part // (2 * k), "slot": part % (2 * k),
                                                  "n": table[part].astype(np.int64)})
            yield pa.RecordBatch.from_pydict({"word": -1 - np.arange(k * k) // k, "slot": np.arange(k * k) % k, "n": between})

        for found in streams(batches):
            classes = shared.value[found]
            between += np.bincount(classes[:-1] * k + classes[1:], minlength=k * k)
            left, right = found[:-1] >= 0, found[1:] >= 0
            np.add.at(table, found[:-1][left] * (2 * k) + classes[1:][left], 1)
            np.add.at(table, found[1:][right] * (2 * k) + k + classes[:-1][right], 1)
        yield from counted()

    return (numbered.select("numbers").mapInArrow(run, "word long, slot long, n long")
            .groupBy("word", "slot").agg(F.sum("n").alias("n")))


def class_pairs(neighbours: DataFrame, k: int) -> np.ndarray:
    """The matrix of pairs of neighbouring classes."""
    between = np.zeros((k, k))
    for word, slot, n in neighbours.where("word < 0").collect():
        between[-1 - word, slot] = n
    return between


def exchange_words(neighbours: DataFrame, between: np.ndarray, class_of: np.ndarray) -> np.ndarray:
    """The class of each frequent word after one exchange of all of them. A word's
    neighbours are met where their counts lie; only its class comes to the driver."""
    k = len(between)
    rows, columns = between.sum(axis=1, keepdims=True), between.sum(axis=0, keepdims=True)
    pairs = np.log(between + SMOOTHING)
    # Log-likelihood of a class after or before a word, for each class of the word.
    gains = np.vstack([(pairs - np.log(rows + SMOOTHING * k)).T, pairs - np.log(columns + SMOOTHING * k)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if not table.num_rows:
            return
        words, place = np.unique(table.column("word").to_numpy(), return_inverse=True)
        counts = np.zeros((len(words), 2 * k))
        counts[place, table.column("slot").to_numpy()] = table.column("n").to_numpy()
        # The last class is that of the end token alone.
        yield pa.RecordBatch.from_pydict({"word": words, "class": (counts @ gains)[:, :k - 1].argmax(axis=1)})

    moved = neighbours.where("word > 0").repartition("word").mapInArrow(run, "word long, class long").toArrow()
    class_of = class_of.copy()
    class_of[moved.column("word").to_numpy()] = moved.column("class").to_numpy()
    return class_of


def count_before(numbered: DataFrame, model: ClassModel, k: int) -> DataFrame:
    """(word, n, found): the count of each word that is not frequent, and how often each
    class stands before it. For frequent words only pairs of classes are counted. The pair
    of classes 2 and 7 is the word " 103" if there are 48, so no task gets many of them."""
    shared = numbered.sparkSession.sparkContext.broadcast(model.class_of)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        between = np.zeros(k * k, np.int64)

        def counted() -> pa.RecordBatch:
            out = pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in counts], pa.binary()),
                                              "before": pa.array([c for _, c in counts], pa.int64()),
                                              "n": pa.array(counts.values(), pa.int64())})
            counts.clear()
            return out

        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                found = np.concatenate([[0], part.column(0).flatten().to_numpy()])
                classes, other = shared.value[found], found[1:] < 0
                between += np.bincount(classes[:-1][~other] * k + classes[1:][~other], minlength=k * k)
                counts.update(zip(part.column(1).flatten().to_pylist(), classes[:-1][other].tolist(), strict=True))
                if len(counts) > COUNTER_SIZE:
                    yield counted()
        counts.update({(b" %d" % pair, pair // k): int(between[pair]) for pair in np.flatnonzero(between).tolist()})
        yield counted()

    return (numbered.mapInArrow(run, "word binary, before long, n long").repartition("word")
            .groupBy("word", "before").agg(F.sum("n").alias("n"))
            .groupBy("word").agg(F.sum("n").alias("n"), F.collect_list(F.struct("before", "n")).alias("found")))


def place_words(counted: DataFrame, model: ClassModel, between: np.ndarray) -> DataFrame:
    """Adds the class of each word of ``counted``. ``between`` has the pairs of classes
    in which the second word is frequent."""
    k = len(between)
    gains = np.log(between + SMOOTHING) - np.log(between.sum(axis=0, keepdims=True) + SMOOTHING * k)
    suffixes, of_suffix = model.suffixes, model.class_of[len(model.words):]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = Units([], suffixes)
        for batch in batches:
            found = batch.column(2)
            pairs = found.flatten()
            counts = np.zeros((batch.num_rows, k))
            counts[np.repeat(np.arange(batch.num_rows), found.value_lengths().to_numpy()),
                   pairs.field("before").to_numpy()] = pairs.field("n").to_numpy()
            # The last class is that of the end token alone.
            own = (counts @ gains)[:, :k - 1].argmax(axis=1)
            of_ending = of_suffix[numbers.of(batch.column(0).to_pylist())]
            classes = np.where(batch.column(1).to_numpy() >= OWN_CLASS_COUNT, own, of_ending)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(classes, pa.int64())],
                                             names=[*batch.schema.names, "class"])

    schema = T.StructType([*counted.schema.fields, T.StructField("class", T.LongType())])
    return counted.mapInArrow(run, schema)


def entropy_terms(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, classes: int, fixed: int, sweeps: int = MAX_SWEEPS) -> np.ndarray:
    """Class of each unit. The likelihood of the pairs under a class bigram
    model rises with every move. Unit ``fixed`` has the last class to itself."""
    n = len(pairs)
    weight = pairs.sum(axis=0) + pairs.sum(axis=1)
    order = [u for u in (-weight).argsort(kind="stable") if u != fixed and weight[u]]
    k = min(classes, max(2, len(order) + 1))
    class_of = np.zeros(n, np.int64)
    class_of[order] = np.arange(len(order)) % (k - 1)
    class_of[fixed] = k - 1
    member = np.zeros((n, k))
    member[np.arange(n), class_of] = 1
    follows, precedes = pairs @ member, pairs.T @ member
    between = member.T @ follows
    for _ in range(sweeps):
        moved = 0
        for u in order:
            old = class_of[u]
            after, before, self_pairs = follows[u].copy(), precedes[u].copy(), pairs[u, u]
            after[old] -= self_pairs
            before[old] -= self_pairs
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= self_pairs
            # Gain of joining each class: its row, its column, and the corner
            # where they cross, less the same terms of the class totals.
            corner = np.diag(between)
            gain = (entropy_terms(between + after) - entropy_terms(between)).sum(axis=1)
            gain += (entropy_terms(between + before[:, None]) - entropy_terms(between)).sum(axis=0)
            gain += (entropy_terms(corner + after + before + self_pairs) + entropy_terms(corner)
                     - entropy_terms(corner + after) - entropy_terms(corner + before))
            rows, columns = between.sum(axis=1), between.sum(axis=0)
            gain -= entropy_terms(rows + after.sum() + self_pairs) - entropy_terms(rows)
            gain -= entropy_terms(columns + before.sum() + self_pairs) - entropy_terms(columns)
            new = int(gain[:k - 1].argmax())
            if gain[new] <= gain[old] + 1e-6:
                new = old
            between[new] += after
            between[:, new] += before
            between[new, new] += self_pairs
            if new != old:
                for table, column in ((follows, pairs[:, u]), (precedes, pairs[u])):
                    table[:, old] -= column
                    table[:, new] += column
                class_of[u] = new
                moved += 1
        if not moved:
            break
    return class_of


def frequent_words(words: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """The most frequent words, ``FREQUENT`` at most, and their counts, most
    frequent first after the end token.

    Which counts are high enough is read off a histogram with 16 steps for each
    doubling, so the vocabulary is filtered and never sorted.
    """
    step = F.floor(16 * F.log2("n")).cast("int")
    least, total = None, 0
    for row in words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        total += row["count"]
        if total >= FREQUENT:
            break
        least = row["step"]
    top = words.where((F.col("word") != F.lit(END)) & (step >= F.lit(least))).toArrow()
    end = words.where(F.col("word") == F.lit(END)).first()
    order = sorted(zip(top.column("n").to_pylist(), top.column("word").to_pylist(), strict=True),
                   key=lambda x: (-x[0], x[1]))
    return [END, *[w for _, w in order]], np.array([end["n"] if end else 0, *[n for n, _ in order]], np.int64)


def fit_class_model(texts: DataFrame, text: str = "text") -> tuple[ClassModel, DataFrame]:
    """The model learned from all rows of ``texts``, and the table (word, n, class) of
    all words that are not among its frequent ones."""
    texts = texts.select(F.col(text).cast("binary").alias("text"))
    words = durable(count_words(texts))
    train_tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent, counts = frequent_words(words)
    endings: Counter = Counter()
    for word, n in zip(frequent[OWN_UNITS:], counts[OWN_UNITS:].tolist(), strict=True):
        endings[word[-3:]] += n
    suffixes = [s for s, _ in sorted(endings.items(), key=lambda x: (-x[1], x[0]))[:SUFFIX_UNITS - 1]]
    numbers = Units([], suffixes)
    unit_of = np.array([i if i < OWN_UNITS else OWN_UNITS - 1 - numbers[w] for i, w in enumerate(frequent)])
    model = ClassModel(frequent, suffixes, counts, unit_of,
                       np.empty(0), np.empty(0), np.empty(0), train_tokens, vocabulary)
    numbered = number_texts(texts, model)
    of_unit = exchange_classes(count_pairs(numbered, model), CLASSES, fixed=0)
    k = int(of_unit.max()) + 1
    model = replace(model, class_of=np.concatenate([of_unit[unit_of], of_unit[:OWN_UNITS - 1:-1]]))
    for _ in range(WORD_SWEEPS if k > 2 else 0):
        neighbours = durable(count_neighbours(numbered, model, k))
        model = replace(model, class_of=exchange_words(neighbours, class_pairs(neighbours, k), model.class_of))
    counted = durable(count_before(numbered, model, k))
    of_frequent = F.startswith("word", F.lit(b" "))
    between = np.zeros((k, k))
    for word, _, found in counted.where(of_frequent).collect():
        for before, n in found:
            between[before, int(word) % k] = n
    others = durable(place_words(counted.where(~of_frequent), model, between))
    for before, c, n in (others.select("class", F.inline("found")).groupBy("before", "class").agg(F.sum("n")).collect()):
        between[before, c] += n
    transition = np.log10((between + SMOOTHING) / (between.sum(axis=1, keepdims=True) + SMOOTHING * k))
    # Tokens and distinct words of each class.
    of_words = model.class_of[:len(frequent)]
    tokens, distinct = np.bincount(of_words, counts, minlength=k), np.bincount(of_words, counts > 0, minlength=k)
    for c, n, n_words in others.groupBy("class").agg(F.sum("n"), F.count(F.lit(1))).collect():
        tokens[c] += n
        distinct[c] += n_words
    emission = np.log10(tokens + SMOOTHING * (distinct + 1))
    return replace(model, transition=transition, emission=emission), others.select("word", "n", "class")


def score_texts(docs: DataFrame, model: ClassModel, words: DataFrame, keep: list[str],
                text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, then ``n_tokens``, ``n_known`` (tokens
    seen in training), ``base_score`` (log10 probability by word counts alone)
    and ``score`` (log10 probability by this model).

    ``words`` is the table that comes with the model. A text becomes one row for itself
    and one for each of its words that are not frequent, by the class before it. Both
    kinds go through the join with ``words``. The text's own row has a
    key of its own there, which is no word. Rows are told apart by their place
    in the input, so ``docs`` must be read from storage or a checkpoint.
    """
    rows = docs.select(F.struct(*keep).alias("kept"), F.monotonically_increasing_id().alias("row"),
                       F.col(text).cast("binary").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = T.StructType.fromDDL("word binary, n long, row long, before long, ending long, n_tokens long, n_known long, "
                                  "logs double, classes double")
    schema = T.StructType([T.StructField("kept", rows.schema["kept"].dataType), *fields.fields])
    # log10 of what a word's smoothed count is multiplied by, for its class after each class.
    steps = model.transition - model.emission

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        numbers = Units(known.words, known.suffixes)
        logs = np.log10(known.counts + SMOOTHING)
        for batch in batches:
            own, rare = [], []
            for row, body in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                tokens = tokens_of(body)
                found = numbers.of(tokens)
                classes = known.class_of[found]
                before = np.append(known.class_of[0], classes[:-1])
                frequent = found >= 0
                seen = found[frequent]
                own.append((b" %d" % row, 0, row, 0, 0, len(tokens), int((known.counts[seen] > 0).sum()),
                            float(logs[seen].sum()), float(steps[before[frequent], classes[frequent]].sum())))
                places = np.flatnonzero(~frequent)
                rest = Counter(zip([tokens[i] for i in places], before[places].tolist(), classes[places].tolist(), strict=True))
                rare.extend((word, n, row, last, ending) for (word, last, ending), n in rest.items())
            yield batch_of(own, batch.column(0))
            for start in range(0, len(rare), 100_000):
                yield batch_of([(*r, None, None, None, None) for r in rare[start:start + 100_000]], None, batch)

    types = [pa.binary(), *[pa.int64()] * 6, pa.float64(), pa.float64()]

    def batch_of(values: list[tuple], kept: pa.Array | None, like: pa.RecordBatch | None = None) -> pa.RecordBatch:
        kept = pa.nulls(len(values), like.column(0).type) if kept is None else kept
        columns = zip(*values, strict=True) if values else [[]] * len(types)
        return pa.RecordBatch.from_arrays([kept, *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
                                          names=schema.fieldNames())

    parts = rows.mapInArrow(run, schema).join(words.withColumnRenamed("n", "count"), "word", "left")
    count = F.coalesce("count", F.lit(0))
    step = F.get(F.lit(steps.ravel()), (F.col("before") * len(steps) + F.coalesce("class", "ending")).cast("int"))
    sums = parts.groupBy("row").agg(
        F.first("kept", ignorenulls=True).alias("kept"), F.max("n_tokens").alias("n_tokens"),
        (F.max("n_known") + F.sum(F.when(count > 0, F.col("n")).otherwise(0))).alias("n_known"),
        (F.max("logs") + F.sum(F.col("n") * F.log10(count + SMOOTHING))).alias("logs"),
        (F.max("classes") + F.sum(F.col("n") * step)).alias("classes"))
    per_token = float(np.log10(model.train_tokens + SMOOTHING * (model.vocabulary + 1)))
    return sums.select(*[F.col(f"kept.`{c}`").alias(c) for c in keep], "n_tokens", "n_known",
                       (F.col("logs") - F.col("n_tokens") * per_token).alias("base_score"),
                       (F.col("logs") + F.col("classes")).alias("score"))
