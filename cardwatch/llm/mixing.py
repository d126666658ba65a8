"""Mixing sources of text to target weights.

The mix is handed out in blocks of equally many words. Sainte-Laguë's method
gives each block to the shard with the highest quotient of its target over
1, 3, 5 ... for the blocks it already has, so every shard of every source gets
a whole number of blocks. Within a shard the documents stand in a seeded
random order, cut into blocks. A shard with more blocks to give than it holds
gives all of them, once or more, and then the first blocks in that order.

Only narrow rows (source, key, size) are shuffled, never texts. A shard holds
about ``SHARD_WORDS`` words, so a source with a third of the corpus is spread
over as many tasks as its size calls for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.texts import WORD_PATTERN, durable

SHARD_WORDS = 1_000_000
MAX_BLOCK_WORDS = 1024
# A source with the smallest target still gets about so many blocks.
BLOCKS_PER_SOURCE = 500
# Tables of sources and shards are broadcast up to so many rows (about 100
# bytes each); above that they are joined by shuffling.
BROADCAST_ROWS = 100_000


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def order_key(seed: int, doc_id: str, text: str) -> Column:
    """The place of a document in its shard's random order. Only repeated rows
    share a key."""
    return F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))


def small_enough(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def cyclic_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Adds ``weight``: the given weights in turn, over the sources in code
    point order, null last. There is one row for each source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                     (place % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Adds ``target``, the words the mix wants of each source.

    ``sources`` has source, source_size and weight. All targets add up to
    ``share`` times all sizes, dealt out by weight. No target exceeds
    ``max_repeats`` times its source's size; what is over goes to the other
    sources by weight, until none is above. In the order of limit over weight,
    the sources that reach their limit come first, so running sums find them.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = (Window.orderBy(F.col("_limit") / F.col("weight"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("source_size").over(everything) * F.lit(share)
    rows = sources.withColumn("_limit", F.col("source_size") * max_repeats).withColumns({
        "_total": total,
        "_left": total - F.coalesce(F.sum("_limit").over(before), F.lit(0)),
        "_weights": F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)),
    })
    full = F.col("_left") * F.col("weight") >= F.col("_limit") * F.col("_weights")
    rows = rows.withColumn("_full", full)
    left = F.col("_total") - F.sum(F.when(F.col("_full"), F.col("_limit")).otherwise(0)).over(everything)
    weights = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("_full"), F.col("_limit").cast("double")).otherwise(left * F.col("weight") / weights)
    return rows.withColumn("target", target).drop("_limit", "_total", "_left", "_weights", "_full")


def apportion(parties: DataFrame, votes: str, seats: int, keys: list[str]) -> DataFrame:
    """Adds ``seats``, the whole number of seats of each party by Sainte-Laguë.

    Dividing the votes by the mean votes of a seat and rounding is right but
    for a few seats. Those are then given to the highest next quotients, or
    taken back from the lowest quotients that got one. A party can gain or lose
    at most its share of (few seats + parties), so the list of candidates has
    about two or three rows for each party.
    """
    total, n = parties.agg(F.coalesce(F.sum(votes), F.lit(0.0)), F.count(F.lit(1))).first()
    if not seats or not total:
        return parties.withColumn("seats", F.lit(0).cast("long"))
    rounded = durable(parties.withColumn("_got", F.floor(F.col(votes) * F.lit(seats / total) + 0.5)))
    missing = seats - rounded.agg(F.sum("_got")).first()[0]
    if not missing:
        return rounded.withColumnRenamed("_got", "seats")
    reach = F.ceil(F.col(votes) * F.lit((abs(missing) + n) / total)) + 1
    nth = F.explode(F.sequence(F.lit(0).cast("long"), reach)).alias("_nth")
    places = rounded.select(*keys, votes, "_got", nth)
    place = F.col("_got") + F.col("_nth") if missing > 0 else F.col("_got") - 1 - F.col("_nth")
    quotient = F.col(votes) / (2 * F.col("_place") + 1)
    changed = (places.withColumn("_place", place).where("_place >= 0")
               .orderBy(quotient.desc() if missing > 0 else quotient.asc(), *keys)
               .limit(abs(missing)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_change")))
    same = [F.col(f"p.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys]
    step = F.coalesce(F.col("_change"), F.lit(0)) * (1 if missing > 0 else -1)
    return (rounded.alias("p").join(changed.alias("c"), same, "left")
            .select("p.*", (F.col("p._got") + step).alias("seats")).drop("_got"))


def plan_mix(rows: DataFrame, weights: list[float], share: float = 1.5, max_repeats: int = 2,
             shard_words: int = SHARD_WORDS) -> tuple[DataFrame, DataFrame]:
    """(sources, shards) of the mix. ``rows`` has source, key and size.

    ``sources`` has source, source_size, weight, target and shards, the number
    of its shards. ``shards`` says what the mix takes of each shard: every
    document ``passes`` times, those with a key below ``cut_key`` once more,
    and ``cut_words`` words of each document at that key. ``whole_words`` is the
    same to the nearest whole document.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = durable(source_targets(cyclic_weights(sizes, weights), share, max_repeats)
                      .withColumn("shards", F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words))))
    smallest, total = sources.where("target > 0").agg(F.min("target"), F.sum("target")).first()
    block = min(MAX_BLOCK_WORDS, max(1, int((smallest or 0) // BLOCKS_PER_SOURCE)))
    units = with_shard(rows, sources).groupBy("source", "shard", "key").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("copies"),
        F.first("target").alias("target"), F.first("source_size").alias("source_size"))
    shards = units.groupBy("source", "shard").agg(
        F.sum("size").alias("shard_size"),
        (F.first("target") * F.sum("size") / F.first("source_size")).alias("shard_target")).where("shard_size > 0")
    given = apportion(durable(shards), "shard_target", round((total or 0) / block), ["source", "shard"])
    blocks = F.greatest(F.lit(1), F.round(F.col("shard_size") / block))
    taken = F.least(F.col("seats"), max_repeats * blocks)
    given = given.select("source", "shard", "shard_target", F.floor(taken / blocks).alias("passes"),
                         F.round((taken % blocks) * F.col("shard_size") / blocks).cast("long").alias("cut"))
    given = durable(given)
    before = Window.partitionBy("source", "shard").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    placed = units.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    cut_words = F.round((F.col("g.cut") - F.col("u.start")) / F.col("u.copies")).cast("long")
    whole_words = F.when(2 * (F.col("g.cut") - F.col("u.start")) >= F.col("u.size"), F.col("u.size")).otherwise(0)
    at_cut = (placed.alias("u").join(small_enough(given).alias("g"),
                                     F.col("u.source").eqNullSafe(F.col("g.source"))
                                     & (F.col("u.shard") == F.col("g.shard")))
              .where("u.start <= g.cut AND g.cut < u.start + u.size")
              .select("g.source", "g.shard", "g.passes", F.col("u.key").alias("cut_key"),
                      cut_words.alias("cut_words"), whole_words.alias("whole_words")))
    return sources, durable(at_cut)


def with_shard(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with their source's size and target, and their shard."""
    known = small_enough(sources.select(F.col("source").alias("_source"), "source_size", "target", "shards"))
    return (rows.join(known, F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("shard", F.pmod(F.col("key"), F.col("shards"))).drop("_source", "shards"))


def take_mix(rows: DataFrame, sources: DataFrame, shards: DataFrame) -> DataFrame:
    """``rows`` (any columns, with source, key and size) with ``source_size``,
    ``target`` and ``taken``, the words the mix takes of each."""
    plan = small_enough(shards.select(F.col("source").alias("_source"), F.col("shard").alias("_shard"),
                                      "passes", "cut_key", "cut_words"))
    more = (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
            .when(F.col("key") == F.col("cut_key"), F.least("size", "cut_words")).otherwise(0))
    return (with_shard(rows, sources)
            .join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")), "left")
            .withColumn("taken", F.coalesce(F.col("passes") * F.col("size") + more, F.lit(0)).cast("long"))
            .drop("_source", "_shard", "shard", "passes", "cut_key", "cut_words"))


def mixed_documents(docs: DataFrame, weights: list[float], share: float = 1.5, max_repeats: int = 2,
                    seed: int = 42) -> DataFrame:
    """The mix itself: the rows of ``docs`` as often as the mix takes them, with
    all their columns. Texts stay whole, so each shard's share is met to the nearest
    document. Helper columns start with ``_mix_``. Documents without a word go.
    """
    def narrow(*more: str) -> DataFrame:
        return docs.select(*more, F.col("source"), order_key(seed, "doc_id", "text").alias("key"),
                           word_count(F.col("text")).alias("size"))

    sources, shards = plan_mix(durable(narrow()), weights, share, max_repeats)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_mix_row")
    rows = docs.select(row, F.col("source"), order_key(seed, "doc_id", "text").alias("key"),
                       word_count(F.col("text")).alias("size"))
    whole = shards.withColumn("cut_words", F.col("whole_words"))
    taken = take_mix(rows, sources, whole).where("taken > 0").withColumn(
        "_mix_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.expr("taken div size"))))
    return taken.select(*[F.col(f"_mix_row.`{c}`").alias(c) for c in docs.columns])
