"""Licence notices by diagonal voting.

Every pair of neighbouring words of every document is hashed and joined with
the pairs of the known notices. Where a notice stands in a text, its pairs meet
at one offset, a diagonal. Places of the notice are counted by diagonal. Diagonals
next to each other are merged, as a word added or left out moves the rest of the
notice by one. A merged span counts if it holds enough of the notice's places and is
not much longer than it. Many notices share most of their words, so of spans that
overlap, only the one that fits its notice best stays.

Only hits are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.texts import durable

# Phrases count only as they stand.
PHRASES = [("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved")]
# Labels and notices: usual mentions, and paragraphs of the licences themselves. They
# may differ in a few words.
NOTICES = [
    ("agpl", "licensed under the GNU Affero General Public License"),
    ("agpl", "under the terms of the GNU Affero General Public License"),
    ("apache", "licensed under the Apache License, Version 2.0"),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
               "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer."),
    ("bsd", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
            "following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("cc", "licensed under a Creative Commons Attribution license"),
    ("cc-by", "licensed under CC BY"),
    ("cc0", "to the extent possible under law has waived all copyright and related or neighboring rights"),
    ("cddl", "subject to the terms of the Common Development and Distribution License"),
    ("epl", "made available under the terms of the Eclipse Public License"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "under the terms of the GNU General Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software."),
    ("mit", "The software is provided \"as is\", without warranty of any kind, express or implied, including but not "
            "limited to the warranties of merchantability, fitness for a particular purpose and noninfringement."),
    ("mit", "released under the MIT license"),
    ("mpl", "subject to the terms of the Mozilla Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely"),
]
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RAW_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
MAX_SHIFT = 2
MIN_COVERED = 0.75
MAX_LENGTH = 1.5
# Up to so many word pairs, the notices are sent to all executors.
BROADCAST_PAIRS = 200_000


def word_pairs(text: Column) -> Column:
    """The text's neighbouring lower-cased words, two by two, space-joined."""
    words = F.array_remove(F.split(F.lower(text), SEPARATORS), "")
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    firsts = F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(firsts, following, lambda a, b: F.concat_ws(" ", a, b))


def notice_pairs(notices: DataFrame) -> DataFrame:
    """(notice, label, exact, pairs, place, _pair, _hash) of the word pairs of the
    phrases and of ``notices`` (label, text)."""
    phrases = notices.sparkSession.createDataFrame(PHRASES, "label string, text string")
    both = phrases.withColumn("exact", F.lit(True)).union(notices.select("label", "text", F.lit(False)))
    pairs = word_pairs(F.col("text"))
    return both.select(F.xxhash64("label", "text").alias("notice"), "label", "exact", F.size(pairs).alias("pairs"),
                       F.posexplode(pairs).alias("place", "_pair")).distinct().withColumn("_hash", F.xxhash64("_pair"))


def find_notices(rows: DataFrame, row: str = "row", text: str = "text", notices: DataFrame | None = None) -> DataFrame:
    """(row, label, exact, start, end, covered) of each notice found. ``start``
    and ``end`` are word positions, end exclusive; ``covered`` is the share of
    the notice's word pairs that were found."""
    if notices is None:
        notices = rows.sparkSession.createDataFrame(NOTICES, "label string, text string")
    known = durable(notice_pairs(notices))
    if known.count() <= BROADCAST_PAIRS:
        known = F.broadcast(known)
    pairs = rows.select(F.col(row).alias("row"), F.posexplode(word_pairs(F.col(text))).alias("at", "pair"))
    # Equal hashes are confirmed by the words themselves.
    hits = pairs.join(known, (F.xxhash64("pair") == F.col("_hash")) & (F.col("pair") == F.col("_pair")))
    diagonals = hits.groupBy("row", "notice", "label", "exact", "pairs",
                             (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"), F.min("at").alias("start"), (F.max("at") + 2).alias("end"))
    # Both kinds of notice read the hits, which are few; the pairs are not.
    diagonals = durable(diagonals)
    phrases = diagonals.where(F.col("exact") & (F.size("places") == F.col("pairs"))).select(
        "row", "label", "exact", "start", "end", F.lit(1.0).alias("covered"))
    in_order = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > MAX_SHIFT, F.lit(True))
    spans = (diagonals.where("NOT exact").withColumn("apart", apart.cast("int"))
             .withColumn("span", F.sum("apart").over(in_order))
             .groupBy("row", "notice", "label", "exact", "pairs", "span")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("hits"),
                  F.min("start").alias("start"), F.max("end").alias("end"))
             .withColumn("covered", F.col("hits") / F.col("pairs"))
             .where((F.col("covered") >= MIN_COVERED)
                    & (F.col("end") - F.col("start") <= MAX_LENGTH * (F.col("pairs") + 1))))
    return phrases.union(best_fitting(spans).select(*phrases.columns))


def best_fitting(spans: DataFrame) -> DataFrame:
    """``spans`` without those that overlap a better one. Spans in reach of each
    other form a cluster, and its best span is the one that covers most of its
    notice, then the one with most hits."""
    in_text = Window.partitionBy("row").orderBy("start", "end", "notice")
    reach = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    place = Window.partitionBy("row", "cluster")
    best = F.max(F.struct("covered", "hits", "notice", "start", "end")).over(place)
    return (spans.withColumn("apart", F.coalesce(F.col("start") >= reach, F.lit(True)).cast("int"))
            .withColumn("cluster", F.sum("apart").over(in_text)).withColumn("best", best)
            .where((F.col("notice") == F.col("best.notice")) | (F.col("start") >= F.col("best.end"))
                   | (F.col("end") <= F.col("best.start"))))


def scan_licenses(docs: DataFrame, keep: list[str], text: str = "text", notices: DataFrame | None = None) -> DataFrame:
    """The columns ``keep`` of every row, then ``n_words``, ``n_phrases`` (places
    where a phrase stands), ``first_word`` and ``last_word`` (its smallest and
    largest start, null without one), ``phrase_labels``, ``labels`` (with those
    of notices; both distinct and sorted) and ``score``, the best cover.

    ``notices`` (label, text) replaces the known notices. A null or empty text has no
    words and no labels. Rows are told apart by
    their place in the input, so ``docs`` must be read from storage or a
    checkpoint.
    """
    row = F.monotonically_increasing_id().alias("_row")
    found = find_notices(docs.select(row, F.col(text).alias("text")), "_row", notices=notices)
    start = F.when(F.col("exact"), F.col("start")).cast("long")
    found = found.groupBy(F.col("row").alias("_row")).agg(
        F.count(start).alias("n_phrases"), F.min(start).alias("first_word"), F.max(start).alias("last_word"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))).alias("phrase_labels"),
        F.array_sort(F.collect_set("label")).alias("labels"), F.max("covered").alias("score"))
    n_words = F.coalesce(F.regexp_count(F.col(text), F.lit(RAW_WORD)), F.lit(0)).cast("long")
    none = F.array().cast("array<string>")
    kept = docs.select(row, F.struct(*keep).alias("_kept"), n_words.alias("n_words"))
    return kept.join(found, "_row", "left").select(
        *[F.col(f"_kept.`{c}`").alias(c) for c in keep], "n_words",
        F.coalesce("n_phrases", F.lit(0)).cast("long").alias("n_phrases"), "first_word", "last_word",
        F.coalesce("phrase_labels", none).alias("phrase_labels"), F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
