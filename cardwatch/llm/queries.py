"""The operators applied to the tables under a folder: (spark, root) in, one
DataFrame out, over whole tables and whole texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import (
    alignment,
    class_model,
    decontaminate,
    languages,
    licenses,
    line_rules,
    manifest,
    mixing,
    near_duplicates,
    pages,
    quality_model,
    repeats,
    secret_scan,
)
from cardwatch.llm.texts import durable, held_out

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, held_out, lang_pred, score and the language shares of every
    document. The model learns from the labelled documents of two folds in
    three; the third fold is held out."""
    docs = table(spark, root, "documents").withColumn("held_out", held_out("doc_id", 3, 1))
    model = languages.fit_languages(docs.where("NOT held_out"))
    return languages.infer_languages(docs, model, ["doc_id", "held_out"])


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, size, source_size, target and taken of every document, for a mix
    of one and a half times all words with source weights 5, 2, 1 in turn."""
    docs = table(spark, root, "documents")
    rows = durable(docs.select("doc_id", "source", mixing.order_key(42, "doc_id", "text").alias("key"),
                               mixing.word_count(F.col("text")).alias("size")))
    sources, shards = mixing.plan_mix(rows, [5, 2, 1])
    return mixing.take_mix(rows, sources, shards).select(
        "doc_id", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"), "target", "taken")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, n_words, n_hit, n_items, items_sha256 and contaminated of every
    document, searched for ten-word windows of all benchmark items."""
    found = decontaminate.benchmark_matches(table(spark, root, "documents"), table(spark, root, "benchmark"),
                                            ["doc_id"])
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, fingerprint as 16 hex digits, and component_id of every document."""
    rows = near_duplicates.with_component(table(spark, root, "documents"), ["doc_id"])
    return rows.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score
    of every document. The model learns from nine folds in ten."""
    docs = table(spark, root, "documents").withColumn("held_out", held_out("doc_id", 10, 0))
    model, words = class_model.fit_class_model(docs.where("NOT held_out"))
    scored = class_model.score_texts(docs, model, words, ["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "n_tokens", "n_known",
                         F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """page_id, url, text and n_chars of every page."""
    found = pages.extract_pages(table(spark, root, "pages"), ["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, the number of secrets of each fixed pattern, a digest of their
    spans, and the spans of all secrets, of every document."""
    docs = table(spark, root, "documents")
    found = secret_scan.scan_secrets(docs, secret_scan.fit_formats(docs), ["doc_id"])
    base = F.filter("secrets", lambda s: s["kind"] != secret_scan.LEARNED)
    kinds = F.transform("secrets", lambda s: s["kind"])
    numbers = [(F.size("secrets") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
               for kind in secret_scan.KINDS]
    return found.select("doc_id", *numbers, F.sha2(spans_text(base), 256).alias("base_sha256"),
                        spans_text(F.col("secrets")).alias("spans"))


def spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, n_words, the places and labels of licence phrases, the labels of
    all notices and a score, of every document."""
    found = licenses.scan_licenses(table(spark, root, "documents"), ["doc_id"])
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, the votes of the rules, score and kept of every document."""
    docs = table(spark, root, "documents")
    return quality_model.score_quality(docs, quality_model.fit_quality(docs), ["doc_id"])


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, the measures of the quality rules, base_failed and kept of every
    document. A document's source is its host."""
    return line_rules.apply_line_rules(table(spark, root, "documents"), ["doc_id"]).drop("left_text")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, leaf, subroot, root, proof_sha256, folded_root and verified of every
    document. One in five is checked with its text changed to lower case, so those
    with capital letters fail."""
    docs = table(spark, root, "documents")
    leaf, changed = (manifest.row_digest([F.col(c) for c in ("doc_id", "source", "lang", "n_chars")] + [text])
                     for text in (F.col("text"), F.translate("text", UPPER, LOWER)))
    rows = docs.select("doc_id", "source", F.col("doc_id").alias("id"), leaf.alias("leaf"),
                       F.when(held_out("doc_id", 5, 0), changed).otherwise(leaf).alias("claimed"))
    return manifest.prove_rows(rows, ["doc_id"]).withColumn("verified", F.col("folded_root") == F.col("root"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_shared, n_best, count_sum and
    groups_sha256 of every document, for the two vocabularies in the folder that
    TOKENIZER_DIR names."""
    return alignment.align_tokens(table(spark, root, "documents"), ["doc_id"])


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, n_words, n_removed and the digest of the kept words of every document,
    without any passage of 35 words that stands elsewhere too."""
    kept = repeats.remove_repeats(table(spark, root, "documents"), ["doc_id"])
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
