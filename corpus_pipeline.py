"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, root) and returns the documents it lets through.
``root`` is the folder with the other tables. All stages but the last return
the columns of ``docs``. ``run`` writes each stage's result to the shared folder
and reads it back for the next one, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.llm import decontaminate, languages, mixing, near_duplicates, secret_scan
from cardwatch.session import new_run_dir

SOURCE_WEIGHTS = [5, 2, 1]


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language, or mix of languages, can be told. Those without
    a letter go, and those that are mostly noise in every known language. Languages
    are learned from the documents that carry one."""
    return languages.keep_identified(docs, languages.fit_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    return near_duplicates.one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in which no ten-word window of a benchmark item occurs."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced."""
    return secret_scan.redact_secrets(docs, secret_scan.fit_formats(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training mix: documents as often as their source's weight asks for."""
    return mixing.mixed_documents(docs, SOURCE_WEIGHTS)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
