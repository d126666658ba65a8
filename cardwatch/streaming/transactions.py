"""Streaming jobs over payments as they land: the feature table, running
per-batch counts, and validation with a quarantine.

Each job consumes everything available and stops (``availableNow``); run it
again with the same ``out_root`` and it resumes from its checkpoint, so a
stop and restart neither loses nor repeats rows. The profile tables are read
whole as static tables and joined to each micro-batch. The rows of cardholders and
terminals that are hot among the payments landed when a job starts are salted there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.operators import enrich as E
from cardwatch.operators import quality as Q
from cardwatch.plans import common as C
from cardwatch.session import new_run_dir
from cardwatch.sources.streams import (epoch_sink, landed_rows, latest_per_key, read_epochs, run_until_consumed,
                                       table_stream)

FEATURE_STREAM_COLUMNS = ["batch_name", "TRANSACTION_ID", *E.FEATURE_COLUMNS]


def _source(spark: SparkSession, root: str, source_root: str | None, file_glob: str | None,
            max_files_per_trigger: int | None) -> DataFrame:
    return table_stream(spark, source_root or root, "card_transactions", max_files_per_trigger, file_glob)


def _hot_keys(spark: SparkSession, root: str, source_root: str | None, file_glob: str | None) -> tuple[list, list]:
    """Hot cardholders and hot terminals, by one aggregate over these two columns."""
    landed = landed_rows(spark, source_root or root, "card_transactions", file_glob)
    hot = E.hot_keys_of(landed, ["CUSTOMER_ID", "TERMINAL_ID"])
    return hot["CUSTOMER_ID"], hot["TERMINAL_ID"]


def stream_feature_table(spark: SparkSession, root: str, out_root: str | None = None,
                         source_root: str | None = None, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Feature rows of landing payments appended to a Parquet table
    partitioned by batch. The file sink commits each micro-batch in its log,
    so a replayed micro-batch is not appended twice."""
    out_root = out_root or new_run_dir(spark, "stream_feature_table")
    tx = _source(spark, root, source_root, file_glob, max_files_per_trigger)
    rows = E.feature_table(tx, C.customers(spark, root), C.terminals(spark, root), True,
                           *_hot_keys(spark, root, source_root, file_glob))
    writer = (rows.select(*FEATURE_STREAM_COLUMNS).writeStream.format("parquet").outputMode("append")
              .partitionBy("batch_name").option("path", f"{out_root}/features"))
    run_until_consumed(writer, f"{out_root}/checkpoint")
    return spark.read.parquet(f"{out_root}/features").select(*FEATURE_STREAM_COLUMNS)


COUNTS_SCHEMA = T.StructType([
    T.StructField("batch_name", T.StringType()),
    T.StructField("n_tx", T.LongType()),
    T.StructField("n_fraud", T.LongType()),
    T.StructField("amount_sum", T.DoubleType()),
])


BATCH_FRAUD_COUNTS_SQL = """
SELECT batch_name, count(*) AS n_tx, count(*) FILTER (WHERE TX_FRAUD = 1) AS n_fraud, sum(TX_AMOUNT) AS amount_sum
FROM (SELECT DISTINCT * FROM card_transactions) GROUP BY batch_name
"""


def stream_batch_fraud_counts(spark: SparkSession, root: str, out_root: str | None = None,
                              source_root: str | None = None, file_glob: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running payments, frauds and money per landed batch. A payment id is
    remembered in the de-duplication state for good, so a copy landing any
    time later is never counted again (state kept in RocksDB at scale)."""
    out_root = out_root or new_run_dir(spark, "stream_batch_fraud_counts")
    tx = _source(spark, root, source_root, file_glob, max_files_per_trigger)
    counts = (tx.dropDuplicates(["TRANSACTION_ID"]).groupBy("batch_name")
              .agg(F.count(F.lit(1)).alias("n_tx"), F.count_if(F.col("TX_FRAUD") == 1).alias("n_fraud"),
                   F.sum("TX_AMOUNT").alias("amount_sum")))
    writer = counts.writeStream.outputMode("update").foreachBatch(epoch_sink(f"{out_root}/counts"))
    run_until_consumed(writer, f"{out_root}/checkpoint")
    return latest_per_key(spark, f"{out_root}/counts", COUNTS_SCHEMA, ["batch_name"])


def stream_validate_transactions(spark: SparkSession, root: str, out_root: str | None = None,
                                 source_root: str | None = None, file_glob: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Each distinct landing payment to the clean sink or, with its first
    failing reason, to the quarantine sink."""
    out_root = out_root or new_run_dir(spark, "stream_validate_transactions")
    tx = _source(spark, root, source_root, file_glob, max_files_per_trigger).dropDuplicates(["TRANSACTION_ID"])
    checked = Q.quarantine_reason(Q.with_key_checks(tx, C.customers(spark, root), C.terminals(spark, root),
                                                    *_hot_keys(spark, root, source_root, file_glob)))
    clean_sink = epoch_sink(f"{out_root}/clean")
    quarantine_sink = epoch_sink(f"{out_root}/quarantine")
    cols = [f.name for f in C.tables.TRANSACTIONS.fields]

    def route(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.select(*cols, "reason").persist()
        try:
            clean_sink(batch.where(F.col("reason").isNull()), epoch_id)
            quarantine_sink(batch.where(F.col("reason").isNotNull()), epoch_id)
        finally:
            batch.unpersist()

    run_until_consumed(checked.writeStream.foreachBatch(route), f"{out_root}/checkpoint")
    clean = read_epochs(spark, f"{out_root}/clean", C.tables.TRANSACTIONS)
    quarantined = read_epochs(spark, f"{out_root}/quarantine",
                              T.StructType([*C.tables.TRANSACTIONS.fields, T.StructField("reason", T.StringType())]))
    return (clean.select("TRANSACTION_ID", "batch_name", F.lit(None).cast("string").alias("reason"))
            .unionByName(quarantined.select("TRANSACTION_ID", "batch_name", "reason")))
