"""Declared schemas of the landed tables and their Parquet readers.

Every table is read with its declared schema: no inference pass, and columns
the caller does not use are pruned at the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRANSACTIONS = T.StructType([
    T.StructField("TRANSACTION_ID", T.LongType()),
    T.StructField("TX_DATETIME", T.TimestampNTZType()),
    T.StructField("CUSTOMER_ID", T.LongType()),
    T.StructField("TERMINAL_ID", T.LongType()),
    T.StructField("TX_AMOUNT", T.DoubleType()),
    T.StructField("TX_TIME_SECONDS", T.LongType()),
    T.StructField("TX_TIME_DAYS", T.IntegerType()),
    T.StructField("TX_FRAUD", T.IntegerType()),
    T.StructField("TX_FRAUD_SCENARIO", T.IntegerType()),
    T.StructField("batch_name", T.StringType()),
])

CUSTOMERS = T.StructType([
    T.StructField("CUSTOMER_ID", T.LongType()),
    T.StructField("x_customer_id", T.DoubleType()),
    T.StructField("y_customer_id", T.DoubleType()),
    T.StructField("mean_amount", T.DoubleType()),
    T.StructField("std_amount", T.DoubleType()),
    T.StructField("mean_nb_tx_per_day", T.DoubleType()),
])

TERMINALS = T.StructType([
    T.StructField("TERMINAL_ID", T.LongType()),
    T.StructField("x_terminal_id", T.DoubleType()),
    T.StructField("y_terminal_id", T.DoubleType()),
])

SCORING_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("payload", T.StringType()),
])

MODEL_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("batch_name", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("train_areaUnderPR", T.DoubleType()),
    T.StructField("valid_areaUnderPR", T.DoubleType()),
    T.StructField("model_uri", T.StringType()),
])

BATCH_LANDINGS = T.StructType([
    T.StructField("landing_id", T.LongType()),
    T.StructField("batch_name", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("n_bytes", T.LongType()),
])

SCHEMAS = {
    "card_transactions": TRANSACTIONS,
    "customer_profiles": CUSTOMERS,
    "terminal_profiles": TERMINALS,
    "scoring_requests": SCORING_REQUESTS,
    "model_runs": MODEL_RUNS,
    "batch_landings": BATCH_LANDINGS,
}

CUSTOMER_ATTRS = ["x_customer_id", "y_customer_id", "mean_amount", "std_amount", "mean_nb_tx_per_day"]
TERMINAL_ATTRS = ["x_terminal_id", "y_terminal_id"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def transactions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "card_transactions")


def customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_profiles")


def terminals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "terminal_profiles")


def scoring_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scoring_requests")


def model_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_runs")


def batch_landings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "batch_landings")
