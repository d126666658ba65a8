"""Landing batches as headed CSV folders, and reading them back with
declared types and a quarantine.

A landed batch is a folder named for the batch holding three CSV folders:
``transactions.csv`` (the batch's payments), ``customers.csv`` and
``terminals.csv`` (the full profile tables). Each is written by the executors
with one header line, empty fields for nulls and ``yyyy-MM-dd HH:mm:ss``
timestamps. Reading declares every type: there is no inference pass, and a
value that does not parse becomes null and sends its row to quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.operators.quality import bad_label
from cardwatch.session import path_exists
from cardwatch.sources.tables import CUSTOMERS, TERMINALS, TRANSACTIONS

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
CSV_OPTIONS = {"header": "true", "timestampNTZFormat": TIMESTAMP_FORMAT, "nullValue": "",
               "emptyValue": "", "mode": "PERMISSIVE"}
LANDED = {"transactions.csv": TRANSACTIONS, "customers.csv": CUSTOMERS, "terminals.csv": TERMINALS}
REQUIRED = ["TRANSACTION_ID", "TX_DATETIME", "CUSTOMER_ID", "TERMINAL_ID", "TX_AMOUNT"]


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder; fails if ``path`` exists. CSV has no nested
    types, so array, struct and map columns (a cardholder's terminal list)
    are written as JSON text."""
    nested = (T.ArrayType, T.StructType, T.MapType)
    cols = [F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, nested) else F.col(f.name)
            for f in df.schema.fields]
    df.select(*cols).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A landed CSV folder with its declared types; without a schema the
    types are inferred, which costs an extra pass over the files."""
    reader = spark.read.options(**CSV_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def land_batch(tx: DataFrame, customers: DataFrame, terminals: DataFrame, root: str, batch: str) -> DataFrame:
    """Write ``root/batch`` with the three CSV folders and return one row per
    file with the data rows read back from it. Fails before writing anything
    when ``root/batch`` exists."""
    spark = tx.sparkSession
    target = f"{root.rstrip('/')}/{batch}"
    if path_exists(spark, target):
        raise FileExistsError(f"batch folder {target} already exists")
    parts = {"transactions.csv": tx.where(F.col("batch_name") == batch),
             "customers.csv": customers, "terminals.csv": terminals}
    counts = None
    for name, df in parts.items():
        schema = LANDED[name]
        write_csv(df.select(*schema.fieldNames()), f"{target}/{name}")
        n = (read_csv(spark, f"{target}/{name}", schema)
             .agg(F.lit(batch).alias("batch_name"), F.lit(name).alias("file_name"),
                  F.count(F.lit(1)).alias("n_rows")))
        counts = n if counts is None else counts.unionByName(n)
    return counts


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def read_landed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """A landed ``transactions.csv`` folder: every row once per occurrence,
    typed by the declared schema, with ``reason`` null for valid rows or the
    first failing check: 'null_field' (an id, the time or the amount null or
    unparsable), 'bad_amount' (negative or not finite), 'bad_label'."""
    text = spark.read.schema(_text_schema(TRANSACTIONS)).options(**CSV_OPTIONS).csv(folder)
    typed = text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in TRANSACTIONS.fields])
    amount = F.col("TX_AMOUNT")
    reason = (F.when(F.greatest(*[F.col(c).isNull() for c in REQUIRED]), F.lit("null_field"))
              .when((amount < 0) | F.isnan(amount) | (F.abs(amount) == F.lit(float("inf"))), F.lit("bad_amount"))
              .when(bad_label(), F.lit("bad_label")))
    return typed.withColumn("reason", reason)
