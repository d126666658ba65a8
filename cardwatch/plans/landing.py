"""Landing jobs: write one batch as headed CSV folders, and read a landed
batch back with declared types, keeping valid rows and quarantining the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.plans import common as C
from cardwatch.plans.enrichment import first_batch
from cardwatch.session import new_run_dir
from cardwatch.sources import landing as LD

LANDED_COLUMNS = [*LD.TRANSACTIONS.fieldNames(), "reason"]


def land_batch_csv(spark: SparkSession, root: str, batch: str | None = None,
                   out_root: str | None = None) -> DataFrame:
    """Land batch ``batch`` (default: the earliest) under ``out_root/batch``:
    its payments with the full customer and terminal tables. Refuses to
    overwrite an existing batch folder."""
    batch = batch or first_batch(spark, root)
    out_root = out_root or new_run_dir(spark, "land_batch_csv")
    return LD.land_batch(C.tx(spark, root), C.customers(spark, root), C.terminals(spark, root), out_root, batch)


LAND_BATCH_CSV_SQL = """
WITH b AS (SELECT batch_name FROM card_transactions
           ORDER BY strptime(substr(batch_name, 1, 10), '%d_%m_%Y') LIMIT 1)
SELECT (SELECT batch_name FROM b) AS batch_name, 'transactions.csv' AS file_name, count(*) AS n_rows
FROM card_transactions WHERE batch_name = (SELECT batch_name FROM b)
UNION ALL
SELECT (SELECT batch_name FROM b), 'customers.csv', count(*) FROM customer_profiles
UNION ALL
SELECT (SELECT batch_name FROM b), 'terminals.csv', count(*) FROM terminal_profiles
"""


def read_landed_batch(spark: SparkSession, batch_folder: str, out_root: str) -> DataFrame:
    """Read ``batch_folder/transactions.csv`` with declared types; write the
    valid rows as the batch's clean Parquet table and the rejected rows with
    their reason to a quarantine folder; return every row with its reason."""
    rows = LD.read_landed_transactions(spark, f"{batch_folder.rstrip('/')}/transactions.csv")
    routed = rows.withColumn("table", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    stored = C.write_parquet(routed, f"{out_root}/landed", ["table"])
    return stored.select(*LANDED_COLUMNS)
