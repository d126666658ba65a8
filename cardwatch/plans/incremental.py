"""The training table kept current as batches land.

The table is stored by the week a payment happened in. A landed batch brings payments
for its own week and, through late rows, for earlier ones. Only these weeks are
rebuilt, from all payments landed so far; the files of other weeks stay as they are.
A week is built from payments and not from its old rows, so applying a batch again,
after a failure or by mistake, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.calendar import batch_start_of
from cardwatch.operators import enrich as E
from cardwatch.operators.batches import with_event_week
from cardwatch.operators.enrich import distinct_transactions
from cardwatch.plans import common as C
from cardwatch.plans import enrichment as EN
from cardwatch.session import new_run_dir, path_exists

PAYMENT_COLUMNS = ["TX_DATETIME", "CUSTOMER_ID", "TERMINAL_ID", "TX_AMOUNT", "TX_FRAUD"]
LOG_SCHEMA = "landed_batch string, event_batch string, n_new long, n_rows long, n_fraud long"


def payments_by_week(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Distinct payments with the batch they landed in and ``batch_name``, the week
    they happened in, stored by that week."""
    rows = with_event_week(distinct_transactions(C.tx(spark, root), "batch_name", *PAYMENT_COLUMNS))
    return C.replace_partitions(rows.select("TRANSACTION_ID", *PAYMENT_COLUMNS, F.col("batch_name").alias("landed_batch"),
                                            F.col("event_batch").alias("batch_name")), path, "batch_name")


def apply_batch(spark: SparkSession, root: str, payments: DataFrame, landed: str, earlier: list[str],
                path: str, hot: dict) -> DataFrame:
    """Bring the feature table under ``path`` up to date with the batch ``landed``,
    given the batches applied before and the hot keys of the payments. Returns a row
    for each week it touches."""
    new = payments.where(F.col("landed_batch") == landed).groupBy(F.col("batch_name").alias("event_batch")).agg(
        F.count(F.lit(1)).alias("n_new"))
    touched = {r["event_batch"]: r["n_new"] for r in new.collect()}
    known = payments.where(F.col("batch_name").isin(list(touched)) & F.col("landed_batch").isin([*earlier, landed]))
    features = E.feature_table(known, C.customers(spark, root), C.terminals(spark, root), keep_ids=True, **hot)
    table = C.replace_partitions(features, path, "batch_name", gather=False)
    rows = table.where(F.col("batch_name").isin(list(touched))).groupBy(F.col("batch_name").alias("event_batch")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("TX_FRAUD") == 1).alias("n_fraud"))
    counts = spark.createDataFrame(list(touched.items()), "event_batch string, n_new long")
    return rows.join(F.broadcast(counts), "event_batch").select(F.lit(landed).alias("landed_batch"), "event_batch",
                                                                "n_new", "n_rows", "n_fraud")


def incremental_feature_table(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Applies every landed batch that ``out_root`` has not seen, in order of start,
    to the feature table ``out_root/features``. Returns, for each batch and week it
    touched, the new payments and the week's feature rows and frauds after it."""
    out_root = out_root or new_run_dir(spark, "incremental_feature_table")
    log = f"{out_root}/log"
    start = batch_start_of(F.col("landed_batch"))
    payments = payments_by_week(spark, root, f"{out_root}/payments")
    landed = [r[0] for r in payments.select("landed_batch").distinct().orderBy(start, "landed_batch").collect()]
    done = ([r[0] for r in spark.read.schema(LOG_SCHEMA).parquet(log).select("landed_batch").distinct().collect()]
            if path_exists(spark, log) else [])
    hot = EN.hot_ids(payments)
    for batch in landed:
        if batch not in done:
            # Weeks of a batch are few. Its log is written last, so a batch cut short is applied again.
            report = apply_batch(spark, root, payments, batch, done, f"{out_root}/features", hot)
            report.coalesce(1).write.mode("append").parquet(log)
            done.append(batch)
    return spark.read.schema(LOG_SCHEMA).parquet(log) if done else spark.createDataFrame([], LOG_SCHEMA)


INCREMENTAL_FEATURE_TABLE_SQL = f"""
WITH {C.TXD_SQL},
p AS (SELECT *, {C.batch_name_sql(C.week_start_sql("TX_DATETIME"))} AS event_batch,
             {C.batch_start_sql("batch_name")} AS landed_start FROM txd),
copies AS (SELECT TRANSACTION_ID,
             greatest(1, (SELECT count(*) FROM customer_profiles c WHERE c.CUSTOMER_ID = p.CUSTOMER_ID))
             * greatest(1, (SELECT count(*) FROM terminal_profiles m WHERE m.TERMINAL_ID = p.TERMINAL_ID)) AS n FROM p),
rows_of AS (SELECT p.batch_name, landed_start, event_batch, count(*) AS n_new, sum(n) AS n,
                   coalesce(sum(n) FILTER (WHERE TX_FRAUD = 1), 0) AS n_fraud
            FROM p JOIN copies USING (TRANSACTION_ID) GROUP BY ALL)
SELECT batch_name AS landed_batch, event_batch, n_new,
       CAST(sum(n) OVER w AS BIGINT) AS n_rows, CAST(sum(n_fraud) OVER w AS BIGINT) AS n_fraud
FROM rows_of WINDOW w AS (PARTITION BY event_batch ORDER BY landed_start, batch_name)
"""
