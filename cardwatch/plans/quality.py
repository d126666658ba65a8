"""Data-quality and calendar jobs over landed payments and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.keyed import keyed_uniform
from cardwatch.operators import batches as B
from cardwatch.operators import quality as Q
from cardwatch.operators.enrich import distinct_transactions, hot_keys_of
from cardwatch.plans import common as C
from cardwatch.session import new_run_dir
from cardwatch.sources.tables import TRANSACTIONS

TX_COLUMNS = [f.name for f in TRANSACTIONS.fields]


def _txd(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return distinct_transactions(C.tx(spark, root), *columns)


def _hot(tx: DataFrame) -> dict:
    """Hot cardholders and terminals of the payments, for salted joins."""
    hot = hot_keys_of(tx, ["CUSTOMER_ID", "TERMINAL_ID"])
    return {"hot_customers": hot["CUSTOMER_ID"], "hot_terminals": hot["TERMINAL_ID"]}


def dedupe_landed_transactions(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """One row per payment, written partitioned by landed batch."""
    out_root = out_root or new_run_dir(spark, "dedupe_landed_transactions")
    return C.write_parquet(_txd(spark, root, *TX_COLUMNS), f"{out_root}/transactions", ["batch_name"])


DEDUPE_LANDED_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM card_transactions"


def quarantine_bad_transactions(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Each distinct payment with the first reason it fails (null if clean);
    clean rows and quarantined rows are written as two tables."""
    out_root = out_root or new_run_dir(spark, "quarantine_bad_transactions")
    tx = C.tx(spark, root)
    checked = Q.quarantine_reason(Q.with_key_checks(distinct_transactions(tx, *TX_COLUMNS), C.customers(spark, root),
                                                    C.terminals(spark, root), **_hot(tx)))
    rows = checked.select(*TX_COLUMNS, "reason")
    # One pass writes both tables: the reason decides the partition folder.
    routed = rows.withColumn("table", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    stored = C.write_parquet(routed, f"{out_root}/checked", ["table"])
    return stored.select("TRANSACTION_ID", "batch_name", "reason")


QUARANTINE_BAD_TRANSACTIONS_SQL = f"""
WITH {C.TXD_SQL},
kc AS (SELECT DISTINCT CUSTOMER_ID FROM customer_profiles WHERE CUSTOMER_ID IS NOT NULL),
kt AS (SELECT DISTINCT TERMINAL_ID FROM terminal_profiles WHERE TERMINAL_ID IS NOT NULL)
SELECT t.TRANSACTION_ID, t.batch_name,
  CASE WHEN t.TX_AMOUNT IS NULL THEN 'null_amount'
       WHEN t.TERMINAL_ID IS NULL THEN 'null_terminal'
       WHEN t.TX_AMOUNT < 0 THEN 'negative_amount'
       WHEN kc.CUSTOMER_ID IS NULL THEN 'unknown_customer'
       WHEN kt.TERMINAL_ID IS NULL THEN 'unknown_terminal'
       WHEN t.TX_FRAUD IS NULL OR t.TX_FRAUD_SCENARIO IS NULL OR t.TX_FRAUD NOT IN (0, 1)
            OR t.TX_FRAUD_SCENARIO NOT BETWEEN 0 AND 3
            OR (t.TX_FRAUD = 0 AND t.TX_FRAUD_SCENARIO > 0) OR (t.TX_FRAUD = 1 AND t.TX_FRAUD_SCENARIO = 0)
       THEN 'bad_label' END AS reason
FROM txd t LEFT JOIN kc ON t.CUSTOMER_ID = kc.CUSTOMER_ID LEFT JOIN kt ON t.TERMINAL_ID = kt.TERMINAL_ID
"""


def orphan_transaction_keys(spark: SparkSession, root: str) -> DataFrame:
    """Cardholder and terminal ids used by payments but missing from the profile tables."""
    tx = C.tx(spark, root)
    return Q.orphan_keys(tx, C.customers(spark, root), C.terminals(spark, root), **_hot(tx))


ORPHAN_TRANSACTION_KEYS_SQL = f"""
WITH {C.TXD_SQL}
SELECT 'customer' AS kind, CUSTOMER_ID AS key_id, count(*) AS n_tx, min(TX_DATETIME) AS first_seen
FROM txd WHERE CUSTOMER_ID NOT IN (SELECT CUSTOMER_ID FROM customer_profiles WHERE CUSTOMER_ID IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'terminal' AS kind, TERMINAL_ID AS key_id, count(*) AS n_tx, min(TX_DATETIME) AS first_seen
FROM txd WHERE TERMINAL_ID IS NOT NULL
  AND TERMINAL_ID NOT IN (SELECT TERMINAL_ID FROM terminal_profiles WHERE TERMINAL_ID IS NOT NULL)
GROUP BY 2
"""


def conflicting_profile_keys(spark: SparkSession, root: str) -> DataFrame:
    """Profile ids landed more than once, with how many distinct versions they have."""
    return Q.conflicting_profile_keys(C.customers(spark, root), C.terminals(spark, root))


CONFLICTING_PROFILE_KEYS_SQL = """
WITH c AS (SELECT CUSTOMER_ID AS key_id, count(*) AS n_rows FROM customer_profiles
           WHERE CUSTOMER_ID IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
cv AS (SELECT CUSTOMER_ID AS key_id, count(*) AS n_versions FROM (SELECT DISTINCT * FROM customer_profiles)
       GROUP BY 1),
t AS (SELECT TERMINAL_ID AS key_id, count(*) AS n_rows FROM terminal_profiles
      WHERE TERMINAL_ID IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
tv AS (SELECT TERMINAL_ID AS key_id, count(*) AS n_versions FROM (SELECT DISTINCT * FROM terminal_profiles)
       GROUP BY 1)
SELECT 'customer' AS kind, c.key_id, n_rows, n_versions FROM c JOIN cv ON c.key_id = cv.key_id
UNION ALL
SELECT 'terminal' AS kind, t.key_id, n_rows, n_versions FROM t JOIN tv ON t.key_id = tv.key_id
"""


def transaction_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed batch: repeats, late rows, null amounts and terminals, unknown keys."""
    tx = C.tx(spark, root)
    return Q.transaction_quality_report(tx, C.customers(spark, root), C.terminals(spark, root), **_hot(tx))


_WEEK_SQL = f"""{C.TXD_SQL},
tw AS (SELECT *, {C.week_start_sql("TX_DATETIME")} AS week_start FROM txd),
tl AS (SELECT *, {C.batch_name_sql("week_start")} AS event_batch, {C.batch_start_sql("batch_name")} AS landed_start
       FROM tw),
late AS (SELECT *, coalesce(event_batch <> batch_name AND week_start < landed_start, false) AS is_late FROM tl)"""

TRANSACTION_QUALITY_REPORT_SQL = f"""
WITH {_WEEK_SQL},
raw AS (SELECT batch_name, count(*) AS n_rows FROM card_transactions GROUP BY 1),
kc AS (SELECT DISTINCT CUSTOMER_ID FROM customer_profiles WHERE CUSTOMER_ID IS NOT NULL),
kt AS (SELECT DISTINCT TERMINAL_ID FROM terminal_profiles WHERE TERMINAL_ID IS NOT NULL),
per AS (SELECT l.batch_name, count(*) AS n_distinct, count(*) FILTER (WHERE is_late) AS n_late,
               count(*) FILTER (WHERE TX_AMOUNT IS NULL) AS n_null_amount,
               count(*) FILTER (WHERE l.TERMINAL_ID IS NULL) AS n_null_terminal,
               count(*) FILTER (WHERE kc.CUSTOMER_ID IS NULL) AS n_unknown_customer,
               count(*) FILTER (WHERE l.TERMINAL_ID IS NOT NULL AND kt.TERMINAL_ID IS NULL) AS n_unknown_terminal
        FROM late l LEFT JOIN kc ON l.CUSTOMER_ID = kc.CUSTOMER_ID LEFT JOIN kt ON l.TERMINAL_ID = kt.TERMINAL_ID
        GROUP BY 1)
SELECT raw.batch_name, n_rows, n_distinct, n_rows - n_distinct AS n_repeated, n_late, n_null_amount,
       n_null_terminal, n_unknown_customer, n_unknown_terminal
FROM raw JOIN per ON raw.batch_name = per.batch_name
"""


def late_transaction_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed batch: payments that happened in an earlier week, and the largest delay in days."""
    return B.late_transaction_report(_txd(spark, root, "batch_name", "TX_DATETIME"))


LATE_TRANSACTION_REPORT_SQL = f"""
WITH {_WEEK_SQL}
SELECT batch_name, count(*) AS n_rows, count(*) FILTER (WHERE is_late) AS n_late,
       CAST(coalesce(max(datediff('day', CAST(TX_DATETIME AS DATE), landed_start)) FILTER (WHERE is_late), 0)
            AS INTEGER) AS max_days_late
FROM late GROUP BY 1
"""


def reassign_late_transactions(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Landed and event batch of each payment; the payments are written
    partitioned by the batch of the week they happened in."""
    out_root = out_root or new_run_dir(spark, "reassign_late_transactions")
    rows = B.with_event_week(_txd(spark, root, *TX_COLUMNS))
    moved = rows.select(*[c for c in TX_COLUMNS if c != "batch_name"],
                        F.col("batch_name").alias("landed_batch"), "event_batch")
    stored = C.write_parquet(moved, f"{out_root}/transactions", ["event_batch"])
    return stored.select("TRANSACTION_ID", "landed_batch", "event_batch",
                         (F.col("event_batch") != F.col("landed_batch")).alias("is_late"))


REASSIGN_LATE_TRANSACTIONS_SQL = f"""
WITH {_WEEK_SQL}
SELECT TRANSACTION_ID, batch_name AS landed_batch, event_batch, event_batch <> batch_name AS is_late FROM tl
"""


def assign_weekly_batches(spark: SparkSession, root: str) -> DataFrame:
    """Each payment's event week, the next week's start and the week's batch name."""
    return B.assign_weekly_batches(_txd(spark, root))


ASSIGN_WEEKLY_BATCHES_SQL = f"""
WITH {_WEEK_SQL}
SELECT TRANSACTION_ID, week_start, week_start + 7 AS next_start, event_batch FROM tl
"""


def batch_span_name(spark: SparkSession, root: str) -> DataFrame:
    """First and last observed date per landed batch and the batch name they form."""
    return B.batch_span_name(_txd(spark, root, "batch_name", "TX_DATETIME"))


BATCH_SPAN_NAME_SQL = f"""
WITH {C.TXD_SQL},
s AS (SELECT batch_name, min(CAST(TX_DATETIME AS DATE)) AS first_date, max(CAST(TX_DATETIME AS DATE)) AS last_date,
             count(*) AS n_rows FROM txd GROUP BY 1)
SELECT batch_name, first_date, last_date,
       strftime(first_date, '%d_%m_%Y') || '-' || strftime(last_date, '%d_%m_%Y') AS span_name, n_rows
FROM s
"""


def timestamp_offset_check(spark: SparkSession, root: str) -> DataFrame:
    """Each payment's time rebuilt from its batch start and second offset, and whether it matches."""
    return B.timestamp_offset_check(
        _txd(spark, root, "batch_name", "TX_DATETIME", "TX_TIME_SECONDS", "TX_TIME_DAYS"))


TIMESTAMP_OFFSET_CHECK_SQL = f"""
WITH {C.TXD_SQL},
r AS (SELECT *, CAST({C.batch_start_sql("batch_name")} AS TIMESTAMP) + to_seconds(TX_TIME_SECONDS) AS rebuilt
      FROM txd)
SELECT TRANSACTION_ID, batch_name, rebuilt, coalesce(rebuilt = TX_DATETIME, false) AS matches,
       coalesce(floor(TX_TIME_SECONDS / 86400) = TX_TIME_DAYS, false) AS day_ok
FROM r
"""


def chronological_transaction_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense ids from 0 per event week in time order (ties by payment id)."""
    tx = C.tx(spark, root)
    return B.chronological_ids(distinct_transactions(tx), sample_from=tx)


CHRONOLOGICAL_TRANSACTION_IDS_SQL = f"""
WITH {_WEEK_SQL}
SELECT TRANSACTION_ID, week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY TX_DATETIME, TRANSACTION_ID) - 1 AS new_id
FROM tw
"""


def train_valid_split(spark: SparkSession, root: str, seed: int = 26, train_weight: float = 0.8) -> DataFrame:
    """'train' when keyed_uniform(seed, id) < 0.8, else 'valid'; independent
    of partitioning and reruns."""
    draw = keyed_uniform(F.lit(seed), F.col("TRANSACTION_ID"))
    return _txd(spark, root).select(
        "TRANSACTION_ID", F.when(draw < F.lit(train_weight), "train").otherwise("valid").alias("part"))


TRAIN_VALID_SPLIT_SQL = f"""
SELECT DISTINCT TRANSACTION_ID,
       CASE WHEN {C.u_sql("26", "TRANSACTION_ID")} < 0.8 THEN 'train' ELSE 'valid' END AS part
FROM card_transactions
"""
