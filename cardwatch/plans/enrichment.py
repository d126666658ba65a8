"""Jobs that enrich payments and build the training table.

Each job takes a session and the root folder of the landed tables and returns
a DataFrame. Jobs that must persist their result write it under a fresh run
folder of the shared folder (see ``cardwatch.session``) and return the
written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import enrich as E
from cardwatch.operators import model as M
from cardwatch.operators import synthetic as S
from cardwatch.plans import common as C
from cardwatch.session import new_run_dir

ENRICH_COLUMNS = ["TRANSACTION_ID", "batch_name", "TX_DATETIME", "CUSTOMER_ID", "TERMINAL_ID", "TX_AMOUNT",
                  "TX_FRAUD", "x_customer_id", "y_customer_id", "mean_amount", "std_amount", "mean_nb_tx_per_day",
                  "x_terminal_id", "y_terminal_id"]


def hot_ids(tx: DataFrame) -> dict:
    """Hot cardholders and terminals of ``tx`` (see ``E.hot_keys_of``), for
    the salted joins: one aggregate over two columns of the payments."""
    hot = E.hot_keys_of(tx, ["CUSTOMER_ID", "TERMINAL_ID"])
    return {"hot_customers": hot["CUSTOMER_ID"], "hot_terminals": hot["TERMINAL_ID"]}


def enrich_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every payment (repeats kept) with its cardholder and terminal attributes;
    hot terminals and cardholders are salted in the joins."""
    tx = C.tx(spark, root)
    rows = E.enrich(tx, C.customers(spark, root), C.terminals(spark, root), **hot_ids(tx))
    return rows.select(*ENRICH_COLUMNS)


ENRICH_TRANSACTIONS_SQL = """
SELECT t.TRANSACTION_ID, t.batch_name, t.TX_DATETIME, t.CUSTOMER_ID, t.TERMINAL_ID, t.TX_AMOUNT, t.TX_FRAUD,
       c.x_customer_id, c.y_customer_id, c.mean_amount, c.std_amount, c.mean_nb_tx_per_day,
       m.x_terminal_id, m.y_terminal_id
FROM card_transactions t
LEFT JOIN customer_profiles c ON t.CUSTOMER_ID = c.CUSTOMER_ID
LEFT JOIN terminal_profiles m ON t.TERMINAL_ID = m.TERMINAL_ID
"""


def time_features(spark: SparkSession, root: str) -> DataFrame:
    """Weekday (1 = Sunday) and hour of every payment row."""
    rows = E.add_time_features(C.tx(spark, root))
    return rows.select("TRANSACTION_ID", "day_of_week", "hour")


TIME_FEATURES_SQL = """
SELECT TRANSACTION_ID, CAST(dayofweek(TX_DATETIME) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(TX_DATETIME) AS INTEGER) AS hour
FROM card_transactions
"""


def features_of(spark: SparkSession, root: str, tx: DataFrame, also: list[str] = ()) -> DataFrame:
    """The feature table of the payments ``tx`` with the profiles under ``root``,
    with batch name, payment id and the columns ``also``."""
    return E.feature_table(tx, C.customers(spark, root), C.terminals(spark, root), keep_ids=True, also=also,
                           **hot_ids(tx))


def all_batch_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature table of every batch with batch name and payment id."""
    return features_of(spark, root, C.tx(spark, root))


def batch_features(spark: SparkSession, root: str, batch: str, also: list[str] = ()) -> DataFrame:
    """The feature table of one landed batch, with batch name, payment id and the
    columns ``also``. The batch filter is pushed to the Parquet scan of the
    payments."""
    return features_of(spark, root, C.tx(spark, root).where(F.col("batch_name") == batch), also)


def first_batch(spark: SparkSession, root: str) -> str:
    """The landed batch with the earliest start: the default batch of the
    single-batch jobs. One aggregate row reaches the driver."""
    from cardwatch.functions.calendar import batch_start_of
    row = (C.tx(spark, root).select("batch_name").distinct()
           .agg(F.min_by("batch_name", batch_start_of(F.col("batch_name"))).alias("b")).first())
    if row is None or row["b"] is None:
        raise ValueError(f"no landed batch under {root}")
    return row["b"]


def write_batch_feature_table(features: DataFrame, out_root: str, batch: str) -> DataFrame:
    """Write one batch's training table under ``out_root/batch``; a second
    write of the same batch fails."""
    return C.write_parquet(features.select(*E.FEATURE_COLUMNS), f"{out_root}/{batch}")


def read_batch_feature_table(spark: SparkSession, out_root: str, batch: str) -> DataFrame:
    """One batch's training table as written by ``write_batch_feature_table``."""
    from cardwatch.sources.tables import CUSTOMERS, TERMINALS
    schema = ("TX_AMOUNT double, TX_FRAUD int, "
              + ", ".join(f"{c} double" for c in CUSTOMERS.fieldNames()[1:] + TERMINALS.fieldNames()[1:])
              + ", day_of_week int, hour int")
    return spark.read.schema(schema).parquet(f"{out_root}/{batch}")


def batch_feature_table(spark: SparkSession, root: str, batch: str | None = None,
                        out_root: str | None = None) -> DataFrame:
    """One landed batch as the eleven-column training table, written as
    Parquet under the batch's name."""
    batch = batch or first_batch(spark, root)
    out_root = out_root or new_run_dir(spark, "batch_feature_table")
    return write_batch_feature_table(batch_features(spark, root, batch), out_root, batch)


BATCH_FEATURE_TABLE_SQL = """
SELECT t.TX_AMOUNT, t.TX_FRAUD, c.x_customer_id, c.y_customer_id, c.mean_amount, c.std_amount,
       c.mean_nb_tx_per_day, m.x_terminal_id, m.y_terminal_id,
       CAST(dayofweek(t.TX_DATETIME) + 1 AS INTEGER) AS day_of_week, CAST(hour(t.TX_DATETIME) AS INTEGER) AS hour
FROM card_transactions t
LEFT JOIN customer_profiles c ON t.CUSTOMER_ID = c.CUSTOMER_ID
LEFT JOIN terminal_profiles m ON t.TERMINAL_ID = m.TERMINAL_ID
WHERE t.batch_name = (SELECT batch_name FROM card_transactions
                      ORDER BY strptime(substr(batch_name, 1, 10), '%d_%m_%Y') LIMIT 1)
"""


def all_batches_feature_table(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The feature table of every batch in one pass, with payment id and
    batch, written as Parquet partitioned by batch."""
    out_root = out_root or new_run_dir(spark, "all_batches_feature_table")
    return C.write_parquet(all_batch_features(spark, root), f"{out_root}/features", ["batch_name"])


ALL_BATCHES_FEATURE_TABLE_SQL = """
SELECT t.batch_name, t.TRANSACTION_ID, t.TX_AMOUNT, t.TX_FRAUD, c.x_customer_id, c.y_customer_id, c.mean_amount,
       c.std_amount, c.mean_nb_tx_per_day, m.x_terminal_id, m.y_terminal_id,
       CAST(dayofweek(t.TX_DATETIME) + 1 AS INTEGER) AS day_of_week, CAST(hour(t.TX_DATETIME) AS INTEGER) AS hour
FROM card_transactions t
LEFT JOIN customer_profiles c ON t.CUSTOMER_ID = c.CUSTOMER_ID
LEFT JOIN terminal_profiles m ON t.TERMINAL_ID = m.TERMINAL_ID
"""


def one_hot_time_features(spark: SparkSession, root: str) -> DataFrame:
    """Hour and weekday one-hot slots (last category dropped), sized from the
    data as the model's encoders are."""
    rows = E.add_time_features(C.tx(spark, root)).select("TRANSACTION_ID", "day_of_week", "hour")
    return M.one_hot_slots(rows, ["TRANSACTION_ID"])


ONE_HOT_TIME_FEATURES_SQL = """
WITH f AS (SELECT TRANSACTION_ID, CAST(dayofweek(TX_DATETIME) + 1 AS INTEGER) AS dow,
                  CAST(hour(TX_DATETIME) AS INTEGER) AS hr FROM card_transactions),
     s AS (SELECT max(hr) AS hs, max(dow) AS ds FROM f)
SELECT TRANSACTION_ID, hs AS hour_size, CASE WHEN hr < hs THEN hr END AS hour_slot,
       ds AS dow_size, CASE WHEN dow < ds THEN dow END AS dow_slot
FROM f, s
"""


def assemble_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each complete feature row as (slot, value) rows of the 38-slot vector."""
    rows = E.without_null_features(all_batch_features(spark, root))
    return M.feature_slots(rows, ["TRANSACTION_ID"])


def _slots_sql() -> str:
    nums = ["TX_AMOUNT", "x_customer_id", "y_customer_id", "mean_amount", "std_amount", "mean_nb_tx_per_day",
            "x_terminal_id", "y_terminal_id"]
    parts = ["SELECT TRANSACTION_ID, hour AS slot, 1.0::DOUBLE AS value FROM f WHERE hour < 23",
             "SELECT TRANSACTION_ID, 23 + day_of_week AS slot, 1.0::DOUBLE AS value FROM f WHERE day_of_week < 7"]
    parts += [f"SELECT TRANSACTION_ID, {30 + i} AS slot, {c}::DOUBLE AS value FROM f WHERE {c} <> 0"
              for i, c in enumerate(nums)]
    null_free = " AND ".join(f"{c} IS NOT NULL" for c in nums + ["day_of_week", "hour", "TX_FRAUD"])
    return (f"WITH f AS (SELECT * FROM ({ALL_BATCHES_FEATURE_TABLE_SQL}) WHERE {null_free})\n"
            "SELECT TRANSACTION_ID, CAST(slot AS INTEGER) AS slot, value FROM (\n"
            + "\nUNION ALL\n".join(parts) + ")")


ASSEMBLE_FEATURE_VECTORS_SQL = _slots_sql()


def seeded_customer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable synthetic attributes for every cardholder id."""
    return S.seeded_customer_profiles(C.customers(spark, root))


SEEDED_CUSTOMER_PROFILES_SQL = f"""
WITH ids AS (SELECT DISTINCT CUSTOMER_ID FROM customer_profiles WHERE CUSTOMER_ID IS NOT NULL),
v AS (SELECT CUSTOMER_ID,
        100 * {C.u_sql("0", "'x_customer_id'", "CUSTOMER_ID")} AS x_customer_id,
        100 * {C.u_sql("0", "'y_customer_id'", "CUSTOMER_ID")} AS y_customer_id,
        5 + 95 * {C.u_sql("0", "'mean_amount'", "CUSTOMER_ID")} AS mean_amount,
        4 * {C.u_sql("0", "'mean_nb_tx_per_day'", "CUSTOMER_ID")} AS mean_nb_tx_per_day
      FROM ids)
SELECT CUSTOMER_ID, x_customer_id, y_customer_id, mean_amount, mean_amount / 2 AS std_amount, mean_nb_tx_per_day
FROM v
"""


def seeded_terminal_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable synthetic location for every terminal id."""
    return S.seeded_terminal_profiles(C.terminals(spark, root))


SEEDED_TERMINAL_PROFILES_SQL = f"""
SELECT TERMINAL_ID,
       100 * {C.u_sql("1", "'x_terminal_id'", "TERMINAL_ID")} AS x_terminal_id,
       100 * {C.u_sql("1", "'y_terminal_id'", "TERMINAL_ID")} AS y_terminal_id
FROM (SELECT DISTINCT TERMINAL_ID FROM terminal_profiles WHERE TERMINAL_ID IS NOT NULL)
"""
