"""Jobs that re-apply the simulator's three fraud rules to landed payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.calendar import batch_name_of
from cardwatch.operators import labels as L
from cardwatch.operators.enrich import distinct_transactions
from cardwatch.plans import common as C
from cardwatch.plans import enrichment as EN
from cardwatch.session import new_run_dir


def label_amount_threshold(spark: SparkSession, root: str, limit: float = L.AMOUNT_LIMIT) -> DataFrame:
    """Rule 1 on every payment row (repeats kept)."""
    return L.label_amount_threshold(C.tx(spark, root), limit)


LABEL_AMOUNT_THRESHOLD_SQL = """
SELECT TRANSACTION_ID, batch_name, CASE WHEN TX_AMOUNT > 220 THEN 1 ELSE 0 END AS amount_fraud
FROM card_transactions
"""


def daily_compromise_draws(spark: SparkSession, root: str) -> DataFrame:
    """Two terminals and three cardholders drawn per window date."""
    return L.daily_compromise_draws(C.tx(spark, root), C.terminals(spark, root), C.customers(spark, root))


_DRAWS_SQL = f"""{C.TXD_SQL},
tw AS (SELECT *, {C.week_start_sql("TX_DATETIME")} AS week_start, TX_TIME_DAYS AS day FROM txd),
weeks AS (SELECT week_start, max(day) AS max_day FROM tw GROUP BY 1),
slots AS (SELECT week_start, CAST(unnest(range(0, max_day)) AS INTEGER) AS window_day FROM weeks WHERE max_day > 0),
tk AS (SELECT DISTINCT TERMINAL_ID AS key_id FROM terminal_profiles WHERE TERMINAL_ID IS NOT NULL),
ck AS (SELECT DISTINCT CUSTOMER_ID AS key_id FROM customer_profiles WHERE CUSTOMER_ID IS NOT NULL),
tu AS (SELECT s.week_start, s.window_day, k.key_id,
              {C.u_sql("'terminal_window'", "s.week_start + s.window_day", "k.key_id")} AS u FROM slots s, tk k),
cu AS (SELECT s.week_start, s.window_day, k.key_id,
              {C.u_sql("'customer_window'", "s.week_start + s.window_day", "k.key_id")} AS u FROM slots s, ck k),
draws AS (
  SELECT week_start, window_day, 'terminal' AS kind, CAST(rank AS INTEGER) AS rank, key_id FROM (
    SELECT *, row_number() OVER (PARTITION BY week_start, window_day ORDER BY u, key_id) AS rank FROM tu)
  WHERE rank <= 2
  UNION ALL
  SELECT week_start, window_day, 'customer' AS kind, CAST(rank AS INTEGER) AS rank, key_id FROM (
    SELECT *, row_number() OVER (PARTITION BY week_start, window_day ORDER BY u, key_id) AS rank FROM cu)
  WHERE rank <= 3)"""

DAILY_COMPROMISE_DRAWS_SQL = f"WITH {_DRAWS_SQL}\nSELECT * FROM draws"


def compromised_terminal_flags(spark: SparkSession, root: str) -> DataFrame:
    """Rule 2 flag per distinct payment."""
    tx = C.tx(spark, root)
    draws = L.daily_compromise_draws(tx, C.terminals(spark, root), C.customers(spark, root))
    return L.compromised_terminal_flags(distinct_transactions(tx), draws)


_FLAGS_SQL = _DRAWS_SQL + """,
tflag AS (SELECT tw.TRANSACTION_ID, tw.week_start,
                 CASE WHEN EXISTS (SELECT 1 FROM draws d WHERE d.kind = 'terminal' AND d.week_start = tw.week_start
                                   AND d.key_id = tw.TERMINAL_ID AND d.window_day <= tw.day
                                   AND tw.day < d.window_day + 28) THEN 1 ELSE 0 END AS terminal_fraud
          FROM tw),
matches AS (SELECT d.week_start, d.window_day, tw.TRANSACTION_ID FROM draws d JOIN tw
            ON d.kind = 'customer' AND d.week_start = tw.week_start AND d.key_id = tw.CUSTOMER_ID
               AND d.window_day <= tw.day AND tw.day < d.window_day + 14)"""

COMPROMISED_TERMINAL_FLAGS_SQL = f"WITH {_FLAGS_SQL}\nSELECT * FROM tflag"


def compromised_customer_matches(spark: SparkSession, root: str) -> DataFrame:
    """Rule 3 candidates: (cardholder window, payment in its 14 days)."""
    tx = C.tx(spark, root)
    draws = L.daily_compromise_draws(tx, C.terminals(spark, root), C.customers(spark, root))
    return L.compromised_customer_matches(tx, draws)


COMPROMISED_CUSTOMER_MATCHES_SQL = f"WITH {_FLAGS_SQL}\nSELECT * FROM matches"


def one_third_pick_sample(spark: SparkSession, root: str) -> DataFrame:
    """A third of each window day's candidates, without replacement."""
    tx = C.tx(spark, root)
    draws = L.daily_compromise_draws(tx, C.terminals(spark, root), C.customers(spark, root))
    return L.one_third_pick_sample(L.compromised_customer_matches(tx, draws))


_SAMPLE_SQL = _FLAGS_SQL + f""",
ranked AS (SELECT *, count(*) OVER (PARTITION BY week_start, window_day) AS n,
                  row_number() OVER (PARTITION BY week_start, window_day
                                     ORDER BY {C.u_sql("'pick'", "week_start + window_day", "TRANSACTION_ID")},
                                              TRANSACTION_ID) AS rn
           FROM matches),
sample AS (SELECT week_start, window_day, TRANSACTION_ID FROM ranked WHERE rn <= floor(n / 3)),
picks AS (SELECT TRANSACTION_ID, count(*) AS picks FROM sample GROUP BY 1),
flags AS (SELECT tw.TRANSACTION_ID, tw.week_start, tw.TX_AMOUNT, coalesce(tw.TX_AMOUNT > 220, false) AS rule1,
                 tflag.terminal_fraud, CAST(coalesce(picks.picks, 0) AS INTEGER) AS picks
          FROM tw JOIN tflag ON tw.TRANSACTION_ID = tflag.TRANSACTION_ID
          LEFT JOIN picks ON tw.TRANSACTION_ID = picks.TRANSACTION_ID)"""

ONE_THIRD_PICK_SAMPLE_SQL = f"WITH {_SAMPLE_SQL}\nSELECT * FROM sample"


def inflate_picked_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Amount x 5 per pick, per distinct payment."""
    tx = C.tx(spark, root)
    draws = L.daily_compromise_draws(tx, C.terminals(spark, root), C.customers(spark, root))
    picks = L.pick_counts(L.one_third_pick_sample(L.compromised_customer_matches(tx, draws)))
    return L.inflate_amounts(distinct_transactions(tx), picks)


INFLATE_PICKED_AMOUNTS_SQL = f"""WITH {_SAMPLE_SQL}
SELECT TRANSACTION_ID, picks, TX_AMOUNT * pow(5, picks) AS TX_AMOUNT FROM flags
"""


def land_relabelled(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Each payment once, labelled by all three rules and landed in the batch of
    the week it happened in. The payments are written with all their columns to
    ``out_root/card_transactions.parquet``, partitioned by batch, so every job on
    payments can read them there. Fails if that table exists."""
    tx = C.tx(spark, root)
    flags = L.rule_flags(tx, C.terminals(spark, root), C.customers(spark, root))
    labelled = L.label_frauds(flags).withColumn("batch_name", batch_name_of(F.col("week_start")))
    given = distinct_transactions(tx).drop("TX_AMOUNT", "TX_FRAUD", "TX_FRAUD_SCENARIO", "batch_name")
    rows = given.join(labelled, "TRANSACTION_ID").select(*tx.columns)
    return C.write_parquet(rows, f"{out_root}/card_transactions.parquet", ["batch_name"])


def label_frauds(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """All three rules on every week, landed as full batches (see
    ``land_relabelled``)."""
    stored = land_relabelled(spark, root, out_root or new_run_dir(spark, "label_frauds"))
    return stored.select("TRANSACTION_ID", "TX_AMOUNT", "TX_FRAUD", "TX_FRAUD_SCENARIO")


_LABELLED_SQL = f"""{_SAMPLE_SQL},
lab AS (SELECT TRANSACTION_ID, week_start, TX_AMOUNT * pow(5, picks) AS TX_AMOUNT,
               CASE WHEN picks > 0 THEN 3 WHEN terminal_fraud = 1 THEN 2 WHEN rule1 THEN 1 ELSE 0 END AS sc
        FROM flags)"""

LABEL_FRAUDS_SQL = f"""WITH {_LABELLED_SQL}
SELECT TRANSACTION_ID, TX_AMOUNT, CASE WHEN sc > 0 THEN 1 ELSE 0 END AS TX_FRAUD, sc AS TX_FRAUD_SCENARIO FROM lab
"""


def relabelled_training_table(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The training table of the payments as the three rules label them: lands
    the relabelled payments as full batches, then builds the features of every
    batch from the landed tables."""
    out_root = out_root or new_run_dir(spark, "relabelled_training_table")
    land_relabelled(spark, root, out_root)
    return EN.features_of(spark, root, C.tx(spark, out_root))


RELABELLED_TRAINING_TABLE_SQL = f"""WITH {_LABELLED_SQL},
landed AS (SELECT lab.TRANSACTION_ID, {C.batch_name_sql("lab.week_start")} AS batch_name, lab.TX_AMOUNT,
                  CASE WHEN sc > 0 THEN 1 ELSE 0 END AS TX_FRAUD, txd.CUSTOMER_ID, txd.TERMINAL_ID, txd.TX_DATETIME
           FROM lab JOIN txd ON lab.TRANSACTION_ID = txd.TRANSACTION_ID)
{EN.ALL_BATCHES_FEATURE_TABLE_SQL.replace("card_transactions", "landed")}"""


def fraud_scenario_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per week: the frauds each rule adds, in rule order."""
    return L.scenario_counts(L.rule_flags(C.tx(spark, root), C.terminals(spark, root), C.customers(spark, root)))


FRAUD_SCENARIO_COUNTS_SQL = f"""WITH {_SAMPLE_SQL}
SELECT week_start, count(*) AS n_rows, count(*) FILTER (WHERE rule1) AS n_rule1,
       count(*) FILTER (WHERE terminal_fraud = 1 AND NOT rule1) AS n_rule2,
       count(*) FILTER (WHERE picks > 0 AND NOT rule1 AND terminal_fraud <> 1) AS n_rule3
FROM flags GROUP BY 1
"""
