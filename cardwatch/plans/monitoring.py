"""Monitoring jobs over landed payments: per-terminal and per-cardholder
summaries, busiest terminals, daily spend, amount outliers, scenario mix,
fraud rate by hour of the week, skew, approximate quantiles and distinct
counts, and precision-recall of the amount rule against the carried labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import metrics as MT
from cardwatch.operators import reports as R
from cardwatch.operators.enrich import distinct_transactions, hot_keys_of
from cardwatch.operators.rolling import common_points, customer_velocity, terminal_risk
from cardwatch.operators.labels import AMOUNT_LIMIT
from cardwatch.plans import common as C


def _txd(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return distinct_transactions(C.tx(spark, root), *columns)


def terminal_fraud_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per terminal: payments, frauds, distinct cardholders, money, first and
    last payment; spots compromised terminals."""
    return R.terminal_fraud_summary(_txd(spark, root))


TERMINAL_FRAUD_SUMMARY_SQL = f"""
WITH {C.TXD_SQL}
SELECT TERMINAL_ID, count(*) AS n_tx, count(*) FILTER (WHERE TX_FRAUD = 1) AS n_fraud,
       count(DISTINCT CUSTOMER_ID) AS n_customers, sum(TX_AMOUNT) AS amount_sum,
       min(TX_DATETIME) AS first_seen, max(TX_DATETIME) AS last_seen
FROM txd WHERE TERMINAL_ID IS NOT NULL GROUP BY TERMINAL_ID
"""


def customer_fraud_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per cardholder: payments, frauds, distinct terminals and observed mean spend beside the profile's mean."""
    return R.customer_fraud_summary(_txd(spark, root), C.customers(spark, root))


CUSTOMER_FRAUD_SUMMARY_SQL = f"""
WITH {C.TXD_SQL},
obs AS (SELECT CUSTOMER_ID, count(*) AS n_tx, count(*) FILTER (WHERE TX_FRAUD = 1) AS n_fraud,
               count(DISTINCT TERMINAL_ID) AS n_terminals, avg(TX_AMOUNT) AS observed_mean
        FROM txd GROUP BY CUSTOMER_ID),
prof AS (SELECT CUSTOMER_ID, CASE WHEN min(mean_amount) = max(mean_amount) THEN min(mean_amount) END AS pm
         FROM customer_profiles WHERE CUSTOMER_ID IS NOT NULL GROUP BY CUSTOMER_ID)
SELECT obs.CUSTOMER_ID, n_tx, n_fraud, n_terminals, observed_mean, prof.pm AS profile_mean,
       prof.CUSTOMER_ID IS NOT NULL AS known
FROM obs LEFT JOIN prof ON obs.CUSTOMER_ID = prof.CUSTOMER_ID
"""


def top_terminals_by_volume(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest terminals of each landed batch, with their share of the batch."""
    return R.top_terminals_by_volume(_txd(spark, root, "batch_name", "TERMINAL_ID"), k)


TOP_TERMINALS_BY_VOLUME_SQL = f"""
WITH {C.TXD_SQL},
tot AS (SELECT batch_name, count(*) AS total FROM txd GROUP BY batch_name),
per AS (SELECT batch_name, TERMINAL_ID, count(*) AS n_tx FROM txd WHERE TERMINAL_ID IS NOT NULL GROUP BY 1, 2),
rk AS (SELECT *, row_number() OVER (PARTITION BY batch_name ORDER BY n_tx DESC, TERMINAL_ID) AS rank FROM per)
SELECT rk.batch_name, CAST(rank AS INTEGER) AS rank, TERMINAL_ID, n_tx, n_tx / total AS share
FROM rk JOIN tot ON rk.batch_name = tot.batch_name WHERE rank <= 10
"""


def customer_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    """Payments, money and frauds per cardholder and day; the base of velocity checks."""
    return R.customer_daily_spend(_txd(spark, root))


CUSTOMER_DAILY_SPEND_SQL = f"""
WITH {C.TXD_SQL}
SELECT CUSTOMER_ID, CAST(TX_DATETIME AS DATE) AS tx_date, count(*) AS n_tx, sum(TX_AMOUNT) AS amount_sum,
       count(*) FILTER (WHERE TX_FRAUD = 1) AS n_fraud
FROM txd GROUP BY 1, 2
"""


def amount_outliers_vs_profile(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Payments more than ``k`` standard deviations above the cardholder profile's mean spend."""
    tx = C.tx(spark, root)
    hot = hot_keys_of(tx, ["CUSTOMER_ID"])["CUSTOMER_ID"]
    return R.amount_outliers(tx, C.customers(spark, root), k, hot)


AMOUNT_OUTLIERS_VS_PROFILE_SQL = f"""
WITH {C.TXD_SQL},
v AS (SELECT DISTINCT CUSTOMER_ID, mean_amount, std_amount FROM customer_profiles WHERE CUSTOMER_ID IS NOT NULL),
p AS (SELECT CUSTOMER_ID, any_value(mean_amount) AS m, any_value(std_amount) AS s FROM v
      GROUP BY CUSTOMER_ID HAVING count(*) = 1),
q AS (SELECT * FROM p WHERE m IS NOT NULL AND s IS NOT NULL AND s > 0),
z AS (SELECT t.TRANSACTION_ID, t.CUSTOMER_ID, t.TX_AMOUNT, (t.TX_AMOUNT - q.m) / q.s AS z, t.TX_FRAUD
      FROM txd t JOIN q ON t.CUSTOMER_ID = q.CUSTOMER_ID WHERE t.TX_AMOUNT IS NOT NULL)
SELECT * FROM z WHERE z > 3
"""


def scenario_mix_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Payments, money and share per landed batch and carried fraud scenario."""
    return R.scenario_mix_by_batch(_txd(spark, root, "batch_name", "TX_FRAUD_SCENARIO", "TX_AMOUNT"))


SCENARIO_MIX_BY_BATCH_SQL = f"""
WITH {C.TXD_SQL},
tot AS (SELECT batch_name, count(*) AS total FROM txd GROUP BY batch_name)
SELECT t.batch_name, TX_FRAUD_SCENARIO, count(*) AS n_tx, sum(TX_AMOUNT) AS amount_sum,
       count(*) / any_value(total) AS share
FROM txd t JOIN tot ON t.batch_name = tot.batch_name GROUP BY 1, 2
"""


def fraud_rate_by_hour_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Carried fraud rate per weekday and hour of day."""
    return R.fraud_rate_by_hour_weekday(_txd(spark, root))


FRAUD_RATE_BY_HOUR_WEEKDAY_SQL = f"""
WITH {C.TXD_SQL}
SELECT CAST(dayofweek(TX_DATETIME) + 1 AS INTEGER) AS day_of_week, CAST(hour(TX_DATETIME) AS INTEGER) AS hour,
       count(*) AS n_tx, count(*) FILTER (WHERE TX_FRAUD = 1) AS n_fraud,
       count(*) FILTER (WHERE TX_FRAUD = 1) / count(*) AS fraud_rate
FROM txd GROUP BY 1, 2
"""


def hot_terminal_share(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Terminals carrying at least ``min_share`` of all payments: the skew the joins must absorb."""
    return R.hot_terminal_share(_txd(spark, root, "batch_name", "TERMINAL_ID"), min_share)


HOT_TERMINAL_SHARE_SQL = f"""
WITH {C.TXD_SQL},
tot AS (SELECT count(*) AS total FROM txd),
per AS (SELECT TERMINAL_ID, count(*) AS n_tx, count(DISTINCT batch_name) AS n_batches
        FROM txd WHERE TERMINAL_ID IS NOT NULL GROUP BY 1)
SELECT TERMINAL_ID, n_tx, n_tx / total AS share, n_batches FROM per, tot WHERE n_tx / total >= 0.01
"""


def approx_amount_quantiles_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Median, p90 and p99 of amounts per batch from a quantile sketch."""
    return R.approx_amount_quantiles(_txd(spark, root, "batch_name", "TX_AMOUNT"))


def approx_distinct_customers_per_terminal(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows and distinct cardholders per terminal, for reach and skew monitoring."""
    return R.approx_distinct_customers_per_terminal(C.tx(spark, root))


APPROX_DISTINCT_CUSTOMERS_PER_TERMINAL_SQL = """
SELECT TERMINAL_ID, count(*) AS n_tx, count(DISTINCT CUSTOMER_ID) AS approx_customers
FROM card_transactions WHERE TERMINAL_ID IS NOT NULL GROUP BY TERMINAL_ID
"""


def _rule_scored(spark: SparkSession, root: str) -> DataFrame:
    rows = _txd(spark, root, "batch_name", "TX_AMOUNT", "TX_FRAUD").where(F.col("TX_AMOUNT").isNotNull())
    return rows.withColumn("score", F.when(F.col("TX_AMOUNT") > F.lit(AMOUNT_LIMIT), 1).otherwise(0))


def area_under_pr(spark: SparkSession, root: str) -> DataFrame:
    """PR area of the amount rule's hard score against the carried labels,
    per batch, as the training job reports it for its model."""
    return MT.hard_pr_area(_rule_scored(spark, root), ["batch_name"], "TX_FRAUD", "score")


_CONFUSION_SQL = f"""
{C.TXD_SQL},
s AS (SELECT batch_name, TX_FRAUD AS y, CASE WHEN TX_AMOUNT > 220 THEN 1 ELSE 0 END AS p
      FROM txd WHERE TX_AMOUNT IS NOT NULL),
c AS (SELECT batch_name, count(*) AS n_rows,
             count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y <> 1 AND p = 1) AS fp,
             count(*) FILTER (WHERE y = 1 AND p <> 1) AS fn, count(*) FILTER (WHERE y <> 1 AND p <> 1) AS tn
      FROM s GROUP BY batch_name)"""

AREA_UNDER_PR_SQL = f"""
WITH {_CONFUSION_SQL},
m AS (SELECT *, (tp + fn) / n_rows AS prev,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS prec,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS rec FROM c)
SELECT batch_name, n_rows,
       CASE WHEN tp + fn = 0 THEN 0.0 WHEN tp + fp = 0 THEN prev
            ELSE rec * prec + (1 - rec) * (prec + prev) / 2 END AS area_under_pr
FROM m
"""


def rule_confusion_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, precision and recall of the amount rule against the carried labels per batch."""
    return MT.rule_confusion(_rule_scored(spark, root), ["batch_name"], "TX_FRAUD", "score")


RULE_CONFUSION_BY_BATCH_SQL = f"""
WITH {_CONFUSION_SQL}
SELECT batch_name, tp, fp, fn, tn, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c
"""


def area_under_pr_probability(spark: SparkSession, root: str) -> DataFrame:
    """PR area of the amount itself as a continuous score, per batch."""
    rows = _txd(spark, root, "batch_name", "TX_AMOUNT", "TX_FRAUD").where(F.col("TX_AMOUNT").isNotNull())
    return MT.score_pr_area(rows, ["batch_name"], "TX_FRAUD", "TX_AMOUNT")


def customer_velocity_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each payment with its cardholder's count and mean amount over the last 1,
    7 and 30 days."""
    tx = C.tx(spark, root)
    return customer_velocity(distinct_transactions(tx), hot_keys_of(tx, ["CUSTOMER_ID"])["CUSTOMER_ID"])


def _velocity_sql() -> str:
    columns = [f"""count(*) OVER (w RANGE BETWEEN INTERVAL {d * 86400 - 1} SECOND PRECEDING AND CURRENT ROW) AS n_tx_{d}d,
       avg(TX_AMOUNT) OVER (w RANGE BETWEEN INTERVAL {d * 86400 - 1} SECOND PRECEDING AND CURRENT ROW) AS mean_amount_{d}d"""
               for d in (1, 7, 30)]
    frames = ",\n       ".join(columns).replace("(w ", "(PARTITION BY CUSTOMER_ID ORDER BY TX_DATETIME ")
    return f"WITH {C.TXD_SQL}\nSELECT TRANSACTION_ID, CUSTOMER_ID, {frames}\nFROM txd"


CUSTOMER_VELOCITY_WINDOWS_SQL = _velocity_sql()


def common_point_of_compromise(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """Terminals where many cardholders paid in the ``days`` before their cards
    were misused: the likely places of theft."""
    tx = C.tx(spark, root)
    return common_points(tx, hot_keys_of(tx, ["CUSTOMER_ID"])["CUSTOMER_ID"], days)


COMMON_POINT_OF_COMPROMISE_SQL = f"""
WITH {C.TXD_SQL},
misused AS (SELECT CUSTOMER_ID, min(TX_DATETIME) AS t0 FROM txd
            WHERE TX_FRAUD_SCENARIO = 3 AND CUSTOMER_ID IS NOT NULL GROUP BY 1),
exposed AS (SELECT TERMINAL_ID, count(DISTINCT t.CUSTOMER_ID) AS n_exposed, min(TX_DATETIME) AS first_exposure,
                   max(TX_DATETIME) AS last_exposure
            FROM txd t JOIN misused m ON t.CUSTOMER_ID = m.CUSTOMER_ID
            WHERE TX_DATETIME >= t0 - INTERVAL 28 DAY AND TX_DATETIME < t0 AND TERMINAL_ID IS NOT NULL GROUP BY 1),
everyone AS (SELECT TERMINAL_ID, count(DISTINCT CUSTOMER_ID) AS n_customers FROM txd GROUP BY 1)
SELECT e.TERMINAL_ID, n_exposed, n_customers, n_exposed / n_customers AS share, first_exposure, last_exposure
FROM exposed e JOIN everyone a ON e.TERMINAL_ID = a.TERMINAL_ID
"""


def terminal_risk_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each terminal's payments and frauds over the last 7 and 28 days, by date."""
    return terminal_risk(_txd(spark, root, "TERMINAL_ID", "TX_DATETIME", "TX_FRAUD"))


TERMINAL_RISK_WINDOWS_SQL = f"""
WITH {C.TXD_SQL},
d AS (SELECT TERMINAL_ID, CAST(TX_DATETIME AS DATE) AS day, TX_FRAUD FROM txd WHERE TERMINAL_ID IS NOT NULL),
dates AS (SELECT DISTINCT TERMINAL_ID, CAST(day + age AS DATE) AS as_of_date
          FROM d, (SELECT CAST(unnest(range(28)) AS INTEGER) AS age) WHERE day + age <= (SELECT max(day) FROM d))
SELECT a.TERMINAL_ID, as_of_date, count(*) FILTER (WHERE day > as_of_date - 7) AS n_tx_7d,
       count(*) FILTER (WHERE day > as_of_date - 7 AND TX_FRAUD = 1) AS n_fraud_7d, count(*) AS n_tx_28d,
       count(*) FILTER (WHERE TX_FRAUD = 1) AS n_fraud_28d
FROM dates a JOIN d ON a.TERMINAL_ID = d.TERMINAL_ID AND day BETWEEN as_of_date - 27 AND as_of_date
GROUP BY 1, 2
"""
