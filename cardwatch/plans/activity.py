"""Jobs on who paid where and when: profile versions that fit the payments, the
likely compromise of each terminal, and activity over any span of weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.calendar import batch_start_of
from cardwatch.operators import profiles as P
from cardwatch.operators.enrich import distinct_transactions, hot_keys
from cardwatch.operators.stretches import greatest_excess
from cardwatch.plans import common as C
from cardwatch.session import new_run_dir, path_exists
from cardwatch.sources.tables import CUSTOMER_ATTRS

# Sketch sizes: distinct counts within about 1 %, ranks within about 0.2 %.
DISTINCT_LG_K = 14
QUANTILE_K = 2000
SUMMARY_SCHEMA = "batch_name string, n_tx long, customers binary, terminals binary, amounts binary"


def resolve_profile_versions(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """One profile for each cardholder: the landed version whose home lies nearest to
    where they pay. Written to ``out_root/profiles``; the versions not kept go to
    ``out_root/other_versions``."""
    out_root = out_root or new_run_dir(spark, "resolve_profile_versions")
    payments = distinct_transactions(C.tx(spark, root), "CUSTOMER_ID", "TERMINAL_ID")
    ranked = P.ranked_versions(C.customers(spark, root), payments, C.terminals(spark, root),
                               hot_keys(C.tx(spark, root), "TERMINAL_ID"))
    stored = C.write_parquet(ranked, f"{out_root}/ranked")
    C.write_parquet(stored.where("rank > 1"), f"{out_root}/other_versions")
    return C.write_parquet(stored.where("rank = 1").drop("rank"), f"{out_root}/profiles")


RESOLVE_PROFILE_VERSIONS_SQL = f"""
WITH {C.TXD_SQL},
v AS (SELECT DISTINCT * FROM customer_profiles WHERE CUSTOMER_ID IS NOT NULL),
loc AS (SELECT TERMINAL_ID, min(x_terminal_id) AS x, min(y_terminal_id) AS y FROM (
          SELECT DISTINCT * FROM terminal_profiles WHERE x_terminal_id IS NOT NULL AND y_terminal_id IS NOT NULL)
        GROUP BY 1 HAVING count(*) = 1),
homes AS (SELECT DISTINCT CUSTOMER_ID, x_customer_id, y_customer_id FROM v),
m AS (SELECT h.CUSTOMER_ID, h.x_customer_id, h.y_customer_id,
             avg(sqrt((h.x_customer_id - loc.x) ** 2 + (h.y_customer_id - loc.y) ** 2)) AS misfit
      FROM homes h JOIN txd USING (CUSTOMER_ID) JOIN loc USING (TERMINAL_ID)
      WHERE h.x_customer_id IS NOT NULL AND h.y_customer_id IS NOT NULL GROUP BY ALL)
SELECT v.*, count(*) OVER (PARTITION BY v.CUSTOMER_ID) AS n_versions
FROM v LEFT JOIN m ON v.CUSTOMER_ID = m.CUSTOMER_ID AND v.x_customer_id = m.x_customer_id
                  AND v.y_customer_id = m.y_customer_id
QUALIFY row_number() OVER (PARTITION BY v.CUSTOMER_ID ORDER BY
  v.x_customer_id IS NULL OR v.y_customer_id IS NULL, misfit NULLS LAST,
  {", ".join(f"v.{c} NULLS LAST" for c in CUSTOMER_ATTRS)}) = 1
"""


def terminal_compromise_period(spark: SparkSession, root: str) -> DataFrame:
    """For each terminal with a fraud, the stretch of its payments in which frauds
    most outnumber the others: its first and last payment, payments and frauds."""
    tx = distinct_transactions(C.tx(spark, root), "TERMINAL_ID", "TX_DATETIME", "TX_FRAUD").where("TERMINAL_ID IS NOT NULL")
    found = greatest_excess(tx.withColumn("fraud", F.col("TX_FRAUD") == 1), "TERMINAL_ID",
                            ["TX_DATETIME", "TRANSACTION_ID"], "fraud")
    return found.select("TERMINAL_ID", F.col("first.TRANSACTION_ID").alias("first_transaction"),
                        F.col("last.TRANSACTION_ID").alias("last_transaction"),
                        F.col("first.TX_DATETIME").alias("started_at"), F.col("last.TX_DATETIME").alias("ended_at"),
                        F.col("n").alias("n_tx"), F.col("n_hit").alias("n_fraud"))


TERMINAL_COMPROMISE_PERIOD_SQL = f"""
WITH {C.TXD_SQL},
t AS (SELECT TERMINAL_ID, TRANSACTION_ID, TX_DATETIME, CASE WHEN TX_FRAUD = 1 THEN 1 ELSE -1 END AS v,
             row_number() OVER w AS place, sum(CASE WHEN TX_FRAUD = 1 THEN 1 ELSE -1 END) OVER w AS total
      FROM txd WHERE TERMINAL_ID IS NOT NULL
      WINDOW w AS (PARTITION BY TERMINAL_ID ORDER BY TX_DATETIME, TRANSACTION_ID ROWS UNBOUNDED PRECEDING)),
f AS (SELECT * FROM t WHERE v = 1)
SELECT a.TERMINAL_ID, a.TRANSACTION_ID AS first_transaction, b.TRANSACTION_ID AS last_transaction,
       a.TX_DATETIME AS started_at, b.TX_DATETIME AS ended_at, b.place - a.place + 1 AS n_tx,
       CAST((b.place - a.place + 1 + b.total - a.total + 1) / 2 AS BIGINT) AS n_fraud
FROM f a JOIN f b ON a.TERMINAL_ID = b.TERMINAL_ID AND a.place <= b.place
QUALIFY row_number() OVER (PARTITION BY a.TERMINAL_ID ORDER BY b.total - a.total DESC, a.place, b.place) = 1
"""


def store_week_summaries(spark: SparkSession, root: str, path: str) -> DataFrame:
    """One small row for each landed batch that ``path`` has none for: payments, and
    sketches of the cardholders, terminals and amounts. Summaries of other batches
    are left as they are."""
    tx = C.tx(spark, root)
    if path_exists(spark, path):
        done = spark.read.schema(SUMMARY_SCHEMA).parquet(path).select("batch_name")
        tx = tx.join(F.broadcast(done), "batch_name", "left_anti")
    rows = distinct_transactions(tx, "batch_name", "CUSTOMER_ID", "TERMINAL_ID", "TX_AMOUNT")
    (rows.groupBy("batch_name").agg(
        F.count(F.lit(1)).alias("n_tx"), F.hll_sketch_agg("CUSTOMER_ID", DISTINCT_LG_K).alias("customers"),
        F.hll_sketch_agg("TERMINAL_ID", DISTINCT_LG_K).alias("terminals"),
        F.kll_sketch_agg_double("TX_AMOUNT", QUANTILE_K).alias("amounts"))
     .coalesce(1).write.mode("append").parquet(path))
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def activity_of_spans(summaries: DataFrame) -> DataFrame:
    """Payments, approximate numbers of cardholders and terminals and approximate
    quantiles of amounts for every span of weeks, from their summaries alone."""
    weeks = summaries.withColumn("start", batch_start_of(F.col("batch_name")))
    first, last = (weeks.select(F.col("batch_name").alias(f"{side}_batch"), F.col("start").alias(f"{side}_start"))
                   for side in ("from", "to"))
    # Summaries are one row a week, so all spans of them are a small table too.
    spans = F.broadcast(first).join(F.broadcast(last), F.col("from_start") <= F.col("to_start"))
    inside = weeks.join(spans, F.col("start").between(F.col("from_start"), F.col("to_start")))
    merged = inside.groupBy("from_batch", "to_batch").agg(
        F.sum("n_tx").alias("n_tx"), *[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(f"approx_{c}")
                                       for c in ("customers", "terminals")],
        F.kll_merge_agg_double("amounts", QUANTILE_K).alias("amounts"))
    has_amounts = F.kll_sketch_get_n_double("amounts") > 0
    return merged.select("from_batch", "to_batch", "n_tx", "approx_customers", "approx_terminals",
                         *[F.when(has_amounts, F.kll_sketch_get_quantile_double("amounts", F.lit(q))).alias(name)
                           for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))])


def activity_by_week_span(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Activity over every span of landed weeks. Summaries are stored under
    ``out_root/weeks``; a later run adds those of new batches."""
    out_root = out_root or new_run_dir(spark, "activity_by_week_span")
    return activity_of_spans(store_week_summaries(spark, root, f"{out_root}/weeks"))
