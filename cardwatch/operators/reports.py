"""Monitoring reports over distinct payments: per terminal, per cardholder,
per day, per batch and per hour of the week.

All are hash aggregates with map-side partial aggregation, so a hot terminal
or cardholder is reduced to one partial row per map task before the shuffle.
Shares divide by totals taken from the same aggregate (a window over its few
rows per batch, or a one-row sum attached by a broadcast), so the payments
are de-duplicated once per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.calendar import day_of_week, hour_of_day
from cardwatch.operators.enrich import salted_join


def attach_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach a one-row aggregate to every row of ``df``: an equi-join on a
    constant key with the one-row side broadcast (its size is one row)."""
    return df.withColumn("_k", F.lit(1)).join(F.broadcast(total.withColumn("_k", F.lit(1))), "_k").drop("_k")


def terminal_fraud_summary(txd: DataFrame) -> DataFrame:
    return (txd.where(F.col("TERMINAL_ID").isNotNull()).groupBy("TERMINAL_ID").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.count_if(F.col("TX_FRAUD") == 1).alias("n_fraud"),
        F.countDistinct("CUSTOMER_ID").alias("n_customers"),
        F.sum("TX_AMOUNT").alias("amount_sum"),
        F.min("TX_DATETIME").alias("first_seen"),
        F.max("TX_DATETIME").alias("last_seen")))


def customer_fraud_summary(txd: DataFrame, customers: DataFrame) -> DataFrame:
    """Per cardholder counts and observed mean spend beside the profile mean
    (null when the id's profile rows disagree)."""
    obs = txd.groupBy("CUSTOMER_ID").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.count_if(F.col("TX_FRAUD") == 1).alias("n_fraud"),
        F.countDistinct("TERMINAL_ID").alias("n_terminals"),
        F.avg("TX_AMOUNT").alias("observed_mean"))
    prof = (customers.where(F.col("CUSTOMER_ID").isNotNull()).groupBy("CUSTOMER_ID")
            .agg(F.min("mean_amount").alias("lo"), F.max("mean_amount").alias("hi"))
            .select("CUSTOMER_ID",
                    F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("profile_mean"),
                    F.lit(True).alias("known")))
    return (obs.join(prof, "CUSTOMER_ID", "left")
            .select("CUSTOMER_ID", "n_tx", "n_fraud", "n_terminals", "observed_mean", "profile_mean",
                    F.coalesce("known", F.lit(False)).alias("known")))


def top_terminals_by_volume(txd: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest terminals of each batch; ties by lower id.

    One aggregate per (batch, terminal), null terminals included, gives the
    counts, and their sums the batch totals: one row for each batch. Spark cuts
    each partition to its best ``k`` before the ranks meet.
    """
    per = txd.groupBy("batch_name", "TERMINAL_ID").agg(F.count(F.lit(1)).alias("n_tx"))
    totals = per.groupBy("batch_name").agg(F.sum("n_tx").alias("batch_total"))
    w = Window.partitionBy("batch_name").orderBy(F.desc("n_tx"), F.asc("TERMINAL_ID"))
    top = (per.where(F.col("TERMINAL_ID").isNotNull())
           .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))
    return top.join(totals, "batch_name").select("batch_name", F.col("rank").cast("int").alias("rank"), "TERMINAL_ID", "n_tx",
                      (F.col("n_tx") / F.col("batch_total")).alias("share"))


def customer_daily_spend(txd: DataFrame) -> DataFrame:
    return (txd.groupBy("CUSTOMER_ID", F.to_date("TX_DATETIME").alias("tx_date")).agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.sum("TX_AMOUNT").alias("amount_sum"),
        F.count_if(F.col("TX_FRAUD") == 1).alias("n_fraud")))


def amount_outliers(tx: DataFrame, customers: DataFrame, k: float = 3.0, hot_customers: list = ()) -> DataFrame:
    """Payments with z = (amount - mean) / std above ``k`` against a profile
    with a single (mean, std) version, std > 0. Hot cardholders given are
    salted in the join (see ``salted_join``).

    ``tx`` may hold repeated rows: outliers are rare, so the rows are joined
    and filtered first and only the survivors are de-duplicated.
    """
    prof = (customers.where(F.col("CUSTOMER_ID").isNotNull())
            .select("CUSTOMER_ID", "mean_amount", "std_amount").distinct().groupBy("CUSTOMER_ID")
            .agg(F.count(F.lit(1)).alias("n"), F.first("mean_amount").alias("m"), F.first("std_amount").alias("s"))
            .where(F.col("n") == 1)
            .where(F.col("m").isNotNull() & F.col("s").isNotNull() & (F.col("s") > 0)))
    rows = salted_join(tx.where(F.col("TX_AMOUNT").isNotNull())
                       .select("TRANSACTION_ID", "CUSTOMER_ID", "TX_AMOUNT", "TX_FRAUD"),
                       prof, "CUSTOMER_ID", list(hot_customers), how="inner")
    z = (F.col("TX_AMOUNT") - F.col("m")) / F.col("s")
    return (rows.select("TRANSACTION_ID", "CUSTOMER_ID", "TX_AMOUNT", z.alias("z"), "TX_FRAUD")
            .where(F.col("z") > F.lit(k)).dropDuplicates(["TRANSACTION_ID"]))


def scenario_mix_by_batch(txd: DataFrame) -> DataFrame:
    """Payments, money and share per batch and carried scenario; batch totals
    from the same aggregate through a window over its few rows per batch."""
    per = txd.groupBy("batch_name", "TX_FRAUD_SCENARIO").agg(
        F.count(F.lit(1)).alias("n_tx"), F.sum("TX_AMOUNT").alias("amount_sum"))
    return per.select("batch_name", "TX_FRAUD_SCENARIO", "n_tx", "amount_sum",
                      (F.col("n_tx") / F.sum("n_tx").over(Window.partitionBy("batch_name"))).alias("share"))


def fraud_rate_by_hour_weekday(txd: DataFrame) -> DataFrame:
    return (txd.groupBy(day_of_week(F.col("TX_DATETIME")).alias("day_of_week"),
                        hour_of_day(F.col("TX_DATETIME")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_tx"), F.count_if(F.col("TX_FRAUD") == 1).alias("n_fraud"))
            .withColumn("fraud_rate", F.col("n_fraud") / F.col("n_tx")))


def hot_terminal_share(txd: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Terminals carrying at least ``min_share`` of all distinct payments.
    The total (null terminals included) is a one-row aggregate attached by a
    broadcast."""
    per = (txd.where(F.col("TERMINAL_ID").isNotNull()).groupBy("TERMINAL_ID")
           .agg(F.count(F.lit(1)).alias("n_tx"), F.countDistinct("batch_name").alias("n_batches")))
    total = txd.agg(F.count(F.lit(1)).alias("total"))
    return (attach_total(per, total)
            .select("TERMINAL_ID", "n_tx", (F.col("n_tx") / F.col("total")).alias("share"), "n_batches")
            .where(F.col("share") >= F.lit(min_share)))


def approx_amount_quantiles(txd: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 of amounts per batch from a mergeable quantile
    sketch (rank error about n / accuracy); exact row counts."""
    q = F.percentile_approx("TX_AMOUNT", [0.5, 0.9, 0.99], accuracy)
    return (txd.where(F.col("TX_AMOUNT").isNotNull()).groupBy("batch_name")
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
            .select("batch_name", "n_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_distinct_customers_per_terminal(tx: DataFrame) -> DataFrame:
    """Payment rows and distinct cardholders per terminal.

    The count is exact, planned as two aggregations: distinct (terminal,
    cardholder) pairs, combined map-side and shuffled on the pair, then a
    count per terminal. A HyperLogLog++ sketch was the first choice, but its
    registers collide on small groups (15 cardholders estimated as 14 is
    already a 7 % error), and a sketch precise enough costs about 12 KB per
    terminal per task, more than the distinct pairs it replaces.
    """
    return (tx.where(F.col("TERMINAL_ID").isNotNull()).groupBy("TERMINAL_ID")
            .agg(F.count(F.lit(1)).alias("n_tx"),
                 F.countDistinct("CUSTOMER_ID").alias("approx_customers")))
