"""Data-quality checks on landed payments and profiles: quarantine reasons,
unknown keys, conflicting profile versions and a per-batch dirt report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.batches import late_flags
from cardwatch.operators.enrich import salted_join

QUARANTINE_REASONS = ["null_amount", "null_terminal", "negative_amount", "unknown_customer",
                      "unknown_terminal", "bad_label"]


def known_ids(profiles: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct ids of a profile table with a true ``flag`` column."""
    return profiles.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def bad_label(fraud: str = "TX_FRAUD", scenario: str = "TX_FRAUD_SCENARIO"):
    f, s = F.col(fraud), F.col(scenario)
    return (f.isNull() | s.isNull() | ~f.isin(0, 1) | ~s.between(0, 3)
            | ((f == 0) & (s > 0)) | ((f == 1) & (s == 0)))


def with_key_checks(txd: DataFrame, customers: DataFrame, terminals: DataFrame, hot_customers: list = (),
                    hot_terminals: list = ()) -> DataFrame:
    """Adds ``known_customer`` and ``known_terminal`` (false when absent).
    Hot keys given are salted in the joins (see ``salted_join``)."""
    rows = salted_join(txd, known_ids(customers, "CUSTOMER_ID", "known_customer"), "CUSTOMER_ID",
                       list(hot_customers))
    rows = salted_join(rows, known_ids(terminals, "TERMINAL_ID", "known_terminal"), "TERMINAL_ID",
                       list(hot_terminals))
    return (rows.withColumn("known_customer", F.coalesce("known_customer", F.lit(False)))
            .withColumn("known_terminal", F.coalesce("known_terminal", F.lit(False))))


def quarantine_reason(checked: DataFrame) -> DataFrame:
    """Adds ``reason``: the first failing check in QUARANTINE_REASONS order,
    null for clean rows."""
    reason = (F.when(F.col("TX_AMOUNT").isNull(), "null_amount")
              .when(F.col("TERMINAL_ID").isNull(), "null_terminal")
              .when(F.col("TX_AMOUNT") < 0, "negative_amount")
              .when(~F.col("known_customer"), "unknown_customer")
              .when(~F.col("known_terminal"), "unknown_terminal")
              .when(bad_label(), "bad_label"))
    return checked.withColumn("reason", reason)


def orphan_keys(tx: DataFrame, customers: DataFrame, terminals: DataFrame, hot_customers: list = (),
                hot_terminals: list = ()) -> DataFrame:
    """Cardholder and terminal ids used by payments but in no profile row.
    Hot keys given are salted in the anti joins (see ``salted_join``).

    ``tx`` may hold repeated rows: unknown keys are rare, so the payments are
    anti-joined first and only the surviving rows are de-duplicated.
    """
    cols = ["TRANSACTION_ID", "CUSTOMER_ID", "TERMINAL_ID", "TX_DATETIME"]
    cust = (salted_join(tx.select(*cols), known_ids(customers, "CUSTOMER_ID", "k"), "CUSTOMER_ID",
                        list(hot_customers), how="left_anti")
            .dropDuplicates(["TRANSACTION_ID"])
            .groupBy(F.col("CUSTOMER_ID").alias("key_id"))
            .agg(F.count(F.lit(1)).alias("n_tx"), F.min("TX_DATETIME").alias("first_seen"))
            .select(F.lit("customer").alias("kind"), "key_id", "n_tx", "first_seen"))
    term = (salted_join(tx.select(*cols).where(F.col("TERMINAL_ID").isNotNull()),
                        known_ids(terminals, "TERMINAL_ID", "k"), "TERMINAL_ID", list(hot_terminals),
                        how="left_anti")
            .dropDuplicates(["TRANSACTION_ID"])
            .groupBy(F.col("TERMINAL_ID").alias("key_id"))
            .agg(F.count(F.lit(1)).alias("n_tx"), F.min("TX_DATETIME").alias("first_seen"))
            .select(F.lit("terminal").alias("kind"), "key_id", "n_tx", "first_seen"))
    return cust.unionByName(term)


def _versions(profiles: DataFrame, key: str, kind: str) -> DataFrame:
    versions = profiles.where(F.col(key).isNotNull()).groupBy(*profiles.columns).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy(F.col(key).alias("key_id"))
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_rows") > 1)
            .select(F.lit(kind).alias("kind"), "key_id", "n_rows", "n_versions"))


def conflicting_profile_keys(customers: DataFrame, terminals: DataFrame) -> DataFrame:
    """Profile ids landed more than once, with their count of distinct rows
    (nulls equal)."""
    return _versions(customers, "CUSTOMER_ID", "customer").unionByName(
        _versions(terminals, "TERMINAL_ID", "terminal"))


def transaction_quality_report(tx: DataFrame, customers: DataFrame, terminals: DataFrame, hot_customers: list = (),
                               hot_terminals: list = ()) -> DataFrame:
    """Per landed batch: rows, distinct payments, repeats, and counts over
    distinct payments of late rows, null amounts and terminals, unknown keys.

    One aggregate on the payment id both collapses copies and counts them, so
    the payment table is scanned and shuffled once.
    """
    cols = [c for c in tx.columns if c != "TRANSACTION_ID"]
    per_tx = tx.groupBy("TRANSACTION_ID").agg(F.count(F.lit(1)).alias("copies"),
                                              *[F.first(c).alias(c) for c in cols])
    checked = late_flags(with_key_checks(per_tx, customers, terminals, hot_customers, hot_terminals))
    per = checked.groupBy("batch_name").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(F.col("is_late")).alias("n_late"),
        F.count_if(F.col("TX_AMOUNT").isNull()).alias("n_null_amount"),
        F.count_if(F.col("TERMINAL_ID").isNull()).alias("n_null_terminal"),
        F.count_if(~F.col("known_customer")).alias("n_unknown_customer"),
        F.count_if(F.col("TERMINAL_ID").isNotNull() & ~F.col("known_terminal")).alias("n_unknown_terminal"))
    return per.select("batch_name", "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
                      "n_late", "n_null_amount", "n_null_terminal", "n_unknown_customer", "n_unknown_terminal")
