"""Enrichment of payments with cardholder and terminal profiles, and the
eleven-column training table.

Both joins are left joins: an unknown or null key keeps the payment with null
attributes, and a profile id landed n times multiplies the payment n times.
No broadcast is forced: the profile tables grow with the data, so AQE decides
at runtime from their measured shuffle size, and splits the partition of a hot
terminal (an online gateway can carry a tenth of all payments) when the join
stays a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.calendar import day_of_week, hour_of_day
from cardwatch.sources.tables import CUSTOMER_ATTRS, TERMINAL_ATTRS

NUMERIC_FEATURES = ["TX_AMOUNT", *CUSTOMER_ATTRS, *TERMINAL_ATTRS]
FEATURE_COLUMNS = ["TX_AMOUNT", "TX_FRAUD", *CUSTOMER_ATTRS, *TERMINAL_ATTRS, "day_of_week", "hour"]
MODEL_INPUTS = [*NUMERIC_FEATURES, "day_of_week", "hour"]


# The most rows that a task should hold in memory at once.
TASK_ROWS = 1_000_000


def in_small_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` into tasks of about ``TASK_ROWS`` rows, if there are more
    than the cluster's cores hold at that size. Spark sizes tasks by their compressed
    bytes, which says little of the memory that short rows take."""
    if df.isStreaming:
        return df
    tasks = -(-df.count() // TASK_ROWS)
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df


# The fewest rows that are worth a task of their own.
LEAST_TASK_ROWS = 10_000


def in_even_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` into tasks of even size: one for each of the cluster's
    cores, more if they would exceed ``TASK_ROWS`` rows, fewer if they would be tiny. A
    stored table is read by as few tasks as it has files, which leaves cores idle."""
    n, cores = df.count(), df.sparkSession.sparkContext.defaultParallelism
    tasks = max(-(-n // TASK_ROWS), min(cores, n // LEAST_TASK_ROWS))
    return df.repartition(tasks, *keys) if tasks > 1 else df.coalesce(cores)


def distinct_transactions(tx: DataFrame, *columns: str) -> DataFrame:
    """One row per TRANSACTION_ID; repeated landings of a payment are copies.

    With ``columns``, the rows keep only the id and these. As copies are equal in
    all columns, the rows can then be compared whole, which hashes them. Picking
    one row for each id sorts the payments as soon as a text column is kept.
    Rows compared whole are held in memory, so tasks get a bounded number of them.
    """
    if columns:
        return in_small_tasks(tx.select(*dict.fromkeys(["TRANSACTION_ID", *columns])), "TRANSACTION_ID").distinct()
    return tx.dropDuplicates(["TRANSACTION_ID"])


# Default skew handling: a key is hot if it holds more than this share of the
# rows, or more than an average shuffle task gets, if that is less. Its rows are
# spread over this many salts.
HOT_SHARE = 0.01
SALTS = 32


def hot_keys(df: DataFrame, key: str, min_share: float = HOT_SHARE) -> list:
    """Hot keys of column ``key`` (see ``hot_keys_of``)."""
    return hot_keys_of(df, [key], min_share)[key]


def hot_keys_of(df: DataFrame, keys: list[str], min_share: float = HOT_SHARE) -> dict[str, list]:
    """For each column of ``keys``, the values that hold at least ``min_share``
    of the rows of ``df``, or an average shuffle task's worth of them.

    The row total is a count of its own, so the counts of the values are only
    aggregated and filtered. At most as many values qualify as there are
    shuffle partitions (or 1 / min_share), so what reaches the driver does not
    grow with the data.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    least = min(min_share, 1 / parts) * df.count()
    pairs = F.array(*[F.struct(F.lit(k).alias("c"), F.col(k).cast("long").alias("v")) for k in keys])
    hot = (df.select(F.explode(pairs).alias("p")).groupBy("p.c", "p.v").agg(F.count(F.lit(1)).alias("n"))
           .where(F.col("v").isNotNull() & (F.col("n") >= least)).select("c", "v").collect())
    return {k: sorted(r["v"] for r in hot if r["c"] == k) for k in keys}


def salted_left_join(fact: DataFrame, dim: DataFrame, key: str, hot: list, salts: int = SALTS) -> DataFrame:
    """``salted_join`` as a left join."""
    return salted_join(fact, dim, key, hot, salts, "left")


def salted_join(fact: DataFrame, dim: DataFrame, key: str, hot: list, salts: int = SALTS,
                how: str = "left", tasks: int | None = None) -> DataFrame:
    """``fact`` joined (``how``: left, inner or left_anti) to ``dim`` on
    ``key``, with the rows of hot keys spread over ``salts`` partitions
    instead of one.

    A fact row of a hot key gets a salt from a hash of the row itself (the
    same on every retry), and the dimension rows of each hot key are
    replicated once per salt, at most len(hot) x salts x versions rows. Every
    fact row still meets exactly the dimension rows of its key, so the
    result equals the plain left join; null and unknown keys keep the row.
    With ``tasks``, that many tasks share the join, however few bytes it reads.
    """
    def dealt(df: DataFrame, *keys: str) -> DataFrame:
        return df.repartition(tasks, *keys) if tasks else df

    if not hot:
        return dealt(fact, key).join(dealt(dim, key), key, how)
    is_hot = F.col(key).isin(hot)
    salted = fact.withColumn("_salt", F.when(is_hot, F.pmod(F.xxhash64(*fact.columns), F.lit(salts)))
                             .otherwise(F.lit(0)).cast("int"))
    spread = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    copies = dim.withColumn("_salt", F.explode(spread))
    return dealt(salted, key, "_salt").join(dealt(copies, key, "_salt"), [key, "_salt"], how).drop("_salt")


def join_customers(tx: DataFrame, customers: DataFrame, hot: list = ()) -> DataFrame:
    return salted_left_join(tx, customers.select("CUSTOMER_ID", *CUSTOMER_ATTRS), "CUSTOMER_ID", list(hot))


def join_terminals(tx: DataFrame, terminals: DataFrame, hot: list = ()) -> DataFrame:
    return salted_left_join(tx, terminals.select("TERMINAL_ID", *TERMINAL_ATTRS), "TERMINAL_ID", list(hot))


def enrich(tx: DataFrame, customers: DataFrame, terminals: DataFrame, hot_customers: list = (),
           hot_terminals: list = ()) -> DataFrame:
    """Every payment with its profile attributes (left joins, see module doc).
    Hot keys given (see ``hot_keys``) are salted so that no task carries a
    whole hot terminal or cardholder when the join shuffles."""
    return join_terminals(join_customers(tx, customers, hot_customers), terminals, hot_terminals)


def add_time_features(df: DataFrame, ts: str = "TX_DATETIME") -> DataFrame:
    """Adds ``day_of_week`` (1 = Sunday ... 7) and ``hour`` (0-23)."""
    return df.withColumn("day_of_week", day_of_week(F.col(ts))).withColumn("hour", hour_of_day(F.col(ts)))


def feature_table(tx: DataFrame, customers: DataFrame, terminals: DataFrame,
                  keep_ids: bool = False, hot_customers: list = (), hot_terminals: list = (),
                  also: list[str] = ()) -> DataFrame:
    """Payments to the training table: enrich, add weekday and hour, drop ids,
    the timestamp, the time offsets and the label-leaking scenario code.

    With ``keep_ids`` the batch name and payment id are kept in front, for
    keyed splits and for writing the table partitioned by batch. ``also`` names
    further columns of ``tx`` to keep. The joins move only columns that are returned,
    and the keys, so weekday and hour are taken from the timestamp before them.
    """
    front = ["batch_name", "TRANSACTION_ID"] if keep_ids else []
    needed = [*front, *also, "CUSTOMER_ID", "TERMINAL_ID", "TX_AMOUNT", "TX_FRAUD", "day_of_week", "hour"]
    rows = enrich(add_time_features(tx).select(*dict.fromkeys(needed)), customers, terminals, hot_customers, hot_terminals)
    return rows.select(*front, *also, *FEATURE_COLUMNS)


def without_null_features(features: DataFrame) -> DataFrame:
    """Rows usable by the model: no null feature and no null label."""
    cond = F.lit(True)
    for c in [*MODEL_INPUTS, "TX_FRAUD"]:
        cond = cond & F.col(c).isNotNull()
    return features.where(cond)
