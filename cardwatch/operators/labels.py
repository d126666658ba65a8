"""Fraud labelling rules of the payment simulator, as joins and windows.

Rule 1 flags an amount strictly above a limit (220). Rule 2 draws two
compromised terminals a day; their payments in the 28 days after the draw are
fraud. Rule 3 draws three compromised cardholders a day; a third of their
payments in the next 14 days, pooled over the day's three, are fraud and their
amount is multiplied by five for every time they were picked. Later rules win
the scenario code (3 > 2 > 1 > 0); rule 1 sees the amount before inflation.

Draws use ``keyed_uniform`` on the window date and the key, so they do not
depend on partitioning. Windows open on every day of a week but its last
observed day; a week's days are ``TX_TIME_DAYS`` and a week starts on the
first start plus a multiple of seven days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.calendar import week_start
from cardwatch.functions.keyed import keyed_uniform
from cardwatch.session import shared_dir

AMOUNT_LIMIT = 220.0
TERMINAL_WINDOW_DAYS = 28
CUSTOMER_WINDOW_DAYS = 14
TERMINALS_PER_DAY = 2
CUSTOMERS_PER_DAY = 3
INFLATION_FACTOR = 5.0


def label_amount_threshold(tx: DataFrame, limit: float = AMOUNT_LIMIT) -> DataFrame:
    """``amount_fraud`` = 1 when TX_AMOUNT > limit, else 0 (null amount: 0)."""
    flag = F.when(F.col("TX_AMOUNT") > F.lit(limit), 1).otherwise(0).cast("int")
    return tx.select("TRANSACTION_ID", "batch_name", flag.alias("amount_fraud"))


def with_week(tx: DataFrame) -> DataFrame:
    """Adds ``week_start`` (event week) and ``day`` (TX_TIME_DAYS)."""
    return (tx.withColumn("week_start", week_start(F.col("TX_DATETIME")))
            .withColumn("day", F.col("TX_TIME_DAYS")))


def window_slots(tx_weeks: DataFrame) -> DataFrame:
    """(week_start, window_day) for every week with rows and every day from 0
    to its largest day - 1."""
    weeks = tx_weeks.groupBy("week_start").agg(F.max("day").alias("max_day")).where(F.col("max_day") > 0)
    return weeks.select("week_start", F.explode(F.sequence(F.lit(0), F.col("max_day") - 1)).alias("window_day"))


def draw_keys(keys: DataFrame, key: str, slots: DataFrame, n: int, salt: str, kind: str) -> DataFrame:
    """For each slot, the ``n`` distinct keys with the lowest
    ``keyed_uniform(salt, date, key)``, ties by lower key.

    Every key is expanded to every slot (the draw needs each key's value on
    each date). The slots are a calendar: one value, found once and handed to
    the expansion as a scalar subquery. ``dense_rank`` filtered right after the
    window lets Spark cut each map partition to its best ``n`` per slot before
    the shuffle, so no task ever holds a whole slot. Repeated ids share a rank
    and collapse.
    """
    dates = slots.agg(F.collect_list(F.struct("week_start", "window_day"))).scalar()
    exp = (keys.select(F.col(key).alias("key_id")).where(F.col("key_id").isNotNull())
           .select("key_id", F.explode(dates).alias("s"))
           .select("s.week_start", "s.window_day", "key_id"))
    draw = keyed_uniform(F.lit(salt), F.date_add("week_start", "window_day"), F.col("key_id"))
    w = Window.partitionBy("week_start", "window_day").orderBy("u", "key_id")
    ranked = (exp.withColumn("u", draw).withColumn("rank", F.dense_rank().over(w))
              .where(F.col("rank") <= n))
    return (ranked.select("week_start", "window_day", F.lit(kind).alias("kind"),
                          F.col("rank").cast("int").alias("rank"), "key_id")
            .dropDuplicates(["week_start", "window_day", "kind", "rank"]))


def daily_compromise_draws(tx: DataFrame, terminals: DataFrame, customers: DataFrame,
                           n_terminals: int = TERMINALS_PER_DAY,
                           n_customers: int = CUSTOMERS_PER_DAY) -> DataFrame:
    """Terminal and cardholder draws for every window date of every week."""
    slots = window_slots(with_week(tx))
    t = draw_keys(terminals, "TERMINAL_ID", slots, n_terminals, "terminal_window", "terminal")
    c = draw_keys(customers, "CUSTOMER_ID", slots, n_customers, "customer_window", "customer")
    return t.unionByName(c)


def _windows(draws: DataFrame, kind: str) -> DataFrame:
    """The draws of one kind. There are n for each window date of the calendar,
    however many payments there are, so they are broadcast."""
    return F.broadcast(draws.where(F.col("kind") == kind))


def with_terminal_flag(txd: DataFrame, draws: DataFrame, days: int = TERMINAL_WINDOW_DAYS) -> DataFrame:
    """``txd`` with its event week, day and ``terminal_fraud``: some terminal
    window of its week for its terminal has window_day <= day < window_day + days.

    The windows are gathered per (week, terminal) first, so each payment
    meets at most one row and is never duplicated.
    """
    wins = F.broadcast(_windows(draws, "terminal")
                       .groupBy("week_start", F.col("key_id").alias("TERMINAL_ID"))
                       .agg(F.collect_set("window_day").alias("window_days")))
    rows = with_week(txd).join(wins, ["week_start", "TERMINAL_ID"], "left")
    hit = F.exists(F.coalesce("window_days", F.array().cast("array<int>")),
                   lambda wd: (wd <= F.col("day")) & (F.col("day") < wd + F.lit(days)))
    return rows.withColumn("terminal_fraud", F.when(hit, 1).otherwise(0).cast("int")).drop("window_days")


def compromised_terminal_flags(txd: DataFrame, draws: DataFrame,
                               days: int = TERMINAL_WINDOW_DAYS) -> DataFrame:
    """``terminal_fraud`` per distinct payment (see ``with_terminal_flag``)."""
    return with_terminal_flag(txd, draws, days).select("TRANSACTION_ID", "week_start", "terminal_fraud")


def compromised_customer_matches(tx: DataFrame, draws: DataFrame,
                                 days: int = CUSTOMER_WINDOW_DAYS) -> DataFrame:
    """One row per (cardholder window, payment of that cardholder in the same
    week with window_day <= day < window_day + days).

    ``tx`` may hold repeated rows: the payments meet the broadcast windows in
    a map-side join and only the matched rows are de-duplicated, so the full
    payment table is not shuffled here.
    """
    wins = (_windows(draws, "customer")
            .select("week_start", "window_day", F.col("key_id").alias("CUSTOMER_ID")))
    rows = with_week(tx).select("week_start", "CUSTOMER_ID", "day", "TRANSACTION_ID")
    cond = ((rows["week_start"] == wins["week_start"]) & (rows["CUSTOMER_ID"] == wins["CUSTOMER_ID"])
            & (wins["window_day"] <= rows["day"]) & (rows["day"] < wins["window_day"] + F.lit(days)))
    return (rows.join(wins, cond).select(wins["week_start"], wins["window_day"], rows["TRANSACTION_ID"])
            .dropDuplicates())


def lowest_fraction(rows: DataFrame, group: list[str], draw, tiebreak: str, denominator: int = 3,
                    buckets: int = 1 << 16) -> DataFrame:
    """Exactly floor(n / denominator) rows of each group, those with the
    lowest ``draw`` (ties by ``tiebreak``), without sorting a whole group.

    The draw is uniform in (0, 1), so a histogram of ``buckets`` equal slices
    per group (a hash aggregate, combined map-side) locates the slice where
    the lowest k rows end: rows in lower slices are taken whole, and only the
    rows of that one slice, about n / buckets of the group, are ranked. A
    group holding a third of all rows is therefore never sorted in one task.
    """
    cand = rows.withColumn("_u", draw).withColumn("_b", F.floor(F.col("_u") * F.lit(buckets)).cast("long"))
    # The candidates are read three times below (histogram, rows below the
    # edge, rows at the edge); store them once in the shared checkpoint folder
    # instead of deriving them from the payments three times.
    shared_dir(rows.sparkSession)
    cand = cand.checkpoint()
    hist = cand.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    hist = (hist.withColumn("_cum", F.sum("_c").over(upto))
            .withColumn("_k", F.floor(F.sum("_c").over(Window.partitionBy(*group)) / F.lit(denominator))))
    cut = (hist.where((F.col("_cum") - F.col("_c") < F.col("_k")) & (F.col("_k") <= F.col("_cum")))
           .select(*group, F.col("_b").alias("_edge"), (F.col("_k") - F.col("_cum") + F.col("_c")).alias("_r")))
    marked = cand.join(cut, group)
    below = marked.where(F.col("_b") < F.col("_edge"))
    order = Window.partitionBy(*group).orderBy("_u", tiebreak)
    at_edge = (marked.where(F.col("_b") == F.col("_edge"))
               .withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= F.col("_r")).drop("_rn"))
    return below.unionByName(at_edge).drop("_u", "_b", "_edge", "_r")


def one_third_pick_sample(matches: DataFrame, denominator: int = 3, salt: str = "pick") -> DataFrame:
    """Exactly floor(n / denominator) candidates of each (week, window day),
    without replacement: the lowest ``keyed_uniform(salt, date, id)``, ties by
    lower id."""
    draw = keyed_uniform(F.lit(salt), F.date_add("week_start", "window_day"), F.col("TRANSACTION_ID"))
    picked = lowest_fraction(matches, ["week_start", "window_day"], draw, "TRANSACTION_ID", denominator)
    return picked.select("week_start", "window_day", "TRANSACTION_ID")


def pick_counts(sample: DataFrame) -> DataFrame:
    return sample.groupBy("TRANSACTION_ID").agg(F.count(F.lit(1)).cast("int").alias("picks"))


def inflate_amounts(txd: DataFrame, picks: DataFrame, factor: float = INFLATION_FACTOR) -> DataFrame:
    """TX_AMOUNT x factor^picks per distinct payment; not rounded again."""
    rows = txd.select("TRANSACTION_ID", "TX_AMOUNT").join(picks, "TRANSACTION_ID", "left")
    n = F.coalesce("picks", F.lit(0)).cast("int")
    return rows.select("TRANSACTION_ID", n.alias("picks"),
                       (F.col("TX_AMOUNT") * F.pow(F.lit(factor), n)).alias("TX_AMOUNT"))


def rule_flags(tx: DataFrame, terminals: DataFrame, customers: DataFrame,
               limit: float = AMOUNT_LIMIT) -> DataFrame:
    """Per distinct payment: week_start, the given amount, ``rule1``,
    ``terminal_fraud`` and ``picks`` - everything the three rules decide on.

    ``tx`` may hold repeated rows. The payment table is de-duplicated
    (shuffled) once; the window dates and the rule-3 candidates come from
    map-side passes over the raw rows.
    """
    # The draws feed two rules; they are small (five rows per window date)
    # but every profile key is hashed for every date, so they are computed once.
    shared_dir(tx.sparkSession)
    draws = daily_compromise_draws(tx, terminals, customers).checkpoint()
    picks = pick_counts(one_third_pick_sample(compromised_customer_matches(tx, draws)))
    flagged = with_terminal_flag(tx.dropDuplicates(["TRANSACTION_ID"]), draws)
    return (flagged.join(picks, "TRANSACTION_ID", "left")
            .select("TRANSACTION_ID", "week_start", "TX_AMOUNT",
                    F.coalesce(F.col("TX_AMOUNT") > F.lit(limit), F.lit(False)).alias("rule1"),
                    "terminal_fraud",
                    F.coalesce("picks", F.lit(0)).cast("int").alias("picks")))


def label_frauds(flags: DataFrame, factor: float = INFLATION_FACTOR) -> DataFrame:
    """Scenario 3 when picked, else 2 when at a compromised terminal, else 1
    above the limit, else 0; TX_AMOUNT inflated by the picks."""
    scenario = (F.when(F.col("picks") > 0, 3).when(F.col("terminal_fraud") == 1, 2)
                .when(F.col("rule1"), 1).otherwise(0)).cast("int")
    return flags.select(
        "TRANSACTION_ID", "week_start",
        (F.col("TX_AMOUNT") * F.pow(F.lit(factor), F.col("picks"))).alias("TX_AMOUNT"),
        F.when(scenario > 0, 1).otherwise(0).cast("int").alias("TX_FRAUD"),
        scenario.alias("TX_FRAUD_SCENARIO"))


def scenario_counts(flags: DataFrame) -> DataFrame:
    """Per week: rows, and the frauds each rule adds in rule order (a row
    counts for the first rule that flags it)."""
    r1 = F.col("rule1")
    r2 = (F.col("terminal_fraud") == 1) & ~r1
    r3 = (F.col("picks") > 0) & ~r1 & (F.col("terminal_fraud") != 1)
    return flags.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(r1).alias("n_rule1"),
        F.count_if(r2).alias("n_rule2"),
        F.count_if(r3).alias("n_rule3"))
