"""The weekly batch calendar applied to payments and landing notices: event
weeks, late-landed rows, observed spans, chronological renumbering, complete
batches and where the schedule resumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.calendar import (BATCH_DAYS, FIRST_START, batch_name_of, batch_start_of,
                                          span_name, week_start)
from cardwatch.session import shared_dir

LANDED_FILES = ["transactions.csv", "customers.csv", "terminals.csv"]


def with_event_week(tx: DataFrame, start: str = FIRST_START, days: int = BATCH_DAYS) -> DataFrame:
    """Adds ``week_start``, ``next_start`` and ``event_batch`` of each row's
    event time."""
    ws = week_start(F.col("TX_DATETIME"), start, days)
    return (tx.withColumn("week_start", ws)
            .withColumn("next_start", F.date_add(F.col("week_start"), days))
            .withColumn("event_batch", batch_name_of(F.col("week_start"), days)))


def assign_weekly_batches(txd: DataFrame, start: str = FIRST_START, days: int = BATCH_DAYS) -> DataFrame:
    return with_event_week(txd, start, days).select("TRANSACTION_ID", "week_start", "next_start", "event_batch")


def late_flags(tx: DataFrame) -> DataFrame:
    """Adds ``event_batch``, ``landed_start`` and ``is_late``: the event week's
    name differs from the landed batch and starts before that batch."""
    rows = with_event_week(tx).withColumn("landed_start", batch_start_of(F.col("batch_name")))
    late = (F.col("event_batch") != F.col("batch_name")) & (F.col("week_start") < F.col("landed_start"))
    return rows.withColumn("is_late", F.coalesce(late, F.lit(False)))


def late_transaction_report(txd: DataFrame) -> DataFrame:
    days_late = F.datediff(F.col("landed_start"), F.to_date("TX_DATETIME"))
    return (late_flags(txd).groupBy("batch_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("is_late")).alias("n_late"),
        F.coalesce(F.max(F.when(F.col("is_late"), days_late)), F.lit(0)).cast("int").alias("max_days_late")))


def reassign_late_transactions(txd: DataFrame) -> DataFrame:
    """Each payment's landed batch beside the batch of the week it happened in."""
    rows = with_event_week(txd)
    return rows.select("TRANSACTION_ID", F.col("batch_name").alias("landed_batch"), "event_batch",
                       (F.col("event_batch") != F.col("batch_name")).alias("is_late"))


def batch_span_name(txd: DataFrame) -> DataFrame:
    """First and last observed date per landed batch and the name they form."""
    d = F.to_date("TX_DATETIME")
    per = txd.groupBy("batch_name").agg(F.min(d).alias("first_date"), F.max(d).alias("last_date"),
                                        F.count(F.lit(1)).alias("n_rows"))
    return per.select("batch_name", "first_date", "last_date",
                      span_name(F.col("first_date"), F.col("last_date")).alias("span_name"), "n_rows")


def timestamp_offset_check(txd: DataFrame) -> DataFrame:
    """Rebuilds the time from the landed batch's start and the second offset."""
    start = batch_start_of(F.col("batch_name")).cast("timestamp_ntz")
    rebuilt = F.timestamp_add("SECOND", F.col("TX_TIME_SECONDS"), start)
    day_ok = F.floor(F.col("TX_TIME_SECONDS") / F.lit(86400)) == F.col("TX_TIME_DAYS")
    return txd.select("TRANSACTION_ID", "batch_name", rebuilt.alias("rebuilt"),
                      F.coalesce(rebuilt == F.col("TX_DATETIME"), F.lit(False)).alias("matches"),
                      F.coalesce(day_ok, F.lit(False)).alias("day_ok"))


# Dense numbering: rows aimed at in each range of the sort order.
RANK_RANGE_ROWS = 1_000_000


def dense_ranks(rows: DataFrame, group: str, order: list[str], sample_from: DataFrame | None = None,
                range_rows: int = RANK_RANGE_ROWS) -> DataFrame:
    """Adds ``new_id``: 0..n-1 within each ``group`` in ``order`` (which must
    make the order total), computed without one task per group.

    Rows are dealt into ranges of the full sort key (group, *order), sorted
    inside each range and stored once, with their place in it. A burst of rows
    at one instant is split by the tiebreak too. The stored places become ids by
    adding the counts of the group's earlier ranges, a table of about one row
    for each range. Each row costs the same however many ranges there are.

    ``sample_from`` (default ``rows``) supplies the row count that the number
    of ranges follows; pass the cheaper raw input when ``rows`` is itself the
    result of a shuffle.
    """
    n_ranges = max(1, -(-(sample_from if sample_from is not None else rows).count() // range_rows))
    keys = [group, *order]
    shared_dir(rows.sparkSession)
    # The number of a row holds its partition above 33 bits for its place there.
    placed = (rows.repartitionByRange(n_ranges, *keys).sortWithinPartitions(*keys)
              .withColumn("_place", F.monotonically_increasing_id())
              .withColumn("_range", F.shiftright("_place", 33)).checkpoint())
    counts = placed.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col(group).alias("_group"), F.col("_range").alias("_in"),
                            (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_offset"))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_in"))
    return (placed.join(F.broadcast(offsets), same)
            .withColumn("new_id", (F.col("_offset") + F.col("_place")).cast("long"))
            .drop("_place", "_range", "_group", "_in", "_offset"))


def number_chronologically(rows: DataFrame, tiebreak: list[str], start: str = FIRST_START,
                           days: int = BATCH_DAYS, sample_from: DataFrame | None = None) -> DataFrame:
    """Adds ``week_start`` and ``new_id``: dense ids 0..n-1 per ``days``-long
    batch in (TX_DATETIME, *tiebreak) order; ``tiebreak`` must make the order
    total. See ``dense_ranks``."""
    def weeks(df: DataFrame) -> DataFrame:
        return df.withColumn("week_start", week_start(F.col("TX_DATETIME"), start, days))
    src = weeks(sample_from) if sample_from is not None else None
    return dense_ranks(weeks(rows), "week_start", ["TX_DATETIME", *tiebreak], src)


def chronological_ids(txd: DataFrame, start: str = FIRST_START, days: int = BATCH_DAYS,
                      sample_from: DataFrame | None = None) -> DataFrame:
    """Dense ids 0..n-1 per event week in (TX_DATETIME, TRANSACTION_ID) order.
    ``sample_from`` may be the raw payments that ``txd`` de-duplicates."""
    rows = txd.select("TRANSACTION_ID", "TX_DATETIME")
    src = sample_from.select("TRANSACTION_ID", "TX_DATETIME") if sample_from is not None else None
    return number_chronologically(rows, ["TRANSACTION_ID"], start, days, src).select(
        "TRANSACTION_ID", "week_start", "new_id")


def complete_batches(landings: DataFrame, files: list[str] = LANDED_FILES) -> DataFrame:
    """Batches with a notice for each of ``files``; completion time is the
    latest of the files' first arrivals."""
    per_file = (landings.where(F.col("file_name").isin(*files))
                .groupBy("batch_name", "file_name")
                .agg(F.min("landed_at").alias("first_at"), F.count(F.lit(1)).alias("n")))
    per_batch = (per_file.groupBy("batch_name")
                 .agg(F.count(F.lit(1)).alias("n_files"), F.max("first_at").alias("completed_at"),
                      F.max("n").alias("max_n"))
                 .where(F.col("n_files") == len(files)))
    notices = landings.groupBy("batch_name").agg(F.count(F.lit(1)).alias("n_notices"))
    return (per_batch.join(notices, "batch_name")
            .select("batch_name", "completed_at", "n_notices", (F.col("max_n") > 1).alias("relanded")))


def next_batch_cursor(landings: DataFrame, first_start: str = FIRST_START, days: int = BATCH_DAYS) -> DataFrame:
    """One row: the latest complete batch, the next start date, and how many
    incomplete batches start on or after it."""
    done = complete_batches(landings).select("batch_name", F.lit(True).alias("complete"))
    batches = (landings.select("batch_name").distinct()
               .join(done, "batch_name", "left")
               .withColumn("start", batch_start_of(F.col("batch_name")))
               .withColumn("complete", F.coalesce("complete", F.lit(False))))
    last = batches.where("complete").agg(F.max_by("batch_name", "start").alias("last_complete_batch"),
                                         F.max("start").alias("last_start"))
    next_start = F.coalesce(F.date_add("last_start", days), F.lit(first_start).cast("date"))
    cursor = last.select("last_complete_batch", next_start.alias("next_start"))
    pending = (batches.where(~F.col("complete")).select("start")
               .withColumn("_k", F.lit(1)))
    return (cursor.withColumn("_k", F.lit(1)).join(pending, "_k", "left")
            .groupBy("last_complete_batch", "next_start")
            .agg(F.count_if(F.col("start") >= F.col("next_start")).alias("pending_batches")))
