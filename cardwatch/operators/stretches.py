"""The stretch of a terminal's payments with the greatest excess of frauds.

With frauds as 1 and other payments as -1, a stretch's excess is the running total at
its end minus the total before its start. So for each end the best start is where the
total was lowest until then. Both running values are worked out in ranges of the
payments and carried over from one range to the next, so a terminal with any share of
all payments is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.metrics import RANGE_ROWS, in_ranges


def greatest_excess(rows: DataFrame, group: str, order: list[str], hit: str, range_rows: int = RANGE_ROWS) -> DataFrame:
    """For each ``group`` with a hit, its stretch of consecutive rows with the
    greatest excess of hits over other rows: ``first`` and ``last`` (structs of the
    columns ``order``, which must make the order total), ``n`` and ``n_hit``. Ties go
    to the earliest start, then to the earliest end."""
    keyed = rows.select(group, F.struct(*order).alias("_at"), F.when(F.col(hit), 1).otherwise(-1).cast("long").alias("_v"))
    placed = in_ranges(keyed, [group], "_at", range_rows)
    inside = Window.partitionBy(group, "_range").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy(group, "_range").agg(F.sum("_v").alias("_sum"), F.count(F.lit(1)).alias("_rows"))
    carried = sums.select(group, "_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before")
                                             for c in ("_sum", "_rows")])
    total = placed.join(carried, [group, "_range"]).select(
        group, "_range", "_at", "_v", (F.sum("_v").over(inside) + F.col("_sum_before")).alias("_total"),
        (F.count(F.lit(1)).over(inside) + F.col("_rows_before")).alias("_place"))
    # The total before a row, where that row is and its place: lowest total first, then earliest row.
    start = F.struct((F.col("_total") - F.col("_v")).alias("total"), F.col("_at").alias("at"), F.col("_place").alias("place"))
    lowest = total.groupBy(group, "_range").agg(F.min(start).alias("_low"))
    lowest = lowest.select(group, "_range", F.min("_low").over(before).alias("_low_before"))
    best = total.withColumn("_low", F.min(start).over(inside)).join(lowest, [group, "_range"]).withColumn(
        "_start", F.least("_low", F.coalesce("_low_before", "_low")))
    found = best.where("_v = 1").groupBy(group).agg(F.min(F.struct(
        (F.col("_start.total") - F.col("_total")).alias("short"), F.col("_start.at").alias("first"),
        F.col("_at").alias("last"), (F.col("_place") - F.col("_start.place") + 1).alias("n"))).alias("s"))
    return found.select(group, "s.first", "s.last", "s.n", F.expr("cast((s.n - s.short) / 2 as long)").alias("n_hit"))
