"""Precision-recall metrics computed as grouped aggregates.

``hard_pr_area`` is the area Spark ML's BinaryClassificationEvaluator reports
for a 0/1 score: with one threshold the curve is (0, P) -> (R, P) -> (1, pi),
so the area is ``R*P + (1-R)*(P+pi)/2`` from four counts per group. It is one
aggregation, so any number of groups (batches, runs) cost one pass.

``score_pr_area`` handles a continuous score with every distinct score as a
threshold. Its running counts are made over ranges of scores, so a group may
have any number of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import shared_dir

# Rows aimed at in each range of a running total.
RANGE_ROWS = 1_000_000


def confusion_counts(df: DataFrame, by: list[str], label: str, score: str) -> DataFrame:
    """tp, fp, fn, tn per group for a 0/1 ``score`` against a 0/1 ``label``."""
    pos, hit = F.col(label) == 1, F.col(score) == 1
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(pos & hit).alias("tp"), F.count_if(~pos & hit).alias("fp"),
        F.count_if(pos & ~hit).alias("fn"), F.count_if(~pos & ~hit).alias("tn"))


def hard_pr_area_expr(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """Area under the PR curve of a hard score from its confusion counts:
    pi when nothing is predicted positive, 0 when no label is positive."""
    n = tp + fp + fn + tn
    pos = tp + fn
    prevalence = F.try_divide(pos, n)
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, pos)
    area = recall * precision + (F.lit(1.0) - recall) * (precision + prevalence) / 2
    return (F.when(pos == 0, F.lit(0.0)).when(tp + fp == 0, prevalence).otherwise(area)).cast("double")


def hard_pr_area(df: DataFrame, by: list[str], label: str = "TX_FRAUD", score: str = "prediction") -> DataFrame:
    c = confusion_counts(df, by, label, score)
    return c.select(*by, "n_rows", hard_pr_area_expr(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
                    .alias("area_under_pr"))


def rule_confusion(df: DataFrame, by: list[str], label: str = "TX_FRAUD", score: str = "score") -> DataFrame:
    c = confusion_counts(df, by, label, score)
    precision = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(*by, "tp", "fp", "fn", "tn", precision.alias("precision"), recall.alias("recall"))


def score_pr_area(df: DataFrame, by: list[str], label: str, score: str,
                  range_rows: int = RANGE_ROWS) -> DataFrame:
    """Exact area under the PR curve of a continuous score per group.

    Each distinct score t, from high to low, gives the point (recall, precision)
    of 'score >= t'. The curve starts at (0, precision of the first point), and
    trapezoids over recall are added up. Recall rises by a score's own share of
    the positive labels, so the area is the mean, over positive labels, of the
    precision halfway to the point before. Groups without a positive label give
    0. Rows without a score are left out.
    """
    positive = F.col(label) == 1
    # Running totals go upwards, so scores are negated.
    per_score = (df.where(F.col(score).isNotNull()).groupBy(*by, (-F.col(score).cast("double")).alias("_value"))
                 .agg(F.count_if(positive).alias("_p"), F.count_if(~positive).alias("_q")))
    curve = running_totals(per_score, by, "_value", {"_p": "_tp", "_q": "_fp"}, range_rows)
    tp, n = F.col("_tp"), F.col("_tp") + F.col("_fp")
    precision = F.try_divide(tp, n)
    before = F.coalesce(F.try_divide(tp - F.col("_p"), n - F.col("_p") - F.col("_q")), precision)
    area = F.try_divide(F.sum(F.col("_p") * (precision + before) / 2), F.sum("_p"))
    return curve.groupBy(*by).agg(F.coalesce(area, F.lit(0.0)).alias("area_under_pr"))


def running_totals(rows: DataFrame, group: list[str], value: str, totals: dict[str, str],
                   range_rows: int = RANGE_ROWS) -> DataFrame:
    """For each amount and total in ``totals``, adds the total: the sum of the
    amount over the group's rows up to ``value``, which occurs once in a group.

    Rows are dealt into ranges of (group, value) and stored. A range is summed on
    its own, and the sums of the group's earlier ranges are added, so no task
    holds a whole group.
    """
    placed = in_ranges(rows, group, value, range_rows)
    inside = Window.partitionBy(*group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (placed.groupBy(*group, "_range").agg(*[F.sum(a).alias(f"_sum_{a}") for a in totals])
               .select(*group, "_range", *[F.coalesce(F.sum(f"_sum_{a}").over(before), F.lit(0)).alias(f"_earlier_{a}")
                                           for a in totals]))
    sums = [(F.sum(a).over(inside) + F.col(f"_earlier_{a}")).alias(t) for a, t in totals.items()]
    return placed.join(earlier, [*group, "_range"]).select(*rows.columns, *sums)


def in_ranges(rows: DataFrame, group: list[str], value: str, range_rows: int = RANGE_ROWS) -> DataFrame:
    """``rows`` stored in ranges of (group, value) of about ``range_rows`` rows, with
    the number of each row's range in ``_range``."""
    shared_dir(rows.sparkSession)
    rows = rows.checkpoint()
    ranges = max(1, -(-rows.count() // range_rows))
    return rows.repartitionByRange(ranges, *group, value).withColumn("_range", F.spark_partition_id()).checkpoint()


def distribution_gaps(served: DataFrame, trained: DataFrame, by: str, features: list[str],
                      range_rows: int = RANGE_ROWS) -> DataFrame:
    """For each value of ``by`` and each feature, how far the ``served`` values lie
    from the ``trained`` ones: numbers, means, and ``max_gap``, the greatest
    difference between the two shares of values up to any point (the two-sample
    Kolmogorov-Smirnov statistic), exact.

    Between two served values only the training share moves, and only upwards, so
    the greatest difference is found at a served value or just below one.
    """
    def counted(rows: DataFrame, keys: list[str], n: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                          for f in features])
        return (rows.select(*keys, F.explode(pairs).alias("p")).select(*keys, "p.*")
                .groupBy(*keys, "feature", "value").agg(F.count(F.lit(1)).alias(n)))

    def summed(counts: DataFrame, keys: list[str], n: str, name: str) -> DataFrame:
        return counts.groupBy(*keys, "feature").agg(
            F.sum(n).alias(f"n_{name}"), (F.sum(F.col("value") * F.col(n)) / F.sum(n)).alias(f"{name}_mean"))

    ours = running_totals(counted(served, [by], "n"), [by, "feature"], "value", {"n": "n_upto"}, range_rows)
    theirs = counted(trained, [], "m")
    points = (theirs.union(ours.select("feature", "value", F.lit(0).cast("long")))
              .groupBy("feature", "value").agg(F.sum("m").alias("m")))
    points = running_totals(points, ["feature"], "value", {"m": "m_upto"}, range_rows)
    totals = summed(ours, [by], "n", "served").join(summed(theirs, [], "m", "train"), "feature")
    n, m, n_all, m_all = F.col("n_upto"), F.col("m_upto"), F.col("n_served"), F.col("n_train")
    gap = F.greatest(F.abs(n / n_all - m / m_all), F.abs((n - F.col("n")) / n_all - (m - F.col("m")) / m_all))
    names = ["n_served", "n_train", "served_mean", "train_mean"]
    return (ours.join(points, ["feature", "value"]).join(totals, [by, "feature"])
            .groupBy(by, "feature", *names).agg(F.max(gap).alias("max_gap")))
