"""Properties checked against brute force on the small tables and on random
rows built by the tests."""

import datetime as dt
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import batches, enrich, reports
from cardwatch.operators import metrics as MT
from cardwatch.plans import monitoring, quality
from cardwatch.sources.tables import CUSTOMERS, TERMINALS
from conftest import tables_dir


def test_split_is_disjoint_and_complete(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    split = quality.train_valid_split(spark, root)
    ids = spark.read.parquet(f"{root}/card_transactions.parquet").select("TRANSACTION_ID").distinct()
    assert split.count() == ids.count() == split.select("TRANSACTION_ID").distinct().count()
    share = split.where("part = 'train'").count() / split.count()
    assert 0.77 < share < 0.83


def test_chronological_ids_are_dense(spark, data_dir):
    ids = quality.chronological_transaction_ids(spark, tables_dir("odd"))
    per_week = ids.groupBy("week_start").agg(F.count("*").alias("n"), F.min("new_id").alias("lo"),
                                             F.max("new_id").alias("hi"),
                                             F.countDistinct("new_id").alias("d")).collect()
    assert per_week and all(r["lo"] == 0 and r["hi"] == r["n"] - 1 and r["d"] == r["n"] for r in per_week)


def _exact_pr_area(pairs):
    """Trapezoid PR area over every distinct score, descending."""
    pos = sum(1 for _, y in pairs if y == 1)
    if pos == 0:
        return 0.0
    scores = sorted({s for s, _ in pairs}, reverse=True)
    area, prev_r, prev_p = 0.0, 0.0, None
    for t in scores:
        tp = sum(1 for s, y in pairs if s >= t and y == 1)
        fp = sum(1 for s, y in pairs if s >= t and y != 1)
        r, p = tp / pos, tp / (tp + fp)
        if prev_p is None:
            prev_p = p
        area += (r - prev_r) * (p + prev_p) / 2
        prev_r, prev_p = r, p
    return area


def test_pr_area_of_amounts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = {r["batch_name"]: r["area_under_pr"] for r in monitoring.area_under_pr_probability(spark, root).collect()}
    rows = (spark.read.parquet(f"{root}/card_transactions.parquet").dropDuplicates(["TRANSACTION_ID"])
            .where("TX_AMOUNT IS NOT NULL").select("batch_name", "TX_AMOUNT", "TX_FRAUD").collect())
    for batch in got:
        exact = _exact_pr_area([(r["TX_AMOUNT"], r["TX_FRAUD"]) for r in rows if r["batch_name"] == batch])
        assert got[batch] == pytest.approx(exact)


@pytest.mark.parametrize("range_rows", [1_000_000, 7])
def test_pr_area_with_ties_in_one_and_in_many_ranges(spark, range_rows):
    rnd = random.Random(3)
    pairs = [(round(rnd.random(), 2), 1 if rnd.random() < 0.3 else 0) for _ in range(3000)]
    rows = [("g", s, y) for s, y in pairs] + [("g", None, 1), ("none", 0.5, 0)]
    df = spark.createDataFrame(rows, "g string, s double, y int")
    got = {r["g"]: r["area_under_pr"] for r in MT.score_pr_area(df, ["g"], "y", "s", range_rows).collect()}
    assert got == {"g": pytest.approx(_exact_pr_area(pairs)), "none": 0.0}


def test_approx_quantiles_within_rank_tolerance(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r["batch_name"]: r for r in monitoring.approx_amount_quantiles_by_batch(spark, root).collect()}
    rows = (spark.read.parquet(f"{root}/card_transactions.parquet").dropDuplicates(["TRANSACTION_ID"])
            .where("TX_AMOUNT IS NOT NULL").select("batch_name", "TX_AMOUNT").collect())
    for batch, r in got.items():
        amounts = sorted(x["TX_AMOUNT"] for x in rows if x["batch_name"] == batch)
        n = len(amounts)
        assert r["n_rows"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = -(-q * n // 1)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_approx_distinct_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = monitoring.approx_distinct_customers_per_terminal(spark, root)
    tx = spark.read.parquet(f"{root}/card_transactions.parquet").where("TERMINAL_ID IS NOT NULL")
    exact = tx.groupBy("TERMINAL_ID").agg(F.count("*").alias("n"), F.countDistinct("CUSTOMER_ID").alias("d"))
    bad = (got.join(exact, "TERMINAL_ID", "full")
           .where((F.col("n_tx") != F.col("n")) | (F.abs(F.col("approx_customers") - F.col("d")) > 0.05 * F.col("d"))
                  | F.col("n_tx").isNull() | F.col("n").isNull()))
    assert bad.count() == 0


def test_lowest_fraction_equals_sorting(spark):
    from cardwatch.operators.labels import lowest_fraction
    rnd = random.Random(5)
    # Two groups, one large; a coarse draw with ties so the tiebreak matters.
    rows = [(g, i, round(rnd.random(), 3)) for g, n in [("big", 5000), ("small", 7)] for i in range(n)]
    df = spark.createDataFrame(rows, "g string, id bigint, d double")
    for buckets in (4, 1 << 16):
        got = {(r["g"], r["id"]) for r in lowest_fraction(df, ["g"], F.col("d"), "id", 3, buckets).collect()}
        want = set()
        for g in ("big", "small"):
            members = sorted((d, i) for gg, i, d in rows if gg == g)
            want |= {(g, i) for _, i in members[: len(members) // 3]}
        assert got == want


def test_salted_join_equals_plain_join(spark, data_dir):
    from cardwatch.operators.enrich import hot_keys, salted_left_join
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        root = os.path.join(data_dir, "sf0.01")
    tx = spark.read.parquet(f"{root}/card_transactions.parquet").select("TRANSACTION_ID", "TERMINAL_ID", "TX_AMOUNT")
    term = spark.read.parquet(f"{root}/terminal_profiles.parquet")
    hot = hot_keys(tx, "TERMINAL_ID", 0.01)
    # The gateway terminal and its two busy neighbours hold about 10 % and 1.5 % each.
    assert 0 in hot and len(hot) <= 100
    salted = salted_left_join(tx, term, "TERMINAL_ID", hot, salts=8)
    plain = tx.join(term, "TERMINAL_ID", "left")
    cols = plain.columns
    assert salted.select(*cols).exceptAll(plain).count() == 0
    assert plain.exceptAll(salted.select(*cols)).count() == 0


def test_dense_ranks_with_many_buckets_and_a_burst(spark):
    import datetime as dt

    from cardwatch.operators.batches import dense_ranks
    rnd = random.Random(8)
    base = dt.datetime(2018, 6, 17)
    # A burst: a third of the rows share one instant; the rest spread over two weeks.
    rows = [(i, base + dt.timedelta(hours=30)) for i in range(0, 1500, 3)]
    rows += [(i, base + dt.timedelta(seconds=rnd.randrange(14 * 86400))) for i in range(1, 1500) if i % 3]
    df = (spark.createDataFrame(rows, "TRANSACTION_ID bigint, TX_DATETIME timestamp_ntz")
          .withColumn("g", F.floor(F.datediff(F.to_date("TX_DATETIME"), F.lit("2018-06-17").cast("date")) / 7)))
    got = {r["TRANSACTION_ID"]: r["new_id"]
           for r in dense_ranks(df, "g", ["TX_DATETIME", "TRANSACTION_ID"], range_rows=40).collect()}
    want = {}
    for g in (0, 1):
        members = sorted((t, i) for i, t in rows if (t - base).days // 7 == g)
        want.update({i: rank for rank, (_, i) in enumerate(members)})
    assert got == want


def test_salted_inner_and_anti_joins_equal_plain_joins(spark):
    from cardwatch.operators.enrich import salted_join
    rnd = random.Random(12)
    # Key 0 holds half the rows; keys 90-99 have no dimension row; one key is null.
    fact = spark.createDataFrame([(i, 0 if i % 2 == 0 else rnd.randrange(100)) for i in range(3000)] + [(9999, None)],
                                 "id bigint, k bigint")
    dim = spark.createDataFrame([(k, f"v{k}") for k in range(90)] + [(0, "second version")], "k bigint, v string")
    for how in ("inner", "left_anti", "left"):
        salted = salted_join(fact, dim, "k", [0, 5], salts=7, how=how)
        plain = fact.join(dim, "k", how)
        cols = plain.columns
        assert salted.select(*cols).exceptAll(plain).count() == 0
        assert plain.exceptAll(salted.select(*cols)).count() == 0


def test_pr_area_of_many_distinct_scores(spark):
    rnd = random.Random(3)
    rows = [("g", i / 8000, int(rnd.random() < i / 8000)) for i in range(8000)]
    got = MT.score_pr_area(spark.createDataFrame(rows, "g string, s double, y int"), ["g"], "y", "s", range_rows=1500)
    tp = fp = area = recall = 0
    precision = None
    total = sum(y for _, _, y in rows)
    for _, _, y in sorted(rows, key=lambda r: -r[1]):
        tp, fp = tp + y, fp + 1 - y
        p, r = tp / (tp + fp), tp / total
        area += (r - recall) * (p + (p if precision is None else precision)) / 2
        precision, recall = p, r
    assert got.first()["area_under_pr"] == pytest.approx(area)


@pytest.mark.parametrize("report", [reports.hot_terminal_share, reports.top_terminals_by_volume, reports.approx_amount_quantiles,
                                    batches.batch_span_name])
def test_payments_are_compared_in_small_tasks(spark, monkeypatch, report):
    tx = spark.range(4000).select(
        (F.col("id") % 3000).alias("TRANSACTION_ID"), (F.col("id") % 3000 % 7).alias("TERMINAL_ID"),
        F.lit("17_06_2018-23_06_2018").alias("batch_name"), (F.col("id") % 3000 % 11).cast("double").alias("TX_AMOUNT"),
        F.lit("2018-06-17 10:00:00").cast("timestamp_ntz").alias("TX_DATETIME"))

    def run():
        return report(enrich.distinct_transactions(tx, "TERMINAL_ID", "batch_name", "TX_AMOUNT", "TX_DATETIME"))

    plain = sorted(run().collect())
    tasks = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(enrich, "TASK_ROWS", -(-4000 // tasks))
    dealt = run()
    assert "RepartitionByExpression" in dealt._jdf.queryExecution().toString()
    assert sorted(dealt.collect()) == plain


def test_feature_joins_move_no_timestamps(spark):
    def joins(plan):
        children = plan.children()
        below = [j for i in range(children.size()) for j in joins(children.apply(i))]
        return below + [plan.output().mkString(" ")] if plan.nodeName() == "Join" else below

    tx = spark.range(100).select(
        F.col("id").alias("TRANSACTION_ID"), (F.col("id") % 7).alias("CUSTOMER_ID"), (F.col("id") % 5).alias("TERMINAL_ID"),
        F.lit("17_06_2018-23_06_2018").alias("batch_name"), F.lit(1.5).alias("TX_AMOUNT"), F.lit(0).alias("TX_FRAUD"),
        F.timestamp_seconds(F.col("id") * 5000).cast("timestamp_ntz").alias("TX_DATETIME"))
    customers = spark.createDataFrame([(i, 1.0, 1.0, 1.0, 1.0, 1.0) for i in range(7)], CUSTOMERS)
    terminals = spark.createDataFrame([(i, 1.0, 1.0) for i in range(5)], TERMINALS)
    features = enrich.feature_table(tx, customers, terminals, keep_ids=True)
    moved = joins(features._jdf.queryExecution().optimizedPlan())
    assert len(moved) == 2 and not any("TX_DATETIME" in columns for columns in moved)
