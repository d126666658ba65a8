"""Stretches of frauds, nearest terminals and stored weekly summaries against plain
Python, on made-up rows."""

import math
import random
from itertools import accumulate

from pyspark.sql import functions as F
from cardwatch.operators.stretches import greatest_excess
from cardwatch.plans import activity
from conftest import tables_dir


def test_stretches_cross_ranges(spark):
    """Terminals with ties, with most of the rows, and cut into ranges of 7 rows."""
    rnd = random.Random(5)
    rows = [(g, i, rnd.random() < p) for g, n, p in (("a", 90, 0.5), ("b", 20, 0.4), ("c", 5, 0.0), ("d", 1, 1.0))
            for i in range(n)]
    df = spark.createDataFrame(rows, "g string, i int, hit boolean").repartition(5)
    got = {r["g"]: (r["first"]["i"], r["last"]["i"], r["n"], r["n_hit"])
           for r in greatest_excess(df, "g", ["i"], "hit", range_rows=7).collect()}
    want = {}
    for g in "abd":
        values = [1 if h else -1 for k, _, h in rows if k == g]
        total = [0, *accumulate(values)]
        _, first, last = min((total[a] - total[b], a, b) for b in range(1, len(total)) for a in range(b))
        want[g] = first, last - 1, last - first, sum(v == 1 for v in values[first:last])
    assert got == want


def test_spans_are_answered_from_stored_weeks(spark, scratch):
    root = tables_dir("odd")
    path = f"{scratch}/weeks"
    got = activity.activity_by_week_span(spark, root, scratch).collect()
    stored = activity.store_week_summaries(spark, root, path)
    tx = spark.read.parquet(f"{root}/card_transactions.parquet").distinct().collect()
    names = sorted({t["batch_name"] for t in tx}, key=lambda n: n[6:10] + n[3:5] + n[:2])
    assert stored.count() == len(names) and len(got) == len(names) * (len(names) + 1) // 2
    for r in got:
        inside = set(names[names.index(r["from_batch"]):names.index(r["to_batch"]) + 1])
        rows = [t for t in tx if t["batch_name"] in inside]
        assert r["n_tx"] == len(rows)
        for column, key in (("approx_customers", "CUSTOMER_ID"), ("approx_terminals", "TERMINAL_ID")):
            exact = len({t[key] for t in rows if t[key] is not None})
            assert abs(r[column] - exact) <= 0.05 * exact
        amounts = sorted(t["TX_AMOUNT"] for t in rows if t["TX_AMOUNT"] is not None)
        for column, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            rank, slack = math.ceil(q * len(amounts)), 0.01 * len(amounts)
            lo, hi = max(0, math.floor(rank - slack) - 1), min(len(amounts) - 1, math.ceil(rank + slack) - 1)
            assert amounts[lo] <= r[column] <= amounts[hi] and r[column] in amounts


def test_small_weeks_are_counted_right(spark, tmp_path):
    rows = [(i, c, i % 5, None if i % 2 else 7.5) for i, c in enumerate(range(19))]
    tx = spark.createDataFrame(rows, "TRANSACTION_ID long, CUSTOMER_ID long, TERMINAL_ID long, TX_AMOUNT double")
    tx.withColumn("batch_name", F.lit("17_06_2018-23_06_2018")).write.parquet(f"{tmp_path}/card_transactions.parquet")
    (r,) = activity.activity_by_week_span(spark, str(tmp_path)).collect()
    assert (r["n_tx"], r["approx_customers"], r["approx_terminals"], r["p50"]) == (19, 19, 5, 7.5)
