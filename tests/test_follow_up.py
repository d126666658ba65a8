"""Jobs that follow the forest from week to week, held against the rows they
write, and the alerts against a plain Python ranking."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import metrics as MT
from cardwatch.operators import model as M
from cardwatch.operators.enrich import NUMERIC_FEATURES, without_null_features
from cardwatch.plans import enrichment
from cardwatch.plans import training as TR


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def pr_area(pairs):
    """Area under the curve of a hard prediction, from (label, prediction)."""
    positive, flagged = sum(y for y, _ in pairs), sum(p for _, p in pairs)
    if not positive:
        return 0.0
    prevalence = positive / len(pairs)
    if not flagged:
        return prevalence
    hits = sum(y * p for y, p in pairs)
    precision, recall = hits / flagged, hits / positive
    return recall * precision + (1 - recall) * (precision + prevalence) / 2


def test_a_model_scores_hours_its_training_rows_lack(spark):
    rows = [(i % 2, *[float(i * (k + 3) % 17 + 200 * (i % 2)) for k in range(8)], 1 + i % 3, i % 5) for i in range(60)]
    train = spark.createDataFrame(rows, ["TX_FRAUD", *NUMERIC_FEATURES, "day_of_week", "hour"])
    late = train.withColumn("hour", F.lit(23)).withColumn("day_of_week", F.lit(7))
    model = M.fit_forest(train)
    assert M.score(model, late, ["TX_FRAUD"]).where("prediction = TX_FRAUD").count() == 60
    assert [name for slot, name, _ in M.slot_importances(model) if slot in (0, 22, 23, 29, 30)] == [
        "hour", "hour", "day_of_week", "day_of_week", "TX_AMOUNT"]


def test_gaps_between_served_and_training_values(spark):
    """Exact whatever the number of ranges, with ties and values on one side only."""
    served = [(w, float(i * i % (7 + w)), float(i % 3)) for w in (1, 2) for i in range(40)]
    trained = [(float(i * 3 % 11) - 1, float(i % 4)) for i in range(70)]
    rows = MT.distribution_gaps(spark.createDataFrame(served, "week int, a double, b double"),
                                spark.createDataFrame(trained, "a double, b double"), "week", ["a", "b"], 5).collect()
    assert len(rows) == 4
    for r in rows:
        column = "ab".index(r["feature"])
        x = [s[1 + column] for s in served if s[0] == r["week"]]
        y = [t[column] for t in trained]
        gap = max(abs(sum(v <= p for v in x) / len(x) - sum(v <= p for v in y) / len(y)) for p in x + y)
        assert r["max_gap"] == pytest.approx(gap) and (r["n_served"], r["n_train"]) == (len(x), len(y))
        assert r["served_mean"] == pytest.approx(sum(x) / len(x))
        assert r["train_mean"] == pytest.approx(sum(y) / len(y))


def test_drift_follows_from_the_scores_of_the_saved_model(spark, root, scratch):
    TR.train_evaluate_forest(spark, root, out_root=scratch)
    features = without_null_features(enrichment.all_batch_features(spark, root))
    scored = M.score(TR.latest_saved_model(spark, f"{scratch}/runs"), features, ["batch_name", "TX_FRAUD"]).collect()
    want = {}
    for s in scored:
        want.setdefault(s["batch_name"], []).append((s["TX_FRAUD"], s["prediction"]))
    got = {r["batch_name"]: r for r in TR.score_drift_by_batch(spark, root, f"{scratch}/runs").collect()}
    assert got.keys() == want.keys()
    for batch, pairs in want.items():
        assert got[batch]["n_rows"] == len(pairs)
        assert got[batch]["label_rate"] == pytest.approx(sum(y for y, _ in pairs) / len(pairs))
        assert got[batch]["predicted_rate"] == pytest.approx(sum(p for _, p in pairs) / len(pairs))
