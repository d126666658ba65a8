"""The fraud forest: settings, reload, leaf ids, metric law and the scoring
law (a scoring record scores as the feature row with the same values)."""

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import enrich
from cardwatch.operators import metrics as MT
from cardwatch.operators import model as M
from cardwatch.plans import training as TR

BATCH = "17_06_2018-23_06_2018"


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_forest_settings(spark, root):
    trees = TR.fit_random_forest(spark, root, BATCH).collect()
    assert [t["tree_id"] for t in trees] == list(range(10))
    for t in trees:
        assert t["depth"] <= 15 and t["n_nodes"] % 2 == 1 and t["n_nodes"] <= 2 ** 16 - 1
        assert t["n_leaves"] == (t["n_nodes"] + 1) // 2 and t["n_features"] == 38


def test_leaf_ids_one_per_tree(spark, root):
    trees = {t["tree_id"]: t["n_leaves"] for t in TR.fit_random_forest(spark, root, BATCH).collect()}
    leaves = TR.forest_leaf_ids(spark, root, BATCH)
    per_row = leaves.groupBy("TRANSACTION_ID").count().where("count % 10 <> 0").count()
    assert per_row == 0
    for r in leaves.groupBy("tree_id").agg(F.min("leaf_id").alias("lo"), F.max("leaf_id").alias("hi")).collect():
        assert 0 <= r["lo"] and r["hi"] < trees[r["tree_id"]]


def test_reloaded_model_scores_identically(spark, root, scratch):
    rows = TR.save_and_reload_model(spark, root, BATCH, run_id="run-a", out_root=scratch)
    assert rows.count() > 0 and rows.where("prediction <> reloaded_prediction").count() == 0
    with pytest.raises(FileExistsError):
        TR.save_and_reload_model(spark, root, BATCH, run_id="run-a", out_root=scratch)


def test_areas_follow_the_formula_on_exported_predictions(spark, root, scratch):
    result = TR.train_evaluate_forest(spark, root, BATCH, out_root=scratch).collect()[0]
    files = glob.glob(os.path.join(scratch, "predictions", "*", "*.csv"))
    pairs = [(int(r["TX_FRAUD"]), float(r["prediction"])) for f in files for r in csv.DictReader(open(f))]
    assert len(pairs) == result["n_valid"]
    df = spark.createDataFrame([("v", y, int(p)) for y, p in pairs], "g string, y int, p int")
    area = MT.hard_pr_area(df, ["g"], "y", "p").collect()[0]["area_under_pr"]
    assert area == pytest.approx(result["valid_areaUnderPR"])
    assert 0 <= result["train_areaUnderPR"] <= 1


def test_scoring_records_score_like_feature_rows(spark, root, scratch):
    model = TR.train_evaluate(spark, root, TR.current_batch(spark, root)).model
    feats = TR.score_feature_table(spark, root, TR.current_batch(spark, root)).limit(0)
    assert feats.columns == ["TRANSACTION_ID", "TX_FRAUD", "probability", "prediction"]
    rows = (TR.model_rows(spark, root, TR.current_batch(spark, root))
            .withColumn("request_id", F.col("TRANSACTION_ID")).withColumn("position", F.lit(0))
            .withColumn("reason", F.lit(None).cast("string")))
    as_records = {r["request_id"]: r["isfraud"] for r in TR.score_records(model, rows).collect()}
    as_features = {r["TRANSACTION_ID"]: int(r["prediction"])
                   for r in TR.score_feature_table(spark, root, TR.current_batch(spark, root)).collect()}
    assert as_records == {k: v for k, v in as_features.items() if k in as_records}


def test_backfill_trains_only_missing_batches_once(spark, root, scratch):
    first = TR.weekly_retrain_backfill(spark, root, out_root=scratch).collect()
    again = TR.weekly_retrain_backfill(spark, root, out_root=scratch).collect()
    assert len(first) >= 1 and again == []


def test_grouped_area_equals_ml_evaluator(spark):
    import random

    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    rnd = random.Random(9)
    rows = [(g, float(rnd.random() < 0.2), float(rnd.random() < 0.3)) for g in ("a", "b") for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, y double, p double")
    ours = {r["g"]: r["area_under_pr"] for r in MT.hard_pr_area(df, ["g"], "y", "p").collect()}
    ev = BinaryClassificationEvaluator(labelCol="y", rawPredictionCol="p", metricName="areaUnderPR")
    for g in ("a", "b"):
        assert ours[g] == pytest.approx(ev.evaluate(df.where(F.col("g") == g)), rel=1e-9)


def test_forest_beats_prevalence_on_separable_rows(spark):
    import random

    from cardwatch.operators import model as M
    rnd = random.Random(4)
    rows = []
    for i in range(2000):
        amount = rnd.uniform(5, 400)
        rows.append((i, amount, 1 if amount > 220 else 0, *[rnd.uniform(0, 100) for _ in range(7)],
                     rnd.randint(1, 7), rnd.randint(0, 23)))
    cols = ["TRANSACTION_ID", "TX_AMOUNT", "TX_FRAUD", "x_customer_id", "y_customer_id", "mean_amount",
            "std_amount", "mean_nb_tx_per_day", "x_terminal_id", "y_terminal_id", "day_of_week", "hour"]
    df = spark.createDataFrame(rows, cols)
    model = M.fit_forest(df)
    scored = M.score(model, df, ["TX_FRAUD"]).withColumn("g", F.lit("all"))
    area = MT.hard_pr_area(scored, ["g"], "TX_FRAUD", "prediction").collect()[0]["area_under_pr"]
    prevalence = df.agg(F.avg("TX_FRAUD")).collect()[0][0]
    assert area > 0.95 > prevalence


def test_latest_saved_model_serves_like_the_fitted_one(spark, root, scratch):
    TR.train_evaluate_forest(spark, root, BATCH, out_root=scratch)
    model = TR.latest_saved_model(spark, os.path.join(scratch, "runs"))
    rows = TR.model_rows(spark, root, BATCH)
    from cardwatch.operators import model as M
    fitted = TR.train_evaluate(spark, root, BATCH).model
    a = {r["TRANSACTION_ID"]: r["prediction"] for r in M.score(fitted, rows, ["TRANSACTION_ID"]).collect()}
    b = {r["TRANSACTION_ID"]: r["prediction"] for r in M.score(model, rows, ["TRANSACTION_ID"]).collect()}
    assert a == b and len(a) > 0
    with pytest.raises(Exception):
        TR.latest_saved_model(spark, os.path.join(scratch, "no-runs"))


def test_a_run_follows_the_tables_and_a_bad_batch_holds_up_no_other(spark, data_dir, scratch):
    """More rows in a batch change its next run. A batch whose payments all lack
    an amount is reported, and the others still get their run rows."""
    source = os.path.join(data_dir, "sf0.001")
    tx = spark.read.parquet(f"{source}/card_transactions.parquet")
    names = [r[0] for r in tx.select("batch_name").distinct().orderBy("batch_name").limit(3).collect()]
    for name in ("customer_profiles", "terminal_profiles"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    tx = tx.where(F.col("batch_name").isin(names)).withColumn(
        "TX_AMOUNT", F.when(F.col("batch_name") != names[1], F.col("TX_AMOUNT")))
    early = tx.where((F.col("batch_name") != names[0]) | (F.col("TX_TIME_DAYS") < 3))
    early.write.parquet(f"{scratch}/card_transactions.parquet")
    before = TR.train_evaluate(spark, scratch, names[0]).n_train
    TR.train_batches(spark, scratch, names, f"{scratch}/out")
    runs = spark.read.parquet(f"{scratch}/out/runs")
    assert sorted(r["batch_name"] for r in runs.collect()) == [names[0], names[2]]
    assert [r["batch_name"] for r in spark.read.parquet(f"{scratch}/out/failures/*").collect()] == [names[1]]
    tx.exceptAll(early).write.mode("append").parquet(f"{scratch}/card_transactions.parquet")
    assert TR.train_evaluate(spark, scratch, names[0]).n_train > before


def test_forest_learns_from_small_tasks(spark, monkeypatch):
    seen = []

    class Pipeline:
        def fit(self, rows):
            seen.append((rows.rdd.getNumPartitions(), rows.count()))

    row = spark.range(4000).coalesce(1).select(
        *[F.col("id").cast("double").alias(c) for c in enrich.NUMERIC_FEATURES], F.lit(1).alias("day_of_week"),
        F.lit(1).alias("hour"), F.lit(0).alias("TX_FRAUD"))
    tasks = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(enrich, "TASK_ROWS", -(-4000 // tasks))
    monkeypatch.setattr(M, "forest_pipeline", lambda *args, **forest: Pipeline())
    M.fit_forest(row)
    assert seen[0][0] > spark.sparkContext.defaultParallelism and seen[0][1] == 4000


def test_forest_learns_in_no_more_tasks_than_cores(spark, monkeypatch):
    seen = []

    class Pipeline:
        def fit(self, rows):
            seen.append((rows.rdd.getNumPartitions(), rows.count()))

    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(4000).repartition(5 * cores).select(
        *[F.col("id").cast("double").alias(c) for c in enrich.NUMERIC_FEATURES], F.lit(1).alias("day_of_week"),
        F.lit(1).alias("hour"), F.lit(0).alias("TX_FRAUD"))
    monkeypatch.setattr(M, "forest_pipeline", lambda *args, **forest: Pipeline())
    M.fit_forest(rows)
    assert seen == [(cores, 4000)]


def test_drift_joins_move_no_payment_ids(spark, root, monkeypatch):
    scored = []
    monkeypatch.setattr(TR, "serving_model", lambda *args: None)
    monkeypatch.setattr(M, "score", lambda model, rows, keep: scored.append(rows) or rows.select(
        *keep, F.lit(0.0).alias("prediction")))
    TR.score_drift_by_batch(spark, root)
    assert "batch_name" in scored[0].columns and "TRANSACTION_ID" not in scored[0].columns


def test_forest_learns_on_all_cores_from_one_file(spark, monkeypatch):
    seen = []

    class Pipeline:
        def fit(self, rows):
            seen.append((rows.rdd.getNumPartitions(), rows.count()))

    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(4000).coalesce(1).select(
        *[F.col("id").cast("double").alias(c) for c in enrich.NUMERIC_FEATURES], F.lit(1).alias("day_of_week"),
        F.lit(1).alias("hour"), F.lit(0).alias("TX_FRAUD"))
    monkeypatch.setattr(enrich, "LEAST_TASK_ROWS", 4000 // cores)
    monkeypatch.setattr(M, "forest_pipeline", lambda *args, **forest: Pipeline())
    M.fit_forest(rows)
    assert seen == [(cores, 4000)]
