"""Training, evaluation and scoring jobs of the fraud forest.

A training run of batch B takes B's feature rows without null features, splits
them 80/20 with ``keyed_uniform(26, TRANSACTION_ID)`` (repeatable, independent
of partitioning), fits encoders and a ten-tree forest on the training part,
scores both parts and reports the precision-recall area of the hard
predictions of each. Its model is saved under a path of its own, the
validation (label, prediction) pairs are written as CSV, and a run row is
appended to the runs table last.

Nothing is kept between jobs: each fit reads the tables as they are. Jobs that
score with the current model load it from a runs table when given one, and fit
the current run's batch anew otherwise.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions.keyed import keyed_uniform
from cardwatch.operators import metrics as MT
from cardwatch.operators import model as M
from cardwatch.operators.batches import complete_batches
from cardwatch.operators.enrich import MODEL_INPUTS, feature_table, in_even_tasks, without_null_features
from cardwatch.operators.runs import current_model_run
from cardwatch.plans import common as C
from cardwatch.plans import enrichment as EN
from cardwatch.plans import scoring as SC
from cardwatch.session import new_run_dir, path_exists
from cardwatch.sources import tables

SPLIT_SEED = 26
TRAIN_WEIGHT = 0.8

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("batch_name", T.StringType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_valid", T.LongType()),
    T.StructField("train_areaUnderPR", T.DoubleType()),
    T.StructField("valid_areaUnderPR", T.DoubleType()),
    T.StructField("model_path", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
])
RESULT_COLUMNS = ["batch_name", "n_train", "n_valid", "train_areaUnderPR", "valid_areaUnderPR"]


@dataclass
class TrainingRun:
    batch: str
    model: PipelineModel
    n_train: int
    n_valid: int
    train_area: float
    valid_area: float


class NoTrainingRows(ValueError):
    """A batch has no row to train on."""


FAILURE_SCHEMA = "batch_name string, reason string"


def with_split(features: DataFrame, seed: int = SPLIT_SEED, weight: float = TRAIN_WEIGHT) -> DataFrame:
    """Adds ``part``: 'train' when keyed_uniform(seed, id) < weight."""
    draw = keyed_uniform(F.lit(seed), F.col("TRANSACTION_ID"))
    return features.withColumn("part", F.when(draw < F.lit(weight), "train").otherwise("valid"))


def split(df: DataFrame, weights: tuple[float, float] = (TRAIN_WEIGHT, 1 - TRAIN_WEIGHT), seed: int = SPLIT_SEED,
          key: str | None = "TRANSACTION_ID") -> tuple[DataFrame, DataFrame]:
    """Training and validation parts. With a ``key`` the split is keyed and
    does not depend on partitioning; without one it falls back to
    ``randomSplit``, whose parts change with the input partitioning."""
    if key is None:
        first, second = df.randomSplit(list(weights), seed)
        return first, second
    draw = keyed_uniform(F.lit(seed), F.col(key))
    cut = F.lit(weights[0] / sum(weights))
    return df.where(draw < cut), df.where(draw >= cut)


def model_rows(spark: SparkSession, root: str, batch: str, features: DataFrame | None = None) -> DataFrame:
    """Batch ``batch``'s feature rows usable by the model, with the split.
    ``features`` may hold the batch's stored feature rows (with ids) to
    train from instead of joining the tables again."""
    rows = features if features is not None else EN.batch_features(spark, root, batch)
    return with_split(without_null_features(rows))


def train_evaluate(spark: SparkSession, root: str, batch: str, features: DataFrame | None = None) -> TrainingRun:
    """Fit and evaluate the forest of one batch."""
    rows = model_rows(spark, root, batch, features).select("part", "TX_FRAUD", *MODEL_INPUTS)
    rows = in_even_tasks(rows, *rows.columns).persist()
    try:
        if rows.where(F.col("part") == "train").isEmpty():
            raise NoTrainingRows(f"batch {batch} has no training rows")
        model = M.fit_forest(rows.where(F.col("part") == "train"), persisted=True)
        scored = M.score(model, rows, ["part", "TX_FRAUD"])
        # Two rows (train, valid) of aggregate metrics reach the driver.
        res = {r["part"]: r for r in MT.hard_pr_area(scored, ["part"], "TX_FRAUD", "prediction").collect()}
    finally:
        rows.unpersist()
    valid = res.get("valid")
    return TrainingRun(batch, model, int(res["train"]["n_rows"]), int(valid["n_rows"]) if valid else 0,
                       float(res["train"]["area_under_pr"]),
                       float(valid["area_under_pr"]) if valid else None)


def save_model(model: PipelineModel, path: str) -> str:
    """Save under ``path``; fails if the path exists (never over another run)."""
    model.write().save(path)
    return path


def append_run_row(spark: SparkSession, runs_path: str, run: TrainingRun, run_id: str, model_path: str) -> DataFrame:
    """Append one run row (written after the run's outputs) to the runs table."""
    import datetime as dt
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    row = [(run_id, f"fraud_forest {run.batch}", run.batch, run.n_train, run.n_valid, run.train_area,
            run.valid_area, model_path, now)]
    spark.createDataFrame(row, RUN_SCHEMA).coalesce(1).write.mode("append").parquet(runs_path)
    return spark.read.schema(RUN_SCHEMA).parquet(runs_path)


def latest_saved_model(spark: SparkSession, runs_path: str) -> PipelineModel:
    """Load the model named by the latest row of a runs table written by
    these jobs (latest start, then greatest run id): the model a scoring
    service should serve. Fails when the table holds no run."""
    runs = spark.read.schema(RUN_SCHEMA).parquet(runs_path)
    best = runs.agg(F.max_by("model_path", F.struct("started_at", "run_id")).alias("p")).first()
    if best is None or best["p"] is None:
        raise RuntimeError(f"no saved model in {runs_path}")
    return PipelineModel.load(best["p"])


def write_validation_predictions(spark: SparkSession, root: str, run: TrainingRun, path: str,
                                 mode: str = "errorifexists", features: DataFrame | None = None) -> DataFrame:
    """Validation rows' (TX_FRAUD, prediction) as a headed CSV folder,
    written by the executors; returns the folder read back."""
    rows = model_rows(spark, root, run.batch, features).where(F.col("part") == "valid")
    M.score(run.model, rows, ["TX_FRAUD"]).select("TX_FRAUD", "prediction") \
        .write.mode(mode).option("header", True).csv(path)
    return spark.read.schema("TX_FRAUD int, prediction double").option("header", True).csv(path)


def run_training_job(spark: SparkSession, root: str, batch: str, out_root: str) -> DataFrame:
    """A full training run of ``batch``: write its feature rows once, fit and
    evaluate from them, save the model under its run path, write the validation
    pairs, append the run row last. Returns the run's row of the runs table."""
    run_id = uuid.uuid4().hex
    stored = C.write_parquet(EN.batch_features(spark, root, batch), f"{out_root}/features/{run_id}")
    run = train_evaluate(spark, root, batch, stored)
    model_path = save_model(run.model, f"{out_root}/models/{run_id}")
    write_validation_predictions(spark, root, run, f"{out_root}/predictions/{run_id}", features=stored)
    runs = append_run_row(spark, f"{out_root}/runs", run, run_id, model_path)
    return runs.where(F.col("run_id") == run_id)


def stored_features(spark: SparkSession, root: str, batches: list[str], path: str, also: list[str] = ()) -> DataFrame:
    """The feature rows of ``batches`` with the columns ``also``, stored by batch
    under ``path``. The payments of all batches are joined to the profiles in one
    pass; what reads a batch later reads only its own folder."""
    tx = C.tx(spark, root).where(F.col("batch_name").isin(batches))
    return C.replace_partitions(EN.features_of(spark, root, tx, also), path, "batch_name")


def train_batches(spark: SparkSession, root: str, batches: list[str], out_root: str, key_by_batch: bool = False,
                  features: DataFrame | None = None, parallel: int = 4) -> None:
    """Training runs of several batches, from their feature rows: ``features``, or
    else those under ``out_root/features``, built in one pass for all batches. Up
    to ``parallel`` batches are fitted at once as concurrent Spark jobs, since one
    batch's fit rarely fills a cluster; each writes only paths of its own. A
    batch's run row is appended, one at a time, as soon as its outputs are all
    written. A batch without training rows gets a row in ``out_root/failures``
    instead and holds up no other.

    ``key_by_batch`` names the model and prediction paths by batch and
    overwrites them, for jobs that must redo an interrupted batch; otherwise
    each run gets a new run id and never overwrites."""
    from concurrent.futures import ThreadPoolExecutor
    from threading import Lock

    if not batches:
        return
    if features is None:
        features = stored_features(spark, root, batches, f"{out_root}/features")
    appending = Lock()

    def one(batch: str) -> None:
        try:
            run, run_id, model_path = outputs(batch)
        except NoTrainingRows as failure:
            failed = spark.createDataFrame([(batch, str(failure))], FAILURE_SCHEMA)
            failed.write.mode("overwrite").parquet(f"{out_root}/failures/{batch}")
            return
        with appending:
            append_run_row(spark, f"{out_root}/runs", run, run_id, model_path)

    def outputs(batch: str) -> tuple[TrainingRun, str, str]:
        run_id = batch if key_by_batch else uuid.uuid4().hex
        mode = "overwrite" if key_by_batch else "errorifexists"
        of_batch = features.where(F.col("batch_name") == batch)
        run = train_evaluate(spark, root, batch, of_batch)
        model_path = f"{out_root}/models/{run_id}"
        writer = run.model.write().overwrite() if key_by_batch else run.model.write()
        writer.save(model_path)
        write_validation_predictions(spark, root, run, f"{out_root}/predictions/{run_id}", mode=mode,
                                     features=of_batch)
        return run, run_id, model_path

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(batches)))) as pool:
        list(pool.map(one, batches))


def train_evaluate_forest(spark: SparkSession, root: str, batch: str | None = None,
                          out_root: str | None = None) -> DataFrame:
    """Split, fit, score and report both PR areas for one batch."""
    batch = batch or EN.first_batch(spark, root)
    out_root = out_root or new_run_dir(spark, "train_evaluate_forest")
    return run_training_job(spark, root, batch, out_root).select(*RESULT_COLUMNS)


def fit_random_forest(spark: SparkSession, root: str, batch: str | None = None) -> DataFrame:
    """Shape of each fitted tree of the batch's forest."""
    batch = batch or EN.first_batch(spark, root)
    run = train_evaluate(spark, root, batch)
    schema = "tree_id int, depth int, n_nodes bigint, n_leaves bigint, n_features int"
    return spark.createDataFrame(M.tree_summary(run.model), schema)


def _scoring_rows(spark: SparkSession, root: str, batch: str) -> DataFrame:
    return without_null_features(EN.batch_features(spark, root, batch))


def forest_leaf_ids(spark: SparkSession, root: str, batch: str | None = None) -> DataFrame:
    """The leaf each feature row of the batch reaches in each tree."""
    batch = batch or EN.first_batch(spark, root)
    run = train_evaluate(spark, root, batch)
    return M.leaf_ids(run.model, _scoring_rows(spark, root, batch), ["TRANSACTION_ID"])


def score_feature_table(spark: SparkSession, root: str, train_batch: str | None = None,
                        scored_batch: str | None = None) -> DataFrame:
    """Fraud probability and hard prediction of batch C's feature rows from
    batch B's forest (C defaults to B)."""
    train_batch = train_batch or EN.first_batch(spark, root)
    scored_batch = scored_batch or train_batch
    run = train_evaluate(spark, root, train_batch)
    return M.score(run.model, _scoring_rows(spark, root, scored_batch), ["TRANSACTION_ID", "TX_FRAUD"])


def export_validation_predictions(spark: SparkSession, root: str, batch: str | None = None,
                                  out_root: str | None = None) -> DataFrame:
    """The validation rows' label and hard prediction, as a CSV folder."""
    batch = batch or EN.first_batch(spark, root)
    out_root = out_root or new_run_dir(spark, "export_validation_predictions")
    run = train_evaluate(spark, root, batch)
    return write_validation_predictions(spark, root, run, f"{out_root}/predictions")


def save_and_reload_model(spark: SparkSession, root: str, batch: str | None = None, run_id: str | None = None,
                          out_root: str | None = None) -> DataFrame:
    """Save the batch's model under ``out_root/run_id`` (failing if that path
    exists), load it back, and score every feature row with both."""
    batch = batch or EN.first_batch(spark, root)
    run_id = run_id or uuid.uuid4().hex
    out_root = out_root or new_run_dir(spark, "save_and_reload_model")
    path = f"{out_root}/{run_id}"
    if path_exists(spark, path):
        raise FileExistsError(path)
    run = train_evaluate(spark, root, batch)
    save_model(run.model, path)
    reloaded = PipelineModel.load(path)
    rows = _scoring_rows(spark, root, batch)
    first = M.score(run.model, rows, [*rows.columns]).drop("probability")
    both = M.score(reloaded, first.withColumnRenamed("prediction", "fitted"), ["TRANSACTION_ID", "fitted"])
    return both.select("TRANSACTION_ID", F.col("fitted").alias("prediction"),
                       F.col("prediction").alias("reloaded_prediction"))


def current_batch(spark: SparkSession, root: str) -> str:
    """The batch of the run whose model the service should load; fails when
    no run saved a model."""
    row = current_model_run(tables.model_runs(spark, root)).first()
    if row is None:
        raise RuntimeError("no training run saved a model; nothing to score with")
    return row["batch_name"]


def serving_model(spark: SparkSession, root: str, runs_path: str | None = None) -> PipelineModel:
    """The current model: the latest one saved in ``runs_path`` (a runs table
    written by these jobs) when given, else the forest of the run history's
    current batch, fitted anew. Fails when there is none."""
    if runs_path:
        return latest_saved_model(spark, runs_path)
    return train_evaluate(spark, root, current_batch(spark, root)).model


def score_drift_by_batch(spark: SparkSession, root: str, runs_path: str | None = None) -> DataFrame:
    """Share of each batch the current model flags, beside the label rate."""
    model = serving_model(spark, root, runs_path)
    tx = C.tx(spark, root)
    rows = without_null_features(feature_table(tx, C.customers(spark, root), C.terminals(spark, root), also=["batch_name"],
                                               **EN.hot_ids(tx)))
    scored = M.score(model, rows, ["batch_name", "TX_FRAUD"])
    return scored.groupBy("batch_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col("TX_FRAUD").cast("double")).alias("label_rate"),
        F.avg("prediction").alias("predicted_rate"))


def score_records(model: PipelineModel, validated: DataFrame) -> DataFrame:
    """Accepted records scored: (request_id, position, isfraud 0/1)."""
    accepted = validated.where(F.col("reason").isNull())
    return (M.score(model, accepted, ["request_id", "position"])
            .select("request_id", "position", F.col("prediction").cast("int").alias("isfraud")))


def score_request_payloads(spark: SparkSession, root: str, out_root: str | None = None,
                           runs_path: str | None = None) -> DataFrame:
    """Every accepted scoring record scored with the current model; rejects
    go to their own table. Fails when no model is available."""
    out_root = out_root or new_run_dir(spark, "score_request_payloads")
    model = serving_model(spark, root, runs_path)
    validated = C.write_parquet(SC.validated_records(spark, root), f"{out_root}/validated")
    SC.write_rejects(validated, out_root)
    return score_records(model, validated)


def weekly_retrain_backfill(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Train every complete landed batch that has no saved model yet, in the
    run history or in this job's own runs table. Rerunning after success
    adds no rows."""
    out_root = out_root or new_run_dir(spark, "weekly_retrain_backfill")
    runs_path = f"{out_root}/runs"
    done = (tables.model_runs(spark, root).where(F.col("model_uri").isNotNull()).select("batch_name"))
    if path_exists(spark, runs_path):
        done = done.unionByName(spark.read.schema(RUN_SCHEMA).parquet(runs_path).select("batch_name"))
    todo = complete_batches(tables.batch_landings(spark, root)).join(done, "batch_name", "left_anti")
    # One small row per pending batch: each is a separate distributed fit.
    pending = sorted(r["batch_name"] for r in todo.select("batch_name").distinct().collect())
    train_batches(spark, root, pending, out_root)
    runs = spark.read.schema(RUN_SCHEMA).parquet(runs_path) if path_exists(spark, runs_path) \
        else spark.createDataFrame([], RUN_SCHEMA)
    return runs.where(F.col("batch_name").isin(pending) if pending else F.lit(False)).select(*RESULT_COLUMNS)

