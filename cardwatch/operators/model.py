"""The fraud classifier: one-hot weekday and hour, a 38-slot feature vector
and a random forest, all Spark ML stages.

Vector layout (hour 23 and Saturday encode as all zeros, as with
``dropLast``): slots 0-22 hours 0-22, slots 23-29 weekday values 0-6, slots
30-37 TX_AMOUNT, x_customer_id, y_customer_id, mean_amount, std_amount,
mean_nb_tx_per_day, x_terminal_id, y_terminal_id, unscaled. The encoders
know the whole calendar, so a batch without late hours gives the same slots and
its model can score every hour. Values outside the calendar are rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, OneHotEncoderModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.enrich import NUMERIC_FEATURES, in_even_tasks

HOUR_SLOTS = 23
WEEKDAY_SLOTS = 7
N_SLOTS = HOUR_SLOTS + WEEKDAY_SLOTS + len(NUMERIC_FEATURES)
FOREST = {"numTrees": 10, "maxDepth": 15, "seed": 42, "impurity": "gini", "maxBins": 32,
          "bootstrap": True, "subsamplingRate": 1.0, "featureSubsetStrategy": "auto",
          "minInstancesPerNode": 1}
# Speed only (the same trees): keep each row's current node between levels
# instead of re-walking the trees, and split more nodes per pass over the data.
FOREST_SPEED = {"cacheNodeIds": True, "maxMemoryInMB": 512}
MODEL_OUTPUTS = ["hour_vec", "dow_vec", "features", "rawPrediction", "probability", "prediction", "leafId"]


def time_encoder(spark: SparkSession) -> OneHotEncoderModel:
    """One-hot encoder of hour and weekday, as wide as the calendar."""
    last = spark.createDataFrame([(HOUR_SLOTS, WEEKDAY_SLOTS)], "hour int, day_of_week int")
    return OneHotEncoder(inputCols=["hour", "day_of_week"], outputCols=["hour_vec", "dow_vec"],
                         dropLast=True, handleInvalid="error").fit(last)


def forest_pipeline(spark: SparkSession, label: str = "TX_FRAUD", extra: Sequence[str] = (), **forest) -> Pipeline:
    """Encoders, assembler and unfitted forest. Columns ``extra`` follow the 38
    slots."""
    encoder = time_encoder(spark)
    assembler = VectorAssembler(inputCols=["hour_vec", "dow_vec", *NUMERIC_FEATURES, *extra], outputCol="features",
                                handleInvalid="error")
    rf = RandomForestClassifier(featuresCol="features", labelCol=label, leafCol="leafId",
                                **{**FOREST, **FOREST_SPEED, **forest})
    return Pipeline(stages=[encoder, assembler, rf])


def fit_forest(train: DataFrame, label: str = "TX_FRAUD", extra: Sequence[str] = (), persisted: bool = False,
               **forest) -> PipelineModel:
    """Fit on the training rows. The forest scans its input several times
    (metadata, split candidates, binned points), so the rows are persisted
    for the fit and released after it. A fit takes many times the bytes of its
    rows, so tasks get a bounded number of them. For each level of the trees, every
    task sends statistics of all nodes, so there are no more tasks than cores
    unless the rows need them. Rows already ``persisted`` in such tasks are used
    as they are."""
    rows = train.select(*NUMERIC_FEATURES, *extra, "day_of_week", "hour", F.col(label).cast("double").alias(label))
    pipeline = forest_pipeline(train.sparkSession, label, extra, **forest)
    if persisted:
        return pipeline.fit(rows)
    rows = in_even_tasks(rows, *rows.columns).persist()
    try:
        return pipeline.fit(rows)
    finally:
        rows.unpersist()


def forest_of(model: PipelineModel):
    return model.stages[-1]


def tree_summary(model: PipelineModel) -> list[tuple]:
    """(tree_id, depth, n_nodes, n_leaves, n_features) of each fitted tree;
    ten rows of model metadata, read from the fitted model on the driver."""
    forest = forest_of(model)
    return [(i, int(t.depth), int(t.numNodes), int((t.numNodes + 1) // 2), int(t.numFeatures))
            for i, t in enumerate(forest.trees)]


def slot_importances(model: PipelineModel) -> list[tuple]:
    """(slot, feature, importance) of each of the 38 slots: the impurity a slot's
    splits remove, by rows reaching them, as a share of each tree and averaged
    over the trees. Model metadata, read on the driver."""
    names = ["hour"] * HOUR_SLOTS + ["day_of_week"] * WEEKDAY_SLOTS + NUMERIC_FEATURES
    values = forest_of(model).featureImportances.toArray()
    return [(slot, name, float(value)) for slot, (name, value) in enumerate(zip(names, values, strict=True))]


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the fraud ``probability`` and the hard
    ``prediction`` (1.0 when the probability is above 0.5)."""
    out = model.transform(rows)
    p = vector_to_array(F.col("probability"))[1]
    return out.select(*keep, p.alias("probability"),
                      F.when(p > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"))


def leaf_ids(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (input row, tree): the leaf index the row reaches."""
    out = model.transform(rows)
    return (out.select(*keep, F.posexplode(vector_to_array(F.col("leafId"))).alias("tree_id", "leaf"))
            .select(*keep, F.col("tree_id").cast("int").alias("tree_id"),
                    F.col("leaf").cast("long").alias("leaf_id")))


def feature_slots(features: DataFrame, keep: list[str]) -> DataFrame:
    """The 38-slot vector as (slot, value) rows, one per non-zero slot, with
    the full widths (23 hours, 7 weekday values) written out as expressions."""
    hour = F.when(F.col("hour") < HOUR_SLOTS, F.col("hour"))
    dow = F.when(F.col("day_of_week") < WEEKDAY_SLOTS, F.col("day_of_week") + F.lit(HOUR_SLOTS))
    entries = [F.struct(hour.alias("slot"), F.lit(1.0).alias("value")),
               F.struct(dow.alias("slot"), F.lit(1.0).alias("value"))]
    base = HOUR_SLOTS + WEEKDAY_SLOTS
    entries += [F.struct(F.lit(base + i).alias("slot"), F.col(c).cast("double").alias("value"))
                for i, c in enumerate(NUMERIC_FEATURES)]
    return (features.select(*keep, F.explode(F.array(*entries)).alias("e"))
            .where(F.col("e.slot").isNotNull() & (F.col("e.value") != 0))
            .select(*keep, F.col("e.slot").cast("int").alias("slot"), F.col("e.value").alias("value")))


def one_hot_slots(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Hour and weekday one-hot slots with the last category dropped, sized
    from the data (largest value seen), as the fitted encoders size them."""
    sizes = rows.agg(F.max("hour").alias("hour_size"), F.max("day_of_week").alias("dow_size"))
    joined = rows.withColumn("_k", F.lit(1)).join(F.broadcast(sizes.withColumn("_k", F.lit(1))), "_k")
    return joined.select(
        *keep, F.col("hour_size").cast("int").alias("hour_size"),
        F.when(F.col("hour") < F.col("hour_size"), F.col("hour")).cast("int").alias("hour_slot"),
        F.col("dow_size").cast("int").alias("dow_size"),
        F.when(F.col("day_of_week") < F.col("dow_size"), F.col("day_of_week")).cast("int").alias("dow_slot"))
