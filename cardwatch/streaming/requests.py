"""Streaming jobs over scoring-service calls: continuous validation and
scoring, and hourly traffic per endpoint.

Redelivered calls are identical copies; the streams drop them by request id
before anything else. Each job consumes what is available and stops; a rerun
with the same ``out_root`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.operators import records as RC
from cardwatch.plans import training as TR
from cardwatch.session import new_run_dir
from cardwatch.sources.streams import epoch_sink, latest_per_key, read_epochs, run_until_consumed, table_stream

PREDICTION_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("isfraud", T.IntegerType()),
])
REJECT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])


def _requests(spark: SparkSession, root: str, source_root: str | None, file_glob: str | None,
              max_files_per_trigger: int | None) -> DataFrame:
    return table_stream(spark, source_root or root, "scoring_requests", max_files_per_trigger, file_glob)


def score_call_stream(calls: DataFrame, model: PipelineModel, out_root: str) -> None:
    """Validate and score a stream of distinct calls: accepted records go to
    the predictions sink, rejected records and calls to the rejects sink."""
    predictions = epoch_sink(f"{out_root}/predictions")
    rejects = epoch_sink(f"{out_root}/rejects")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        validated = RC.validate_records(RC.explode_records(batch)).persist()
        try:
            predictions(TR.score_records(model, validated), epoch_id)
            rejects(validated.where(F.col("reason").isNotNull()).select("request_id", "position", "reason"),
                    epoch_id)
        finally:
            validated.unpersist()

    run_until_consumed(calls.writeStream.foreachBatch(handle), f"{out_root}/checkpoint")


def stream_score_requests(spark: SparkSession, root: str, out_root: str | None = None,
                          source_root: str | None = None, file_glob: str | None = None,
                          max_files_per_trigger: int | None = None, runs_path: str | None = None) -> DataFrame:
    """Scoring calls validated and scored as they arrive with the current
    model; one prediction per accepted (request_id, position).

    The model is the latest one saved in ``runs_path`` (a runs table written
    by the training jobs) when given, else the forest of the batch of the
    run history's current run. Without a model the job fails."""
    out_root = out_root or new_run_dir(spark, "stream_score_requests")
    model = TR.serving_model(spark, root, runs_path)
    calls = _requests(spark, root, source_root, file_glob, max_files_per_trigger).dropDuplicates(["request_id"])
    score_call_stream(calls, model, out_root)
    return read_epochs(spark, f"{out_root}/predictions", PREDICTION_SCHEMA)


def stream_rejects(spark: SparkSession, out_root: str) -> DataFrame:
    """The rejected records and calls written by ``stream_score_requests``."""
    return read_epochs(spark, f"{out_root}/rejects", REJECT_SCHEMA)


VOLUME_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("n_calls", T.LongType()),
    T.StructField("n_records", T.LongType()),
    T.StructField("n_rejected", T.LongType()),
])


def request_volume(calls: DataFrame) -> DataFrame:
    """Calls, record rows and rejected rows per one-hour window of
    ``received_at`` and endpoint. Every call
    keeps at least one row (an empty list included), and the row at its
    first position counts the call."""
    rows = RC.validate_records(RC.explode_records(calls, keep_empty=True))
    is_record = F.coalesce(F.col("reason"), F.lit("")) != "empty"
    first = F.col("position").isNull() | (F.col("position") == 0)
    return (rows.groupBy(F.window("received_at", "1 hour").alias("w"), "endpoint")
            .agg(F.sum(F.when(first, 1).otherwise(0)).cast("long").alias("n_calls"),
                 F.sum(F.when(is_record, 1).otherwise(0)).cast("long").alias("n_records"),
                 F.sum(F.when(is_record & F.col("reason").isNotNull(), 1).otherwise(0)).cast("long")
                 .alias("n_rejected"))
            .select(F.col("w.start").alias("window_start"), "endpoint", "n_calls", "n_records",
                    "n_rejected"))


def stream_request_volume(spark: SparkSession, root: str, out_root: str | None = None,
                          source_root: str | None = None, file_glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running hourly calls and records per endpoint. A call counts in its hour
    however late it comes: call ids and counts are kept in the stream's state for
    good (in RocksDB at scale)."""
    out_root = out_root or new_run_dir(spark, "stream_request_volume")
    calls = _requests(spark, root, source_root, file_glob, max_files_per_trigger).dropDuplicates(["request_id"])
    writer = request_volume(calls).writeStream.outputMode("update").foreachBatch(epoch_sink(f"{out_root}/volume"))
    run_until_consumed(writer, f"{out_root}/checkpoint")
    return latest_per_key(spark, f"{out_root}/volume", VOLUME_SCHEMA, ["window_start", "endpoint"])
