"""Streams equal their batch jobs whatever the batching, and a stop and
restart from the checkpoint neither drops nor repeats rows.

Each test lands a table as many small files in a folder of its own, in a
shuffled order, streams the first part, stops, lands the rest and restarts.
"""

import os

import pytest
from pyspark.sql import functions as F

from cardwatch.plans import enrichment, quality
from cardwatch.streaming import alerts as ST_ALERTS
from cardwatch.streaming import transactions as ST
from conftest import tables_dir
from oracle import compare


def land_in_parts(spark, root, table, folder, n_parts):
    """Write ``table`` as ``n_parts`` files, in a shuffled row order."""
    df = spark.read.parquet(f"{root}/{table}.parquet").coalesce(1).withColumn("_o", F.rand(11))
    tmp = f"{folder}-all"
    df.repartitionByRange(n_parts, "_o").sortWithinPartitions("_o").drop("_o").write.parquet(tmp)
    files = sorted(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    return tmp, files


def stage(tmp, files, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for f in files[:upto]:
        target = os.path.join(folder, f)
        if not os.path.exists(target):
            os.link(os.path.join(tmp, f), target)


@pytest.fixture(scope="module")
def root(data_dir):
    return tables_dir("odd")


def run_twice(spark, root, scratch, table, job, n_parts=6):
    """Stream the first half of the files, one at a time, stop, land the rest and
    restart."""
    folder = os.path.join(scratch, table)
    tmp, files = land_in_parts(spark, root, table, folder, n_parts)
    out_root = os.path.join(scratch, "out")
    stage(tmp, files, folder, len(files) // 2)
    job(spark, root, out_root=out_root, source_root=folder, file_glob="part-*.parquet",
        max_files_per_trigger=1)
    stage(tmp, files, folder, len(files))
    return job(spark, root, out_root=out_root, source_root=folder, file_glob="part-*.parquet",
               max_files_per_trigger=1)


def test_feature_stream_equals_batch(spark, root, scratch):
    got = run_twice(spark, root, scratch, "card_transactions", ST.stream_feature_table)
    ok, msg = compare(got, root, enrichment.ALL_BATCHES_FEATURE_TABLE_SQL)
    assert ok, msg


def test_fraud_counts_ignore_redelivered_rows(spark, root, scratch):
    got = run_twice(spark, root, scratch, "card_transactions", ST.stream_batch_fraud_counts)
    ok, msg = compare(got, root, ST.BATCH_FRAUD_COUNTS_SQL)
    assert ok, msg


def test_validation_stream_equals_batch(spark, root, scratch):
    got = run_twice(spark, root, scratch, "card_transactions", ST.stream_validate_transactions)
    ok, msg = compare(got, root, quality.QUARANTINE_BAD_TRANSACTIONS_SQL)
    assert ok, msg


def test_card_alerts_are_corrected_by_late_payments(spark, root, scratch):
    got = run_twice(spark, root, scratch, "card_transactions", ST_ALERTS.stream_card_alerts)
    ok, msg = compare(got, root, ST_ALERTS.CARD_ALERTS_SQL)
    assert ok, msg


def test_alerts_stay_quiet_for_a_day():
    hours = [54, 0, 30, 20, 20]
    payments = [(h * 3600, i, 300.0) for i, h in enumerate(hours)]
    assert ST_ALERTS.alerts_of(payments) == [(0, 1, 3, 900.0), (30 * 3600, 2, 1, 300.0), (54 * 3600, 0, 1, 300.0)]


@pytest.mark.parametrize("partitioned", [False, True])
def test_streams_read_folder_tables(spark, data_dir, scratch, partitioned):
    """A table stored as a folder, partitioned by batch or not, gives the same
    rows as one file, with default arguments."""
    source = os.path.join(data_dir, "sf0.001")
    for name in ("card_transactions", "customer_profiles", "terminal_profiles", "scoring_requests"):
        writer = spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write
        if partitioned and name == "card_transactions":
            writer = writer.partitionBy("batch_name")
        writer.parquet(f"{scratch}/{name}.parquet")
    for job in (ST.stream_batch_fraud_counts, ST.stream_feature_table):
        # A sum of amounts depends on the order of the rows in its last digits.
        one, many = job(spark, source).drop("amount_sum"), job(spark, scratch).drop("amount_sum")
        assert many.count() == one.count() > 0
        assert many.select(*one.columns).exceptAll(one).isEmpty()
