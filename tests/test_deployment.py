"""Jobs that decide how the forest is used, held against the rows they write."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from cardwatch.plans import incremental


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_a_landed_batch_leaves_other_weeks_alone(spark, root, scratch):
    incremental.incremental_feature_table(spark, root, scratch)
    folder = f"{scratch}/features"
    files = {w: sorted(os.listdir(f"{folder}/{w}")) for w in os.listdir(folder) if w.startswith("batch_name=")}
    table = spark.read.parquet(folder).collect()
    payments = spark.read.parquet(f"{scratch}/payments")
    landed = "24_06_2018-30_06_2018"
    others = [r[0] for r in payments.select("landed_batch").where(F.col("landed_batch") != landed).distinct().collect()]
    touched = {r["event_batch"] for r in incremental.apply_batch(
        spark, root, payments, landed, others, folder, {}).collect()}
    assert touched and len(touched) < len(files)
    for week, names in files.items():
        assert (sorted(os.listdir(f"{folder}/{week}")) == names) == (week.split("=")[1] not in touched)
    again = spark.read.parquet(folder).collect()
    assert Counter(map(str, again)) == Counter(map(str, table))
