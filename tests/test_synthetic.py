"""Seeded profile attributes follow their ranges."""

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import synthetic as S


def test_seeded_attributes_follow_their_ranges(spark):
    ids = spark.range(20000).withColumnRenamed("id", "CUSTOMER_ID")
    r = S.seeded_customer_profiles(ids).agg(
        F.avg("x_customer_id").alias("x"), F.min("x_customer_id").alias("x0"), F.max("x_customer_id").alias("x1"),
        F.avg("mean_amount").alias("m"), F.min("mean_amount").alias("m0"), F.max("mean_amount").alias("m1"),
        F.avg("mean_nb_tx_per_day").alias("d"), F.max(F.abs(F.col("std_amount") * 2 - F.col("mean_amount"))).alias("s"),
        F.variance("x_customer_id").alias("vx")).collect()[0]
    assert r["x"] == pytest.approx(50, abs=1.0) and 0 <= r["x0"] and r["x1"] < 100
    assert r["vx"] == pytest.approx(10000 / 12, rel=0.05)
    assert r["m"] == pytest.approx(52.5, abs=1.0) and 5 <= r["m0"] and r["m1"] < 100
    assert r["d"] == pytest.approx(2.0, abs=0.05) and r["s"] < 1e-9
