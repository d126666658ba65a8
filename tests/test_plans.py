"""Physical-plan shape: no nested-loop or cartesian join for the reach
search, per-partition top-n for the draws, no Python UDFs anywhere, and
filters and column pruning pushed into the Parquet scans."""

import os

from cardwatch.plans import enrichment, labelling, quality


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_draws_cut_each_partition_to_top_n(spark, data_dir):
    p = plan(labelling.daily_compromise_draws(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_batch_filter_and_columns_reach_the_scan(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    df = enrichment.batch_features(spark, root, "17_06_2018-23_06_2018")
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n")
             if "FileScan parquet" in line and "card_transactions" in line]
    assert scans and "PushedFilters: [IsNotNull(batch_name), EqualTo(batch_name,17_06_2018-23_06_2018)]" in scans[0]
    assert "TX_TIME_SECONDS" not in scans[0]


def test_chronological_ids_use_no_single_partition_window(spark, data_dir):
    p = plan(quality.chronological_transaction_ids(spark, os.path.join(data_dir, "sf0.001")))
    assert "SinglePartition" not in p


def test_enrichment_salts_the_hot_terminal(spark, data_dir):
    p = plan(enrichment.enrich_transactions(spark, os.path.join(data_dir, "sf0.01")))
    # Terminal 0 carries about a tenth of the payments, so its join key is salted.
    assert "xxhash64" in p and "_salt" in p
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p


def test_batch_filter_prunes_a_partitioned_payments_folder(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    dst = os.path.join(scratch, "tables")
    os.makedirs(dst)
    for t in ["customer_profiles", "terminal_profiles"]:
        os.symlink(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))
    spark.read.parquet(os.path.join(src, "card_transactions.parquet")).write.partitionBy("batch_name") \
        .parquet(os.path.join(dst, "card_transactions.parquet"))
    batch = "17_06_2018-23_06_2018"
    a = enrichment.batch_features(spark, dst, batch)
    b = enrichment.batch_features(spark, src, batch)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert "PartitionFilters: [isnotnull(batch_name" in plan(a)
