"""Hand-written boundary cases on small rows built by the tests."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from cardwatch.operators import batches as B
from cardwatch.operators import labels as L
from cardwatch.operators import metrics as MT
from cardwatch.operators import model as M
from cardwatch.operators.enrich import add_time_features, enrich
from cardwatch.sources.tables import CUSTOMERS, TERMINALS, TRANSACTIONS

TS = dt.datetime


def tx_rows(spark, rows):
    """Payments from dicts; unspecified columns get plain defaults."""
    base = {"TRANSACTION_ID": 0, "TX_DATETIME": TS(2018, 6, 17, 12), "CUSTOMER_ID": 1, "TERMINAL_ID": 1,
            "TX_AMOUNT": 10.0, "TX_TIME_SECONDS": 0, "TX_TIME_DAYS": 0, "TX_FRAUD": 0, "TX_FRAUD_SCENARIO": 0,
            "batch_name": "17_06_2018-23_06_2018"}
    data = [tuple({**base, **r}[f.name] for f in TRANSACTIONS.fields) for r in rows]
    return spark.createDataFrame(data, TRANSACTIONS)


def test_amount_rule_boundary(spark):
    tx = tx_rows(spark, [{"TRANSACTION_ID": 1, "TX_AMOUNT": 220.00}, {"TRANSACTION_ID": 2, "TX_AMOUNT": 220.01},
                         {"TRANSACTION_ID": 3, "TX_AMOUNT": None}])
    got = {r["TRANSACTION_ID"]: r["amount_fraud"] for r in L.label_amount_threshold(tx).collect()}
    assert got == {1: 0, 2: 1, 3: 0}


def test_terminal_window_covers_28_days(spark):
    draws = spark.createDataFrame([(dt.date(2018, 6, 17), 0, "terminal", 1, 5)],
                                  "week_start date, window_day int, kind string, rank int, key_id bigint")
    tx = tx_rows(spark, [{"TRANSACTION_ID": 1, "TERMINAL_ID": 5, "TX_TIME_DAYS": 27},
                         {"TRANSACTION_ID": 2, "TERMINAL_ID": 5, "TX_TIME_DAYS": 28},
                         {"TRANSACTION_ID": 3, "TERMINAL_ID": None, "TX_TIME_DAYS": 1}])
    got = {r["TRANSACTION_ID"]: r["terminal_fraud"] for r in L.compromised_terminal_flags(tx, draws).collect()}
    assert got == {1: 1, 2: 0, 3: 0}


def test_customer_window_covers_14_days(spark):
    draws = spark.createDataFrame([(dt.date(2018, 6, 17), 0, "customer", 1, 9),
                                   (dt.date(2018, 6, 17), 1, "customer", 1, 9)],
                                  "week_start date, window_day int, kind string, rank int, key_id bigint")
    tx = tx_rows(spark, [{"TRANSACTION_ID": 1, "CUSTOMER_ID": 9, "TX_TIME_DAYS": 13},
                         {"TRANSACTION_ID": 2, "CUSTOMER_ID": 9, "TX_TIME_DAYS": 14}])
    got = sorted((r["window_day"], r["TRANSACTION_ID"]) for r in L.compromised_customer_matches(tx, draws).collect())
    # Day 13 is inside both windows; day 14 only inside the window opened on day 1.
    assert got == [(0, 1), (1, 1), (1, 2)]


def test_one_third_sample_sizes(spark):
    rows = [(dt.date(2018, 6, 17), day, day * 100 + i) for day, n in [(0, 2), (1, 3), (2, 7)] for i in range(n)]
    matches = spark.createDataFrame(rows, "week_start date, window_day int, TRANSACTION_ID bigint")
    got = {r["window_day"]: r["n"] for r in
           L.one_third_pick_sample(matches).groupBy("window_day").agg(F.count("*").alias("n")).collect()}
    assert got == {1: 1, 2: 2}


def test_picked_twice_inflates_by_25_and_wins_scenario(spark):
    tx = tx_rows(spark, [{"TRANSACTION_ID": 1, "TX_AMOUNT": 50.0}, {"TRANSACTION_ID": 2, "TX_AMOUNT": 300.0}])
    picks = spark.createDataFrame([(1, 2), (2, 1)], "TRANSACTION_ID bigint, picks int")
    got = {r["TRANSACTION_ID"]: r["TX_AMOUNT"] for r in L.inflate_amounts(tx, picks).collect()}
    assert got == {1: 1250.0, 2: 1500.0}
    flags = spark.createDataFrame([(1, dt.date(2018, 6, 17), 50.0, False, 0, 2),
                                   (2, dt.date(2018, 6, 17), 300.0, True, 1, 1),
                                   (3, dt.date(2018, 6, 17), 300.0, True, 0, 0)],
                                  "TRANSACTION_ID bigint, week_start date, TX_AMOUNT double, rule1 boolean, "
                                  "terminal_fraud int, picks int")
    labelled = {r["TRANSACTION_ID"]: (r["TX_FRAUD_SCENARIO"], r["TX_FRAUD"]) for r in L.label_frauds(flags).collect()}
    assert labelled == {1: (3, 1), 2: (3, 1), 3: (1, 1)}
    counts = L.scenario_counts(flags).collect()[0]
    # Row 2 matches all three rules and counts for rule 1 only.
    assert (counts["n_rule1"], counts["n_rule2"], counts["n_rule3"]) == (2, 0, 1)


def test_one_day_week_has_no_windows(spark):
    tx = L.with_week(tx_rows(spark, [{"TRANSACTION_ID": 1, "TX_TIME_DAYS": 0}]))
    assert L.window_slots(tx).isEmpty()


def test_hard_pr_area(spark):
    rows = [(1, 1)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 4
    df = spark.createDataFrame([("a", y, p) for y, p in rows], "g string, y int, p int")
    assert MT.hard_pr_area(df, ["g"], "y", "p").collect()[0]["area_under_pr"] == pytest.approx(0.7)
    none = spark.createDataFrame([("a", 1 if i < 2 else 0, 0) for i in range(10)], "g string, y int, p int")
    assert MT.hard_pr_area(none, ["g"], "y", "p").collect()[0]["area_under_pr"] == pytest.approx(0.2)
    no_pos = spark.createDataFrame([("a", 0, 1), ("a", 0, 0)], "g string, y int, p int")
    assert MT.hard_pr_area(no_pos, ["g"], "y", "p").collect()[0]["area_under_pr"] == 0.0


def test_time_features_are_zone_free(spark):
    tx = tx_rows(spark, [{"TRANSACTION_ID": 1, "TX_DATETIME": TS(2018, 6, 17, 0, 10)}])
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        r = add_time_features(tx).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (r["day_of_week"], r["hour"]) == (1, 0)


def test_week_boundary(spark):
    tx = tx_rows(spark, [{"TRANSACTION_ID": 1, "TX_DATETIME": TS(2018, 6, 23, 23, 59)},
                         {"TRANSACTION_ID": 2, "TX_DATETIME": TS(2018, 6, 24, 0, 0)}])
    got = {r["TRANSACTION_ID"]: r["event_batch"] for r in B.assign_weekly_batches(tx).collect()}
    assert got == {1: "17_06_2018-23_06_2018", 2: "24_06_2018-30_06_2018"}


def test_equal_timestamps_are_ordered_by_id(spark):
    tx = tx_rows(spark, [{"TRANSACTION_ID": i, "TX_DATETIME": TS(2018, 6, 18, 9)} for i in (5, 3, 9)]
                 + [{"TRANSACTION_ID": 1, "TX_DATETIME": TS(2018, 6, 19, 9)}])
    got = {r["TRANSACTION_ID"]: r["new_id"] for r in B.chronological_ids(tx).collect()}
    assert got == {3: 0, 5: 1, 9: 2, 1: 3}


def test_hour_23_and_saturday_encode_as_zeros(spark):
    rows = spark.createDataFrame([(1, 7, 23), (2, 1, 0)], "TRANSACTION_ID bigint, day_of_week int, hour int")
    got = {r["TRANSACTION_ID"]: r for r in M.one_hot_slots(rows, ["TRANSACTION_ID"]).collect()}
    assert (got[1]["hour_slot"], got[1]["dow_slot"]) == (None, None)
    assert (got[2]["hour_slot"], got[2]["dow_slot"], got[2]["hour_size"], got[2]["dow_size"]) == (0, 1, 23, 7)


def test_unknown_and_duplicate_profile_keys(spark):
    tx = tx_rows(spark, [{"TRANSACTION_ID": 1, "CUSTOMER_ID": 1}, {"TRANSACTION_ID": 2, "CUSTOMER_ID": 404}])
    cust = spark.createDataFrame([(1, 1.0, 1.0, 10.0, 5.0, 1.0), (1, 2.0, 2.0, 10.0, 5.0, 1.0)], CUSTOMERS)
    term = spark.createDataFrame([(1, 1.0, 1.0)], TERMINALS)
    rows = enrich(tx, cust, term).collect()
    assert sorted(r["TRANSACTION_ID"] for r in rows) == [1, 1, 2]
    assert [r["x_customer_id"] for r in rows if r["TRANSACTION_ID"] == 2] == [None]


def test_complete_batches_and_cursor(spark):
    rows = [(1, "17_06_2018-23_06_2018", "transactions.csv", TS(2018, 6, 24, 0, 1), 1),
            (2, "17_06_2018-23_06_2018", "customers.csv", TS(2018, 6, 24, 0, 2), 1),
            (3, "17_06_2018-23_06_2018", "terminals.csv", TS(2018, 6, 25, 0, 3), 1),
            (4, "17_06_2018-23_06_2018", "terminals.csv", TS(2018, 6, 26, 0, 3), 1),
            (5, "24_06_2018-30_06_2018", "transactions.csv", TS(2018, 7, 1, 0, 1), 1),
            (6, "24_06_2018-30_06_2018", "Customers.csv", TS(2018, 7, 1, 0, 1), 1)]
    landings = spark.createDataFrame(rows, "landing_id bigint, batch_name string, file_name string, "
                                           "landed_at timestamp_ntz, n_bytes bigint")
    done = [r.asDict() for r in B.complete_batches(landings).collect()]
    assert done == [{"batch_name": "17_06_2018-23_06_2018", "completed_at": TS(2018, 6, 25, 0, 3),
                     "n_notices": 4, "relanded": True}]
    cursor = B.next_batch_cursor(landings).collect()[0]
    assert cursor == Row(last_complete_batch="17_06_2018-23_06_2018", next_start=dt.date(2018, 6, 24),
                         pending_batches=1)


def test_csv_landing_round_trip_and_lists(spark, scratch):
    from cardwatch.sources import landing as LD
    tx = tx_rows(spark, [{"TRANSACTION_ID": 1, "TX_AMOUNT": None}, {"TRANSACTION_ID": 1, "TX_AMOUNT": None},
                         {"TRANSACTION_ID": 2, "TX_DATETIME": TS(2018, 6, 18, 23, 59, 59)},
                         {"TRANSACTION_ID": 3, "batch_name": "24_06_2018-30_06_2018"}])
    cust = spark.createDataFrame([(1, 1.5, None, 10.0, 5.0, 1.0)], CUSTOMERS)
    term = spark.createDataFrame([(1, 1.0, 1.0)], TERMINALS)
    counts = {r["file_name"]: r["n_rows"] for r in
              LD.land_batch(tx, cust, term, scratch, "17_06_2018-23_06_2018").collect()}
    assert counts == {"transactions.csv": 3, "customers.csv": 1, "terminals.csv": 1}
    back = LD.read_csv(spark, f"{scratch}/17_06_2018-23_06_2018/transactions.csv", TRANSACTIONS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, tx.where("TRANSACTION_ID < 3").collect()))
    with pytest.raises(FileExistsError):
        LD.land_batch(tx, cust, term, scratch, "17_06_2018-23_06_2018")
    lists = spark.createDataFrame([(1, [3, 5], 2)], "CUSTOMER_ID bigint, available_terminals array<bigint>, "
                                                    "nb_terminals int")
    LD.write_csv(lists, f"{scratch}/lists.csv")
    assert LD.read_csv(spark, f"{scratch}/lists.csv").collect()[0]["available_terminals"] == "[3,5]"


def test_second_write_of_a_batch_table_fails(spark, data_dir, scratch):
    import os

    from pyspark.errors import AnalysisException

    from cardwatch.plans import enrichment
    root = os.path.join(data_dir, "sf0.001")
    first = enrichment.batch_feature_table(spark, root, "17_06_2018-23_06_2018", out_root=scratch)
    assert first.count() > 0
    back = enrichment.read_batch_feature_table(spark, scratch, "17_06_2018-23_06_2018")
    assert back.count() == first.count() and back.columns == first.columns
    with pytest.raises(AnalysisException):
        enrichment.batch_feature_table(spark, root, "17_06_2018-23_06_2018", out_root=scratch)


def test_saturday_at_23_sets_only_numeric_slots(spark):
    row = spark.createDataFrame([(1, 7, 23, 10.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 0.0)],
                                "TRANSACTION_ID bigint, day_of_week int, hour int, TX_AMOUNT double, "
                                "x_customer_id double, y_customer_id double, mean_amount double, std_amount double, "
                                "mean_nb_tx_per_day double, x_terminal_id double, y_terminal_id double")
    got = sorted((r["slot"], r["value"]) for r in M.feature_slots(row, ["TRANSACTION_ID"]).collect())
    # y_terminal_id is 0.0, so slot 37 is not a non-zero slot.
    assert got == [(30, 10.0), (31, 1.0), (32, 2.0), (33, 3.0), (34, 4.0), (35, 5.0), (36, 6.0)]
