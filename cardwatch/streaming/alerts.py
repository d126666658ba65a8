"""Alerts on cards with large payments, kept right while payments stream in.

A card's first large payment raises an alert, and so does each later one that happens
a day or more after the card's latest alert. Payments come in any order, and one that
comes late can change every later alert of its card. So the stream's state keeps the
large payments of each card, and each change gives all alerts of the card anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cardwatch.session import new_run_dir, path_exists
from cardwatch.sources.streams import epoch_sink, run_until_consumed, table_stream

LARGE_AMOUNT = 220
QUIET_SECONDS = 24 * 3600
STATE = "seconds array<long>, ids array<long>, amounts array<double>"
OUTPUT = "CUSTOMER_ID long, second long, TRANSACTION_ID long, n_large long, amount_sum double"


def alerts_of(payments: list[tuple[int, int, float]]) -> list[tuple[int, int, int, float]]:
    """(second, payment id, payments, amount) of each alert of one card, from its
    large payments (second, id, amount)."""
    alerts: list[tuple[int, int, int, float]] = []
    for second, payment, amount in sorted(payments):
        if not alerts or second >= alerts[-1][0] + QUIET_SECONDS:
            alerts.append((second, payment, 1, amount))
        else:
            start, first, n, total = alerts[-1]
            alerts[-1] = start, first, n + 1, total + amount
    return alerts


def update_card(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Adds new payments to the card's state. Gives its alerts if any payment is new."""
    stored = zip(*state.get, strict=True) if state.exists else ()
    known = {payment: (second, payment, amount) for second, payment, amount in stored}
    before = len(known)
    for rows in batches:
        for row in rows.itertuples(index=False):
            known.setdefault(int(row.TRANSACTION_ID), (int(row.second), int(row.TRANSACTION_ID), float(row.TX_AMOUNT)))
    if len(known) > before:
        state.update(tuple(list(column) for column in zip(*known.values(), strict=True)))
        yield pd.DataFrame([(key[0], *alert) for alert in alerts_of(list(known.values()))],
                           columns=["CUSTOMER_ID", "second", "TRANSACTION_ID", "n_large", "amount_sum"])


def stream_card_alerts(spark: SparkSession, root: str, out_root: str | None = None, source_root: str | None = None,
                       file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """All alerts once the stream is consumed: the card, the time and id of the payment
    that raised the alert, and the number and sum of its large payments within a day.
    A restart with the same ``out_root`` goes on from the checkpoint."""
    out_root = out_root or new_run_dir(spark, "stream_card_alerts")
    payments = table_stream(spark, source_root or root, "card_transactions", max_files_per_trigger, file_glob)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    large = payments.where(F.col("TX_AMOUNT") > LARGE_AMOUNT).select(
        "CUSTOMER_ID", F.timestamp_diff("SECOND", epoch, F.col("TX_DATETIME")).alias("second"), "TRANSACTION_ID", "TX_AMOUNT")
    changed = large.groupBy("CUSTOMER_ID").applyInPandasWithState(update_card, OUTPUT, STATE, "update",
                                                                  GroupStateTimeout.NoTimeout)
    run_until_consumed(changed.writeStream.outputMode("update").foreachBatch(epoch_sink(f"{out_root}/alerts")),
                       f"{out_root}/checkpoint")
    # A card's alerts are those of the latest micro-batch that changed it.
    schema = f"{OUTPUT}, epoch long"
    rows = (spark.read.schema(schema).parquet(f"{out_root}/alerts") if path_exists(spark, f"{out_root}/alerts")
            else spark.createDataFrame([], schema))
    latest = F.max("epoch").over(Window.partitionBy("CUSTOMER_ID"))
    return rows.withColumn("latest", latest).where("epoch = latest").select(
        "CUSTOMER_ID", F.timestamp_add("SECOND", F.col("second"), epoch).alias("alert_at"), "TRANSACTION_ID", "n_large",
        "amount_sum")


CARD_ALERTS_SQL = f"""
WITH RECURSIVE
p AS (SELECT DISTINCT CUSTOMER_ID, TX_DATETIME AS t, TRANSACTION_ID, TX_AMOUNT FROM card_transactions
      WHERE TX_AMOUNT > {LARGE_AMOUNT}),
a AS (SELECT CUSTOMER_ID, min(t) AS t FROM p GROUP BY 1
      UNION ALL
      SELECT a.CUSTOMER_ID, (SELECT min(p.t) FROM p WHERE p.CUSTOMER_ID = a.CUSTOMER_ID AND p.t >= a.t + INTERVAL 24 HOUR)
      FROM a WHERE a.t IS NOT NULL)
SELECT a.CUSTOMER_ID, a.t AS alert_at, arg_min(p.TRANSACTION_ID, (p.t, p.TRANSACTION_ID)) AS TRANSACTION_ID,
       count(*) AS n_large, sum(p.TX_AMOUNT) AS amount_sum
FROM a JOIN p ON p.CUSTOMER_ID = a.CUSTOMER_ID AND p.t >= a.t AND p.t < a.t + INTERVAL 24 HOUR
GROUP BY 1, 2
"""
