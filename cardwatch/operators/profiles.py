"""Choosing among several landed versions of a cardholder's profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.enrich import salted_join
from cardwatch.operators.spatial import locations, planar_distance
from cardwatch.sources.tables import CUSTOMER_ATTRS

HOME = ["x_customer_id", "y_customer_id"]


def ranked_versions(customers: DataFrame, payments: DataFrame, terminals: DataFrame,
                    hot_terminals: list = ()) -> DataFrame:
    """Every distinct version of every profile with ``n_versions`` and ``rank``, 1 for
    the one that fits best: the mean distance from its home to the terminals of the
    cardholder's ``payments`` (TRANSACTION_ID, CUSTOMER_ID, TERMINAL_ID, each once) is
    the lowest.

    Terminals count only with exactly one known location. Versions without a home
    come last. Ties go to the smallest version by its values in column order, nulls
    last. Payments are looked at only for cardholders with several versions, and
    counted by terminal before they meet locations.
    """
    versions = customers.select("CUSTOMER_ID", *CUSTOMER_ATTRS).where("CUSTOMER_ID IS NOT NULL").distinct()
    counts = versions.groupBy("CUSTOMER_ID").agg(F.count(F.lit(1)).alias("n_versions"))
    several = versions.join(counts.where("n_versions > 1").select("CUSTOMER_ID"), "CUSTOMER_ID")
    homes = several.select("CUSTOMER_ID", *HOME).dropna().distinct()
    known = locations(terminals, "TERMINAL_ID", "x_terminal_id", "y_terminal_id").groupBy(
        F.col("id").alias("TERMINAL_ID")).agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("x"), F.min("y").alias("y"))
    visits = (payments.join(homes.select("CUSTOMER_ID").distinct(), "CUSTOMER_ID", "left_semi")
              .groupBy("CUSTOMER_ID", "TERMINAL_ID").agg(F.count(F.lit(1)).alias("n_tx")))
    visits = salted_join(visits, known.where("n = 1").drop("n"), "TERMINAL_ID", list(hot_terminals), how="inner")
    distance = planar_distance(*[F.col(c) for c in (*HOME, "x", "y")])
    misfit = homes.join(visits, "CUSTOMER_ID").groupBy("CUSTOMER_ID", *HOME).agg(
        (F.sum(distance * F.col("n_tx")) / F.sum("n_tx")).alias("misfit"))
    has_home: Column = F.col(HOME[0]).isNotNull() & F.col(HOME[1]).isNotNull()
    order = Window.partitionBy("CUSTOMER_ID").orderBy(F.desc(has_home), "misfit",
                                                      *[F.asc_nulls_last(c) for c in CUSTOMER_ATTRS])
    return (versions.join(counts, "CUSTOMER_ID").join(misfit, ["CUSTOMER_ID", *HOME], "left")
            .withColumn("rank", F.row_number().over(order))
            .select("CUSTOMER_ID", "n_versions", *CUSTOMER_ATTRS, "rank"))
