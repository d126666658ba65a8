"""Repeatable synthetic tables with the payment simulator's distributions, for
load-test and training tables at cluster scale.

Every value is a pure function of a seed, a name and the row's key (see
``keyed_uniform``), so results do not depend on partitioning, reruns or the
number of executors, and no random stream has to be shared between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.keyed import keyed_uniform

CUSTOMER_SEED = 0
TERMINAL_SEED = 1
# Uniform ranges (lo, hi) of the simulator's profile attributes.
CUSTOMER_SPEC = {"x_customer_id": (0.0, 100.0), "y_customer_id": (0.0, 100.0), "mean_amount": (5.0, 100.0),
                 "mean_nb_tx_per_day": (0.0, 4.0)}
TERMINAL_SPEC = {"x_terminal_id": (0.0, 100.0), "y_terminal_id": (0.0, 100.0)}


def seeded_attributes(ids: DataFrame, key: str, spec: dict[str, tuple[float, float]], seed: int) -> DataFrame:
    """One row per distinct non-null ``key`` with, per column of ``spec``,
    ``lo + (hi - lo) * keyed_uniform(seed, column, key)``."""
    cols = [(F.lit(lo) + F.lit(hi - lo) * keyed_uniform(F.lit(seed), F.lit(name), F.col(key))).alias(name)
            for name, (lo, hi) in spec.items()]
    return ids.select(key).where(F.col(key).isNotNull()).distinct().select(key, *cols)


def seeded_customer_profiles(ids: DataFrame, key: str = "CUSTOMER_ID", seed: int = CUSTOMER_SEED) -> DataFrame:
    """x, y ~ U(0, 100); mean_amount ~ U(5, 100); std = mean / 2;
    mean_nb_tx_per_day ~ U(0, 4)."""
    rows = seeded_attributes(ids, key, CUSTOMER_SPEC, seed)
    return rows.select(key, "x_customer_id", "y_customer_id", "mean_amount",
                       (F.col("mean_amount") / 2).alias("std_amount"), "mean_nb_tx_per_day")


def seeded_terminal_profiles(ids: DataFrame, key: str = "TERMINAL_ID", seed: int = TERMINAL_SEED) -> DataFrame:
    """x, y ~ U(0, 100)."""
    return seeded_attributes(ids, key, TERMINAL_SPEC, seed)
