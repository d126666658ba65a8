"""Helpers shared by the jobs: reading the landed tables under a root folder,
the SQL fragments of the expected-result queries, and write-then-read sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.functions.keyed import keyed_uniform_sql
from cardwatch.sources import tables

# --- SQL fragments (DuckDB) used by the expected-result queries -----
FIRST_START_SQL = "DATE '2018-06-17'"
TXD_SQL = "txd AS (SELECT DISTINCT * FROM card_transactions)"


def week_start_sql(ts: str) -> str:
    return (f"({FIRST_START_SQL} + 7 * CAST(floor(datediff('day', {FIRST_START_SQL}, CAST({ts} AS DATE)) / 7)"
            f" AS INTEGER))")


def batch_name_sql(start: str) -> str:
    return f"(strftime({start}, '%d_%m_%Y') || '-' || strftime({start} + 6, '%d_%m_%Y'))"


def batch_start_sql(name: str) -> str:
    return f"CAST(strptime(substr({name}, 1, 10), '%d_%m_%Y') AS DATE)"


def u_sql(*parts: str) -> str:
    return keyed_uniform_sql(*parts)


# --- Reading -----------------------------------------------------------------
def tx(spark: SparkSession, root: str) -> DataFrame:
    return tables.transactions(spark, root)


def customers(spark: SparkSession, root: str) -> DataFrame:
    return tables.customers(spark, root)


def terminals(spark: SparkSession, root: str) -> DataFrame:
    return tables.terminals(spark, root)


# --- Writing -------------------------------------------------------------------
def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the written table read back, so
    callers continue from the stored rows instead of recomputing the plan."""
    if partition_by:
        # Rows of a partition meet before the write, in tasks of even size.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_partitions(df: DataFrame, path: str, by: str, gather: bool = True) -> DataFrame:
    """Write ``df`` partitioned by the column ``by``, replacing only the partitions
    that it has rows for. The files of all others stay. Returns the whole table.

    To ``gather`` the rows of a partition first makes fewer files, but shuffles all
    rows. It can be left out if ``df`` has rows for a few partitions only."""
    rows = df.hint("rebalance", by) if gather else df
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(by).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
