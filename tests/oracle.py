"""Comparison of a job's rows with its expected-result SQL run by DuckDB over the
same Parquet tables (registered as views under their table names)."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["card_transactions", "customer_profiles", "terminal_profiles", "scoring_requests", "model_runs",
          "batch_landings"]


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in pdf[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)[:10] if isinstance(x, (dt.date, dt.datetime)) else x)
                                           if x is not None else (True, 0) for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (dt.date, dt.datetime)) and isinstance(b, (dt.date, dt.datetime)) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10] and str(b)[10:].strip(" 0:") == str(a)[10:].strip(" 0:")
    return a == b


def compare(spark_df, root: str, sql: str) -> tuple[bool, str]:
    """Multiset equality of the job's rows and the SQL's rows, floats to 1e-6."""
    got = spark_df.toPandas()
    want = duck(root, sql)
    cols = list(got.columns)
    missing = [c for c in cols if c not in want.columns]
    if missing:
        return False, f"expected rows lack columns {missing}"
    a, b = rows_of(got, cols), rows_of(want, cols)
    if len(a) != len(b):
        return False, f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        if not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"first difference: {x} vs {y}"
    return True, f"{len(a)} rows equal"
