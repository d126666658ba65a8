"""Repeatable keyed randomness.

``keyed_uniform(a, b, ...)`` is a uniform number in (0, 1) that depends only on
its arguments: the first 13 hex digits of ``md5('a|b|...')`` read as an integer
H, mapped to ``(H + 0.5) / 2^52``. It needs no seed stream, so every partition,
rerun or executor computes the same value for the same key, and the draws of a
sample or split do not change with partitioning.

Arguments are rendered as text: integers in decimal, dates as ``yyyy-MM-dd``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2 ** 52)


def _as_text(part) -> Column:
    if isinstance(part, Column):
        return part.cast("string")
    return F.lit(str(part))


def keyed_hash52(*parts) -> Column:
    """The 52-bit integer H of the md5 of the arguments joined by '|'."""
    text = F.concat_ws("|", *[_as_text(p) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")


def keyed_uniform(*parts) -> Column:
    """Uniform in (0, 1) from the arguments; see the module docstring."""
    return (keyed_hash52(*parts).cast("double") + F.lit(0.5)) / F.lit(TWO_POW_52)


def keyed_uniform_sql(*parts: str) -> str:
    """The same draw as a DuckDB SQL expression over the given SQL texts."""
    joined = ", ".join(parts)
    return (f"((('0x' || substr(md5(concat_ws('|', {joined})), 1, 13))::BIGINT)::DOUBLE + 0.5)"
            f" / 4503599627370496.0")
