"""Weekly batch calendar and time features.

Batches are consecutive seven-day weeks from a first start date (2018-06-17 by
default). A batch is named ``dd_MM_yyyy-dd_MM_yyyy`` for its first and last
day. Timestamps are ``timestamp_ntz``, so no session time zone shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_START = "2018-06-17"
BATCH_DAYS = 7
NAME_FORMAT = "dd_MM_yyyy"


def _date(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("date")


def week_index(ts: Column, start=FIRST_START, days: int = BATCH_DAYS) -> Column:
    """k = floor(days from ``start`` to the date of ``ts`` / ``days``)."""
    return F.floor(F.datediff(F.to_date(ts), _date(start)) / F.lit(days)).cast("int")


def week_start(ts: Column, start=FIRST_START, days: int = BATCH_DAYS) -> Column:
    """Start date of the ``days``-long batch holding ``ts``."""
    return F.date_add(_date(start), week_index(ts, start, days) * F.lit(days))


def span_name(first: Column, last: Column) -> Column:
    """``dd_MM_yyyy-dd_MM_yyyy`` of two dates."""
    return F.concat(F.date_format(first, NAME_FORMAT), F.lit("-"), F.date_format(last, NAME_FORMAT))


def batch_name_of(start: Column, days: int = BATCH_DAYS) -> Column:
    """Name of the batch starting on ``start``."""
    return span_name(start, F.date_add(start, days - 1))


def batch_start_of(batch_name: Column) -> Column:
    """The date in the first half of a batch name; null when unreadable."""
    return F.to_date(F.try_to_timestamp(F.substring(batch_name, 1, 10), F.lit(NAME_FORMAT)))


def day_of_week(ts: Column) -> Column:
    """1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(ts)


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts)
