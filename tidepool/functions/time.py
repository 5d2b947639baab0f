"""Epoch-time column expressions.

All window arithmetic is done on integer ticks (seconds or milliseconds since
the epoch).  Integer arithmetic keeps windows exact, epoch-aligned and
independent of the session time zone; conversion to ``TimestampType`` happens
only when a result column is produced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(t: Column | str, width: int) -> Column:
    """Largest multiple of ``width`` not above ``t`` (floor, also for negatives)."""
    t = col(t)
    return t - F.pmod(t, F.lit(width))


def ceil_to(t: Column | str, width: int) -> Column:
    """Smallest multiple of ``width`` not below ``t``."""
    t = col(t)
    return t + F.pmod(-t, F.lit(width))


def seconds_ts(t: Column | str) -> Column:
    """Epoch seconds as a UTC timestamp."""
    return F.timestamp_seconds(col(t))


def millis_ts(t: Column | str) -> Column:
    """Epoch milliseconds as a UTC timestamp."""
    return F.timestamp_millis(col(t))


def epoch_day(t_seconds: Column | str) -> Column:
    """UTC calendar day of an epoch-seconds column, as a ``DateType``."""
    return F.date_from_unix_date(F.floor(col(t_seconds) / SECONDS_PER_DAY).cast("int"))


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(col(ts))
