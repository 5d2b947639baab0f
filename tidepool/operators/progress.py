"""Event-time progress (watermarks) and lateness on tables.

A streaming engine judges a row late against the watermark it has seen when
the row arrives.  On a table the same judgement needs the arrival order: the
watermark for a row is the largest event time among rows that arrived before
it, less the allowed disorder.  That prefix maximum is computed in parallel by
:func:`tidepool.operators.ordered.prior_max`.

Lateness is judged per window, against one watermark for all keys.  With ``W``
the watermark, ``end`` the end of the row's window and ``L`` the allowed
lateness:

* ``on_time``  - no watermark yet, or ``W < end``
* ``late``     - ``end <= W < end + L``: the window is revised
* ``too_late`` - ``W >= end + L``: the row goes to a side output
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.ordered import DEFAULT_BLOCK, prior_max

ON_TIME = "on_time"
LATE = "late"
TOO_LATE = "too_late"


def with_watermark(
    df: DataFrame, arrival_col: str, time_col: str, delay: int, out: str = "watermark", width: int = DEFAULT_BLOCK
) -> DataFrame:
    """Add ``out`` = (largest ``time_col`` among earlier arrivals) - ``delay``,
    in the ticks of ``time_col``; null for the first arrival."""
    return prior_max(df, arrival_col, time_col, "_prior_max", width).withColumn(
        out, F.col("_prior_max") - F.lit(delay)
    ).drop("_prior_max")


def lateness(watermark: Column, window_end: Column, allowed_lateness: int) -> Column:
    """Lateness class of a row from its watermark and its window's end."""
    return (
        F.when(watermark.isNull() | (watermark < window_end), F.lit(ON_TIME))
        .when(watermark < window_end + allowed_lateness, F.lit(LATE))
        .otherwise(F.lit(TOO_LATE))
    )
