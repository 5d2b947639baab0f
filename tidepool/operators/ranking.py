"""Top-N per group.

``row_number() <= n`` over a window is planned by Spark as a ``WindowGroupLimit``:
each task keeps at most ``n`` rows per group before the shuffle, so a group's
final sort sees at most ``n`` rows per upstream task however large the group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order_cols`` order, numbered
    from 1 in ``rank_col``.  The order must be total for a deterministic result
    (add a tie-breaking key)."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
