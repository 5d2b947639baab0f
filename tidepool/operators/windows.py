"""Time and count windows.

Time windows are aligned to the epoch and half-open ``[start, end)``; a window
of size S sliding by P starts at every multiple of P.  Empty windows emit
nothing.  Times are integer ticks (seconds or milliseconds) so every boundary
is exact.

Sliding windows with heavy overlap are the expensive case: a one-hour window
sliding every five seconds puts every row into 720 windows, and expanding rows
into windows (what ``F.window`` does) multiplies the data 720-fold before the
shuffle.  :func:`sliding_window_counts` never expands rows.  Each row maps to
the closed range of window ends that contain it; identical ranges are counted
together (the "panes"), each range becomes a +n / -n pair of boundary events,
and a running sum per key over the boundary events gives the count of every
window.  Only the final, non-empty (key, window) rows are generated, locally
after the last shuffle, so the shuffled volume is two rows per pane rather than
720 rows per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.time import ceil_to, floor_to
from tidepool.operators.ranking import top_n


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_end_range(t: Column | str, size: int, slide: int) -> tuple[Column, Column]:
    """First and last end of the windows (size, slide) that contain time ``t``.

    Windows start at multiples of ``slide``; window ``[s, s + size)`` holds ``t``
    when ``t - size < s <= t``.  When ``slide > size`` a time may lie in no
    window; then the first end is greater than the last.
    """
    t = _c(t)
    last_start = floor_to(t, slide)
    first_start = floor_to(t - size, slide) + slide
    return first_start + size, last_start + size


def range_runs(
    ranges: DataFrame, keys: Sequence[str], lo: str, hi: str, step: int, count_col: str = "count", weight: str | None = None
) -> DataFrame:
    """The points of :func:`range_counts` as runs of neighbours with the same count:
    ``keys, first_point, last_point, count``.

    The work is bounded by the number of distinct ranges per key, not by rows:
    rows are first counted per distinct range (a partial aggregate that also
    absorbs hot keys), then every range becomes two boundary events, and the
    running sum of the boundary events per key is expanded into grid points.
    """
    keys = list(keys)
    amount = F.sum(weight) if weight else F.count(F.lit(1))
    panes = ranges.groupBy(*keys, lo, hi).agg(amount.alias("_n"))
    events = panes.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.col(lo).alias("at"), F.col("_n").alias("d")),
                F.struct((F.col(hi) + step).alias("at"), (-F.col("_n")).alias("d")),
            )
        ).alias("_e"),
    ).select(*keys, F.col("_e.at").alias("_at"), F.col("_e.d").alias("_d"))
    if keys:
        # One shuffle by key serves both the merge of coincident events and
        # the running sum below; a key holds at most two events per pane.  The
        # shuffled data is small but the window rows generated after it are
        # many, so the partition count is pinned to the session's setting
        # rather than left to adaptive coalescing.
        partitions = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        events = events.repartition(partitions, *keys)
    points = events.groupBy(*keys, "_at").agg(F.sum("_d").alias("_d")).where("_d <> 0")
    w = Window.partitionBy(*keys).orderBy("_at")
    levels = points.select(
        *keys,
        "_at",
        F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_level"),
        F.lead("_at").over(w).alias("_next"),
    ).where(F.col("_level") != 0)
    return levels.select(
        *keys, F.col("_at").alias("first_point"), (F.col("_next") - step).alias("last_point"), F.col("_level").alias(count_col)
    )


def leading_runs(
    runs: DataFrame, keys: Sequence[str], step: int, n: int, width: int, count_col: str = "count"
) -> DataFrame:
    """Runs of :func:`range_runs` that may hold one of the ``n`` highest counts at a point.

    The points are cut into blocks of ``width``, a multiple of ``step``. If ``n`` keys count ``c`` or
    more all through a block, lower counts have no place in its rankings and are left out before a run
    becomes single points. Where a few keys are popular, next to nothing of a long tail is left to sort.
    """
    starts = F.sequence(floor_to("first_point", width), floor_to("last_point", width), F.lit(width).cast("long"))
    pieces = runs.withColumn("_block", F.explode(starts)).withColumns(
        {
            "first_point": F.greatest("first_point", "_block"),
            "last_point": F.least("last_point", F.col("_block") + (width - step)),
        }
    )
    held = F.sum(F.col("last_point") - F.col("first_point") + step)
    steady = pieces.groupBy(*keys, "_block").agg(held.alias("_held"), F.min(count_col).alias("_least")).where(F.col("_held") == width)
    nth = top_n(steady, ["_block"], [F.desc("_least")], n, rank_col="_rank").where(F.col("_rank") == n)
    floors = nth.select("_block", F.col("_least").alias("_floor"))  # one small row per block, however many keys there are
    ranked = pieces.join(F.broadcast(floors), "_block", "left").where(F.col(count_col) >= F.coalesce("_floor", F.lit(0)))
    return ranked.select(*keys, "first_point", "last_point", count_col)


def range_counts(
    ranges: DataFrame,
    keys: Sequence[str],
    lo: str,
    hi: str,
    step: int,
    count_col: str = "count",
    point_col: str = "window_end",
    weight: str | None = None,
    leading: tuple[int, int] | None = None,
) -> DataFrame:
    """For every grid point (multiples of ``step``), count the rows whose closed
    range ``[lo, hi]`` holds it, per key; points with a count of zero are left
    out.  With ``weight``, each row counts as its weight (pre-counted panes).
    For a ranking, ``leading`` gives ``n`` and ``width`` of :func:`leading_runs`.
    """
    runs = range_runs(ranges, keys, lo, hi, step, count_col, weight)
    if leading:
        runs = leading_runs(runs, keys, step, *leading, count_col)
    points = F.sequence("first_point", "last_point", F.lit(step).cast("long"))
    return runs.select(*keys, F.explode(points).alias(point_col), count_col)


def sliding_window_counts(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size: int,
    slide: int,
    count_col: str = "count",
    earliest_end: Column | None = None,
) -> DataFrame:
    """Rows per key and sliding window (size, slide), without expanding rows.

    Returns ``keys, window_end, count`` with ``window_end`` in ticks.  When
    ``earliest_end`` is given, a row counts only in its windows whose end is at
    least that value (used to leave late rows out of windows that had already
    closed when they arrived).
    """
    lo, hi = window_end_range(time_col, size, slide)
    if earliest_end is not None:
        lo = F.greatest(lo, ceil_to(earliest_end, slide))
    ranges = df.select(*keys, lo.alias("_lo"), hi.alias("_hi")).where(F.col("_lo") <= F.col("_hi"))
    if size == slide and earliest_end is None:
        return ranges.groupBy(*keys, F.col("_hi").alias("window_end")).agg(F.count(F.lit(1)).alias(count_col))
    return range_counts(ranges, keys, "_lo", "_hi", slide, count_col=count_col)


def expanded_windows(df: DataFrame, time_col: str, size: int, slide: int) -> DataFrame:
    """Each row once per window that holds it, with ``window_start`` and
    ``window_end`` ticks.  Use only when few windows overlap (size/slide small)."""
    lo, hi = window_end_range(time_col, size, slide)
    return df.withColumn(
        "window_end", F.explode(F.sequence(lo, hi, F.lit(slide).cast("long")))
    ).withColumn("window_start", F.col("window_end") - size)
