"""Any reducer over sliding windows, without copying rows into windows.

A sum over a sliding window can drop what leaves the window; a maximum cannot. So rows are first
reduced per pane (a piece of time as long as the slide), and panes are cut into blocks as long as
the window. A window then consists of the end of one block and the beginning of the next, and two
running results per block give every window: one from the front, one from the back. Between two
panes with rows the result stays the same, so only those panes are worked on; the windows are
written out last, in the task that holds their block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidepool.functions.time import floor_to

Reducer = Callable[[Column, WindowSpec | None], Column]


def aggregate(function: Callable[[Column], Column]) -> Reducer:
    """A reducer from an aggregate function that may be applied to its own results, such as
    ``F.max``, ``F.sum`` or ``F.bit_or``."""
    return lambda column, window: function(column) if window is None else function(column).over(window)


def pairwise(merge: Callable[[Column, Column], Column]) -> Reducer:
    """A reducer from a function that merges two values into one, in any order. Prefer ``aggregate``
    where there is such a function: this one gathers a pane's values before it merges them."""

    def reduce(column: Column, window: WindowSpec | None) -> Column:
        values = F.collect_list(column) if window is None else F.collect_list(column).over(window)
        return F.reduce(F.slice(values, 2, F.greatest(F.size(values), F.lit(1))), F.try_element_at(values, F.lit(1)), merge)

    return reduce


def sliding_reductions(
    rows: DataFrame, keys: Sequence[str], time: str, size: int, slide: int, values: Mapping[str, tuple[Column, Reducer]]
) -> DataFrame:
    """Reduce ``rows`` per key and window of ``size`` every ``slide`` (``size`` is a multiple of it).

    ``values`` maps a name to the value of a row and its reducer, which passes over nulls. Returns
    ``keys``, ``window_end`` and the reduced values of every window that has a row.
    """
    keys, names, panes_per_window = list(keys), list(values), size // slide
    reducers = {name: reducer for name, (_, reducer) in values.items()} | {"__any": aggregate(F.max)}
    columns = {name: value for name, (value, _) in values.items()} | {"__any": F.lit(1)}

    def reduced(prefix: str = "", window: WindowSpec | None = None) -> list[Column]:
        return [reducer(F.col(prefix + name), window).alias(prefix + name) for name, reducer in reducers.items()]

    valued = rows.select(*keys, (floor_to(time, slide) / slide).cast("long").alias("__pane"), *[v.alias(n) for n, v in columns.items()])
    panes = valued.groupBy(*keys, "__pane").agg(*reduced())

    slot = F.pmod("__pane", F.lit(panes_per_window))
    block = ((F.col("__pane") - slot) / panes_per_window).cast("long")
    # A pane counts in windows that end in its own block, from its place on ("new"), and in
    # those that end in the next block, before its place ("old").
    placed = F.array(
        F.struct(block.alias("__block"), slot.alias("__slot"), F.lit(True).alias("__new"), F.lit(False).alias("__old")),
        F.struct((block + 1).alias("__block"), slot.alias("__slot"), F.lit(False).alias("__new"), F.lit(True).alias("__old")),
        F.struct((block + 1).alias("__block"), F.lit(0).cast("long").alias("__slot"), F.lit(False).alias("__new"), F.lit(False).alias("__old")),
    )
    placed = panes.select(*keys, *reducers, F.inline(placed))
    sides = [F.when(F.col(side), F.col(name)).alias(side + name) for side in ("__new", "__old") for name in reducers]
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.select(*keys, "__block", "__slot", *sides).repartition(partitions, *keys, "__block")
    slots = placed.groupBy(*keys, "__block", "__slot").agg(*reduced("__new"), *reduced("__old"))

    of_block = Window.partitionBy(*keys, "__block")
    forward, backward = of_block.orderBy("__slot"), of_block.orderBy(F.desc("__slot"))
    so_far = forward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    still_in = backward.rowsBetween(Window.unboundedPreceding, -1)
    until = F.lead("__slot", 1, panes_per_window).over(forward).alias("__until")
    slots = slots.select(*keys, "__block", "__slot", until, *reduced("__new", so_far), *reduced("__old", still_in))

    halves = F.array(*[F.struct(*[F.col(side + name).alias(name) for name in reducers]) for side in ("__new", "__old")])
    whole = slots.select(*keys, "__block", "__slot", "__until", F.inline(halves)).groupBy(*keys, "__block", "__slot", "__until").agg(*reduced())
    last_pane = F.explode(F.sequence(F.col("__slot"), F.col("__until") - 1))
    windows = whole.where(F.col("__any").isNotNull()).select(*keys, "__block", last_pane.alias("__last"), *names)
    end = (F.col("__block") * panes_per_window + F.col("__last") + 1) * slide
    return windows.select(*keys, end.alias("window_end"), *names)
