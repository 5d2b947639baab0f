"""Order-dependent operators that stay parallel under hot keys.

Running totals, row numbers and previous/next rows are normally written as a
window ``partitionBy(key).orderBy(order)``.  That sorts all rows of a key in
one task, and one hot key (a heavy user, a busy sensor, a frequent word, a
whole hour of traffic) then becomes one huge task.

The operators here split each key's order into *blocks*: consecutive ranges of
the order given by expressions that never decrease along it, for example
``seq div 65536`` or the event second.  Work happens in two small steps:

1. within each (key, block), an ordinary window over at most one block's rows;
2. across blocks, a window over the per-(key, block) summary table, which has
   one row per non-empty block rather than one per input row.

The summary needs only the key, block and value columns: Catalyst prunes its
branch to those, aggregates partially before its shuffle (one row per block per
task) and then runs the cross-block window on one row per block.  It is joined
back on (key, block): the big side keeps the (key, block) partitioning of
step 1, and the summary side is small, so Adaptive Query Execution broadcasts
it when its measured size allows and otherwise shuffles only the summary.

Keys must not be null (they are join keys).  Order columns are ascending and,
for row numbers and neighbours, must be unique within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16
SUMMARY_SPAN = 1 << 32  # order values per block of blocks, for global (keyless) prefixes


def block_of(order_col: str, width: int = DEFAULT_BLOCK) -> Column:
    """Block of an integer order column, identified by its first value
    (``order - pmod(order, width)``; exact integer arithmetic)."""
    c = F.col(order_col)
    return c - F.pmod(c, F.lit(width))


def _with_blocks(df: DataFrame, blocks: Sequence[Column]) -> tuple[DataFrame, list[str]]:
    names = [f"__blk{i}" for i in range(len(blocks))]
    return df.withColumns(dict(zip(names, blocks))), names


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: Sequence[Column],
    value: Column,
    out: str,
    how: str = "sum",
    inclusive: bool = True,
    _levels: int = 2,
) -> DataFrame:
    """Running ``sum`` or ``max`` of ``value`` per key along ``order``.

    ``inclusive`` includes the current row; otherwise only rows strictly before
    it (a ``max`` over no rows is null; a ``sum`` is 0).  Without keys (one
    global order over a single block column), the prefix over block totals is
    computed the same way one level up.
    """
    keys = list(keys)
    agg = {"sum": F.sum, "max": F.max}[how]
    base, bcols = _with_blocks(df.withColumn("__v", value), blocks)
    end = Window.currentRow if inclusive else -1
    within_w = Window.partitionBy(*keys, *bcols).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    rows = base.withColumn("__within", agg("__v").over(within_w))

    summary = rows.groupBy(*keys, *bcols).agg(agg("__v").alias("__blk_total"))
    if keys or len(bcols) != 1 or _levels <= 1:
        before_w = Window.partitionBy(*keys).orderBy(*bcols).rowsBetween(Window.unboundedPreceding, -1)
        summary = summary.select(*keys, *bcols, agg("__blk_total").over(before_w).alias("__before"))
    else:
        # A global order (no key): the prefix over block totals is itself split
        # into blocks of blocks, so no single task sees more than a sliver of it.
        outer = summary.select(F.col(bcols[0]).alias("_outer_block"), "__blk_total")
        coarse = F.col("_outer_block") - F.pmod(F.col("_outer_block"), F.lit(SUMMARY_SPAN))
        prefixed = running_aggregate(
            outer, [], ["_outer_block"], [coarse], F.col("__blk_total"), "_outer_before", how, False, _levels - 1
        )
        summary = prefixed.select(F.col("_outer_block").alias(bcols[0]), F.col("_outer_before").alias("__before"))

    joined = rows.join(summary, on=[*keys, *bcols], how="inner")
    if how == "sum":
        result = F.coalesce(F.col("__before"), F.lit(0)) + F.coalesce(F.col("__within"), F.lit(0))
    else:
        result = F.greatest(F.col("__before"), F.col("__within"))
    return joined.withColumn(out, result).drop(*bcols, "__v", "__within", "__before")


def row_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], blocks: Sequence[Column], out: str = "row_number"
) -> DataFrame:
    """1-based position of each row within its key along a unique order."""
    return running_aggregate(df, keys, order, blocks, F.lit(1).cast("long"), out, how="sum")


def neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: Sequence[Column],
    fields: Sequence[str],
    out: str,
    direction: str = "previous",
) -> DataFrame:
    """Attach the previous (or next) row of the same key along a unique order.

    ``out`` becomes a struct of the order columns followed by ``fields``; it is
    null for the key's first (or last) row.
    """
    keys = list(keys)
    previous = direction == "previous"
    names = list(dict.fromkeys([*order, *fields]))
    base, bcols = _with_blocks(df.withColumn("__rec", F.struct(*[F.col(c) for c in names])), blocks)
    within_w = Window.partitionBy(*keys, *bcols).orderBy(*order)
    shift = F.lag if previous else F.lead
    rows = base.withColumn("__near", shift("__rec").over(within_w))

    edge = (F.max if previous else F.min)("__rec")
    summary = rows.groupBy(*keys, *bcols).agg(edge.alias("__edge"))
    across_w = Window.partitionBy(*keys).orderBy(*bcols)
    summary = summary.select(*keys, *bcols, shift("__edge").over(across_w).alias("__adjacent"))

    joined = rows.join(summary, on=[*keys, *bcols], how="inner")
    return joined.withColumn(out, F.coalesce(F.col("__near"), F.col("__adjacent"))).drop(
        *bcols, "__rec", "__near", "__adjacent"
    )


def prior_max(
    df: DataFrame, order_col: str, value: Column | str, out: str, width: int = DEFAULT_BLOCK
) -> DataFrame:
    """Largest ``value`` among all rows with a smaller ``order_col`` (null for the
    first row): the event-time progress seen when each row arrives.

    The order is cut into blocks of ``width`` order values; the prefix over
    block maxima runs on a table of one row per block.
    """
    v = F.col(value) if isinstance(value, str) else value
    return running_aggregate(df, [], [order_col], [block_of(order_col, width)], v, out, how="max", inclusive=False)
