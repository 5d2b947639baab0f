"""User functions, for logic that column expressions cannot state.

All of them move data between the JVM and Python as Arrow batches; none is a
row-at-a-time Python UDF.

* :func:`scalar` - a vectorised pandas function, Series in, Series out.
* :func:`map_with_lifecycle` - a per-row function object with ``open`` and
  ``close``, called once per task around all of its rows (set-up and tear-down
  of a client or a model), run with ``mapInPandas``.
* :func:`accumulate` - a mergeable accumulator (zero, add, merge, finish).
  Each task folds its rows into one partial state per key (``mapInPandas``);
  partials of neighbouring tasks are merged first, then those of each key, so no
  single call sees one state for every task of a large job.
* :func:`apply_to_windows` - a function over the whole contents and bounds of
  keyed windows, emitting any number of rows.  Windows stream through it in
  order, so a task holds one window and one Arrow batch at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any, Protocol

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tidepool.functions.time import floor_to

PARTIALS_PER_MERGE = 512  # tasks whose partial states meet in one first-level merge


def scalar(fn: Callable[[pd.Series], pd.Series], return_type: DataType | str) -> Callable[..., Column]:
    """Wrap a vectorised pandas function as a column function."""
    return F.pandas_udf(fn, return_type)


class RowFunction(Protocol):
    """A per-row function with set-up and tear-down."""

    def open(self) -> None: ...

    def map(self, row: dict[str, Any]) -> dict[str, Any] | None: ...

    def close(self) -> None: ...


def map_with_lifecycle(
    df: DataFrame, factory: Callable[[], RowFunction], schema: StructType | str
) -> DataFrame:
    """Apply a :class:`RowFunction` to every row; ``map`` may return ``None`` to drop a row.

    A fresh function object is created, opened and closed once per task, and
    ``close`` runs even when a row fails.
    """
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    names = out_schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = factory()
        fn.open()
        try:
            for batch in batches:
                out = [fn.map(row) for row in batch.to_dict("records")]
                kept = [row for row in out if row is not None]
                yield pd.DataFrame(kept, columns=names)
        finally:
            fn.close()

    return df.mapInPandas(run, out_schema)


class Accumulator(Protocol):
    """A mergeable accumulator over one value column.

    ``state_schema`` names the state's columns; ``add`` folds a batch of values
    into a state, ``merge`` combines two states, ``finish`` turns a state into
    the output columns named by ``result_schema``.
    """

    state_schema: str
    result_schema: str

    def zero(self) -> dict[str, Any]: ...

    def add(self, state: dict[str, Any], values: pd.Series) -> dict[str, Any]: ...

    def merge(self, a: dict[str, Any], b: dict[str, Any]) -> dict[str, Any]: ...

    def finish(self, state: dict[str, Any]) -> dict[str, Any]: ...


def accumulate(
    df: DataFrame,
    key: str,
    value: str,
    acc: Accumulator,
    partitions: int | None = None,
    partials_per_merge: int = PARTIALS_PER_MERGE,
) -> DataFrame:
    """Per ``key``, fold ``value`` with a mergeable accumulator: one partial state per
    task and key, then one state per ``partials_per_merge`` tasks and key, then one per
    key.  The merges run in ``partitions`` tasks (default: twice the parallelism)."""
    key_type = df.schema[key].dataType.simpleString()
    state_names = StructType.fromDDL(acc.state_schema).fieldNames()
    partial_schema = f"{key} {key_type}, _tasks long, {acc.state_schema}"

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tasks = TaskContext.get().partitionId() // partials_per_merge
        states: dict[Any, dict[str, Any]] = {}
        for batch in batches:
            for k, values in batch.groupby(key, sort=False, dropna=False)[value]:
                states[k] = acc.add(states.get(k, acc.zero()), values)
        rows = [{key: k, "_tasks": tasks, **s} for k, s in states.items()]
        yield pd.DataFrame(rows, columns=[key, "_tasks", *state_names])

    def merged(pdf: pd.DataFrame) -> dict[str, Any]:
        state = acc.zero()
        for rec in pdf[state_names].to_dict("records"):
            state = acc.merge(state, rec)
        return state

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{key: pdf[key].iloc[0], "_tasks": pdf["_tasks"].iloc[0], **merged(pdf)}])

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{key: pdf[key].iloc[0], **acc.finish(merged(pdf))}])

    n = partitions or 2 * df.sparkSession.sparkContext.defaultParallelism
    return (
        df.select(key, value)
        .mapInPandas(partials, partial_schema)
        .repartition(n, key, "_tasks")
        .groupBy(key, "_tasks")
        .applyInPandas(merge, partial_schema)
        .repartition(n, key)
        .groupBy(key)
        .applyInPandas(finish, f"{key} {key_type}, {acc.result_schema}")
    )


def apply_to_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size: int,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    partitions: int | None = None,
) -> DataFrame:
    """Call ``fn(windows)`` on the whole contents of tumbling windows per key.

    ``windows`` holds the rows of ``df`` with ``window_start`` and ``window_end`` (both in
    ticks of ``time_col``, a window being ``size`` of them).  One call gets many windows, of
    several keys, but each of them whole; ``fn`` groups by the keys and ``window_start`` and
    returns any number of rows in ``schema``.

    Windows are dealt to ``partitions`` tasks (default: ``spark.sql.shuffle.partitions``) by
    key and start, so a busy key's windows spread over the cluster.  Only a single window
    must fit in a task's memory.
    """
    window = [*keys, "window_start"]
    start = floor_to(time_col, size)
    framed = df.withColumns({"window_start": start, "window_end": start + size})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # rows of the last window seen, which the next batch may continue
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if rows.empty:
                continue
            number = rows.groupby(window, sort=False, dropna=False).ngroup()
            last = int(number.searchsorted(number.iloc[-1]))
            held = rows.iloc[last:]
            if last:
                yield fn(rows.iloc[:last])
        if held is not None:
            yield fn(held)

    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return framed.repartition(n, *window).sortWithinPartitions(*window).mapInPandas(run, schema)
