"""Reporting sessions on streams, kept up to date however late a reading comes.

A late reading may extend a session or join two. So each sensor's state lists its sessions
(first and last second, number of readings), a few numbers per session for as long as the
stream lives. A micro-batch emits the sessions that it changed, and withdraws those that
went into an earlier one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidepool.functions.time import seconds_ts
from tidepool.sources.lines import accepted, parse_sensor_lines
from tidepool.streaming.runner import StreamJob, before_end
from tidepool.streaming.stateful import sensor_line_rejects

SESSION_SCHEMA = "sensor_id string, first long, last long, readings long"
SESSION_STATE = "first array<long>, last array<long>, readings array<long>"


def merge_sessions(sessions: np.ndarray, times: np.ndarray, gap: int) -> np.ndarray:
    """Rows ``first, last, readings`` of the sessions after readings at ``times`` came in."""
    single = np.stack([times, times, np.ones_like(times)])
    first, last, readings = np.concatenate([sessions, single], axis=1)
    order = np.argsort(first, kind="stable")
    first, last, readings = first[order], last[order], readings[order]
    silence = first[1:] - np.maximum.accumulate(last)[:-1]
    begins = np.flatnonzero(np.concatenate(([True], silence > gap)))
    return np.stack([first[begins], np.maximum.reduceat(last, begins), np.add.reduceat(readings, begins)])


def _step(gap: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = np.array(state.get if state.exists else ([], [], []), dtype=np.int64)
        times = np.concatenate([batch["ts"].to_numpy(np.int64) for batch in batches])
        after = merge_sessions(before, times, gap)
        state.update(tuple(row.tolist() for row in after))
        known = set(zip(*before.tolist()))
        changed = [(key[0], *session) for session in zip(*after.tolist()) if session not in known]
        gone = [(key[0], first, None, None) for first in np.setdiff1d(before[0], after[0]).tolist()]
        rows = pd.DataFrame(changed + gone, columns=["sensor_id", "first", "last", "readings"])
        yield rows.astype({"first": "Int64", "last": "Int64", "readings": "Int64"})

    return step


def session_window_stream(lines: DataFrame, gap: int = 3) -> DataFrame:
    """Per-sensor sessions that end after ``gap`` seconds of silence."""
    readings = accepted(parse_sensor_lines(lines)).where(before_end(F.timestamp_seconds("ts")))
    sessions = readings.select("sensor_id", "ts").groupBy("sensor_id").applyInPandasWithState(
        _step(gap), SESSION_SCHEMA, SESSION_STATE, "update", GroupStateTimeout.NoTimeout
    )
    return sessions.select(
        "sensor_id",
        seconds_ts("first").alias("session_start"),
        seconds_ts(F.col("last") + gap).alias("session_end"),
        "readings",
    )


JOBS = {
    "session_window_stream": StreamJob(
        "session_window_stream",
        "sensor_feed",
        session_window_stream,
        mode="update",
        keys=("sensor_id", "session_start"),
        sides={"rejects": sensor_line_rejects},
    )
}
