"""Windows over a number of readings on streams equal those on tables, whatever the pieces and restarts."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from tidepool.plans import sensors
from tidepool.sources.schemas import SENSOR_FEED
from tidepool.streaming import counts, runner

BATCH_QUERIES = {"count_window_stream": sensors.count_window, "sliding_count_window_stream": sensors.sliding_count_window}


def _lines(rng: random.Random, n: int) -> list[tuple]:
    """Lines made up for the test: one busy sensor, some that seldom report, and some bad lines."""
    start = dt.datetime(2026, 4, 6)
    texts = [f"{rng.choice(['busy'] * 6 + ['a', 'b', 'c'])},{rng.randrange(100)},{rng.randrange(90) / 10}" for _ in range(n)]
    return [(i, start, rng.choice([text] * 9 + ["bad line"])) for i, text in enumerate(texts)]


def _sorted(df, columns) -> list[str]:
    return sorted(map(str, df.select(columns).collect()))


@pytest.mark.parametrize("name", sorted(BATCH_QUERIES))
def test_windows_cross_pieces_and_restarts(spark, tmp_path, name):
    job, rng = counts.JOBS[name], random.Random(5)
    rows = _lines(rng, 80)
    landing, out, checkpoint = (str(tmp_path / part) for part in ("landing", "out", "checkpoint"))
    os.makedirs(landing)
    cuts = [0, *sorted(rng.sample(range(1, len(rows)), 5)), len(rows)]
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        spark.createDataFrame(rows[low:high], SENSOR_FEED).coalesce(1).write.parquet(f"{landing}/{i}")
        if i in (2, len(cuts) - 2):
            runner.run_available(spark, job, f"{landing}/*", out, checkpoint, max_files_per_trigger=1)
    lines = spark.createDataFrame(rows, SENSOR_FEED)
    want = BATCH_QUERIES[name](lines)
    assert _sorted(runner.read_output(spark, job, out), want.columns) == _sorted(want, want.columns)
    rejects = runner.read_output(spark, job, out, "rejects")
    assert _sorted(rejects, ["line_no"]) == _sorted(sensors.sensor_rejects(lines), ["line_no"])


@pytest.mark.parametrize("size,slide", [(1, 1), (4, 3), (2, 5)])
def test_repeated_and_full_micro_batches(spark, tmp_path, monkeypatch, size, slide):
    monkeypatch.setattr(counts, "FULL_EVERY", 2)
    write = counts.count_stage(size, slide, counts._last_readings)(None, str(tmp_path / "result"), str(tmp_path / "kept"))
    rows = _lines(random.Random(size), 60)
    pieces = [rows[:20], rows[20:22], [], rows[22:45], rows[45:]]
    for batch_id, piece in enumerate(pieces):
        for _ in range(2):  # every micro-batch is repeated, as after a failure
            write(counts.stream_readings(spark.createDataFrame(piece, SENSOR_FEED)), batch_id)
    got = runner.read_output(spark, counts.JOBS["sliding_count_window_stream"], str(tmp_path))
    want = sensors.sliding_count_window(spark.createDataFrame(rows, SENSOR_FEED), size, slide)
    assert _sorted(got, want.columns) == _sorted(want, want.columns)
