"""Daily counters of a click stream: looked up in its state, live, and gone when their day is over."""

from __future__ import annotations

import datetime as dt
import os

from tidepool.sources.schemas import AD_CLICK_LOG
from tidepool.streaming import headroom, runner

DAY0 = 1_775_433_600  # 2026-04-06 00:00:00 UTC


def test_counters_follow_the_day(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / part) for part in ("landing", "out", "checkpoint"))
    os.makedirs(landing)
    job, found = headroom.JOBS["daily_clicks"], []
    days = [[(1, 5), (1, 6), (2, 7)], [(1, 86_300)] * 99, [(1, 86_400 + 5_000), (3, 86_399)], [(3, 86_400 + 9_000)]]
    for i, clicks in enumerate(days):
        rows = [(i, 7, ad, "North", None, DAY0 + t) for ad, t in clicks]
        spark.createDataFrame(rows, AD_CLICK_LOG).coalesce(1).write.parquet(f"{landing}/{i}")
        runner.run_available(spark, job, f"{landing}/*", out, checkpoint)
        found.append(sorted((r.ad_id, r.day.day, r.clicks, r.clicks_left) for r in headroom.cap_headroom(spark, f"{checkpoint}/result").collect()))
    assert found == [[(1, 6, 2, 97), (2, 6, 1, 98)], [(1, 6, 101, 0), (2, 6, 1, 98)], [(1, 7, 1, 98)], [(1, 7, 1, 98), (3, 7, 1, 98)]]
    state = spark.read.format("statestore").load(f"{checkpoint}/result")
    assert {r[0] for r in state.select("key.window.start").collect()} == {dt.datetime(2026, 4, 7)}
    counts = runner.read_output(spark, job, out).collect()  # the table keeps all days
    assert sum(r.clicks for r in counts) == sum(map(len, days))
