"""Outage alerts by the clock, and purchases credited while clicks still arrive."""

from __future__ import annotations

import datetime as dt
import os
import random
import time

from tidepool.plans.visitors import ad_conversions
from tidepool.sources.schemas import AD_CLICK_LOG, USER_BEHAVIOR
from tidepool.streaming import conversions

DAY0 = 1_775_433_600  # 2026-04-06 00:00:00 UTC


def test_conversions_equal_the_whole_tables(spark, tmp_path):
    rng = random.Random(6)
    times = [DAY0 + 5_000 * (i - rng.choice([0, 0, 1, 4])) for i in range(120)]  # up to 6 hours late
    clicks = [(i, rng.randrange(6), rng.randrange(4), "North", None, t) for i, t in enumerate(times)]
    events = [(i, rng.randrange(6), 1, 1, rng.choice(["buy", "buy", "pv"]), t) for i, t in enumerate(times)]
    landings, out, checkpoint = [str(tmp_path / part) for part in ("clicks", "events")], str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for landing in landings:
        os.makedirs(landing)
    for i, (of_clicks, of_events) in enumerate([((0, 70), (0, 0)), ((70, 80), (0, 50)), ((80, 80), (50, 120)), ((80, 120), (0, 0))]):
        for landing, rows, (a, b), schema in zip(landings, (clicks, events), (of_clicks, of_events), (AD_CLICK_LOG, USER_BEHAVIOR)):
            spark.createDataFrame(rows[a:b], schema).coalesce(1).write.parquet(f"{landing}/{i}")
        query = conversions.start_ad_conversions(spark, *(f"{landing}/*" for landing in landings), out, checkpoint, max_files_per_trigger=1)
        query.awaitTermination()
    want = ad_conversions(spark.createDataFrame(events, USER_BEHAVIOR), spark.createDataFrame(clicks, AD_CLICK_LOG))
    assert sorted(conversions.read_ad_conversions(spark, out).collect()) == sorted(want.collect())


def test_a_click_of_any_lateness_takes_over_the_credit(spark, tmp_path):
    landings, out, checkpoint = [str(tmp_path / part) for part in ("clicks", "events")], str(tmp_path / "out"), str(tmp_path / "checkpoint")
    clicks = [(0, 1, 10, "North", None, DAY0), (1, 1, 20, "North", None, DAY0 + 9 * 86_400), (2, 1, 30, "North", None, DAY0 + 50)]
    buys = [(i, 1, 1, 1, "buy", DAY0 + t) for i, t in enumerate((60, 60, 86_400, 86_450, 86_451))]
    for landing, rows, schema in ((landings[0], clicks[:2], AD_CLICK_LOG), (landings[1], buys, USER_BEHAVIOR)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/0")
    for purchases in ({10: 3, 20: 0}, {10: 0, 20: 0, 30: 4}):
        conversions.start_ad_conversions(spark, *(f"{landing}/*" for landing in landings), out, checkpoint).awaitTermination()
        assert {r.ad_id: r.purchases for r in conversions.read_ad_conversions(spark, out).collect()} == purchases
        spark.createDataFrame(clicks[2:], AD_CLICK_LOG).coalesce(1).write.mode("ignore").parquet(f"{landings[0]}/1")
