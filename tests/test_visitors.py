"""Visitor analyses, break-ins and category shares against expected-result SQL, and small cases."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.sql_check import assert_matches_sql
from tidepool.plans import  visitors
from tidepool.sources.schemas import AD_CLICK_LOG, USER_BEHAVIOR


def _events(spark, rows):
    return spark.createDataFrame([(i, 1, 7, None, behavior, ts) for i, (behavior, ts) in enumerate(rows)], USER_BEHAVIOR)


@pytest.mark.parametrize(
    "rows,expected",
    [
        ([("pv", 1), ("cart", 2), ("buy", 3)], (1, 1, 1)),
        ([("cart", 1), ("pv", 2), ("buy", 3)], (1, 0, 0)),  # the cart came before the view
        ([("pv", 1), ("buy", 2), ("cart", 3)], (1, 1, 0)),  # bought before the cart
        ([("cart", 5), ("pv", 5), ("cart", 5), ("buy", 5)], (1, 1, 1)),  # arrival order decides within a second
        ([("pv", 1), ("Cart", 2), (None, 2), ("buy", 3)], (1, 0, 0)),  # other spellings don't count
    ],
)
def test_funnel_needs_the_steps_in_order(spark, rows, expected):
    assert visitors.purchase_funnel(_events(spark, rows)).first()[1:] == expected


def test_purchase_goes_to_the_last_click_within_a_day(spark):
    clicks = spark.createDataFrame([(1, 1, 10, "", None, 100), (2, 1, 20, "", None, 100)], AD_CLICK_LOG)
    events = _events(spark, [("buy", 99), ("buy", 100), ("buy", 86_500), ("buy", 86_501)])
    assert {tuple(r) for r in visitors.ad_conversions(events, clicks).collect()} == {(10, 1, 1, 0), (20, 1, 1, 2)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_visits(spark, data_root, results_dir, folder):
    source = f"{data_root}/{folder}"
    assert assert_matches_sql(visitors.visitor_visits_job(spark, source, results_dir), source, visitors.VISITOR_VISITS_SQL) > 0


@pytest.mark.parametrize("tracked", [10_000, 1_500])
def test_busiest_visitors_stay_within_their_error(spark, tracked):
    # Made up for the test: 20,000 visitors in one hour, a few of them busy, and a quiet hour.
    rng = random.Random(7)
    users = [rng.randrange(20_000) for _ in range(60_000)] + [u for u in range(5) for _ in range(900 - 100 * u)]
    rng.shuffle(users)
    rows = [(i, u, 0, 0, None, 7200 + i % 3600) for i, u in enumerate(users)] + [(i, u, 0, 0, None, 3) for i, u in enumerate([8, 9, 9, 7])]
    got = visitors.busiest_visitors(spark.createDataFrame(rows, USER_BEHAVIOR).repartition(6), tracked=tracked).collect()
    exact, total = Counter(users), len(users)
    busy = sorted((r for r in got if r.window_end.hour == 3), key=lambda r: r["rank"])
    assert [r.user_id for r in busy] == [0, 1, 2] and [r["rank"] for r in busy] == [1, 2, 3]
    for r in busy:
        assert abs(exact[r.user_id] - r.events_est) <= r.max_error
        assert r.max_error <= total / (1_000 if tracked == 10_000 else 500)
    quiet = sorted((r["rank"], r.user_id, r.events_est, r.max_error) for r in got if r.window_end.hour == 1)
    assert quiet == [(1, 9, 2, 0), (2, 7, 1, 0), (3, 8, 1, 0)]
