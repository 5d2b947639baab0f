"""Properties of the core operators against brute force, on random inputs.

Small block widths force many blocks per key, so the two-level ordered
operators are exercised across block boundaries.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.operators.ordered import block_of, neighbour, prior_max, row_numbers
from tidepool.operators.ranking import top_n
from tidepool.operators.windows import range_counts, sliding_window_counts

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

events = st.lists(st.tuples(st.integers(0, 3), st.integers(-50, 200)), min_size=1, max_size=40)


@SETTINGS
@given(rows=events, size=st.integers(1, 30), slide=st.integers(1, 12), parts=st.integers(1, 5))
def test_sliding_counts_match_brute_force(spark, rows, size, slide, parts):
    df = spark.createDataFrame(rows, "k long, t long").repartition(parts)
    got = Counter({(r["k"], r["window_end"]): r["count"] for r in sliding_window_counts(df, ["k"], "t", size, slide).collect()})
    want = Counter()
    for k, t in rows:
        for start in range(((t - size) // slide) * slide, t + 1, slide):
            if start <= t < start + size:
                want[(k, start + size)] += 1
    assert got == want


spans = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d", None]), st.integers(-6, 12), st.integers(0, 14)), min_size=1, max_size=60)


@SETTINGS
@given(rows=spans, n=st.integers(1, 3), parts=st.integers(1, 5))
def test_ranking_needs_only_leading_runs(spark, rows, n, parts):
    ranges = spark.createDataFrame([(k, lo * 5, (lo + more) * 5) for k, lo, more in rows], "k string, lo long, hi long").repartition(parts)
    order = [F.desc("count"), F.asc("k")]
    every, leading = (top_n(range_counts(ranges, ["k"], "lo", "hi", 5, leading=x), ["window_end"], order, n) for x in (None, (n, 20)))
    assert sorted(map(str, leading.collect())) == sorted(map(str, every.collect()))


def test_rare_keys_are_left_out_before_windows_are_made(spark):
    popular = [(k, 0, 95) for k in "abc" for _ in range(2)]
    ranges = spark.createDataFrame(popular + [(f"rare{i}", 5, 90) for i in range(50)], "k string, lo long, hi long")
    counts = range_counts(ranges, ["k"], "lo", "hi", 5, leading=(3, 100))
    assert Counter(r["k"] for r in counts.collect()) == {"a": 20, "b": 20, "c": 20}


ordered_rows = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 60)), min_size=1, max_size=40)


@SETTINGS
@given(rows=ordered_rows, width=st.integers(1, 16))
def test_row_numbers_and_neighbours_match_plain_order(spark, rows, width):
    data = [(k, seq, t) for seq, (k, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "k long, seq long, t long")
    numbered = row_numbers(df, ["k"], ["t", "seq"], [block_of("t", width)], out="n")
    with_prev = neighbour(df, ["k"], ["t", "seq"], [block_of("t", width)], [], out="prev")
    with_next = neighbour(df, ["k"], ["t", "seq"], [block_of("t", width)], [], out="next", direction="next")
    by_key = defaultdict(list)
    for k, seq, t in data:
        by_key[k].append((t, seq))
    want_n, want_prev, want_next = {}, {}, {}
    for k, items in by_key.items():
        items.sort()
        for i, (t, seq) in enumerate(items):
            want_n[seq] = i + 1
            want_prev[seq] = items[i - 1][1] if i else None
            want_next[seq] = items[i + 1][1] if i + 1 < len(items) else None
    assert {r["seq"]: r["n"] for r in numbered.collect()} == want_n
    assert {r["seq"]: (r["prev"]["seq"] if r["prev"] else None) for r in with_prev.collect()} == want_prev
    assert {r["seq"]: (r["next"]["seq"] if r["next"] else None) for r in with_next.collect()} == want_next


@SETTINGS
@given(times=st.lists(st.integers(-100, 100), min_size=1, max_size=50), width=st.integers(1, 8))
def test_prior_max_matches_prefix_scan(spark, times, width):
    df = spark.createDataFrame(list(enumerate(times)), "pos long, t long")
    got = {r["pos"]: r["m"] for r in prior_max(df, "pos", "t", "m", width).collect()}
    want, best = {}, None
    for pos, t in enumerate(times):
        want[pos] = best
        best = t if best is None else max(best, t)
    assert got == want


def test_sliding_counts_sum_to_rows_times_windows(spark):
    df = spark.range(0, 500).select((F.col("id") % 7).alias("k"), (F.col("id") * 37 % 1000).alias("t"))
    total = sliding_window_counts(df, ["k"], "t", 60, 5).agg(F.sum("count")).collect()[0][0]
    assert total == 500 * 12


@SETTINGS
@given(times=st.lists(st.integers(0, 60), min_size=1, max_size=40))
def test_lateness_classes_follow_the_arrival_watermark(spark, times):
    import datetime as dt

    from tidepool.plans.sensors import lateness_per_event
    from tidepool.sources.schemas import SENSOR_FEED

    # Readings made up for the test: one sensor, arriving in list order.
    base = 1_775_433_600
    rows = [(i, dt.datetime(2026, 4, 6), f"s,{base + t},1") for i, t in enumerate(times)]
    got = {r["line_no"]: r["lateness"] for r in lateness_per_event(spark.createDataFrame(rows, SENSOR_FEED)).collect()}
    want, best = {}, None
    for i, t in enumerate(times):
        end = (t // 5) * 5 + 5
        w = None if best is None else best - 3
        want[i] = "on_time" if w is None or w < end else ("late" if w < end + 2 else "too_late")
        best = t if best is None else max(best, t)
    assert got == want
