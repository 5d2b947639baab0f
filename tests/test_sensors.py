"""Sensor analyses: expected-result SQL agreement and hand-worked edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from tests.sql_check import assert_matches_sql
from tidepool.plans import sensors
from tidepool.sources.schemas import SENSOR_FEED
from tidepool.sources.tables import read_table

CASES = [
    (sensors.ingest_sensor_lines, sensors.INGEST_SENSOR_LINES_SQL),
    (sensors.sensor_rejects, sensors.SENSOR_REJECTS_SQL),
    (sensors.grouped_sum, sensors.GROUPED_SUM_SQL),
    (sensors.window_reduce, sensors.WINDOW_REDUCE_SQL),
    (sensors.window_aggregate, sensors.WINDOW_AGGREGATE_SQL),
    (sensors.window_collect, sensors.WINDOW_COLLECT_SQL),
    (sensors.session_window, sensors.SESSION_WINDOW_SQL),
    (sensors.count_window, sensors.COUNT_WINDOW_SQL),
    (sensors.sliding_count_window, sensors.SLIDING_COUNT_WINDOW_SQL),
    (sensors.arrival_tumbling_window, sensors.ARRIVAL_TUMBLING_WINDOW_SQL),
    (sensors.arrival_sliding_window, sensors.ARRIVAL_SLIDING_WINDOW_SQL),
    (sensors.arrival_followups, sensors.ARRIVAL_FOLLOWUPS_SQL),
    (sensors.keyed_event_context, sensors.KEYED_EVENT_CONTEXT_SQL),
    (sensors.lateness_per_event, sensors.LATENESS_PER_EVENT_SQL),
    (sensors.lateness_per_batch, sensors.LATENESS_PER_BATCH_SQL),
    (sensors.on_time_windows, sensors.ON_TIME_WINDOWS_SQL),
    (sensors.late_events, sensors.LATE_EVENTS_SQL),
    (sensors.sensor_window_report, sensors.SENSOR_WINDOW_REPORT_SQL),
    (sensors.late_window_revisions, sensors.LATE_WINDOW_REVISIONS_SQL),
    (sensors.rising_level_alarms, sensors.RISING_LEVEL_ALARMS_SQL),
    (sensors.sensor_gaps, sensors.SENSOR_GAP_REPORT_SQL),
]


@pytest.mark.parametrize("transform,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, folder, transform, sql):
    source = f"{data_root}/{folder}"
    lines = read_table(spark, source, "sensor_feed")
    assert assert_matches_sql(transform(lines), source, sql) > 0


def _lines(spark, texts):
    import datetime as dt

    base = dt.datetime(2026, 4, 6)
    rows = [Row(line_no=i, received_at=base + dt.timedelta(seconds=i), line=t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SENSOR_FEED)


def test_extra_fields_ignored_missing_fields_rejected(spark):
    lines = _lines(spark, ["s1,1,2,x", "s1,1", "s1 3 4.5", "", "s1,,2", "s1,t1,2", "s1,1,n/a"])
    assert [r["line_no"] for r in sensors.sensor_rejects(lines).collect()] == [1, 3, 4, 5, 6]
    assert sensors.ingest_sensor_lines(lines).count() == 2


def _heights(spark, pairs):
    return _lines(spark, [f"s1,{t},{h}" for h, t in pairs])


def _alarm_times(spark, pairs):
    return sorted(int(r["alarm_ts"].timestamp()) for r in sensors.rising_level_alarms(_heights(spark, pairs)).collect())


def test_alarm_when_run_is_not_interrupted(spark):
    assert _alarm_times(spark, [(1, 0), (2, 2), (3, 9)]) == [5]


def test_fall_then_silence_alarms(spark):
    assert _alarm_times(spark, [(5, 0), (4, 3)]) == [8]


def test_previous_height_is_truncated(spark):
    assert _alarm_times(spark, [(2.9, 0), (2.5, 3)]) == [5]


def test_sessions_join_at_exactly_the_gap(spark):
    got = sensors.session_window(_heights(spark, [(1, 0), (1, 3), (1, 7)])).collect()
    spans = sorted((int(r["session_start"].timestamp()), int(r["session_end"].timestamp()), r["readings"]) for r in got)
    assert spans == [(0, 6, 2), (7, 10, 1)]


def test_count_windows(spark):
    lines = _heights(spark, [(h, h) for h in range(1, 8)])
    assert sorted(r["height_sum"] for r in sensors.count_window(lines).collect()) == [6, 15]
    assert sorted(r["height_sum"] for r in sensors.sliding_count_window(lines).collect()) == [3, 9, 15]


def test_lateness_classes(spark):
    lines = _heights(spark, [(1, t) for t in [1, 8, 2, 10, 3, 6]])
    got = {r["line_no"]: r["lateness"] for r in sensors.lateness_per_event(lines).collect()}
    assert got == {0: "on_time", 1: "on_time", 2: "late", 3: "on_time", 4: "too_late", 5: "on_time"}


def test_outputs_share_one_table_of_parsed_lines(spark, data_root, results_dir):
    source = f"{data_root}/odd"
    lines = sensors.read_parsed_lines(spark, source, "some_report", results_dir)
    for output, sql in ((sensors.sensor_rejects, sensors.SENSOR_REJECTS_SQL), (sensors.count_window, sensors.COUNT_WINDOW_SQL)):
        result = output(lines)
        assert_matches_sql(result, source, sql)
        assert all("some_report_lines" in path for path in result.inputFiles())


def test_report_job_writes_side_outputs(spark, data_root, results_dir):
    got = sensors.sensor_window_report_job(spark, f"{data_root}/sf0.01", results_dir)
    assert_matches_sql(got, f"{data_root}/sf0.01", sensors.SENSOR_WINDOW_REPORT_SQL)
