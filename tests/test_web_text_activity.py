"""Access-log, text and activity analyses: expected-result SQL agreement and edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from tests.sql_check import assert_matches_sql
from tidepool.plans import activity, text, web
from tidepool.sources.schemas import ACCESS_LOG, TEXT_LINES
from tidepool.sources.tables import read_table

CASES = [
    ("access_log", web.requests, web.INGEST_ACCESS_LOG_SQL),
    ("access_log", web.access_rejects, web.ACCESS_REJECTS_SQL),
    ("access_log", web.hot_urls, web.HOT_URLS_SQL),
    ("text_lines", text.scan_text_lines, text.SCAN_TEXT_LINES_SQL),
    ("text_lines", text.tokenize, text.TOKENIZE_SQL),
    ("text_lines", text.word_count, text.WORD_COUNT_SQL),
    ("text_lines", text.running_word_count, text.RUNNING_WORD_COUNT_SQL),
    ("marketing_events", activity.channel_activity, activity.CHANNEL_ACTIVITY_SQL),
    ("marketing_events", activity.channel_conversion, activity.CHANNEL_CONVERSION_SQL),
]


@pytest.mark.parametrize("table,transform,sql", CASES, ids=[c[1].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, folder, table, transform, sql):
    source = f"{data_root}/{folder}"
    assert assert_matches_sql(transform(read_table(spark, source, table)), source, sql) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merges_and_unions(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    merged = activity.merged_activity(read_table(spark, source, "ad_click_log"), read_table(spark, source, "marketing_events"))
    assert_matches_sql(merged, source, activity.CO_MAP_SQL)
    unioned = activity.activity_times(*(read_table(spark, source, n) for n in ("user_behavior", "ad_click_log", "login_log")))
    assert_matches_sql(unioned, source, activity.UNION_ALL_SQL)


def test_tokens_keep_inner_empties_and_drop_trailing_spaces(spark):
    lines = spark.createDataFrame([Row(line_no=0, line=" a  b  "), Row(line_no=1, line=""), Row(line_no=2, line="  "), Row(line_no=3, line="x\ty")], TEXT_LINES)
    got = sorted((r["line_no"], r["pos"], r["token"]) for r in text.tokenize(lines).collect())
    assert got == [(0, 0, ""), (0, 1, "a"), (0, 2, ""), (0, 3, "b"), (1, 0, ""), (3, 0, "x\ty")]


def test_access_time_year_widths(spark):
    # Log lines made up for the test.
    lines = spark.createDataFrame(
        [
            Row(line_no=0, line="192.0.2.1 - - 02/01/2024:10:05:03 +0000 GET /a"),
            Row(line_no=1, line="192.0.2.1 - - 02/01/24:10:05:03 +0000 GET /a"),
            Row(line_no=2, line="192.0.2.1  - - 02/01/2024:10:05:03 +0000 GET /a"),
            Row(line_no=3, line="192.0.2.1 - - 31/04/2024:10:05:03 +0000 GET /a"),
        ],
        ACCESS_LOG,
    )
    got = {r["line_no"]: r["event_time"].isoformat() for r in web.requests(lines).collect()}
    assert got == {0: "2024-01-02T10:05:03", 1: "2024-01-02T10:05:03"}
    assert sorted(r["line_no"] for r in web.access_rejects(lines).collect()) == [2, 3]


def test_late_request_skips_closed_windows(spark):
    # Arrival order: t=1000 then t=900; the second is 100 s behind, so only its
    # windows ending after 1000 - 60 = 940 count it.
    lines = spark.createDataFrame(
        [
            Row(line_no=0, line="192.0.2.1 - - 01/01/2026:00:16:40 +0000 GET /x"),
            Row(line_no=1, line="192.0.2.1 - - 01/01/2026:00:15:00 +0000 GET /y"),
        ],
        ACCESS_LOG,
    )
    y = [r for r in web.hot_urls(lines).collect() if r["url"] == "/y"]
    base = 1767225600
    ends = sorted(int(r["window_end"].timestamp()) - base for r in y)
    assert ends[0] == 945 and ends[-1] == 1500
