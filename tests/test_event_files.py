"""Typed events from text files."""

from __future__ import annotations

from tidepool.plans.event_files import ingest_event_files


def test_bad_lines_go_to_rejects(spark, tmp_path, results_dir):
    # Lines made up for the test.
    good = ["1,2,3,pv,60", "1,2,3,,60,more", "1,2,3,pv,60"]
    bad = ["", "1,2,3,pv", "1,2,,pv,60", "x,2,3,pv,60", "1,2,3,pv, 60", "1,2,3,pv,6.5", "99999999999999999999,2,3,pv,60", "1,2,3,pv,99999999999999"]
    (tmp_path / "behavior").mkdir()
    (tmp_path / "behavior" / "lines.txt").write_text("\n".join(good + bad) + "\n")
    (tmp_path / "login").mkdir()
    (tmp_path / "login" / "lines.txt").write_text("5,192.0.2.1,fail,60\n5,192.0.2.1\n")
    events = ingest_event_files(spark, {feed: str(tmp_path / feed) for feed in ("behavior", "login")}, results_dir)
    rows = events.select("feed", "user_id", "category_id", "behavior", "event_type").collect()
    assert sorted(map(tuple, rows), key=str) == [
        ("behavior", 1, 3, "", None),
        ("behavior", 1, 3, "pv", None),
        ("behavior", 1, 3, "pv", None),
        ("login", 5, None, None, "fail"),
    ]
    rejects = spark.read.parquet(f"{results_dir}/ingest_event_files/*/rejects").collect()
    assert sorted(map(tuple, rejects)) == sorted([("behavior", line) for line in bad] + [("login", "5,192.0.2.1")])


def test_each_line_is_read_once(spark, tmp_path, results_dir):
    # Lines made up for the test. The typed table holds both kinds, each in a folder of its own.
    (tmp_path / "login").mkdir()
    (tmp_path / "login" / "lines.txt").write_text("5,192.0.2.1,fail,60\n5,192.0.2.1\n\n6,,,61\n")
    events = ingest_event_files(spark, {"login": str(tmp_path / "login")}, results_dir)
    assert events.columns == ["feed", "user_id", "event_time", "ip", "event_type"]
    tables = f"{results_dir}/ingest_event_files/*/login"
    good, bad = (spark.read.parquet(f"{tables}/accepted={x}").select("user_id", "line").collect() for x in ("true", "false"))
    assert sorted(map(tuple, good)) == [(5, None), (6, None)]
    assert sorted(r.line for r in bad) == ["", "5,192.0.2.1"]


def test_feeds_without_any_good_line(spark, tmp_path, results_dir):
    for feed, text in (("login", ""), ("ad_click", "nothing\n")):
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "lines.txt").write_text(text)
    events = ingest_event_files(spark, {feed: str(tmp_path / feed) for feed in ("login", "ad_click")}, results_dir)
    assert events.count() == 0
    rejects = spark.read.parquet(f"{results_dir}/ingest_event_files/*/rejects").collect()
    assert list(map(tuple, rejects)) == [("ad_click", "nothing")]
