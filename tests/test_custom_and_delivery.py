"""User-function analyses, landing and delivery: SQL agreement, fakes, reruns."""

from __future__ import annotations

import json
import os

from tests.sql_check import assert_matches_sql, duck_rows
from pyspark.sql import functions as F

from tidepool.operators.udf import accumulate, apply_to_windows
from tidepool.plans import custom, delivery, landing
from tidepool.sources.lines import parse_sensor_lines, rejected
from tidepool.sources.tables import read_table


def test_scalar_udf_offsets(spark, data_root):
    source = f"{data_root}/sf0.01"
    assert_matches_sql(custom.visitor_offsets(read_table(spark, source, "user_behavior")), source, custom.UDF_SCALAR_SQL)


def test_lifecycle_parser_matches_column_parser(spark, data_root):
    for folder in ("sf0.01", "odd"):
        source = f"{data_root}/{folder}"
        assert_matches_sql(custom.parse_with_lifecycle(read_table(spark, source, "sensor_feed")), source, custom.UDF_LIFECYCLE_SQL)


def test_accumulator_matches_and_ignores_partitioning(spark, data_root):
    source = f"{data_root}/sf0.01"
    lines = read_table(spark, source, "sensor_feed")
    assert_matches_sql(custom.level_stats(lines), source, custom.UDAF_ACCUMULATE_SQL)
    a = sorted(custom.level_stats(lines).collect())
    b = sorted(custom.level_stats(lines.repartition(17)).collect())
    assert a == b


def test_accumulator_merges_partials_in_groups(spark):
    rows = spark.range(0, 100, 1, 10).selectExpr("if(id % 4 = 0, null, id % 4) AS k", "CAST(id % 7 AS double) / 10 AS v")
    found = accumulate(rows, "k", "v", custom.LevelStats(), partials_per_merge=2)
    expected = rows.groupBy("k").agg(F.count("v"), F.min("v"), F.max("v"), F.sum(F.col("v").cast("decimal(9,1)")).cast("double") / F.count("v"))
    key = lambda r: -1 if r[0] is None else r[0]
    for a, b in zip(sorted(found.collect(), key=key), sorted(expected.collect(), key=key), strict=True):
        assert a[:4] == b[:4] and abs(a[4] - b[4]) < 1e-12


def test_window_highlights(spark, data_root):
    for folder in ("sf0.01", "odd"):
        source = f"{data_root}/{folder}"
        found = custom.window_highlights(read_table(spark, source, "sensor_feed"), read_table(spark, source, "user_behavior"))
        assert_matches_sql(found, source, custom.UDF_WINDOW_SQL)


def test_windows_stay_whole_across_batches(spark):
    rows = spark.range(0, 1000, 1, 3).selectExpr("nullif(id % 3, 0) AS k", "id AS t")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        sizes = apply_to_windows(
            rows, ["k"], "t", 60, lambda w: w.groupby(["k", "window_start"], dropna=False).size().reset_index(name="n"), "k long, window_start long, n long"
        )
        found = [tuple(r) for r in sizes.collect()]
    finally:
        spark.conf.set(key, before)
    expected = rows.groupBy("k", F.expr("t - t % 60")).agg(F.count("*"))
    assert sorted(found, key=str) == sorted((tuple(r) for r in expected.collect()), key=str)


def test_landing_is_idempotent(spark, data_root, tmp_path):
    source = f"{data_root}/odd"
    target = str(tmp_path / "landed")
    first = landing.land_user_behavior_job(spark, source, target=target)
    assert_matches_sql(first, source, landing.LAND_USER_BEHAVIOR_SQL)
    again = landing.land_user_behavior_job(spark, source, target=target)
    assert_matches_sql(again, source, landing.LAND_USER_BEHAVIOR_SQL)
    (only_version,) = os.listdir(f"{target}/data")  # the second run had nothing to write
    assert any(name.startswith("event_date=") for name in os.listdir(f"{target}/data/{only_version}"))


def test_landing_resumes_after_partial_write(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.01"
    target = str(tmp_path / "landed")
    events = read_table(spark, source, "user_behavior")
    landing.land(spark, events.where("seq % 3 = 0"), target)  # a run that stopped after a third of the rows
    resumed = landing.land_user_behavior_job(spark, source, target=target)
    assert_matches_sql(resumed, source, landing.LAND_USER_BEHAVIOR_SQL)


def test_landing_takes_over_corrections_and_removals(spark, data_root, tmp_path):
    events = read_table(spark, f"{data_root}/odd", "user_behavior")
    target = str(tmp_path / "landed")
    landing.land(spark, events, target)
    first = events.agg({"seq": "min"}).first()[0]
    changed = events.where(f"seq > {first}").withColumn("behavior", F.expr(f"if(seq = {first + 1}, 'corrected', behavior)"))
    found = landing.land(spark, changed, target)
    expected = landing.typed_behavior(changed)
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0
    assert landing.land(spark, events.limit(0), target).count() == 0


def test_sensor_lines_with_unusual_numbers(spark):
    """The lines are made up for the test."""
    numbers = ["NaN", "Infinity", "2.5d", "1e30", "1_0", "", "+1.5", " 2.", ".5", "-3"]
    lines = [f"s1,100,{n}" for n in numbers] + ["s1,12345678901234,1", "s1,1.5,1", "s1, 7 ,1", "s1 8 1"]
    table = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string").selectExpr("line_no", "timestamp'2026-04-06' AS received_at", "line")
    good = {6, 7, 8, 9, 12, 13}
    parsed = parse_sensor_lines(table)
    assert {r.line_no for r in parsed.where("accepted").collect()} == good
    assert {r.line_no for r in rejected(parsed, "line_no").collect()} == set(range(len(lines))) - good
    assert {r.line_no for r in custom.parse_with_lifecycle(table).collect()} == good


class FakeHash:
    """A file-backed stand-in for a hash store client (made up for the test)."""

    def __init__(self, path):
        self.path = path

    def hset_many(self, name, mapping):
        with open(self.path, "a") as f:
            for k, v in mapping.items():
                f.write(json.dumps([name, k, v]) + "\n")

    def close(self):
        pass


class FakeIndex:
    """A file-backed stand-in for a search index client (made up for the test)."""

    def __init__(self, path):
        self.path = path

    def bulk_index(self, index, docs):
        with open(self.path, "a") as f:
            for doc_id, doc in docs:
                f.write(json.dumps([index, doc_id, doc]) + "\n")

    def close(self):
        pass


class FakeProducer:
    """A file-backed stand-in for a message producer (made up for the test)."""

    def __init__(self, path):
        self.path = path
        self.pending = []

    def send(self, topic, value, key):
        self.pending.append([topic, None if value is None else value.decode("utf-8"), key])

    def flush(self):
        with open(self.path, "a") as f:
            for item in self.pending:
                f.write(json.dumps(item) + "\n")
        self.pending = []

    def close(self):
        pass


def _replay(path, key_pos, value_pos):
    state = {}
    with open(path) as f:
        for line in f:
            item = json.loads(line)
            state[item[key_pos]] = item[value_pos]
    return state


def test_hash_upserts_survive_retries(spark, data_root, tmp_path, results_dir):
    source = f"{data_root}/odd"
    log = str(tmp_path / "hash.log")
    for _ in range(2):  # a rerun writes the same final values
        fields = delivery.sink_hash_records_job(spark, source, results_dir, client_factory=lambda: FakeHash(log))
    assert_matches_sql(fields, source, delivery.SINK_HASH_RECORDS_SQL)
    want = dict(duck_rows(source, delivery.SINK_HASH_RECORDS_SQL))
    assert _replay(log, 1, 2) == want


def test_index_documents_have_stable_ids(spark, data_root, tmp_path, results_dir):
    source = f"{data_root}/sf0.01"
    log = str(tmp_path / "index.log")
    for _ in range(2):
        docs = delivery.sink_index_records_job(spark, source, results_dir, client_factory=lambda: FakeIndex(log))
    assert_matches_sql(docs, source, delivery.SINK_INDEX_RECORDS_SQL)
    assert len(_replay(log, 1, 2)) == docs.count()


def test_messages_all_delivered(spark, data_root, tmp_path, results_dir):
    source = f"{data_root}/odd"
    log = str(tmp_path / "messages.log")
    records = delivery.sink_message_records_job(spark, source, results_dir, producer_factory=lambda: FakeProducer(log))
    assert_matches_sql(records, source, delivery.SINK_MESSAGE_RECORDS_SQL)
    with open(log) as f:
        sent = sorted(json.loads(line)[1] for line in f)
    assert sent == sorted(r[0] for r in duck_rows(source, "SELECT line FROM text_lines"))


def test_topic_messages_parse_like_lines(spark, data_root):
    from pyspark.sql import functions as F

    from tidepool.sources.messages import parse_sensor_messages

    source = f"{data_root}/odd"
    lines = read_table(spark, source, "sensor_feed")
    # Topic records shaped like a Kafka source's rows, made up from the sensor lines.
    messages = lines.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode("line", "UTF-8").alias("value"),
        F.lit("sensor").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("line_no").alias("offset"),
        F.col("received_at").alias("timestamp"),
    )
    parsed = parse_sensor_messages(messages).where("accepted").select(
        F.col("offset").alias("line_no"), "received_at", "sensor_id", F.timestamp_seconds("ts").alias("event_time"), "height"
    )
    from tidepool.plans.sensors import INGEST_SENSOR_LINES_SQL

    assert_matches_sql(parsed, source, INGEST_SENSOR_LINES_SQL)
