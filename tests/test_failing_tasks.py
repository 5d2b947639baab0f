"""User functions and deliveries when something goes wrong in a task."""

from __future__ import annotations

import json
import os
from functools import partial

import pytest
from pyspark.errors import PySparkException

from tidepool.operators.udf import map_with_lifecycle
from tidepool.sinks.external import deliver_messages
from tidepool.streaming.delivery import start_sensor_delivery


class Diary:
    """Doubles numbers, refuses 13, and writes down when it is opened and closed."""

    def __init__(self, path):
        self.path = path

    def _note(self, what):
        with open(self.path, "a") as f:
            f.write(what + "\n")

    def open(self):
        self._note("open")

    def map(self, row):
        if row["id"] == 13:
            raise ValueError("thirteen")
        return {"id": 2 * row["id"]}

    def close(self):
        self._note("close")


class Refusal:
    def get(self):
        raise OSError("message refused")


class RefusingProducer:
    """A producer, made up for the test, whose receipts tell that a message was refused."""

    def send(self, topic, value, key):
        return Refusal() if value == b"bad" else None

    def flush(self):
        pass

    def close(self):
        pass


def test_functions_open_and_close_once_per_task(spark, tmp_path):
    diary = str(tmp_path / "diary")
    doubled = map_with_lifecycle(spark.range(0, 10, 1, 1), lambda: Diary(diary), "id long")
    assert sorted(r["id"] for r in doubled.collect()) == list(range(0, 20, 2))
    assert open(diary).read().split() == ["open", "close"]


def test_functions_close_after_a_failing_row(spark, tmp_path):
    diary = str(tmp_path / "diary")
    with pytest.raises(PySparkException, match="thirteen"):
        map_with_lifecycle(spark.range(10, 20, 1, 1), lambda: Diary(diary), "id long").collect()
    assert open(diary).read().split() == ["open", "close"]


def test_refused_message_fails_the_task(spark):
    deliver_messages(spark.createDataFrame([("good",), (None,)], "value string"), "topic", RefusingProducer)
    with pytest.raises(Exception, match="message refused"):
        deliver_messages(spark.createDataFrame([("good",), ("bad",)], "value string"), "topic", RefusingProducer)


class BreakingClient:
    """A client, made up for the test, that writes down what it gets and breaks once midway."""

    def __init__(self, folder, target):
        self.log, self.broken = f"{folder}/{target}.log", f"{folder}/{target}.broken"

    def _note(self, *entry):
        if os.path.exists(self.log) and not os.path.exists(self.broken):
            open(self.broken, "w").close()
            raise OSError("connection lost")
        with open(self.log, "a") as f:
            f.write(json.dumps(entry) + "\n")

    def send(self, topic, value, key):
        self._note(key, value.decode())

    def hset_many(self, name, mapping):
        for entry in mapping.items():
            self._note(*entry)

    def bulk_index(self, index, docs):
        for entry in docs:
            self._note(*entry)

    def flush(self):
        pass

    def close(self):
        pass

    def entries(self):
        with open(self.log) as f:
            return [tuple(json.loads(line)) for line in f]


def test_stream_delivery_loses_nothing_when_tasks_break(spark, tmp_path):
    """The lines are made up for the test; the largest line number of a sensor lands first."""
    lines = {9: "a,9,1.5", 1: "a,1,2", 2: "b 2 3", 3: "broken", 4: "b,4,NaN", 5: "c,5,1,ok", 6: "c,5,1,ok"}
    landing = str(tmp_path / "landing")
    clients = {name: partial(BreakingClient, str(tmp_path), name) for name in ("topic", "hash", "index")}

    def land(numbers):
        table = spark.createDataFrame([(n, lines[n]) for n in numbers], "line_no long, line string")
        table.selectExpr("line_no", "timestamp'2026-04-06' AS received_at", "line").coalesce(1).write.mode("append").parquet(landing)

    def run():
        failed = 0
        for query in start_sensor_delivery(spark, landing, str(tmp_path / "rejects"), str(tmp_path / "state"), *clients.values()):
            try:
                query.awaitTermination()
            except PySparkException:
                failed += 1
        return failed

    land([9, 2, 3])
    assert run() == 3  # every target breaks once
    assert run() == 0
    land([1, 4, 5, 6])
    assert run() == 0
    good = {n: line for n, line in lines.items() if n not in (3, 4)}
    assert {value for _, value in clients["topic"]().entries()} == set(good.values())
    assert dict(clients["index"]().entries()) == {str(n): line for n, line in good.items()}
    assert dict(clients["hash"]().entries()) == {"a": "a,9,1.5", "b": "b 2 3", "c": "c,5,1,ok"}
    assert {r.line_no for r in spark.read.parquet(str(tmp_path / "rejects")).collect()} == {3, 4}
