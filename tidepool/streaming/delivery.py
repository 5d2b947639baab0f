"""Delivery of sensor lines from a stream to a message topic, a hash store and a search index.

Each target is a streaming query of its own with its own checkpoint, so that one target that
is down neither holds up the others nor makes them repeat. A delivery that fails fails its
task; Spark retries it, and a stopped query starts again with the micro-batch that it had not
finished. Messages are thus delivered at least once. The hash and the index end up the same
however often a micro-batch is repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.sinks.external import deliver_messages, index_documents, latest_per_field, upsert_hash
from tidepool.sources.lines import accepted, parse_sensor_lines
from tidepool.sources.tables import read_table_stream
from tidepool.streaming.stateful import sensor_line_rejects

SENSOR = "sensor"  # name of the topic, the hash and the index


def start_sensor_delivery(
    spark: SparkSession,
    landing_dir: str,
    rejects_dir: str,
    checkpoint_dir: str,
    producer_factory: Callable[[], Any],
    hash_factory: Callable[[], Any],
    index_factory: Callable[[], Any],
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Deliver every accepted line of ``landing_dir``, as stored, to all three targets.

    The topic gets unkeyed messages; the hash maps each sensor to its accepted line with the
    largest ``line_no`` so far, which is kept in state, so files may arrive in any order; the
    index gets one document per line under its ``line_no``. Lines that do not parse go to a
    table at ``rejects_dir``. With ``available_now`` the queries stop when they have
    delivered what has landed.
    """

    def send(batch: DataFrame, _: int) -> None:
        deliver_messages(batch.select(F.col("line").alias("value")), SENSOR, producer_factory)

    def index(batch: DataFrame, _: int) -> None:
        documents = batch.select(F.col("line_no").cast("string").alias("doc_id"), F.col("line").alias("document"))
        index_documents(documents, SENSOR, index_factory)

    def upsert(batch: DataFrame, _: int) -> None:
        upsert_hash(batch, SENSOR, hash_factory)

    lines = read_table_stream(spark, landing_dir, "sensor_feed", max_files_per_trigger)
    good = accepted(parse_sensor_lines(lines))
    writers = {
        "topic": good.writeStream.foreachBatch(send),
        "index": good.writeStream.foreachBatch(index),
        "hash": latest_per_field(good, "sensor_id", "line", "line_no").writeStream.outputMode("update").foreachBatch(upsert),
        "rejects": sensor_line_rejects(lines).writeStream.format("parquet").option("path", rejects_dir),
    }
    queries = []
    for name, writer in writers.items():
        writer = writer.queryName(f"sensor_delivery_{name}").option("checkpointLocation", f"{checkpoint_dir}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
        queries.append(writer.start())
    return queries
