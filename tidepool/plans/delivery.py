"""Records delivered to external systems.

Each job computes the exact records to deliver, publishes them as a table (an
outbox that can be replayed), and delivers them when a client factory is given:

* every text line as one unkeyed message to a topic;
* the latest accepted raw line per sensor into the hash named ``sensor``;
* every login attempt as one search document under a stable id.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.plans.sensors import READINGS_CTE, read_parsed_lines, readings, sensor_rejects
from tidepool.plans.text import message_records
from tidepool.sinks.external import deliver_messages, index_documents, json_documents, latest_per_field, upsert_hash
from tidepool.sinks.tables import publish_all
from tidepool.sources.tables import read_table

SENSOR_HASH = "sensor"


def sensor_hash_fields(lines: DataFrame) -> DataFrame:
    """Final state of the ``sensor`` hash: per sensor, its accepted line with the
    largest ``line_no`` (last write wins)."""
    return latest_per_field(readings(lines), "sensor_id", "line", "line_no")


def login_documents(logins: DataFrame) -> DataFrame:
    """One document per attempt: ``{"data":"user,ip,event_type,ts"}`` under ``doc_id = seq``."""
    data = F.concat_ws(",", F.col("user_id").cast("string"), "ip", "event_type", F.col("ts").cast("string"))
    return json_documents(logins, "seq", data)


def sink_message_records_job(
    spark: SparkSession,
    source_dir: str,
    results_dir: str | None = None,
    topic: str = "text_lines",
    producer_factory: Callable[[], Any] | None = None,
) -> DataFrame:
    records = publish_all(spark, "sink_message_records", {"result": message_records(read_table(spark, source_dir, "text_lines"))}, results_dir)["result"]
    if producer_factory is not None:
        deliver_messages(records, topic, producer_factory)
    return records


def sink_hash_records_job(
    spark: SparkSession,
    source_dir: str,
    results_dir: str | None = None,
    client_factory: Callable[[], Any] | None = None,
) -> DataFrame:
    lines = read_parsed_lines(spark, source_dir, "sink_hash_records", results_dir)
    written = publish_all(
        spark, "sink_hash_records", {"rejects": sensor_rejects(lines), "result": sensor_hash_fields(lines)}, results_dir
    )
    if client_factory is not None:
        upsert_hash(written["result"], SENSOR_HASH, client_factory)
    return written["result"]


def sink_index_records_job(
    spark: SparkSession,
    source_dir: str,
    results_dir: str | None = None,
    index: str = "login_log",
    client_factory: Callable[[], Any] | None = None,
) -> DataFrame:
    docs = publish_all(spark, "sink_index_records", {"result": login_documents(read_table(spark, source_dir, "login_log"))}, results_dir)["result"]
    if client_factory is not None:
        index_documents(docs, index, client_factory)
    return docs


SINK_MESSAGE_RECORDS_SQL = "SELECT line_no, line AS value FROM text_lines"

SINK_HASH_RECORDS_SQL = f"""
WITH {READINGS_CTE}
SELECT sensor_id AS field, arg_max(line, line_no) AS value FROM readings GROUP BY sensor_id
"""

SINK_INDEX_RECORDS_SQL = """
SELECT seq AS doc_id,
       '{"data":"' || CAST(user_id AS VARCHAR) || ',' || ip || ',' || event_type || ',' || CAST(ts AS VARCHAR) || '"}'
       AS document
FROM login_log
"""
