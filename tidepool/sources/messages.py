"""Message-topic sources.

Raw lines arrive as messages (Spark's Kafka source shape: binary ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``).  A consumer group without
committed offsets starts at the latest offset, so only messages published after
the consumer starts are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.lines import parse_sensor_lines


def read_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, group_id: str, starting_offsets: str = "latest"
) -> DataFrame:
    """Stream a topic with Spark's built-in Kafka source (needs the Kafka
    connector on the classpath).  Progress is kept in the query's checkpoint;
    ``starting_offsets`` applies only when the checkpoint is new."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("kafka.group.id", group_id)
        .option("startingOffsets", starting_offsets)
        .load()
    )


def message_lines(messages: DataFrame) -> DataFrame:
    """Message values as text lines, with their position in the topic."""
    return messages.select(
        "partition",
        "offset",
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("line"),
    )


def parse_sensor_messages(messages: DataFrame) -> DataFrame:
    """Sensor readings parsed from message values; ``accepted`` flags good lines."""
    return parse_sensor_lines(message_lines(messages)).select(
        "partition", "offset", "received_at", "line", "sensor_id", "ts", "height", "accepted"
    )
