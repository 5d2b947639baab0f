"""Delivery to external systems: message topics, hash stores, search indexes.

Each writer takes a *client factory* (a zero-argument callable returning a
connected client) rather than a host name, so the same code runs against a real
client on a cluster and a fake in tests.  Clients are created once per task
inside ``foreachPartition``, records are sent in batches, and delivery is safe
under task retries:

* messages are delivered at least once (a retried task sends its partition
  again; nothing is lost);
* hash upserts write the final value per field, computed before delivery, so a
  retry writes the same values again;
* documents carry a stable id, so a retry replaces rather than duplicates.

Client protocols (duck-typed):

* message producer: ``send(topic, value: bytes, key: bytes | None)``, ``flush()``, ``close()``;
  ``send`` returns None or a receipt whose ``get()`` waits and raises if the message was refused
* hash store: ``hset_many(name, mapping: dict[str, str])``, ``close()``
* search index: ``bulk_index(index, docs: list[tuple[id, str]])``, ``close()``
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH = 500


def _batched(rows: Iterable[Any], size: int = BATCH):
    batch = []
    for row in rows:
        batch.append(row)
        if len(batch) >= size:
            yield batch
            batch = []
    if batch:
        yield batch


# ------------------------------------------------------------------- messages


def deliver_messages(records: DataFrame, topic: str, producer_factory: Callable[[], Any]) -> None:
    """Send each row's ``value`` as one unkeyed message to ``topic`` (at least once).

    A message that the topic did not take fails the task, so that Spark retries it.
    """

    def send(rows):
        producer = producer_factory()
        try:
            for batch in _batched(rows):
                values = [None if row["value"] is None else row["value"].encode("utf-8") for row in batch]
                sent = [producer.send(topic, value=value, key=None) for value in values]
                producer.flush()
                for receipt in sent:
                    if receipt is not None:
                        receipt.get()
        finally:
            producer.close()

    records.select("value").foreachPartition(send)


def kafka_records(records: DataFrame) -> DataFrame:
    """Rows shaped for Spark's Kafka sink: a string ``value`` and no key."""
    return records.select(F.col("value").cast("string").alias("value"))


def write_to_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish with Spark's built-in Kafka sink (needs the Kafka connector on the classpath)."""
    (
        kafka_records(records)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


# ----------------------------------------------------------------- hash store


def latest_per_field(rows: DataFrame, field: str, value: str, order: str) -> DataFrame:
    """The value with the largest ``order`` per field: the final state of a
    last-write-wins hash, computed with a partial ``max_by`` aggregate."""
    return rows.groupBy(F.col(field).alias("field")).agg(F.max_by(value, order).alias("value"))


def upsert_hash(fields: DataFrame, name: str, client_factory: Callable[[], Any]) -> None:
    """Write ``field -> value`` pairs into hash ``name`` in pipelined batches."""

    def write(rows):
        client = client_factory()
        try:
            for batch in _batched(rows):
                client.hset_many(name, {r["field"]: r["value"] for r in batch})
        finally:
            client.close()

    fields.select("field", "value").foreachPartition(write)


# --------------------------------------------------------------- search index


def json_documents(df: DataFrame, id_col: str, data: F.Column) -> DataFrame:
    """``doc_id, document`` with the document ``{"data": <data>}`` as compact JSON."""
    return df.select(F.col(id_col).alias("doc_id"), F.to_json(F.struct(data.alias("data"))).alias("document"))


def index_documents(docs: DataFrame, index: str, client_factory: Callable[[], Any]) -> None:
    """Bulk-index documents under their ``doc_id``; re-indexing an id replaces it."""

    def write(rows):
        client = client_factory()
        try:
            for batch in _batched(rows):
                client.bulk_index(index, [(r["doc_id"], r["document"]) for r in batch])
        finally:
            client.close()

    docs.select("doc_id", "document").foreachPartition(write)
