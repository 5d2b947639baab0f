"""Typed events from text files of comma-separated lines."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.functions.time import seconds_ts
from tidepool.sinks.tables import publish_all
from tidepool.sources.lines import accepted, parse_delimited_lines
from tidepool.sources.schemas import AD_CLICK_LOG, LOGIN_LOG, USER_BEHAVIOR

#: Fields of each feed's lines, in order: the feed's columns after the arrival position.
EVENT_LINES: dict[str, StructType] = {
    "behavior": StructType(USER_BEHAVIOR.fields[1:]),
    "ad_click": StructType(AD_CLICK_LOG.fields[1:]),
    "login": StructType(LOGIN_LOG.fields[1:]),
}


def typed_events(parsed: DataFrame) -> DataFrame:
    """Parsed lines with ``ts`` as the UTC timestamp ``event_time``; ``line`` stays where it wasn't accepted."""
    rows = parsed.withColumns({"event_time": seconds_ts("ts"), "line": F.when(~F.col("accepted"), F.col("line"))})
    others = [c for c in rows.columns if c not in ("user_id", "event_time", "ts", "line", "accepted")]
    return rows.select("user_id", "event_time", *others, "line", "accepted")


def rejected_lines(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``feed, line`` of the lines that weren't accepted."""
    rejects = [table.where(~F.col("accepted")).select(F.lit(feed).alias("feed"), "line") for feed, table in tables.items()]
    return reduce(DataFrame.unionByName, rejects)


def ingest_event_files(spark: SparkSession, folders: Mapping[str, str], results_dir: str | None = None) -> DataFrame:
    """Read the text files of each feed (a key of ``EVENT_LINES``) from its folder, once.

    Writes one typed table per feed, with its events in the folder ``accepted=true`` and its other lines
    in ``accepted=false``, and ``rejects`` (``feed, line``). Returns all accepted events with their
    ``feed``; columns that a feed lacks are null.
    """
    outputs = {}
    for feed, folder in folders.items():
        lines = spark.read.option("lineSep", "\n").text(folder).withColumnRenamed("value", "line")
        outputs[feed] = typed_events(parse_delimited_lines(lines, EVENT_LINES[feed]))
    branches = dict.fromkeys(outputs, ["accepted"])
    written = publish_all(spark, "ingest_event_files", outputs | {"rejects": rejected_lines}, results_dir, partition_by=branches)
    events = [accepted(written[feed]).drop("line", "accepted").select(F.lit(feed).alias("feed"), "*") for feed in folders]
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), events)
