"""Analyses written with user functions.

* bitmap offsets of visitor ids with a vectorised scalar function;
* raw sensor lines parsed by a per-row function with set-up and tear-down;
* count, minimum, maximum and mean water level from a mergeable accumulator;
* highlights of whole windows: a sensor's peak readings, items a visitor returns to.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidepool.functions.hashing import bitmap_offsets_pandas
from tidepool.operators.udf import accumulate, apply_to_windows, map_with_lifecycle, scalar
from tidepool.plans.sensors import READINGS_CTE, INGEST_SENSOR_LINES_SQL, read_parsed_lines, readings, sensor_rejects
from tidepool.plans.traffic import page_views_only
from tidepool.sinks.tables import publish, publish_all
from tidepool.sources.lines import HEIGHT_TEXT, SECONDS_TEXT
from tidepool.sources.tables import read_table

# ------------------------------------------------------------------ scalar UDF

bitmap_offset_udf = scalar(bitmap_offsets_pandas, LongType())


def visitor_offsets(events: DataFrame) -> DataFrame:
    """Bitmap offset of every distinct visitor id: ``user_id, offset``."""
    return events.select("user_id").distinct().select("user_id", bitmap_offset_udf("user_id").alias("offset"))


def udf_scalar_job(spark: SparkSession, source_dir: str, results_dir: str | None = None) -> DataFrame:
    events = read_table(spark, source_dir, "user_behavior")
    return publish(spark, "udf_scalar", {"result": visitor_offsets(events)}, results_dir)


UDF_SCALAR_SQL = """
SELECT DISTINCT user_id,
       list_reduce([0] || list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: CAST(ascii(c) AS BIGINT)),
                   lambda h, c: (h * 25 + c) % 134217728) AS offset
FROM user_behavior
"""

# ------------------------------------------------------- function with a lifecycle

_INTEGER = re.compile(SECONDS_TEXT, re.ASCII)
_DECIMAL = re.compile(HEIGHT_TEXT, re.ASCII)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)  # aware, so Spark never reads it in the session zone
READING_SCHEMA = "line_no long, received_at timestamp, sensor_id string, event_time timestamp, height double"


class SensorLineParser:
    """Parses one raw sensor line per call.

    ``open`` prepares the parser once per task and ``close`` reports how many
    lines it saw; a real deployment would open a client or load reference data
    there instead.
    """

    def __init__(self) -> None:
        self.lines = 0
        self.rejected = 0
        self.opened = False

    def open(self) -> None:
        self.opened = True

    def map(self, row: dict[str, Any]) -> dict[str, Any] | None:
        self.lines += 1
        line = row["line"] or ""
        parts = line.split(",") if "," in line else line.split(" ")
        reading = self._reading(parts)
        if reading is None:
            self.rejected += 1
            return None
        sensor, seconds, height = reading
        return {
            "line_no": row["line_no"],
            "received_at": row["received_at"],
            "sensor_id": sensor,
            "event_time": EPOCH + dt.timedelta(seconds=seconds),
            "height": height,
        }

    @staticmethod
    def _reading(parts: list[str]) -> tuple[str, int, float] | None:
        """(id, whole seconds, height), or None when the fields do not parse."""
        if len(parts) < 3 or parts[0] == "" or not _INTEGER.fullmatch(parts[1]):
            return None
        if not _DECIMAL.fullmatch(parts[2]):
            return None
        try:
            return parts[0], int(parts[1]), float(parts[2])
        except ValueError:
            return None

    def close(self) -> None:
        self.opened = False


def parse_with_lifecycle(lines: DataFrame) -> DataFrame:
    return map_with_lifecycle(lines, SensorLineParser, READING_SCHEMA)


UDF_LIFECYCLE_SQL = INGEST_SENSOR_LINES_SQL


def udf_lifecycle_job(spark: SparkSession, source_dir: str, results_dir: str | None = None) -> DataFrame:
    lines = read_table(spark, source_dir, "sensor_feed")
    outputs = {"rejects": sensor_rejects(lines), "result": parse_with_lifecycle(lines)}
    return publish_all(spark, "udf_lifecycle", outputs, results_dir)["result"]


# --------------------------------------------------------- mergeable accumulator


class LevelStats:
    """Count, minimum, maximum and mean of heights.

    The sum is kept as an exact decimal (of each double's shortest text), so the
    mean is the same however rows are split into partial states.
    """

    state_schema = "n long, lo double, hi double, total string"
    result_schema = "readings long, height_min double, height_max double, height_mean double"

    def zero(self) -> dict[str, Any]:
        return {"n": 0, "lo": None, "hi": None, "total": "0"}

    def add(self, state: dict[str, Any], values: pd.Series) -> dict[str, Any]:
        counts = values.value_counts()  # heights repeat, so few of them become decimals
        batch_total = sum((Decimal(repr(float(v))) * int(n) for v, n in counts.items()), Decimal(0))
        batch = {"n": len(values), "lo": values.min(), "hi": values.max(), "total": str(batch_total)}
        return self.merge(state, batch)

    def merge(self, a: dict[str, Any], b: dict[str, Any]) -> dict[str, Any]:
        lows = [x for x in (a["lo"], b["lo"]) if x is not None and not pd.isna(x)]
        highs = [x for x in (a["hi"], b["hi"]) if x is not None and not pd.isna(x)]
        return {
            "n": int(a["n"]) + int(b["n"]),
            "lo": min(lows) if lows else None,
            "hi": max(highs) if highs else None,
            "total": str(Decimal(a["total"]) + Decimal(b["total"])),
        }

    def finish(self, state: dict[str, Any]) -> dict[str, Any]:
        n = int(state["n"])
        return {
            "readings": n,
            "height_min": state["lo"],
            "height_max": state["hi"],
            "height_mean": float(Decimal(state["total"]) / n) if n else None,
        }


def level_stats(lines: DataFrame) -> DataFrame:
    return accumulate(readings(lines), "sensor_id", "height", LevelStats()).select(
        "sensor_id", "readings", "height_min", "height_max", "height_mean"
    )


UDAF_ACCUMULATE_SQL = f"""
WITH {READINGS_CTE}
SELECT sensor_id, count(*) AS readings, min(height) AS height_min, max(height) AS height_max,
       sum(height) / count(*) AS height_mean
FROM readings GROUP BY sensor_id
"""


def udaf_accumulate_job(spark: SparkSession, source_dir: str, results_dir: str | None = None) -> DataFrame:
    lines = read_parsed_lines(spark, source_dir, "udaf_accumulate", results_dir)
    outputs = {"rejects": sensor_rejects(lines), "result": level_stats(lines)}
    return publish_all(spark, "udaf_accumulate", outputs, results_dir)["result"]


# ----------------------------------------------------------- whole-window function

PEAK_WINDOW = 5  # seconds
VISIT_WINDOW = 300  # seconds
PEAK_SCHEMA = "sensor_id string, window_start long, window_end long, readings long, line_no long, ts long, height double"
RETURN_SCHEMA = "user_id long, window_start long, window_end long, views long, seq long, ts long, item_id long"


def window_peaks(windows: pd.DataFrame) -> pd.DataFrame:
    """All readings equal to their window's highest level (any number per window)."""
    heights = windows.groupby(["sensor_id", "window_start"])["height"]
    peaks = windows.assign(readings=heights.transform("size"))[windows["height"] == heights.transform("max")]
    return peaks[["sensor_id", "window_start", "window_end", "readings", "line_no", "ts", "height"]]


def window_returns(windows: pd.DataFrame) -> pd.DataFrame:
    """Page views of an item that the visitor has already viewed in the same window."""
    ordered = windows.sort_values(["ts", "seq"])
    views = ordered.groupby(["user_id", "window_start"])["seq"].transform("size")
    again = ordered.assign(views=views)[ordered.duplicated(["user_id", "window_start", "item_id"])]
    return again[["user_id", "window_start", "window_end", "views", "seq", "ts", "item_id"]]


def window_highlights(lines: DataFrame, events: DataFrame) -> DataFrame:
    """What stands out in each window of the two feeds.

    ``feed = 'sensor'``: the readings at the highest level of a sensor's 5-second window;
    ``feed = 'visitor'``: page views that return to an item within a visitor's 5-minute
    window. ``key`` is the sensor or visitor, ``in_window`` the rows of the window and
    ``position`` the arrival position of the highlighted row.
    """
    levels = readings(lines).select("sensor_id", "line_no", "ts", "height")
    peaks = apply_to_windows(levels, ["sensor_id"], "ts", PEAK_WINDOW, window_peaks, PEAK_SCHEMA)
    views = page_views_only(events).select("user_id", "seq", "ts", "item_id")
    returns = apply_to_windows(views, ["user_id"], "ts", VISIT_WINDOW, window_returns, RETURN_SCHEMA)
    bounds = [F.timestamp_seconds(c).alias(c) for c in ("window_start", "window_end")]
    event_time = F.timestamp_seconds("ts").alias("event_time")
    return peaks.select(
        F.lit("sensor").alias("feed"),
        F.col("sensor_id").alias("key"),
        *bounds,
        F.col("readings").alias("in_window"),
        F.col("line_no").alias("position"),
        event_time,
        "height",
        F.lit(None).cast("long").alias("item_id"),
    ).union(
        returns.select(
            F.lit("visitor"), F.col("user_id").cast("string"), *bounds, "views", "seq", event_time, F.lit(None).cast("double"), "item_id"
        )
    )


def udf_window_job(spark: SparkSession, source_dir: str, results_dir: str | None = None) -> DataFrame:
    lines = read_parsed_lines(spark, source_dir, "udf_window", results_dir)
    events = read_table(spark, source_dir, "user_behavior")
    outputs = {"rejects": sensor_rejects(lines), "result": window_highlights(lines, events)}
    return publish_all(spark, "udf_window", outputs, results_dir)["result"]


UDF_WINDOW_SQL = f"""
WITH {READINGS_CTE},
levels AS (
  SELECT *, ts - ((ts % 5) + 5) % 5 AS s,
         max(height) OVER (PARTITION BY sensor_id, ts - ((ts % 5) + 5) % 5) AS top,
         count(*) OVER (PARTITION BY sensor_id, ts - ((ts % 5) + 5) % 5) AS n
  FROM readings
),
views AS (
  SELECT *, ts - ((ts % 300) + 300) % 300 AS s FROM user_behavior WHERE behavior = 'pv'
),
turns AS (
  SELECT *, count(*) OVER (PARTITION BY user_id, s) AS n,
         row_number() OVER (PARTITION BY user_id, s, item_id ORDER BY ts, seq) AS turn
  FROM views
)
SELECT 'sensor' AS feed, sensor_id AS key, make_timestamp(s * 1000000) AS window_start,
       make_timestamp((s + 5) * 1000000) AS window_end, n AS in_window, line_no AS position,
       make_timestamp(ts * 1000000) AS event_time, height, CAST(NULL AS BIGINT) AS item_id
FROM levels WHERE height = top
UNION ALL
SELECT 'visitor', CAST(user_id AS VARCHAR), make_timestamp(s * 1000000), make_timestamp((s + 300) * 1000000), n, seq,
       make_timestamp(ts * 1000000), NULL, item_id
FROM turns WHERE turn > 1
"""
