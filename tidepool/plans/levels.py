"""Water levels over long, finely sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import seconds_ts
from tidepool.operators.reductions import aggregate, sliding_reductions
from tidepool.plans.sensors import READINGS_CTE, read_parsed_lines, readings, sensor_rejects
from tidepool.sinks.tables import publish


def sensor_level_extremes(lines: DataFrame, size: int = 3600, slide: int = 5) -> DataFrame:
    """Lowest and highest water level per sensor and sliding window, and when the highest was
    first reached: ``sensor_id, window_end, lowest, highest, highest_at``."""
    values = {
        "lowest": (F.col("height"), aggregate(F.min)),
        "top": (F.struct("height", (-F.col("ts")).alias("before")), aggregate(F.max)),
    }
    windows = sliding_reductions(readings(lines), ["sensor_id"], "ts", size, slide, values)
    return windows.select(
        "sensor_id",
        seconds_ts("window_end").alias("window_end"),
        "lowest",
        F.col("top.height").alias("highest"),
        seconds_ts(-F.col("top.before")).alias("highest_at"),
    )


def sensor_level_extremes_job(spark: SparkSession, source_dir: str, results_dir: str | None = None) -> DataFrame:
    lines = read_parsed_lines(spark, source_dir, "sensor_level_extremes", results_dir)
    outputs = {"result": sensor_level_extremes(lines), "rejects": sensor_rejects(lines)}
    return publish(spark, "sensor_level_extremes", outputs, results_dir)


SENSOR_LEVEL_EXTREMES_SQL = f"""
WITH {READINGS_CTE}, ends AS (
  SELECT sensor_id, ts, height, unnest(generate_series(ts - ((ts % 5) + 5) % 5 + 5, ts - ((ts % 5) + 5) % 5 + 3600, 5)) AS e
  FROM readings
)
SELECT sensor_id, make_timestamp(e * 1000000) AS window_end, min(height) AS lowest, max(height) AS highest,
       make_timestamp(-max({{'h': height, 'before': -ts}}).before * 1000000) AS highest_at
FROM ends GROUP BY sensor_id, e
"""
