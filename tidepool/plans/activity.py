"""Marketing and cross-feed activity.

Promotion events per channel and behaviour in 1-minute windows sliding every
5 s; installs per click per channel and hour; ad clicks and promotion events merged into one activity table, each feed
mapped by its own rule; and user activity times unioned from three feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import floor_to, millis_ts, seconds_ts
from tidepool.operators.routing import co_map, union_all
from tidepool.operators.windows import sliding_window_counts
from tidepool.sinks.tables import publish
from tidepool.sources.tables import read_table

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
FIVE_SECONDS_MS = 5_000


def channel_activity(events: DataFrame, size_ms: int = MINUTE_MS, slide_ms: int = FIVE_SECONDS_MS) -> DataFrame:
    """Events per exact (channel, behavior) per sliding window; a null channel is
    its own group and exact repeats count each time."""
    keys = ["channel", "behavior"]
    counts = sliding_window_counts(events.select(*keys, "ts_ms"), keys, "ts_ms", size_ms, slide_ms, count_col="events")
    return counts.select(
        millis_ts(F.col("window_end") - size_ms).alias("window_start"),
        millis_ts("window_end").alias("window_end"),
        *keys,
        "events",
    )


def channel_conversion(events: DataFrame) -> DataFrame:
    """Per promotion channel (null = untracked, its own group) and hour: clicks,
    installs, and installs per click (null when the hour has no clicks).
    Behaviours are compared exactly, so lower-case variants count as neither."""
    hourly = events.groupBy("channel", floor_to("ts_ms", HOUR_MS).alias("_start")).agg(
        F.count(F.when(F.col("behavior") == "CLICK", 1)).alias("clicks"),
        F.count(F.when(F.col("behavior") == "INSTALL", 1)).alias("installs"),
    )
    return hourly.select(
        "channel",
        millis_ts("_start").alias("window_start"),
        millis_ts(F.col("_start") + HOUR_MS).alias("window_end"),
        "clicks",
        "installs",
        F.when(F.col("clicks") > 0, F.col("installs") / F.col("clicks")).alias("installs_per_click"),
    )


def merged_activity(clicks: DataFrame, marketing: DataFrame) -> DataFrame:
    """Ad clicks (seconds) and promotion events (milliseconds) as one bag of
    ``source, user_id, event_time`` rows."""
    return co_map(
        [
            (clicks, lambda df: df.select(F.lit("ad").alias("source"), "user_id", seconds_ts("ts").alias("event_time"))),
            (
                marketing,
                lambda df: df.select(F.lit("marketing").alias("source"), "user_id", millis_ts("ts_ms").alias("event_time")),
            ),
        ]
    )


def activity_times(behavior: DataFrame, clicks: DataFrame, logins: DataFrame) -> DataFrame:
    """``user_id, ts`` of every row of three feeds, duplicates kept."""
    return union_all([df.select("user_id", "ts") for df in (behavior, clicks, logins)])


def channel_activity_job(spark: SparkSession, source_dir: str, results_dir: str | None = None) -> DataFrame:
    events = read_table(spark, source_dir, "marketing_events")
    return publish(spark, "channel_activity", {"result": channel_activity(events)}, results_dir)


def channel_conversion_job(spark: SparkSession, source_dir: str, results_dir: str | None = None) -> DataFrame:
    events = read_table(spark, source_dir, "marketing_events")
    return publish(spark, "channel_conversion", {"result": channel_conversion(events)}, results_dir)


def co_map_job(spark: SparkSession, source_dir: str, results_dir: str | None = None) -> DataFrame:
    result = merged_activity(read_table(spark, source_dir, "ad_click_log"), read_table(spark, source_dir, "marketing_events"))
    return publish(spark, "co_map", {"result": result}, results_dir)


def union_all_job(spark: SparkSession, source_dir: str, results_dir: str | None = None) -> DataFrame:
    result = activity_times(*(read_table(spark, source_dir, n) for n in ("user_behavior", "ad_click_log", "login_log")))
    return publish(spark, "union_all", {"result": result}, results_dir)


# ---------------------------------------------------------------- expected-result SQL

CHANNEL_ACTIVITY_SQL = """
WITH spans AS (
  SELECT channel, behavior, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS last_start FROM marketing_events
), ends AS (
  SELECT channel, behavior, unnest(generate_series(last_start + 5000, last_start + 60000, 5000)) AS e FROM spans
)
SELECT make_timestamp((e - 60000) * 1000) AS window_start, make_timestamp(e * 1000) AS window_end,
       channel, behavior, count(*) AS events
FROM ends GROUP BY e, channel, behavior
"""

CO_MAP_SQL = """
SELECT 'ad' AS source, user_id, make_timestamp(ts * 1000000) AS event_time FROM ad_click_log
UNION ALL
SELECT 'marketing', user_id, make_timestamp(ts_ms * 1000) FROM marketing_events
"""

UNION_ALL_SQL = """
SELECT user_id, ts FROM user_behavior
UNION ALL SELECT user_id, ts FROM ad_click_log
UNION ALL SELECT user_id, ts FROM login_log
"""

CHANNEL_CONVERSION_SQL = """
SELECT channel, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 3600000) * 1000) AS window_end,
       count(*) FILTER (WHERE behavior = 'CLICK') AS clicks, count(*) FILTER (WHERE behavior = 'INSTALL') AS installs,
       CASE WHEN count(*) FILTER (WHERE behavior = 'CLICK') > 0
            THEN count(*) FILTER (WHERE behavior = 'INSTALL') / count(*) FILTER (WHERE behavior = 'CLICK') END
       AS installs_per_click
FROM (SELECT *, ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS s FROM marketing_events)
GROUP BY channel, s
"""
