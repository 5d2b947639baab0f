"""Live click counters per day, and what they leave before the daily cap.

The counters are the state of a running stream, one per province, ad and day. A day's counters
expire once event time has passed its end. Anyone may look them up in the stream's checkpoint with
Spark's state reader, while the stream runs and without touching the clicks again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import epoch_day
from tidepool.streaming.runner import StreamJob, before_end

DAILY_CAP = 99
CLICK_DELAY = "1 hour"  # how late a click may come and still count for its day


def daily_clicks(clicks: DataFrame, delay: str = CLICK_DELAY) -> DataFrame:
    """Clicks so far per exact province, ad and UTC day; each micro-batch emits the counts it changed."""
    timed = clicks.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", delay)
    counts = timed.where(before_end("event_time")).groupBy("province", "ad_id", F.window("event_time", "1 day")).agg(F.count(F.lit(1)).alias("clicks"))
    return counts.select("province", "ad_id", epoch_day(F.unix_seconds("window.start")).alias("day"), "clicks")


def cap_headroom(spark: SparkSession, checkpoint_dir: str, cap: int = DAILY_CAP) -> DataFrame:
    """Clicks that each key with a click today has left: ``province, ad_id, day, clicks, clicks_left``.

    ``checkpoint_dir`` is that of a ``daily_clicks`` query. Today is the latest day that it has seen.
    """
    state = spark.read.format("statestore").load(checkpoint_dir)
    day = epoch_day(F.unix_seconds("key.window.start"))
    counters = state.select("key.province", "key.ad_id", day.alias("day"), F.col("value.count").alias("clicks"))
    today = counters.agg(F.max("day").alias("day"))
    left = F.greatest(F.lit(cap) - F.col("clicks"), F.lit(0)).cast("long").alias("clicks_left")
    return counters.join(today, "day").select("province", "ad_id", "day", "clicks", left)


JOBS = {
    "daily_clicks": StreamJob("daily_clicks", "ad_click_log", daily_clicks, mode="update", keys=("province", "ad_id", "day"))
}
