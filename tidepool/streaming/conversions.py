"""Purchases credited to ad clicks while both feeds run.

A purchase belongs to the visitor's last click before it, at most a day earlier; a click that arrives
late can take it over. Clicks and purchases are appended to two tables, cut into days. Each micro-batch
looks at the visitors it brings and at the days around its rows, and writes by how much the purchases
of an ad change, so the result is a sum. Either feed may run ahead of the other by any length of time.

A purchase meets the clicks of its own day and the day before, so no group holds more of a visitor's
history. Purchases of days that no late click can reach any more may be dropped by retention rules. The
clicks stay, since they tell how many visitors have clicked an ad.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.time import SECONDS_PER_DAY
from tidepool.sources.tables import read_table_stream
from tidepool.streaming.panes import read_days

CLICKS = "user_id long, ad_id long, ts long, seq long, n long, _batch_id long"
PURCHASES = "user_id long, ts long, n long, _batch_id long"
CHANGES = "ad_id long, purchases long, _batch_id long"
ALL_DAYS = (-(1 << 40), 1 << 40)


def _rows_once(spark: SparkSession, path: str, schema: str, first: int, last: int) -> DataFrame:
    """Rows of the days ``first`` to ``last``; those of a repeated micro-batch count once."""
    return read_days(spark, path, schema, first, last).distinct()


def credit_changes(clicks: DataFrame, purchases: DataFrame, within: int = SECONDS_PER_DAY) -> DataFrame:
    """``ad_id, purchases``: by how much new rows change the purchases credited to each ad.

    Both tables have ``user_id, ts, day, is_new``; clicks also ``seq, ad_id``, purchases their number ``n``.
    ``within`` is at most a day.
    """
    click = F.struct("ts", "seq", "ad_id")
    days = F.explode(F.array(F.col("day"), F.col("day") + 1)).alias("day")
    clicked = clicks.select("user_id", days, "ts", F.lit(0).alias("kind"), click.alias("click"), "is_new")
    bought = purchases.select("user_id", "day", "ts", F.lit(1).alias("kind"), "is_new", "n")
    order = Window.partitionBy("user_id", "day").orderBy("ts", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = clicked.unionByName(bought, allowMissingColumns=True).withColumns(
        {"now": F.max("click").over(order), "before": F.max(F.when(~F.col("is_new"), F.col("click"))).over(order)}
    )

    def credited(last: str) -> Column:
        return F.when(F.col("ts") - F.col(last)["ts"] <= within, F.col(last)["ad_id"])

    credits = seen.where("kind = 1").select(
        credited("now").alias("now"), F.when(~F.col("is_new"), credited("before")).alias("before"), "n"
    )
    moved = credits.where(~F.col("now").eqNullSafe(F.col("before")))
    changes = moved.select(F.col("now").alias("ad_id"), "n").unionByName(moved.select(F.col("before").alias("ad_id"), (-F.col("n")).alias("n")))
    return changes.where("ad_id is not null").groupBy("ad_id").agg(F.sum("n").alias("purchases"))


def start_ad_conversions(
    spark: SparkSession,
    clicks_dir: str,
    behavior_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Credit purchases that land in ``behavior_dir`` to clicks that land in ``clicks_dir``."""
    clicks_path, purchases_path = f"{output_dir}/clicks", f"{output_dir}/purchases"

    def write(batch: DataFrame, batch_id: int) -> None:
        session, day = batch.sparkSession, F.floor(F.col("ts") / SECONDS_PER_DAY)
        first, last = batch.agg(F.min(day), F.max(day)).first()
        if first is None:
            return
        number = F.lit(batch_id).cast("long")
        for is_click, path, columns in ((True, clicks_path, ["user_id", "ad_id", "ts", "seq"]), (False, purchases_path, ["user_id", "ts"])):
            counted = batch.where(F.col("is_click") == is_click).groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
            counted.withColumns({"_batch_id": number, "day": day}).write.mode("append").partitionBy("day").parquet(path)

        visitors = batch.select("user_id").distinct()
        clicks, purchases = (
            _rows_once(session, path, schema, since, last + 1)
            .where(F.col("_batch_id") <= batch_id)
            .join(visitors, "user_id", "left_semi")
            .withColumn("is_new", F.col("_batch_id") == batch_id)
            for path, schema, since in ((clicks_path, CLICKS, first - 1), (purchases_path, PURCHASES, first))
        )
        changes = credit_changes(clicks, purchases).withColumn("_batch_id", number)
        changes.write.mode("append").parquet(f"{output_dir}/changes")

    clicks = read_table_stream(spark, clicks_dir, "ad_click_log", max_files_per_trigger)
    behavior = read_table_stream(spark, behavior_dir, "user_behavior", max_files_per_trigger)
    clicked = clicks.select("user_id", "ad_id", "ts", "seq", F.lit(True).alias("is_click"))
    bought = behavior.where(F.col("behavior") == "buy").select("user_id", "ts", "seq", F.lit(False).alias("is_click"))
    writer = clicked.unionByName(bought, allowMissingColumns=True).writeStream.queryName("ad_conversions").foreachBatch(write)
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()


def read_ad_conversions(spark: SparkSession, output_dir: str) -> DataFrame:
    """``ad_id, clicks, clickers, purchases`` as of now; a repeated micro-batch counts once."""
    clicks = _rows_once(spark, f"{output_dir}/clicks", CLICKS, *ALL_DAYS)
    per_user = clicks.groupBy("ad_id", "user_id").agg(F.sum("n").alias("n"))
    ads = per_user.groupBy("ad_id").agg(F.sum("n").alias("clicks"), F.count("user_id").alias("clickers"))
    changes = spark.read.schema(CHANGES).parquet(f"{output_dir}/changes").distinct()
    purchases = changes.groupBy("ad_id").agg(F.sum("purchases").alias("purchases"))
    return ads.join(purchases, "ad_id", "left").withColumn("purchases", F.coalesce("purchases", F.lit(0).cast("long")))
