"""What goes together: items bought in one basket, and recommendations for each visitor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators.ranking import top_n
from tidepool.sinks.tables import publish
from tidepool.sources.tables import read_table

DAY = 86_400
BASKET = ["user_id", "day"]

#: How much a visitor's view, cart or purchase of an item says about their taste.
INTEREST = {"pv": 1.0, "cart": 3.0, "buy": 5.0}

#: So many of the visitors' tastes fit a task's memory when their similar items, up to 20 each, are spread out.
TASTES_PER_TASK = 100_000


def purchase_baskets(events: DataFrame) -> DataFrame:
    """``user_id, day, item_id, baskets`` for the different items that a visitor buys on a UTC day;
    ``baskets`` is the number of baskets that hold the item."""
    bought = events.where("behavior = 'buy' and user_id is not null and item_id is not null and ts is not null")
    items = bought.select("user_id", F.floor(F.col("ts") / DAY).alias("day"), "item_id").distinct()
    return items.join(items.groupBy("item_id").agg(F.count(F.lit(1)).alias("baskets")), "item_id").select(*BASKET, "item_id", "baskets")


def bought_together(items: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` items most often in one basket with each item of ``purchase_baskets``.

    Pairs are only counted between items with two baskets or more. An item with a single basket
    is together with any other exactly once, so of these only the smallest ids of a basket can
    rank. That keeps the many rarely bought items out of the pairs.
    """
    repeated, single = items.where("baskets > 1"), items.where("baskets = 1")
    other = repeated.select(*BASKET, F.col("item_id").alias("companion_id"))
    counted = repeated.join(other, BASKET).where("item_id < companion_id").groupBy("item_id", "companion_id")
    counted = counted.agg(F.count(F.lit(1)).alias("baskets_together"))
    swapped = counted.select(F.col("companion_id").alias("item_id"), F.col("item_id").alias("companion_id"), "baskets_together")

    def smallest(rows: DataFrame, most: int) -> DataFrame:
        return top_n(rows, BASKET, [F.col("item_id")], most).select(*BASKET, F.col("item_id").alias("companion_id"))

    once = repeated.join(smallest(single, n), BASKET).unionByName(
        single.join(smallest(items, n + 1), BASKET).where("item_id <> companion_id")
    )
    once = once.select("item_id", "companion_id", F.lit(1).cast("long").alias("baskets_together"))
    pairs = counted.unionByName(swapped).unionByName(once)
    best = top_n(pairs, ["item_id"], [F.desc("baskets_together"), F.col("companion_id")], n)
    share = (F.col("baskets_together") / F.col("baskets")).alias("share")
    return best.join(items.select("item_id", "baskets").distinct(), "item_id").select(
        "item_id", "rank", "companion_id", "baskets_together", share
    )


def similar_items(events: DataFrame, near: int = 5, n: int = 20) -> DataFrame:
    """``item_id, other_id, likeness``: the ``n`` items most alike to each item.

    Items are alike if visitors turn to both within ``near`` events of an hour, measured against
    how often each of them is near any item. The work grows with the events, not with the square
    of a busy visitor's.
    """
    hour = Window.partitionBy("user_id", F.floor(F.col("ts") / 3600)).orderBy("ts", "seq")
    before = F.array_distinct(F.collect_list("item_id").over(hour.rowsBetween(-near, -1)))
    pairs = events.select("item_id", before.alias("before")).select("item_id", F.explode("before").alias("other_id"))
    pairs = pairs.where("item_id <> other_id")
    pairs = pairs.select(F.least("item_id", "other_id").alias("item_id"), F.greatest("item_id", "other_id").alias("other_id"))
    counted = pairs.groupBy("item_id", "other_id").agg(F.count(F.lit(1)).alias("times"))
    ends = counted.select(F.explode(F.array("item_id", "other_id")).alias("item_id"), "times")
    total = ends.groupBy("item_id").agg(F.sum("times").alias("total"))
    other = total.select(F.col("item_id").alias("other_id"), F.col("total").alias("other_total"))
    likeness = F.col("times") / F.sqrt(F.col("total").cast("double") * F.col("other_total"))
    alike = counted.join(total, "item_id").join(other, "other_id").select("item_id", "other_id", likeness.alias("likeness"))
    # Both directions of a pair are made last, so that the joins move it once.
    ways = F.array(F.struct("item_id", "other_id"), F.struct(F.col("other_id").alias("item_id"), F.col("item_id").alias("other_id")))
    both = alike.select(F.inline(ways), "likeness")
    return top_n(both, ["item_id"], [F.desc("likeness"), F.col("other_id")], n).drop("rank")


def visitor_tastes(events: DataFrame) -> DataFrame:
    """``user_id, item_id, weight``: the strongest interest that a visitor showed in an item, by ``INTEREST``."""
    weight = F.coalesce(*[F.when(F.col("behavior") == name, w) for name, w in INTEREST.items()])
    return events.groupBy("user_id", "item_id").agg(F.max(weight).alias("weight"))


def item_recommendations(events: DataFrame, similar: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` items for each visitor that they haven't bought: ``user_id, rank, item_id, score``.

    An item's score adds up its likeness to the items that the visitor viewed, put in the cart or
    bought, weighted by ``INTEREST``. Where these are fewer than ``n``, the items that interest the
    most visitors follow with score 0.
    """
    return recommend(visitor_tastes(events), similar, n)


def recommend(tastes: DataFrame, similar: DataFrame, n: int = 10, common: int = 20_000) -> DataFrame:
    """:func:`item_recommendations` from ``visitor_tastes``, which is read several times.

    Similar items travel to a visitor as one list per taste, and are only spread out and added up
    where all of the visitor's tastes are. Items with more than one in ``common`` of all tastes,
    which are fewer than ``common``, have their lists sent to every task instead.
    """
    interest = tastes.groupBy("item_id").agg(F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("visitors"))
    most = interest.orderBy(F.desc("weight"), "item_id").limit(2 * n).collect()
    popular = F.array(*[F.lit(row.item_id).cast("long") for row in most]).cast("array<long>")
    total = tastes.count()
    cores = tastes.sparkSession.sparkContext.defaultParallelism
    by_user, by_item = max(cores, total // TASTES_PER_TASK), max(cores, total // (8 * TASTES_PER_TASK))
    often = F.broadcast(interest.where(F.col("visitors") * common > total).select("item_id"))

    def lists(rows: DataFrame, others: str, likeness: str) -> DataFrame:
        alike = rows.groupBy("item_id").agg(F.collect_list(F.struct("other_id", "likeness")).alias("alike"))
        return alike.select("item_id", F.col("alike.other_id").alias(others), F.col("alike.likeness").alias(likeness))

    none = [F.lit(None).cast("array<long>").alias("others"), F.lit(None).cast("array<double>").alias("likeness")]
    rare = tastes.join(often, "item_id", "left_anti").repartition(by_item, "item_id")
    rare = rare.join(lists(similar.repartition(by_item, "item_id"), "others", "likeness"), "item_id", "left")
    usual = tastes.select("user_id").distinct().select(
        "user_id", F.lit(None).cast("long").alias("item_id"), F.lit(0.0).alias("weight"),
        popular.alias("others"), F.transform(popular, lambda _: F.lit(0.0)).alias("likeness"),
    )
    told = rare.unionByName(tastes.join(often, "item_id", "left_semi").select("*", *none)).unionByName(usual)
    told = told.repartition(by_user, "user_id")
    told = told.join(F.broadcast(lists(similar.join(often, "item_id", "left_semi"), "often_others", "often_likeness")), "item_id", "left")

    # An item that the visitor bought stands behind its similar ones, without a likeness.
    bought = F.when(F.col("weight") == INTEREST["buy"], F.array("item_id")).otherwise(F.array().cast("array<long>"))
    others = F.concat(F.coalesce("others", "often_others", F.array().cast("array<long>")), bought)
    likeness = F.coalesce("likeness", "often_likeness", F.array().cast("array<double>"))
    spread = told.select("user_id", "weight", F.inline(F.arrays_zip(others, likeness)).alias("item_id", "likeness"))
    scores = spread.groupBy("user_id", "item_id").agg(
        F.sum(F.col("weight") * F.col("likeness")).alias("score"), F.max(F.col("likeness").isNull()).alias("bought")
    )
    # Rounded, since the order of a sum may change its last digits.
    fresh = scores.where("not bought").select("user_id", "item_id", F.round("score", 9).alias("score"))
    place = F.nullif(F.array_position(popular, F.col("item_id")), F.lit(0))
    return top_n(fresh, ["user_id"], [F.desc("score"), F.asc_nulls_last(place), F.col("item_id")], n).select("user_id", "rank", "item_id", "score")


# ------------------------------------------------------------------------- jobs


def bought_together_job(spark: SparkSession, source_dir: str, results_dir: str | None = None) -> DataFrame:
    baskets = purchase_baskets(read_table(spark, source_dir, "user_behavior"))
    baskets = publish(spark, "purchase_baskets", {"result": baskets}, results_dir)
    return publish(spark, "bought_together", {"result": bought_together(baskets)}, results_dir)


def item_recommendations_job(spark: SparkSession, source_dir: str, results_dir: str | None = None) -> DataFrame:
    events = read_table(spark, source_dir, "user_behavior").where(F.col("behavior").isin(*INTEREST))
    events = events.where("user_id is not null and item_id is not null and ts is not null")
    similar = publish(spark, "similar_items", {"result": similar_items(events)}, results_dir)
    tastes = publish(spark, "visitor_tastes", {"result": visitor_tastes(events)}, results_dir)
    return publish(spark, "item_recommendations", {"result": recommend(tastes, similar)}, results_dir)


# ---------------------------------------------------------------- expected-result SQL

BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT user_id, ts // 86400 AS day, item_id FROM user_behavior WHERE behavior = 'buy'
), pairs AS (
  SELECT a.item_id, b.item_id AS companion_id, count(*) AS baskets_together
  FROM baskets a JOIN baskets b ON a.user_id = b.user_id AND a.day = b.day AND a.item_id <> b.item_id GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY baskets_together DESC, companion_id) AS rank FROM pairs
)
SELECT item_id, CAST(rank AS INTEGER) AS rank, companion_id, baskets_together,
       baskets_together / (SELECT count(*) FROM baskets b WHERE b.item_id = ranked.item_id) AS share
FROM ranked WHERE rank <= 3
"""
