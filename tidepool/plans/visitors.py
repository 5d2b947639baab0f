"""What visitors do over time: visits, retention, the way to a purchase, and the ads behind it."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.time import floor_to, seconds_ts
from tidepool.operators.ordered import block_of, running_aggregate
from tidepool.operators.table_functions import apply_in_order
from tidepool.sinks.tables import publish
from tidepool.sources.tables import read_table

DAY = 86_400


def visitor_retention(events: DataFrame) -> DataFrame:
    """For the visitors first seen on each UTC day, how many are active on each later day.

    A visitor's days are gathered as a set, which is combined before the shuffle and holds at
    most one entry for each day of the data.
    """
    day = F.floor(F.col("ts") / DAY).cast("int")
    visitors = events.where("user_id is not null and ts is not null").groupBy("user_id").agg(F.collect_set(day).alias("days"))
    active = visitors.select(F.array_min("days").alias("first"), F.explode("days").alias("day"))
    counts = active.groupBy("first", "day").agg(F.count(F.lit(1)).alias("visitors"))
    return counts.select(
        F.date_from_unix_date("first").alias("first_day"), (F.col("day") - F.col("first")).alias("days_later"), "visitors"
    )


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Per item, the visitors who viewed it, then put it in the cart, then bought it.

    The first view, last cart and last purchase of a visitor and item settle the first two
    steps. For the third, some cart must lie between first view and last purchase, so only
    cart rows are read a second time.
    """
    at = F.struct("ts", "seq")
    key = ["user_id", "item_id"]
    behavior = F.col("behavior")
    journeys = events.where(behavior.isin("pv", "cart", "buy")).groupBy(*key).agg(
        F.min(F.when(behavior == "pv", at)).alias("view"),
        F.max(F.when(behavior == "cart", at)).alias("cart"),
        F.max(F.when(behavior == "buy", at)).alias("buy"),
    )
    viewed = journeys.where("view is not null")
    possible = viewed.where("cart > view and buy > view").select(*key, "view", "buy")
    carts = events.where(behavior == "cart").select(*key, at.alias("at"))
    bought = carts.join(possible, key).where("at > view and at < buy").select(*key).distinct()
    buyers = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("buyers"))
    steps = viewed.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("cart") > F.col("view")).alias("carters")
    )
    return steps.join(buyers, "item_id", "left").select(
        "item_id", "viewers", "carters", F.coalesce("buyers", F.lit(0).cast("long")).alias("buyers")
    )


def ad_conversions(events: DataFrame, clicks: DataFrame, within: int = DAY) -> DataFrame:
    """Clicks, clickers and purchases per advertisement; a purchase counts for the ad that its
    buyer clicked last, at most ``within`` seconds before.

    Clicks and purchases form one order per user, clicks first within a second, and a running
    maximum carries the latest click to each purchase.
    """
    clicked = clicks.select("user_id", "ts", F.lit(0).alias("kind"), "seq", F.struct("ts", "seq", "ad_id").alias("click"))
    buys = events.where(F.col("behavior") == "buy").select("user_id", "ts", F.lit(1).alias("kind"), "seq")
    rows = clicked.unionByName(buys, allowMissingColumns=True)
    blocks = [F.col("ts"), F.col("kind"), block_of("seq")]
    seen = running_aggregate(rows, ["user_id"], ["ts", "kind", "seq"], blocks, F.col("click"), "last", how="max")
    credited = seen.where((F.col("kind") == 1) & (F.col("ts") - F.col("last.ts") <= within))
    purchases = credited.groupBy(F.col("last.ad_id").alias("ad_id")).agg(F.count(F.lit(1)).alias("purchases"))
    per_user = clicks.groupBy("ad_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    ads = per_user.groupBy("ad_id").agg(F.sum("n").alias("clicks"), F.count("user_id").alias("clickers"))
    return ads.join(purchases, "ad_id", "left").select(
        "ad_id", "clicks", "clickers", F.coalesce("purchases", F.lit(0).cast("long")).alias("purchases")
    )


VISIT_GAP = 1_800  # most seconds between two events of a visit
VISITS = (
    "user_id long, visit_no long, first_ts long, last_ts long, events long, page_views long, purchases long, "
    "landing_item long, exit_item long"
)


class Visits:
    """One row per visit of a visitor, from the visitor's events in order."""

    def __init__(self) -> None:
        self.number, self.visit = 0, None

    def eval(self, event: Row) -> Iterator[tuple]:
        user, ts, item, behavior = event["user_id"], event["ts"], event["item_id"], event["behavior"]
        if self.visit is None or ts - self.visit[3] > VISIT_GAP:
            yield from self.terminate()
            self.number += 1
            self.visit = [user, self.number, ts, ts, 0, 0, 0, item, item]
        self.visit[3], self.visit[8] = ts, item
        self.visit[4] += 1
        self.visit[5] += behavior == "pv"
        self.visit[6] += behavior == "buy"

    def terminate(self) -> Iterator[tuple]:
        if self.visit is not None:
            yield tuple(self.visit)


def visitor_visits(events: DataFrame, function: type = Visits, schema: str = VISITS) -> DataFrame:
    """Rows that ``function`` makes of each visitor's events in the order of ``ts`` and ``seq``."""
    needed = events.select("user_id", "ts", "seq", "item_id", "behavior")
    return apply_in_order(needed, ["user_id"], ["ts", "seq"], function, schema)


def busiest_visitors(events: DataFrame, n: int = 3, tracked: int = 10_000) -> DataFrame:
    """The ``n`` visitors with the most events in each hour, from a sketch of fixed size per hour.

    The sketch follows the ``tracked`` most frequent visitors and is combined before the shuffle. It
    counts exactly while an hour has no more visitors than that. Beyond, an estimate may be too high
    by up to ``max_error``: 3.5 / S of the hour's events, S being the sketch's size, which is the
    power of two that ``tracked`` fills to three quarters at most.
    """
    size = 1 << (tracked * 4 // 3 - 1).bit_length()
    hour = floor_to("ts", 3600)
    sketched = events.groupBy(hour.alias("start")).agg(
        F.expr(f"approx_top_k(user_id, {n}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    best = F.array_sort("top", lambda a, b: F.when(a["count"] != b["count"], F.sign(b["count"] - a["count"])).otherwise(F.sign(a["item"] - b["item"])).cast("int"))
    ranked = sketched.select("start", "total", F.posexplode(best).alias("place", "visitor"))
    return ranked.select(
        seconds_ts(F.col("start") + 3600).alias("window_end"),
        (F.col("place") + 1).alias("rank"),
        F.col("visitor.item").alias("user_id"),
        F.col("visitor.count").alias("events_est"),
        F.floor(F.col("total") * 3.5 / size).cast("long").alias("max_error"),
    )


# ------------------------------------------------------------------------- jobs


def visitor_retention_job(spark: SparkSession, source_dir: str, results_dir: str | None = None) -> DataFrame:
    events = read_table(spark, source_dir, "user_behavior")
    return publish(spark, "visitor_retention", {"result": visitor_retention(events)}, results_dir)


def purchase_funnel_job(spark: SparkSession, source_dir: str, results_dir: str | None = None) -> DataFrame:
    events = read_table(spark, source_dir, "user_behavior")
    return publish(spark, "purchase_funnel", {"result": purchase_funnel(events)}, results_dir)


def ad_conversions_job(spark: SparkSession, source_dir: str, results_dir: str | None = None) -> DataFrame:
    events, clicks = read_table(spark, source_dir, "user_behavior"), read_table(spark, source_dir, "ad_click_log")
    return publish(spark, "ad_conversions", {"result": ad_conversions(events, clicks)}, results_dir)


def visitor_visits_job(spark: SparkSession, source_dir: str, results_dir: str | None = None) -> DataFrame:
    visits = visitor_visits(read_table(spark, source_dir, "user_behavior"))
    times = {"visit_start": seconds_ts("first_ts"), "visit_end": seconds_ts("last_ts")}
    visits = visits.withColumns(times).select(
        "user_id", "visit_no", *times, "events", "page_views", "purchases", "landing_item", "exit_item"
    )
    return publish(spark, "visitor_visits", {"result": visits}, results_dir)


def busiest_visitors_job(spark: SparkSession, source_dir: str, results_dir: str | None = None) -> DataFrame:
    events = read_table(spark, source_dir, "user_behavior")
    return publish(spark, "busiest_visitors", {"result": busiest_visitors(events)}, results_dir)


# ---------------------------------------------------------------- expected-result SQL

VISITOR_VISITS_SQL = """
WITH gaps AS (
  SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) <= 1800 AS joined FROM user_behavior
), numbered AS (
  SELECT *, count(*) FILTER (WHERE joined IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit_no FROM gaps
)
SELECT user_id, visit_no, make_timestamp(min(ts) * 1000000) AS visit_start, make_timestamp(max(ts) * 1000000) AS visit_end,
       count(*) AS events, count(*) FILTER (WHERE behavior = 'pv') AS page_views,
       count(*) FILTER (WHERE behavior = 'buy') AS purchases, arg_min(item_id, (ts, seq)) AS landing_item,
       arg_max(item_id, (ts, seq)) AS exit_item
FROM numbered GROUP BY user_id, visit_no
"""

VISITOR_RETENTION_SQL = """
WITH days AS (
  SELECT DISTINCT user_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day FROM user_behavior
  WHERE user_id IS NOT NULL AND ts IS NOT NULL
), firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS visitors
FROM days JOIN firsts USING (user_id) GROUP BY 1, 2
"""

PURCHASE_FUNNEL_SQL = """
WITH e AS (
  SELECT user_id, item_id, behavior, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts, seq) AS n FROM user_behavior
), v AS (SELECT user_id, item_id, min(n) AS n FROM e WHERE behavior = 'pv' GROUP BY ALL
), c AS (SELECT user_id, item_id, min(e.n) AS n FROM e JOIN v USING (user_id, item_id)
         WHERE behavior = 'cart' AND e.n > v.n GROUP BY ALL
), b AS (SELECT user_id, item_id, min(e.n) AS n FROM e JOIN c USING (user_id, item_id)
         WHERE behavior = 'buy' AND e.n > c.n GROUP BY ALL)
SELECT item_id, count(*) AS viewers, count(c.n) AS carters, count(b.n) AS buyers
FROM v LEFT JOIN c USING (user_id, item_id) LEFT JOIN b USING (user_id, item_id) GROUP BY item_id
"""

AD_CONVERSIONS_SQL = """
WITH credited AS (
  SELECT (SELECT arg_max(c.ad_id, (c.ts, c.seq)) FROM ad_click_log c
          WHERE c.user_id = b.user_id AND c.ts <= b.ts AND c.ts >= b.ts - 86400) AS ad_id
  FROM user_behavior b WHERE b.behavior = 'buy'
), bought AS (SELECT ad_id, count(*) AS purchases FROM credited GROUP BY ad_id)
SELECT ad_id, count(*) AS clicks, count(DISTINCT user_id) AS clickers, coalesce(any_value(purchases), 0) AS purchases
FROM ad_click_log LEFT JOIN bought USING (ad_id) GROUP BY ad_id
"""
