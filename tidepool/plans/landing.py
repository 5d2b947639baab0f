"""Landing the clickstream as a typed table partitioned by event date.

A run compares each date's rows, by their number and a sum of their hashes, with what the
table holds, and writes only the dates that differ, as new files. A small table of versions
says which files hold each date; it is written last and makes the run visible. So the
landed table always equals the latest complete input: corrected rows replace old ones,
removed rows and dates go, and a stopped run changes nothing. Files of earlier versions stay
until the table's owner removes them.

One landing job should write a target at a time.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from tidepool.config import new_run_id, results_root
from tidepool.functions.time import epoch_day, seconds_ts
from tidepool.sources.tables import read_table, table_path

LANDED_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
        StructField("category_id", LongType()),
        StructField("behavior", StringType()),
        StructField("event_time", TimestampType()),
        StructField("event_date", DateType()),
    ]
)
LANDED_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LANDED_SCHEMA)
FILES_PER_DATE = 8


def typed_behavior(events: DataFrame) -> DataFrame:
    """Typed rows, values unchanged (dirty and null behaviours kept)."""
    return events.select(
        "seq",
        "user_id",
        "item_id",
        "category_id",
        "behavior",
        seconds_ts("ts").alias("event_time"),
        epoch_day("ts").alias("event_date"),
    )


VERSIONS = "event_date date, n long, content decimal(38,0), version string, run string"


def _versions(spark: SparkSession, target: str) -> DataFrame | None:
    """The dates of the landed table, each with the version that holds it."""
    try:
        runs = spark.read.schema(VERSIONS).parquet(f"{target}/versions")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    latest = runs.agg(F.max("run")).first()[0]
    return runs.where(F.col("run") == latest)


def landed(spark: SparkSession, target: str) -> DataFrame:
    """The landed table as of the last complete run."""
    dates = _versions(spark, target).where("version is not null").select("event_date", "version")
    versions = [r.version for r in dates.select("version").distinct().collect()]
    if not versions:
        return spark.createDataFrame([], LANDED_SCHEMA)
    files = spark.read.schema(f"{LANDED_DDL}, version string").option("basePath", f"{target}/data")
    rows = files.parquet(*[f"{target}/data/version={v}" for v in versions])
    match = rows["event_date"].eqNullSafe(dates["event_date"]) & (rows["version"] == dates["version"])
    return rows.join(F.broadcast(dates), match, "left_semi").select(*[f.name for f in LANDED_SCHEMA])


def land(spark: SparkSession, events: DataFrame, target: str) -> DataFrame:
    """Make the table at ``target`` equal to ``events`` and return it."""
    rows, run = typed_behavior(events), new_run_id()
    content = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    now = rows.groupBy("event_date").agg(F.count("*").alias("n"), content.alias("content"))
    held = _versions(spark, target)
    if held is None:
        held = spark.createDataFrame([], VERSIONS)
    held = held.select(F.col("event_date").alias("held_date"), F.col("n").alias("held_n"), F.col("content").alias("held_content"), "version")
    same = F.col("event_date").eqNullSafe(F.col("held_date")) & (F.col("n") == F.col("held_n")) & (F.col("content") == F.col("held_content"))
    # One row per date: small enough to travel with the session.
    dates = now.join(held, same, "left").select("event_date", "n", "content", "version").collect()
    changed = [(d.event_date,) for d in dates if d.version is None]
    if changed:
        wanted = spark.createDataFrame(changed, "changed_date date")
        part = rows.join(F.broadcast(wanted), F.col("event_date").eqNullSafe(F.col("changed_date")), "left_semi")
        part = part.repartition("event_date", F.pmod(F.xxhash64("seq"), F.lit(FILES_PER_DATE)))
        part.write.partitionBy("event_date").parquet(f"{target}/data/version={run}")
    table = [(d.event_date, d.n, d.content, d.version or run, run) for d in dates] or [(None, 0, None, None, run)]
    spark.createDataFrame(table, VERSIONS).coalesce(1).write.mode("append").parquet(f"{target}/versions")
    return landed(spark, target)


def default_target(spark: SparkSession, source_dir: str, results_dir: str | None = None) -> str:
    """A stable target per source, so reruns on the same source meet the same table."""
    tag = hashlib.sha1(table_path(source_dir, "user_behavior").encode()).hexdigest()[:12]
    return f"{results_root(spark, results_dir)}/land_user_behavior/{tag}"


def land_user_behavior_job(
    spark: SparkSession, source_dir: str, results_dir: str | None = None, target: str | None = None
) -> DataFrame:
    events = read_table(spark, source_dir, "user_behavior")
    return land(spark, events, target or default_target(spark, source_dir, results_dir)).select(
        *[f.name for f in LANDED_SCHEMA]
    )


LAND_USER_BEHAVIOR_SQL = """
SELECT seq, user_id, item_id, category_id, behavior, make_timestamp(ts * 1000000) AS event_time,
       CAST(make_timestamp(ts * 1000000) AS DATE) AS event_date
FROM user_behavior
"""
