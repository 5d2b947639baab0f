"""Windows over a number of readings, on streams.

Between micro-batches, only each sensor's last few readings are kept, with their numbers in the
sensor's order of arrival. A micro-batch puts them before its own readings and numbers these on from
there, with an operator that splits busy sensors over many tasks. Each window is emitted by the
micro-batch that brings its last reading.

The kept readings lie in one folder per micro-batch. It holds the sensors that the micro-batch heard
from, and every ``FULL_EVERY``-th one holds all sensors, so few folders are read. Retention rules may
drop what is older than the last two full ones. A repeated micro-batch writes the same rows again,
which readers take once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.ordered import block_of, running_aggregate
from tidepool.operators.ranking import top_n
from tidepool.plans.sensors import height_sum
from tidepool.sources.lines import accepted, parse_sensor_lines
from tidepool.streaming.runner import Stage, StreamJob, before_end
from tidepool.streaming.stateful import sensor_line_rejects

KEPT_SCHEMA = "sensor_id string, number long, line_no long, height double"
FULL_EVERY = 32

BatchWriter = Callable[[DataFrame, int], None]


def stream_readings(lines: DataFrame) -> DataFrame:
    """Accepted readings: ``sensor_id, line_no, height``."""
    readings = accepted(parse_sensor_lines(lines)).where(before_end(F.timestamp_seconds("ts")))
    return readings.select("sensor_id", "line_no", "height")


def kept_readings(spark: SparkSession, path: str, batch_id: int, keep: int) -> DataFrame:
    """Each sensor's last ``keep`` readings before micro-batch ``batch_id``.

    ``step`` is what a reading adds to the count of its sensor: the oldest one stands for all before it.
    """
    if batch_id == 0:
        kept = spark.createDataFrame([], KEPT_SCHEMA)
    else:
        full = (batch_id - 1) // FULL_EVERY * FULL_EVERY
        kept = spark.read.schema(KEPT_SCHEMA).parquet(*[f"{path}/{i}" for i in range(full, batch_id)])
    last = top_n(kept.dropDuplicates(["sensor_id", "number"]), ["sensor_id"], [F.desc("number")], keep, rank_col="_back")
    step = F.when(F.col("_back") == keep, F.col("number")).otherwise(1)
    return last.select("sensor_id", "line_no", "height", step.alias("step"), F.lit(False).alias("is_new"))


def completed_windows(numbered: DataFrame, size: int, slide: int) -> DataFrame:
    """The last ``size`` readings at every ``slide``-th new one: ``sensor_id, number, first_line_no,
    last_line_no, readings, height_sum``."""
    reach = F.sequence(F.col("number"), F.col("number") + (size - 1))
    spread = numbered.withColumn("_end", F.explode(F.filter(reach, lambda n: F.pmod(n, F.lit(slide)) == 0)))
    closing = F.when(F.col("is_new") & (F.col("number") == F.col("_end")), F.col("line_no"))
    windows = spread.groupBy("sensor_id", F.col("_end").alias("number")).agg(
        F.min("line_no").alias("first_line_no"),
        F.max(closing).alias("last_line_no"),
        F.count(F.lit(1)).cast("int").alias("readings"),
        height_sum().alias("height_sum"),
    )
    return windows.where(F.col("last_line_no").isNotNull())


def count_stage(
    size: int, slide: int, finish: Callable[[DataFrame], DataFrame]
) -> Callable[[str | None, str, str], BatchWriter]:
    """A stage that emits ``finish`` of the windows that each micro-batch completes."""
    keep = max(size - 1, 1)

    def factory(_: str | None, out_path: str, progress_path: str) -> BatchWriter:
        def write(batch: DataFrame, batch_id: int) -> None:
            before = kept_readings(batch.sparkSession, progress_path, batch_id, keep)
            if batch_id % FULL_EVERY:
                before = before.join(batch.select("sensor_id").distinct(), "sensor_id", "left_semi")
            new = batch.withColumns({"step": F.lit(1).cast("long"), "is_new": F.lit(True)})
            numbered = running_aggregate(
                before.unionByName(new), ["sensor_id"], ["line_no"], [block_of("line_no")], F.col("step"), "number"
            ).persist()
            emitted = finish(completed_windows(numbered, size, slide))
            emitted.withColumn("_batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(out_path)
            last = top_n(numbered, ["sensor_id"], [F.desc("number")], keep)
            last.select("sensor_id", "number", "line_no", "height").write.mode("append").parquet(f"{progress_path}/{batch_id}")
            numbered.unpersist()

        return write

    return factory


def _groups(windows: DataFrame, size: int) -> DataFrame:
    """Consecutive groups of ``size`` readings, numbered from 0."""
    index = (F.col("number") / size - 1).cast("long").alias("window_index")
    return windows.select("sensor_id", index, "first_line_no", "last_line_no", "height_sum")


def _last_readings(windows: DataFrame) -> DataFrame:
    return windows.select("sensor_id", F.col("last_line_no").alias("line_no"), "readings", "height_sum")


def _job(name: str, key: str, stage: Callable[[str | None, str, str], BatchWriter]) -> StreamJob:
    return StreamJob(
        name,
        "sensor_feed",
        keys=("sensor_id", key),
        stages=(Stage("windows", stage, source="sensor_feed", mode="foreach", prepare=stream_readings),),
        side_stages={"rejects": Stage("rejects", sensor_line_rejects, source="sensor_feed")},
    )


JOBS = {
    "count_window_stream": _job("count_window_stream", "window_index", count_stage(3, 3, lambda w: _groups(w, 3))),
    "sliding_count_window_stream": _job("sliding_count_window_stream", "line_no", count_stage(3, 2, _last_readings)),
}
