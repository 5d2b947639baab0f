"""Running a streaming analysis into tables.

A :class:`StreamJob` names its feed, a transform of the streaming DataFrame,
and how its result is written:

* ``append`` - every result row is final when emitted (windows close when the
  watermark passes them).  Spark's file sink records committed files in its
  metadata log, so each row is written exactly once across restarts.
* ``update`` - rows may be emitted early and revised.  Each micro-batch's
  updated rows are appended with their batch id; the table's current content
  is the latest emission per key; one with nothing but nulls besides the keys
  withdraws its row.  A batch replayed after a failure writes the
  same rows under the same batch id, which leaves the latest emissions
  unchanged.

Source progress and operator state live in a checkpoint under
``spark.checkpoint.dir``; a stopped query resumes from it with no input lost or
counted twice.

End of input: a row whose event time is at or after :data:`END_OF_STREAM`
advances the watermark so every window closes, and is never counted.  Send one
such row when a bounded stream is complete.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.config import checkpoint_root, new_run_id, results_root
from tidepool.sources.tables import read_table_stream

END_OF_STREAM_SECONDS = 7_258_118_400  # 2200-01-01 00:00:00 UTC: the end-of-input marker time (within pandas range)


def before_end(time_col: str | Column) -> Column:
    """True for rows that are not the end-of-input marker.

    The condition references the event-time column, so Spark keeps it above the
    watermark node: the marker still advances the watermark.
    """
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    return c < F.timestamp_seconds(F.lit(END_OF_STREAM_SECONDS))


@dataclass(frozen=True)
class Stage:
    """One streaming query of a multi-stage job.

    A stage reads a feed (``source``) or, when ``source`` is None, the Parquet
    output of the previous stage as a stream (``input_schema``).  ``mode``:

    * ``append`` / ``update`` - as for single-stage jobs;
    * ``foreach`` - ``transform(previous_output, out_path, progress_path)``
      returns a ``foreachBatch`` function that appends emissions (with
      ``_batch_id``) to ``out_path``; the latest emission per key counts;
    * ``added`` - the same, but the emissions of a key add up;
    * ``arrival`` - ``transform`` runs on each micro-batch as a static DataFrame
      with the largest event time of all earlier micro-batches (see
      :func:`tidepool.streaming.progress.arrival_batch_writer`); its rows are
      appended for the next stage, which removes rows a replayed batch wrote
      twice.
    """

    name: str
    transform: Callable[..., DataFrame]
    source: str | None = None
    input_schema: str | None = None
    mode: str = "append"
    order_col: str | None = None
    time_col: str | None = None
    prepare: Callable[[DataFrame], DataFrame] | None = None
    one_file_per_trigger: bool = True


@dataclass(frozen=True)
class StreamJob:
    """A streaming analysis: feed, transform, output mode and result keys.

    Multi-stage jobs list their ``stages``; the last stage's output is the result.
    ``read`` makes the result rows from the emissions, if their keys don't do.
    """

    name: str
    source: str
    transform: Callable[[DataFrame], DataFrame] | None = None
    mode: str = "append"
    keys: tuple[str, ...] = ()
    sides: Mapping[str, Callable[[DataFrame], DataFrame]] = field(default_factory=dict)
    stages: tuple[Stage, ...] = ()
    side_stages: Mapping[str, Stage] = field(default_factory=dict)
    side_keys: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    read: Callable[[DataFrame], DataFrame] | None = None


def locations(spark: SparkSession, job: StreamJob, results_dir: str | None = None) -> tuple[str, str]:
    """Output and checkpoint folders for a new deployment of ``job``: results
    under the warehouse (or ``results_dir``), state under ``spark.checkpoint.dir``.
    Keep and reuse both to resume the same deployment."""
    run = new_run_id()
    return (
        f"{results_root(spark, results_dir)}/{job.name}/{run}",
        f"{checkpoint_root(spark)}/{job.name}/{run}",
    )


def _emission_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


def _writer(stream: DataFrame, query_name: str, mode: str, out_path: str, checkpoint: str, available_now: bool):
    writer = stream.writeStream.queryName(query_name).option("checkpointLocation", checkpoint)
    if mode == "append":
        writer = writer.outputMode("append").format("parquet").option("path", out_path)
    else:
        writer = writer.outputMode("update").foreachBatch(_emission_writer(out_path))
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")


def _stage_input(
    spark: SparkSession, stage: Stage, landing_dir: str, previous_out: str | None, max_files: int | None
) -> DataFrame:
    files = max_files if stage.one_file_per_trigger else None
    if stage.source is not None:
        return read_table_stream(spark, landing_dir, stage.source, files)
    reader = spark.readStream.schema(stage.input_schema)
    if files:
        reader = reader.option("maxFilesPerTrigger", files)
    return reader.parquet(previous_out)


def _make_folder(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def start_stages(
    spark: SparkSession,
    job: StreamJob,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start every stage in order; with ``available_now`` each stage drains its
    input before the next one starts, so a later stage sees all earlier output."""
    from tidepool.streaming.progress import arrival_batch_writer

    queries = []
    previous = None
    stages = [(s, f"{output_dir}/stage_{s.name}") for s in job.stages]
    stages[-1] = (stages[-1][0], f"{output_dir}/result")
    for stage, out_path in stages:
        _make_folder(spark, out_path)  # the next stage may start before this one writes
        source = _stage_input(spark, stage, landing_dir, previous, max_files_per_trigger)
        ckpt = f"{checkpoint_dir}/{stage.name}"
        if stage.mode in ("foreach", "added"):
            rows = stage.prepare(source) if stage.prepare else source
            writer = (
                rows.writeStream.queryName(f"{job.name}_{stage.name}")
                .option("checkpointLocation", ckpt)
                .foreachBatch(stage.transform(previous, out_path, f"{ckpt}_progress"))
            )
            writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
        elif stage.mode == "arrival":
            writer = (
                source.writeStream.queryName(f"{job.name}_{stage.name}")
                .option("checkpointLocation", ckpt)
                .foreachBatch(
                    arrival_batch_writer(
                        stage.prepare, stage.transform, stage.order_col, stage.time_col, out_path, f"{ckpt}_progress"
                    )
                )
            )
            writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
        else:
            writer = _writer(
                stage.transform(source), f"{job.name}_{stage.name}", stage.mode, out_path, ckpt, available_now
            )
        query = writer.start()
        if available_now:
            query.awaitTermination()
            if query.exception() is not None:
                raise query.exception()
        queries.append(query)
        previous = out_path
    for side, stage in job.side_stages.items():
        source = _stage_input(spark, stage, landing_dir, f"{output_dir}/stage_{job.stages[0].name}", None)
        query = _writer(stage.transform(source), f"{job.name}_{side}", "append", f"{output_dir}/{side}", f"{checkpoint_dir}/{side}", available_now).start()
        if available_now:
            query.awaitTermination()
        queries.append(query)
    return queries


def start(
    spark: SparkSession,
    job: StreamJob,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the job's result query and one query per side output."""
    if job.stages:
        return start_stages(spark, job, landing_dir, output_dir, checkpoint_dir, max_files_per_trigger, available_now)
    queries = []
    outputs = {"result": job.transform, **job.sides}
    for name, transform in outputs.items():
        stream = transform(read_table_stream(spark, landing_dir, job.source, max_files_per_trigger))
        mode = job.mode if name == "result" else "append"
        queries.append(
            _writer(stream, f"{job.name}_{name}", mode, f"{output_dir}/{name}", f"{checkpoint_dir}/{name}", available_now).start()
        )
    return queries


def run_available(
    spark: SparkSession,
    job: StreamJob,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process everything that has landed so far, then stop (resumable)."""
    for query in start(spark, job, landing_dir, output_dir, checkpoint_dir, max_files_per_trigger):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def read_output(spark: SparkSession, job: StreamJob, output_dir: str, name: str = "result") -> DataFrame:
    """The job's table: committed rows (append), the latest emission per key (update), or the sum of
    a key's emissions (added)."""
    table = spark.read.parquet(f"{output_dir}/{name}")
    mode = job.stages[-1].mode if job.stages else job.mode
    if job.read and name == "result":
        return job.read(table)
    keys = list(job.side_keys.get(name, job.keys))
    if name in job.side_keys and "_batch_id" not in table.columns:
        return table.dropDuplicates(keys)
    if name not in job.side_keys and (mode not in ("update", "foreach", "added") or name != "result"):
        return table
    values = [c for c in table.columns if c not in (*keys, "_batch_id")]
    if mode == "added" and name == "result":
        once = table.dropDuplicates([*keys, "_batch_id"])  # a repeated micro-batch adds nothing
        return once.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])
    latest = table.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).dropna("all", subset=values)
