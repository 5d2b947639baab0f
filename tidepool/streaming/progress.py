"""Arrival-order progress across micro-batches.

Some analyses judge a row against the largest event time among *all* rows that
arrived before it, whatever micro-batch they came in.  Spark's own watermark
moves only between micro-batches, so it cannot give that per row.  An arrival
stage therefore runs each micro-batch as a static DataFrame:

1. the largest event time of all earlier micro-batches is read from a small
   progress log (one row per micro-batch, keyed by batch id);
2. within the batch, the distributed prefix maximum over arrival order
   (:func:`tidepool.operators.ordered.prior_max`) is combined with it;
3. the annotated rows are transformed and appended for the next stage, and the
   batch's own maximum is logged.

A micro-batch replayed after a failure rewrites identical rows and an identical
progress row; the next stage drops the repeats by their arrival key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.ordered import prior_max

PRIOR_MAX = "_prior_max"


def carry_before(spark: SparkSession, progress_path: str, batch_id: int) -> int | None:
    """Largest event time logged by micro-batches before ``batch_id``."""
    try:
        log = spark.read.schema("batch_id long, max_time long").parquet(progress_path)
    except AnalysisException:
        return None
    return log.where(F.col("batch_id") < batch_id).agg(F.max("max_time")).collect()[0][0]


def arrival_batch_writer(
    prepare: Callable[[DataFrame], DataFrame],
    transform: Callable[[DataFrame], DataFrame],
    order_col: str,
    time_col: str,
    out_path: str,
    progress_path: str,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: rows get ``_prior_max``, the largest
    ``time_col`` among all earlier arrivals (null for the very first)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = prepare(batch).persist()
        carry = carry_before(spark, progress_path, batch_id)
        marked = prior_max(rows, order_col, time_col, "_in_batch")
        before = F.col("_in_batch") if carry is None else F.greatest(F.col("_in_batch"), F.lit(carry))
        transform(marked.withColumn(PRIOR_MAX, before).drop("_in_batch")).write.mode("append").parquet(out_path)
        batch_max = rows.agg(F.max(time_col)).collect()[0][0]
        newest = max(v for v in (batch_max, carry) if v is not None) if (batch_max, carry) != (None, None) else None
        if newest is not None:
            spark.createDataFrame([(batch_id, int(newest))], "batch_id long, max_time long").write.mode("append").parquet(
                progress_path
            )
        rows.unpersist()

    return write
