"""Result tables.

A job publishes each of its outputs (the result, and side outputs such as
rejected lines, alerts or too-late rows) as a Parquet table in a fresh run
folder, then reads the result back.  Nothing already on storage is replaced or
removed: every run gets its own folder, so a rerun or a retried job never
clobbers earlier output, and a reader that holds a run folder sees complete
tables (Spark commits a write only when all its tasks succeed).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from tidepool.config import new_run_id, results_root


def run_folder(spark: SparkSession, query: str, results_dir: str | None = None) -> str:
    """A new, unused folder for one run of ``query``."""
    return f"{results_root(spark, results_dir)}/{query}/{new_run_id()}"


#: Parquet timestamps as 64-bit microseconds, which can be stored as differences.
TIMESTAMPS_AS_INTEGERS = ("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
#: A task writes to the folders of this many values at once; only if it meets more does it sort its rows.
FEW_VALUES = ("spark.sql.maxConcurrentOutputFileWriters", "2")


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), steps: str | None = None) -> None:
    """Write ``df`` as a new Parquet table at ``path``; fail if it already exists.

    ``partition_by`` names columns whose values get folders of their own, such as a yes or no.
    ``steps`` names a column that mostly rises by equal steps from row to row, such as the ends of
    sliding windows. It is stored as differences, which take next to no space.
    """
    writer = df.write.mode("errorifexists")
    if steps:
        writer = writer.options(**{"parquet.writer.version": "v2", f"parquet.enable.dictionary#{steps}": "false"})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    spark = df.sparkSession
    with (
        _setting(spark, *TIMESTAMPS_AS_INTEGERS) if steps else nullcontext(),
        _setting(spark, *FEW_VALUES) if partition_by else nullcontext(),
    ):
        writer.parquet(path)


def publish_all(
    spark: SparkSession,
    query: str,
    outputs: Mapping[str, DataFrame | Callable[[Mapping[str, DataFrame]], DataFrame]],
    results_dir: str | None = None,
    steps: Mapping[str, str] | None = None,
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, DataFrame]:
    """Write every output of one run of ``query`` into a new run folder and
    return each table read back from storage (which also cuts its lineage).
    An output may be a function of the tables written before it. ``steps`` and ``partition_by``
    are those of :func:`write_table`, by output."""
    folder = run_folder(spark, query, results_dir)
    written: dict[str, DataFrame] = {}
    for name, output in outputs.items():
        df = output(written) if callable(output) else output
        folders_of = (partition_by or {}).get(name, ())
        write_table(df, f"{folder}/{name}", folders_of, (steps or {}).get(name))
        reader = spark.read.schema(df.schema) if folders_of else spark.read  # without rows there are no files to tell it
        written[name] = reader.parquet(f"{folder}/{name}")
    return written


def publish(
    spark: SparkSession,
    query: str,
    outputs: Mapping[str, DataFrame],
    results_dir: str | None = None,
    main: str = "result",
    steps: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write every output of one run of ``query`` and return the main table."""
    return publish_all(spark, query, outputs, results_dir, steps)[main]
