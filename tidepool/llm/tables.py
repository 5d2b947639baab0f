"""Intermediate tables in the cluster's shared folder, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.config import checkpoint_root, new_run_id

BROADCAST_ROWS = 4_000_000  # of one or two numbers each: at most some tens of megabytes


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage, so that a lost executor costs no earlier stage, and gives
    later joins the measured size of the table.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/corpus/{name}-{new_run_id()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow, materialized table for broadcast if it has at most ``max_rows`` rows;
    a larger one stays an ordinary side of a shuffled join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder`` (one Parquet file or a folder of them)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold_of(doc_id: str | Column, folds: int = 4) -> Column:
    """A document's fold for held-out tests, by a checksum of its id."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
