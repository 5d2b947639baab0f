"""Readers for the raw feeds, batch and streaming, always with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.sources.schemas import TABLES


def table_path(source_dir: str, name: str) -> str:
    """Location of feed ``name`` under ``source_dir`` (one Parquet file or folder)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read feed ``name`` from ``source_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(source_dir, name))


def read_table_stream(
    spark: SparkSession, landing_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read feed ``name`` as a stream of Parquet files arriving in ``landing_dir``."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)
