"""Locations a job writes to, resolved from the Spark session.

On a cluster both locations must be shared storage that every executor and the
driver can reach, so they are read from the session rather than invented here:

* results go under ``spark.sql.warehouse.dir`` (or an explicit ``results_dir``);
* lineage cuts and streaming checkpoints go under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

RESULTS_SUBDIR = "tidepool"


def results_root(spark: SparkSession, results_dir: str | None = None) -> str:
    """Root folder for published tables: ``results_dir`` or the session warehouse."""
    if results_dir:
        return results_dir.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/{RESULTS_SUBDIR}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints before running jobs that cut lineage or stream"
        )
    return root.rstrip("/")


def new_run_id() -> str:
    """A unique, sortable identifier for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"run-{stamp}-{uuid.uuid4().hex[:8]}"
