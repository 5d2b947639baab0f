"""Sinks: result tables, and delivery to message topics, hash stores and search indexes."""

from tidepool.sinks.tables import publish, publish_all, run_folder, write_table

__all__ = ["publish", "publish_all", "run_folder", "write_table"]
