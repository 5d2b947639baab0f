"""Sources: explicit schemas, table readers, and parsers of raw text lines."""

from tidepool.sources.tables import read_table, read_table_stream, table_path

__all__ = ["read_table", "read_table_stream", "table_path"]
