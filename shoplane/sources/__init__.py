"""Readers and writers: stored tables, request bodies, append-only logs."""

from shoplane.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
