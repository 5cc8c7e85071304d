"""Declared schemas and readers for the library's tables."""

from spillway.sources.tables import (
    SCHEMAS,
    read_stream,
    read_table,
    read_table_stream,
    register_tables,
    table_path,
)

__all__ = ["SCHEMAS", "read_stream", "read_table", "read_table_stream", "register_tables", "table_path"]
