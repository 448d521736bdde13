"""Readers and writers for raw exports and derived tables."""

from marketlens.sources.raw import (
    OPTIONAL_TABLES,
    RAW_SCHEMAS,
    RawTables,
    read_raw_table,
    read_raw_tables,
    read_upload_csv,
)
from marketlens.sources.sinks import (
    read_table,
    table_exists,
    write_csv,
    write_json_document,
    write_table,
)

__all__ = [
    "OPTIONAL_TABLES",
    "RAW_SCHEMAS",
    "RawTables",
    "read_raw_table",
    "read_raw_tables",
    "read_table",
    "read_upload_csv",
    "table_exists",
    "write_csv",
    "write_json_document",
    "write_table",
]
