"""Reading the store's raw exports, cleaning them and writing extracts."""

from storelens.sources.schemas import RAW_SCHEMAS, RESTORED_NAMES, TABLE_NAMES
from storelens.sources.tables import (
    StoreTables,
    load_table,
    load_tables,
    normalize_columns,
    read_raw,
    table_path,
)

__all__ = [
    "RAW_SCHEMAS",
    "RESTORED_NAMES",
    "TABLE_NAMES",
    "StoreTables",
    "load_table",
    "load_tables",
    "normalize_columns",
    "read_raw",
    "table_path",
]
