"""Reading and writing the store: raw tables, landed responses, ledger and ID lists."""

from threadloom.sources.store import (
    RAW_REQUIRED_COLUMNS,
    read_table,
    raw_store_check,
    raw_store_problems,
    require_raw_store,
    table_path,
    write_table,
)
from threadloom.sources.idlists import id_list_scan, read_id_list_files

__all__ = [
    "RAW_REQUIRED_COLUMNS",
    "read_table",
    "raw_store_check",
    "raw_store_problems",
    "require_raw_store",
    "table_path",
    "write_table",
    "id_list_scan",
    "read_id_list_files",
]
