"""Catalog objects: namespaces, tables and clones."""

from tidemark.tables.catalog import (
    delete_from_clone,
    drop_database,
    drop_table,
    ensure_database,
    ensure_table,
    read_table,
    register_clone,
    table_location,
)
from tidemark.tables.clones import (
    asset_equals,
    compact_table,
    deep_clone,
    delete_report,
    delete_where,
    isolation_report,
    read_clone,
    shallow_clone,
    table_files,
)

__all__ = [
    "asset_equals",
    "compact_table",
    "deep_clone",
    "delete_from_clone",
    "delete_report",
    "delete_where",
    "drop_database",
    "drop_table",
    "ensure_database",
    "ensure_table",
    "isolation_report",
    "read_clone",
    "read_table",
    "register_clone",
    "shallow_clone",
    "table_files",
    "table_location",
]
