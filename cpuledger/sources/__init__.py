"""Readers for the accounting feed and lookup tables (Parquet snapshots or JDBC)."""

from cpuledger.sources.tables import (
    SchemaMismatch,
    conform,
    load_tables,
    read_jdbc,
    read_table,
)

__all__ = ["SchemaMismatch", "conform", "load_tables", "read_jdbc", "read_table"]
