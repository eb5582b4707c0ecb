"""Reading fleet tables: stored Parquet tables and remote databases."""

from fleetlens.sources.tables import read_table, read_tables, scan_table

__all__ = ["read_table", "read_tables", "scan_table"]
