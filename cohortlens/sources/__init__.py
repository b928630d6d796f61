"""Reading and writing the order tables."""

from cohortlens.sources.tables import read_table, read_tables, register_tables, table_path

__all__ = ["read_table", "read_tables", "register_tables", "table_path"]
