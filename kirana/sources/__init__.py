"""Readers and writers: Parquet tables, CSV exports and order workbooks."""

from kirana.sources.tables import RETAIL_TABLES, read_table, read_tables, table_path

__all__ = ["RETAIL_TABLES", "read_table", "read_tables", "table_path"]
