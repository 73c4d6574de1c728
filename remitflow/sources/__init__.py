"""Scans, file formats and published tables."""

from remitflow.sources.tables import read_table, read_transfers, table_path

__all__ = ["read_table", "read_transfers", "table_path"]
