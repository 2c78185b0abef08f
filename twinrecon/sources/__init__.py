"""Readers and writers: Parquet tables, CSV extracts and CSV reports."""
from .storage import fresh_dir, shared_root
from .tables import (
    EXTRACT_TABLES,
    RECON_SPECS,
    STATS_LEFT,
    STATS_RIGHT,
    WASHES_LEFT,
    WASHES_RIGHT,
    read_table,
    read_tables,
    table_path,
)

__all__ = [
    "EXTRACT_TABLES",
    "RECON_SPECS",
    "STATS_LEFT",
    "STATS_RIGHT",
    "WASHES_LEFT",
    "WASHES_RIGHT",
    "fresh_dir",
    "read_table",
    "read_tables",
    "shared_root",
    "table_path",
]
