"""Reading raw exports and storing layer tables: Parquet tables, CSV exports, the layer store."""

from orderlake.sources.csv import read_csv_export, read_csv_exports
from orderlake.sources.layers import LayerStore, scratch_root
from orderlake.sources.tables import read_raw_table, read_raw_tables

__all__ = [
    "LayerStore",
    "read_csv_export",
    "read_csv_exports",
    "read_raw_table",
    "read_raw_tables",
    "scratch_root",
]
