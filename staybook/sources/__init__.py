"""Readers and writers: raw logs, CSV export lines, named tables, CSV exports."""

from staybook.sources.csv_lines import csv_fields, csv_scan_raw, load_bronze
from staybook.sources.logs import read_log, read_raw_logs
from staybook.sources.tables import (
    csv_export_sorted,
    read_csv_text,
    read_raw_csv,
    read_table,
    replace_table,
    table_path,
)

__all__ = [
    "csv_fields", "csv_scan_raw", "load_bronze", "read_log", "read_raw_logs",
    "csv_export_sorted", "read_csv_text", "read_raw_csv", "read_table", "replace_table", "table_path",
]
