"""Readers: line tables, raw text files, typed positional records, listings."""

from linetally.sources.lines import lines_of_day, read_line_table, scan_lines, scan_union, select_paths
from linetally.sources.listing import data_files, list_entries, list_files
from linetally.sources.records import (
    key_count_line_check,
    pair_line_check,
    scan_key_counts,
    scan_pairs,
    scan_traffic,
    traffic_line_check,
)
from linetally.sources.tables import read_table

__all__ = [
    "data_files",
    "key_count_line_check",
    "lines_of_day",
    "list_entries",
    "list_files",
    "pair_line_check",
    "read_line_table",
    "read_table",
    "scan_key_counts",
    "scan_lines",
    "scan_pairs",
    "scan_union",
    "select_paths",
]
