"""Readers and parsers for the raw inputs: the event table, CSV exports, range requests."""

from eventlens.sources.csv_drops import (
    assign_missing_channels,
    csv_events,
    csv_rejects,
    parse_csv_lines,
    read_csv_drops,
    read_csv_files,
)
from eventlens.sources.event_log import (
    clean_events,
    read_event_log,
    table_path,
    unreadable_events,
    with_quarantine_reason,
    write_clean_events,
)
from eventlens.sources.requests import read_range_requests

__all__ = [
    "assign_missing_channels",
    "clean_events",
    "csv_events",
    "csv_rejects",
    "parse_csv_lines",
    "read_csv_drops",
    "read_csv_files",
    "read_event_log",
    "read_range_requests",
    "table_path",
    "unreadable_events",
    "with_quarantine_reason",
    "write_clean_events",
]
