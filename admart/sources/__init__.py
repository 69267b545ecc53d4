"""Reading the input tables and writing day-partitioned outputs."""

from admart.sources.sinks import create_table, empty_days, load_table, read_partitions, stored_days, write_partitions
from admart.sources.tables import (
    read_delimited_text,
    read_table,
    scan_project,
    validate_columns,
)

__all__ = [
    "create_table",
    "empty_days",
    "load_table",
    "read_delimited_text",
    "read_partitions",
    "read_table",
    "scan_project",
    "stored_days",
    "validate_columns",
    "write_partitions",
]
