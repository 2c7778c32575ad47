"""Scans and sinks: declared-schema table reads, coded text intake, writers."""

from creditstress.sources.tables import (
    SchemaMismatch,
    read_csv_table,
    read_raw,
    read_table,
    schema_violations,
    table_path,
)
from creditstress.sources.sinks import write_csv, write_parquet, write_partitioned
from creditstress.sources.coded import parse_coded_lines, read_coded_text

__all__ = [
    "SchemaMismatch",
    "read_csv_table",
    "read_raw",
    "read_table",
    "schema_violations",
    "table_path",
    "write_csv",
    "write_parquet",
    "write_partitioned",
    "parse_coded_lines",
    "read_coded_text",
]
