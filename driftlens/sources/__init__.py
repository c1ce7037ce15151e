"""Inputs: parquet tables, day partitions, JSON and text files, SQL views."""

from driftlens.sources.files import read_json_lines, read_stream_table, read_text_lines
from driftlens.sources.tables import (
    append_rows,
    as_date,
    day_condition,
    empty_table,
    partition_date,
    read_table,
    register_views,
    scan_day,
    scan_days,
    scan_dt,
    sql_source,
    table_path,
    utc_date,
)

__all__ = [
    "append_rows", "as_date", "day_condition", "empty_table", "partition_date",
    "read_json_lines", "read_stream_table", "read_table", "read_text_lines",
    "register_views", "scan_day", "scan_days", "scan_dt", "sql_source", "table_path",
    "utc_date",
]
