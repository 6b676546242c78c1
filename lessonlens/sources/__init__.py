"""Readers and writers: platform tables, delimited and text files, streams."""

from lessonlens.sources.files import (
    from_rows,
    from_values,
    read_csv_glob,
    read_csv_inferred,
    read_csv_strings,
    read_delimited,
    read_lines,
    read_numbered_lines,
    sql_query,
)
from lessonlens.sources.tables import SCHEMAS, read_table, table_path

__all__ = [
    "SCHEMAS",
    "from_rows",
    "from_values",
    "read_csv_glob",
    "read_csv_inferred",
    "read_csv_strings",
    "read_delimited",
    "read_lines",
    "read_numbered_lines",
    "read_table",
    "sql_query",
    "table_path",
]
