"""Readers and writers: declared-schema tables, raw files and sinks."""

from sparkwell.sources.tables import SCHEMAS, read_table
from sparkwell.sources.files import (load_ratings, scan_csv, scan_text_lines,
                                     table_from_local)
from sparkwell.sources.sinks import read_latest, write_json_snapshot, write_table

__all__ = ["SCHEMAS", "read_table", "load_ratings", "scan_csv",
           "scan_text_lines", "table_from_local", "read_latest",
           "write_json_snapshot", "write_table"]
