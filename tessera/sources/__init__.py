"""Readers and writers. Analyses take DataFrames; only this package touches storage."""

from tessera.sources.tables import TABLE_NAMES, read_table
from tessera.sources.delimited import (column_types, scan_csv_inferred, scan_csv_text, scan_delimited_lines, scan_mixed_delimiter,
                                       scan_typed_delimited, scan_word_list)
from tessera.sources.sinks import sink_csv_header, sink_delimited, sink_report_text

__all__ = [
    "TABLE_NAMES", "read_table",
    "column_types", "scan_csv_inferred", "scan_csv_text", "scan_delimited_lines", "scan_mixed_delimiter", "scan_typed_delimited", "scan_word_list",
    "sink_csv_header", "sink_delimited", "sink_report_text",
]
