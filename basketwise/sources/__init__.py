"""Readers and writers: the panel's Parquet tables, fixed-width purchase
records, delimited text, CSV export and incremental file loading."""

from basketwise.sources.delimited import clean_panel, read_delimited, read_names_keep_blank
from basketwise.sources.fixed_width import (
    PURCHASE_LAYOUT,
    RECORD_LENGTH,
    FieldSpec,
    parse_fixed_width,
    parse_purchase_lines,
    year_from_file_name,
)
from basketwise.sources.tables import PanelTables

__all__ = [
    "PURCHASE_LAYOUT",
    "RECORD_LENGTH",
    "FieldSpec",
    "PanelTables",
    "clean_panel",
    "parse_fixed_width",
    "parse_purchase_lines",
    "read_delimited",
    "read_names_keep_blank",
    "year_from_file_name",
]
