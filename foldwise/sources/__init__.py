"""Readers and writers for experiment logs, labelled exports and stored results."""

from foldwise.sources.logs import append_log, read_log, with_row_pos, conform_log_types
from foldwise.sources.results import read_results, write_parts, write_table
from foldwise.sources.tables import read_labeled_csv, read_table

__all__ = ["append_log", "read_log", "with_row_pos", "conform_log_types", "read_results",
           "write_parts", "write_table", "read_labeled_csv", "read_table"]
