"""Readers for position reports, raw feed lines and text lines."""

from roadwatch.sources.tables import position_reports, read_table, report_lines, text_lines

__all__ = ["position_reports", "read_table", "report_lines", "text_lines"]
