"""Readers for the landed tables, spreadsheet workbooks and CSV calendars,
and the table and bundle sinks."""
