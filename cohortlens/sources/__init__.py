"""Readers and writers: raw tables, delimited exports, workbooks and snapshots."""
