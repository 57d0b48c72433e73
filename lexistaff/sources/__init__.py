"""Readers and writers: Parquet tables, workbooks, CSV, JSON lines and the catalog."""
