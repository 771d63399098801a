"""Readers and writers: Parquet tables, message topics and archive files."""
