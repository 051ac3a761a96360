"""Readers and writers: Parquet tables, request bodies, CSV and JSON sinks."""
