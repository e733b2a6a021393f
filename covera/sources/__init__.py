"""Readers and writers: Parquet tables, CSV, JSON documents, JDBC, files."""
