"""Sinks and file handling: Parquet tables, keyed tables, external stores and the archive."""
