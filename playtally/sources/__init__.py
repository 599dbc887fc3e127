"""Readers for Parquet tables, CSV files, tables of CSV lines and landing folders."""
