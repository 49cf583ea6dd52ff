"""Readers and writers for workbooks, CSV files, Parquet tables and the shared scratch folder."""
