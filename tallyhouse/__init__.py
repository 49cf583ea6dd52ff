"""Tallyhouse: Spark ETL from published registration workbooks to a star schema and reports."""

__version__ = "0.1.0"
