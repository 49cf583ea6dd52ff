"""Batch jobs that connect operators to folders and tables. Each is safe to interrupt and rerun."""
