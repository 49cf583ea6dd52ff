"""Brute-force DuckDB SQL reference implementations of some corpus queries, used in tests."""

from importlib.resources import files


def get_corpus_sql(name: str) -> str:
    """Return the reference SQL for the named query."""
    return (files(__name__) / f"{name}.sql").read_text("utf-8")
