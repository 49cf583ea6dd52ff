"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.model import STAR_TABLES
from tallyhouse.sources.store import TableStore


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def collect_rows(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(_to_tuples(df.toArrow()))


def collect_star_tables(store: TableStore) -> dict[str, Counter]:
    return {table.name: collect_rows(store.read(table)) for table in STAR_TABLES}


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding errors."""
    assert _get_column_types(actual) == _get_column_types(expected)
    if not any(pa.types.is_floating(field.type) for field in actual.schema):
        ours = Counter(_to_tuples(actual))
        theirs = Counter(_to_tuples(expected))
        extra = list(ours - theirs)
        missing = list(theirs - ours)
        assert not extra and not missing, f"extra {extra[:3]}, missing {missing[:3]}"
        return
    assert actual.num_rows == expected.num_rows
    for ours, theirs in zip(
        *(sorted(_to_tuples(t), key=_row_sort_key) for t in (actual, expected))
    ):
        assert all(map(_is_close, ours, theirs)), f"{ours} is not {theirs}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(arrow_type: pa.DataType) -> str:
        is_list = pa.types.is_list(arrow_type)
        return (
            f"list of {format_type(arrow_type.value_type)}"
            if is_list
            else str(arrow_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = (
        [
            tuple(value) if isinstance(value, list) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    )
    return list(zip(*columns))


def _row_sort_key(row: tuple) -> str:
    return repr([None if isinstance(value, float) else value for value in row])


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-6)
    return ours == theirs
