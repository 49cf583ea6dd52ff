"""Create and read the star schema in a table store."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.jobs.staging import create_clean_view, read_staging
from tallyhouse.model import DIMENSIONS, FACTS, STAGED, STAR_TABLES, Dimension, Table
from tallyhouse.operators.dimensions import to_dimension_table, union_dimensions
from tallyhouse.operators.facts import DimensionTables
from tallyhouse.operators.reports import Star
from tallyhouse.sources.store import Change, TableStore
from tallyhouse.sources.tables import DataFolder

Source = TableStore | DataFolder


def create_warehouse(
    store: TableStore, locations: Mapping[Table, str] | None = None
) -> None:
    """Create the three dimension tables and the fact table if they do not exist.

    ``locations`` maps tables to existing Parquet data to start from, which is not copied or changed.
    """
    locations = locations or {}
    missing_tables = [table for table in STAR_TABLES if not store.has(table)]
    if not missing_tables:
        return
    with store.change() as change:
        for table in missing_tables:
            if table in locations:
                change.adopt(table, locations[table])
            else:
                change.create(table)


def create_views(store: TableStore) -> None:
    """Register temporary views for the star schema tables, staging and the clean rows."""
    staged = read_staging(store)
    for table in STAR_TABLES:
        store.read(table).createOrReplaceTempView(table.name)
    staged.createOrReplaceTempView(STAGED.name)
    create_clean_view(staged)


def read_dimension_tables(
    source: Source, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DimensionTables:
    return {dimension: source.read(dimension.table) for dimension in dimensions}


def read_dimension_versions(
    source: Source, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    return union_dimensions(read_dimension_tables(source, dimensions))


def read_star(source: Source, dimensions: Sequence[Dimension] = DIMENSIONS) -> Star:
    return Star(source.read(FACTS), read_dimension_tables(source, dimensions))


def read_latest_star(store: TableStore, ignore_case: bool = False) -> Star:
    """Read the star schema with only the latest fact partition, without opening the others."""
    return Star(
        store.read(FACTS, store.dates(FACTS)[-1:]),
        read_dimension_tables(store),
        ignore_case,
    )


def get_latest_loaded_date(store: TableStore) -> date | None:
    return max(store.dates(FACTS), default=None)


def write_dimensions(
    change: Change, versions: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> None:
    for dimension in dimensions:
        change.replace(dimension.table, to_dimension_table(versions, dimension))
