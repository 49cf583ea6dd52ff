"""Publish the warehouse under stable names for consumers that do not use this library.

Each table is a plain Parquet folder of its current rows. An accompanying ``views.sql`` registers
the tables and the cleaning view in any Spark session.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import is_in_dates
from tallyhouse.model import DIMENSIONS, FACTS, STAGED, STAR_TABLES, Table
from tallyhouse.operators.cleaning import clean_rows_sql
from tallyhouse.operators.snapshots import compute_delivery_signatures
from tallyhouse.sources.folder import Folder
from tallyhouse.sources.outlet import OutputPublisher
from tallyhouse.sources.store import TableStore, format_date_partition

PUBLISHED_TABLES = (STAGED, *STAR_TABLES)
CLEAN_VIEW = "staging_clean_view"
VIEWS_SCRIPT_NAME = "views.sql"


def publish_warehouse(store: TableStore, staged: DataFrame, folder: str) -> None:
    """Update the published tables, writing only the dimensions and date partitions that changed.

    Dimensions are published first so that new facts never reference a missing key.
    """
    publisher = OutputPublisher(store.spark, folder)
    if publisher.root == Folder(store.spark, store.root).location:
        raise ValueError("publish to another folder than the warehouse's own")
    for table in (dimension.table for dimension in DIMENSIONS):
        if publisher.version(table.name) != store.version(table):
            with publisher.draft() as temp_path:
                store.read(table).write.parquet(temp_path)
                publisher.put(temp_path, table.name, store.version(table))
    versions = {day: store.version(FACTS, day) for day in store.dates(FACTS)}
    _publish_dates(publisher, FACTS, store.read(FACTS), versions)
    _publish_dates(publisher, STAGED, staged, compute_delivery_signatures(staged))

    root = Folder(store.spark, folder)
    script = _build_views_script(publisher)
    if not root.has(VIEWS_SCRIPT_NAME) or root.read_text(VIEWS_SCRIPT_NAME) != script:
        publisher.withdraw(VIEWS_SCRIPT_NAME)
        root.publish_text(VIEWS_SCRIPT_NAME, script)


def register_published_views(spark: SparkSession, folder: str) -> None:
    """Run ``views.sql`` in a session to register views over the latest published data."""
    for statement in filter(
        None, Folder(spark, folder).read_text(VIEWS_SCRIPT_NAME).split(";\n")
    ):
        spark.sql(statement)


def _publish_dates(
    publisher: OutputPublisher,
    table: Table,
    df: DataFrame,
    versions: Mapping[date | None, str],
) -> None:
    table_folder = Folder(publisher.spark, publisher.path(table.name))
    table_folder.create()
    partitions = {day: f"{table.name}/{format_date_partition(day)}" for day in versions}
    for name in table_folder.names():
        if (
            name.startswith("report_date=")
            and f"{table.name}/{name}" not in partitions.values()
        ):
            publisher.withdraw(f"{table.name}/{name}")

    if stale_dates := [
        day for day in versions if publisher.version(partitions[day]) != versions[day]
    ]:
        with publisher.draft() as temp_path:
            updates_df = df.filter(is_in_dates(stale_dates)).select(table.columns)
            updates_df.write.parquet(temp_path, partitionBy="report_date")
            for day in stale_dates:
                publisher.put(
                    f"{temp_path}/{format_date_partition(day)}",
                    partitions[day],
                    versions[day],
                )


def _build_views_script(publisher: OutputPublisher) -> str:
    view_definitions = []
    for table in PUBLISHED_TABLES:
        path = publisher.path(table.name).replace("\\", "\\\\").replace("'", "\\'")
        view_definitions.append(
            f"{table.name} ({table.ddl})\nUSING parquet OPTIONS (path '{path}')"
        )
    view_definitions.append(f"{CLEAN_VIEW} AS\n{clean_rows_sql(STAGED)}")
    return "".join(
        f"CREATE OR REPLACE TEMPORARY VIEW {view};\n" for view in view_definitions
    )
