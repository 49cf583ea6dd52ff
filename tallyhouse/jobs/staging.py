"""Load, validate and compact the staging table.

Each CSV file is parsed once, and its lines are never rewritten. When a file is modified or deleted,
its staged version is recorded in ``withdrawn_files``, and ``read_staging`` filters out its lines.
"""

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.model import (
    CLEAN,
    FILE_STATE_FIELDS,
    QUARANTINE,
    REJECTED_LINES,
    STAGED,
    STAGED_FILES,
    STAGED_LINES,
    WITHDRAWN_FILES,
    Table,
)
from tallyhouse.operators.cleaning import clean_rows, compact_staging, get_rejected_rows
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.exchange import read_exchange
from tallyhouse.sources.files import list_files
from tallyhouse.sources.scratch import materialise
from tallyhouse.sources.store import Change, TableStore

# The staging table after compaction. Readers of the plain staging table ignore the extra column.
COMPACTED = replace(STAGED, fields={**STAGED.fields, "copies": "bigint"})
# File paths must be collected to the driver, so a large backlog is split across several commits.
FILES_PER_COMMIT = 100_000

_STAGING_RUN_KEY = "staging run"


def stage_exchange_folder(
    store: TableStore,
    folder: str,
    anew: bool = False,
    only: DataFrame | None = None,
    line_end: str = "\n",
) -> int:
    """Sync staging with a folder of CSV files, and return the number of files parsed.

    A file is parsed if it is new or its size or modification time has changed; ``anew`` forces a
    full reload. ``only`` restricts the listing to the given ``file_path`` values. Malformed lines
    go to ``rejected_lines``. Each file is updated atomically, even if the job is interrupted.
    """
    listing = list_files(store.spark, folder)
    listing = materialise(
        listing if only is None else listing.join(only, "file_path", "left_semi")
    )
    run, parsed_count = get_next_run_id(store), 0
    while True:
        with store.change() as change:
            if anew and not parsed_count or not store.has(STAGED_FILES):
                for table in (
                    STAGED_LINES,
                    REJECTED_LINES,
                    STAGED_FILES,
                    WITHDRAWN_FILES,
                ):
                    change.clear(table)
                batch = _get_next_file_batch(listing)
            else:
                batch = _get_next_file_batch(find_unstaged_files(store, listing))
                deleted = store.read(STAGED_FILES).join(
                    listing, "file_path", "left_anti"
                )
                changed = store.spark.createDataFrame(batch)
                invalidate_staged_files(
                    change, changed.unionByName(deleted.select(*FILE_STATE_FIELDS))
                )
            stage_files(change, folder, batch, run, line_end)
        parsed_count += len(batch)
        if len(batch) < FILES_PER_COMMIT:
            return parsed_count


def read_staging(store: TableStore) -> DataFrame:
    """Read the staging table, whether it was loaded from CSV files or written directly."""
    if not store.has(STAGED_FILES):
        return store.read(STAGED)
    return read_current_lines(store, STAGED_LINES).drop("staged_in_run")


def read_current_lines(store: TableStore, table: Table) -> DataFrame:
    """Read ``staged_lines`` or ``rejected_lines``, excluding superseded or deleted files."""
    lines = store.read(table)
    if store.folders(WITHDRAWN_FILES):
        lines = lookup_join(
            lines, store.read(WITHDRAWN_FILES), WITHDRAWN_FILES.columns, "left_anti"
        )
    return lines.select(table.columns)


def get_next_run_id(store: TableStore) -> int:
    return (store.mark(_STAGING_RUN_KEY) or 0) + 1


def find_unstaged_files(store: TableStore, listing: DataFrame) -> DataFrame:
    """Return the listed files that are new or have changed since they were staged."""
    return listing.join(store.read(STAGED_FILES), list(FILE_STATE_FIELDS), "left_anti")


def invalidate_staged_files(change: Change, files: DataFrame) -> None:
    """Soft-delete all data staged from the given ``file_path`` values."""
    staged_files = change.store.read(STAGED_FILES)
    stale_files = staged_files.join(files, "file_path", "left_semi")
    if not stale_files.isEmpty():
        change.append(
            WITHDRAWN_FILES, stale_files.withColumnRenamed("file_path", "source_file")
        )
        change.replace(STAGED_FILES, staged_files.join(files, "file_path", "left_anti"))


def stage_files(
    change: Change, folder: str, files: pa.Table, run: int, line_end: str = "\n"
) -> list[DataFrame]:
    """Parse and stage the given files, and return their accepted and rejected lines."""
    store = change.store
    target_tables = [STAGED_LINES, REJECTED_LINES]
    change.set_mark(_STAGING_RUN_KEY, run)
    if not len(files):
        return [store.read(table).limit(0) for table in target_tables]
    run_column = {"staged_in_run": lit(run)}
    change.append(
        STAGED_FILES,
        store.spark.createDataFrame(files).coalesce(1).withColumns(run_column),
    )
    lines = read_exchange(store.spark, folder, files["file_path"].to_pylist(), line_end)
    destination = (
        f"nvl2(reason, '{REJECTED_LINES.name}', '{STAGED_LINES.name}') AS destination"
    )
    return change.append_divided(
        target_tables, lines.withColumns(run_column).selectExpr("*", destination)
    )


def create_clean_view(staged: DataFrame, name: str = CLEAN.name) -> DataFrame:
    """Register the clean rows as a temporary view over the staging table."""
    clean_rows(staged).createOrReplaceTempView(name)
    return staged.sparkSession.table(name)


def quarantine_rows(store: TableStore, staged: DataFrame) -> None:
    """Write the clean rows to ``clean_registrations`` and the faulty ones to ``quarantine``."""
    with store.change() as change:
        change.replace(CLEAN, clean_rows(staged))
        change.replace(
            QUARANTINE, get_rejected_rows(staged).hint("rebalance", "report_date")
        )


def compact(store: TableStore, staged: DataFrame) -> None:
    """Rewrite the staging table without superseded file versions or duplicate rows."""
    with store.change() as change:
        change.replace(COMPACTED, compact_staging(staged))


def _get_next_file_batch(listing: DataFrame) -> pa.Table:
    return listing.orderBy("file_path").limit(FILES_PER_COMMIT).toArrow()
