"""Parquet tables with atomic multi-table commits.

A load expires versions, inserts new ones and appends facts, and must never be partially applied.
Jobs therefore only write new folders, ``ROOT/TABLE/load=ID[/report_date=DAY]``, and then publish a
small manifest, ``ROOT/_commits/N.json``, listing each table's current folders. Nothing is
overwritten, and readers ignore folders that the latest commit does not reference.
"""

import copy
import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import is_in_dates
from tallyhouse.model import Table
from tallyhouse.sources.folder import Folder
from tallyhouse.sources.tables import read_table

_DATE_PREFIX = "report_date="
# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_PARALLEL_WRITES = 8

Dates = Iterable[date | None]
Bookmark = int | str | dict | None


def format_date_partition(day: date | None) -> str:
    """Return the partition folder name for a report date."""
    return _DATE_PREFIX + (day.isoformat() if day else _NULL_PARTITION)


def _to_partition_values(dates: Dates) -> set[str]:
    return {day.isoformat() if day else _NULL_PARTITION for day in dates}


def _parse_partition_date(value: str) -> date | None:
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


def _cast_to_declared_type(table: Table, column: str) -> str:
    expr = f"CAST({column} AS {table.fields[column]})"
    if column in table.not_null:
        expr = f"nvl({expr}, raise_error('{table.name}.{column} must not be null'))"
    return expr


def _cast_by_destination(tables: Sequence[Table], column: str) -> str:
    matching_tables = (table for table in tables if column in table.fields)
    cases = (
        f"WHEN '{table.name}' THEN {_cast_to_declared_type(table, column)}"
        for table in matching_tables
    )
    return f"CASE destination {' '.join(cases)} END AS {column}"


class TableStore:
    """The tables under ``root``, as of the latest commit when the store was opened.

    Supports one writer at a time. If another writer has committed in the meantime, the commit
    fails with FileExistsError and leaves the tables unchanged.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._log = Folder(spark, f"{self.root}/_commits")
        latest_file = max(
            (name for name in self._log.names() if name.endswith(".json")), default=None
        )
        empty_commit = {"number": 0, "tables": {}, "marks": {}}
        self._commit = (
            json.loads(self._log.read_text(latest_file))
            if latest_file
            else empty_commit
        )
        self._own_loads: list[str] = []

    def read(self, table: Table, dates: Dates | None = None) -> DataFrame:
        """Read a table, optionally pruned to ``dates``. A table never written reads as empty."""
        date_filter = None if dates is None else _to_partition_values(dates)
        return self._read_parts(table, self._parts(table), date_filter)

    def has(self, table: Table) -> bool:
        return table.name in self._commit["tables"]

    def folders(self, table: Table) -> list[str]:
        """List a table's data folders under the root, for external Parquet readers."""
        return self._folders(table.name, self._parts(table))

    def version(self, table: Table, day: date | None = None) -> str:
        """Return a token that changes with the table or, if partitioned, its ``day`` partition."""
        (partition_value,) = _to_partition_values([day])
        parts = (
            part
            for part in self._parts(table)
            if partition_value in part.get("dates", [partition_value])
        )
        return " ".join(part.get("load") or part["path"] for part in parts)

    def unused_folders(self) -> list[str]:
        """List replaced and uncommitted folders. Delete them only while no job is running."""
        unused = []
        for name, table in self._commit["tables"].items():
            referenced = set(self._folders(name, table["parts"]))
            referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
            for load_path in self._subfolders(f"{self.root}/{name}"):
                candidates = (
                    self._subfolders(load_path)
                    if load_path in referenced_parents
                    else [load_path]
                )
                unused += [folder for folder in candidates if folder not in referenced]
        return unused + self._subfolders(f"{self.root}/_incoming")

    def remove_own_leftovers(self, table: Table) -> None:
        """Delete the unused folders that this store instance wrote for a table.

        Folders from earlier runs are never deleted; use ``unused_folders`` to list them.
        """
        own_load_paths = tuple(
            f"{self.root}/{table.name}/load={load_id}" for load_id in self._own_loads
        )
        for folder in self.unused_folders():
            if folder.startswith(own_load_paths):
                Folder(self.spark, folder).remove()

    def dates(self, table: Table) -> list[date]:
        """Return a partitioned table's report dates in ascending order, using only metadata."""
        partition_values = {
            value for part in self._parts(table) for value in part["dates"]
        }
        return sorted(
            _parse_partition_date(value)
            for value in partition_values - {_NULL_PARTITION}
        )

    def mark(self, name: str) -> Bookmark:
        """Return a progress bookmark that a job committed together with its tables."""
        return self._commit["marks"].get(name)

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction that runs writes concurrently and commits once all have succeeded."""
        with ThreadPoolExecutor(_MAX_PARALLEL_WRITES) as pool:
            change = Change(self, copy.deepcopy(self._commit), pool)
            yield change
            commit = change.finish()
        self._log.publish_text(
            f"{commit['number']:010d}.json", json.dumps(commit, indent=1)
        )
        self._commit = commit

    def _parts(self, table: Table) -> list[dict]:
        return self._commit["tables"].get(table.name, {}).get("parts", [])

    def _new_load(self) -> str:
        load_id = uuid.uuid4().hex
        self._own_loads.append(load_id)
        return load_id

    def _subfolders(self, location: str) -> list[str]:
        names = Folder(self.spark, location).names()
        return sorted(f"{location}/{name}" for name in names if "=" in name)

    def _folders(
        self, name: str, parts: list[dict], date_filter: set[str] | None = None
    ) -> list[str]:
        folders = []
        for part in (part for part in parts if "load" in part):
            load_path = f"{self.root}/{name}/load={part['load']}"
            values = (
                value
                for value in part.get("dates", ())
                if date_filter is None or value in date_filter
            )
            partition_paths = [f"{load_path}/{_DATE_PREFIX}{value}" for value in values]
            folders += partition_paths if "dates" in part else [load_path]
        return folders

    def _read_parts(
        self, table: Table, parts: list[dict], date_filter: set[str] | None
    ) -> DataFrame:
        scans = [
            self._read_adopted(table, part, date_filter)
            for part in parts
            if "path" in part
        ]
        if folders := self._folders(table.name, parts, date_filter):
            reader = self.spark.read.schema(f"{table.ddl}, load string")
            scans.append(
                reader.option("basePath", f"{self.root}/{table.name}").parquet(*folders)
            )
        if not scans:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in table.fields.items()
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        return reduce(
            DataFrame.union, (scan.selectExpr(*table.columns) for scan in scans)
        )

    def _read_adopted(
        self, table: Table, part: dict, date_filter: set[str] | None
    ) -> DataFrame:
        df = read_table(self.spark, table, part["path"])
        if not table.by_date:
            return df
        values = [
            value
            for value in part["dates"]
            if date_filter is None or value in date_filter
        ]
        return df.filter(is_in_dates(_parse_partition_date(value) for value in values))


class Change:
    """A write transaction. Writes start immediately but are not visible until the commit."""

    def __init__(self, store: TableStore, commit: dict, pool: ThreadPoolExecutor):
        self.store = store
        self._commit = commit
        self._pool = pool
        self._writes: list[tuple[Table, Future, bool]] = []

    def create(self, table: Table) -> None:
        """Register a table and its schema if it does not already exist."""
        self._commit["tables"].setdefault(
            table.name, {"schema": table.ddl, "parts": []}
        )

    def adopt(self, table: Table, location: str) -> None:
        """Initialise a table from external Parquet data, which is never copied or modified."""
        spark = self.store.spark
        part = {"path": Folder(spark, location).location}
        if table.by_date:
            date_rows = (
                read_table(spark, table, location)
                .select("report_date")
                .distinct()
                .collect()
            )
            part["dates"] = sorted(
                _to_partition_values(row.report_date for row in date_rows)
            )
        self._parts(table)[:] = [part]

    def append(self, table: Table, df: DataFrame) -> None:
        self._start_write(table, df, supersedes=False)

    def append_divided(self, tables: Sequence[Table], df: DataFrame) -> list[DataFrame]:
        """Append each row to the table named in its ``destination`` column, in a single write.

        This evaluates ``df`` only once. Blocks until the write completes and returns the rows
        appended to each table. Tables with a report date must be partitioned by it.
        """
        spark = self.store.spark
        root = self.store.root
        load_id = self.store._new_load()
        staging_path = f"{root}/_incoming/load={load_id}"
        columns = dict.fromkeys(column for table in tables for column in table.columns)
        typed_df = df.selectExpr(
            "destination", *(_cast_by_destination(tables, name) for name in columns)
        )
        typed_df.write.partitionBy("destination", "report_date").parquet(staging_path)
        appended_dfs = []
        for table in tables:
            subfolder = "" if table.by_date else format_date_partition(None)
            staged_folder = Folder(
                spark, f"{staging_path}/destination={table.name}/{subfolder}"
            )
            parts = []
            if staged_folder.exists():
                staged_folder.move(f"{root}/{table.name}/load={load_id}")
                parts.append(self._describe(table, load_id))
            self._parts(table).extend(parts)
            appended_dfs.append(self.store._read_parts(table, parts, None))
        Folder(spark, staging_path).remove()
        return appended_dfs

    def clear(self, table: Table) -> None:
        self._parts(table).clear()

    def replace(self, table: Table, df: DataFrame) -> None:
        self.clear(table)
        self.append(table, df)

    def replace_dates(self, table: Table, df: DataFrame, dates: Dates = ()) -> None:
        """Overwrite the date partitions present in ``df`` and drop any others in ``dates``."""
        self.drop_dates(table, dates)
        self._start_write(table, df, supersedes=True)

    def drop_dates(self, table: Table, dates: Dates) -> None:
        self._hide(table, _to_partition_values(dates))

    def set_mark(self, name: str, value: Bookmark) -> None:
        self._commit["marks"][name] = value

    def finish(self) -> dict:
        """Wait for pending writes and return the new commit manifest."""
        for table, future, supersedes in self._writes:
            part = future.result()
            if supersedes:
                self._hide(table, set(part["dates"]))
            if not table.by_date or part["dates"]:
                self._parts(table).append(part)
        return self._commit | {"number": self._commit["number"] + 1}

    def _parts(self, table: Table) -> list[dict]:
        self.create(table)
        return self._commit["tables"][table.name]["parts"]

    def _hide(self, table: Table, partition_values: set[str]) -> None:
        parts = self._parts(table)
        for part in parts:
            part["dates"] = [
                value for value in part["dates"] if value not in partition_values
            ]
        parts[:] = [part for part in parts if part["dates"]]

    def _start_write(self, table: Table, df: DataFrame, supersedes: bool) -> None:
        self.create(table)
        # Inherit the caller's job group so that cancellation propagates to the write.
        write = inheritable_thread_target(df.sparkSession)(self._write)
        self._writes.append((table, self._pool.submit(write, table, df), supersedes))

    def _write(self, table: Table, df: DataFrame) -> dict:
        load_id = self.store._new_load()
        cast_exprs = (
            f"{_cast_to_declared_type(table, column)} AS {column}"
            for column in table.columns
        )
        df.selectExpr(*cast_exprs).write.parquet(
            f"{self.store.root}/{table.name}/load={load_id}",
            partitionBy="report_date" if table.by_date else None,
        )
        return self._describe(table, load_id)

    def _describe(self, table: Table, load_id: str) -> dict:
        if not table.by_date:
            return {"load": load_id}
        folders = self.store._subfolders(
            f"{self.store.root}/{table.name}/load={load_id}"
        )
        return {
            "load": load_id,
            "dates": [folder.rpartition("=")[2] for folder in folders],
        }
