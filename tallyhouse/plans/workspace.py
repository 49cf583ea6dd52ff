"""Input tables and scratch output locations for a named query run."""

from functools import cached_property

from pyspark.sql import Column, SparkSession

from tallyhouse.jobs.warehouse import create_warehouse
from tallyhouse.model import STAR_TABLES, Table
from tallyhouse.sources.files import restore_archive
from tallyhouse.sources.scratch import new_run_folder
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import DataFolder


class Workspace(DataFolder):
    """An input data folder paired with a new output folder in the shared scratch space."""

    def __init__(self, spark: SparkSession, location: str, run_name: str):
        super().__init__(spark, location)
        self._root = new_run_folder(spark, run_name)

    def folder(self, name: str) -> str:
        return f"{self._root}/{name}"

    @cached_property
    def store(self) -> TableStore:
        """The table store for this run, initially empty."""
        return TableStore(self.spark, self.folder("tables"))

    def warehouse(self, tables: tuple[Table, ...] = STAR_TABLES) -> TableStore:
        """Return this run's store as a warehouse seeded with the data folder's ``tables``."""
        create_warehouse(self.store, {table: self.path(table.name) for table in tables})
        return self.store

    def unpack(
        self, archive: Table, name: str, condition: Column | str = "true"
    ) -> str:
        """Extract a table of files (content in the last column) to a folder and return its path."""
        restore_archive(
            self.read(archive).filter(condition), self.folder(name), archive.columns[-1]
        )
        return self.folder(name)
