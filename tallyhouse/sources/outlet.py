"""Publish folders of plain files at stable paths, for consumers that do not use this library.

Output is written to a hidden staging folder and then renamed, so readers never see partial output
and an interrupted write leaves the previous version intact. Replaced versions are archived under
``_replaced`` for manual cleanup or rollback.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallyhouse.sources.folder import Folder

_VERSION_FILE = "_version"


class OutputPublisher:
    """Publishes named output folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).location

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def version(self, name: str) -> str | None:
        """Return the version that a folder was published with, if any."""
        folder = Folder(self.spark, self.path(name))
        return folder.read_text(_VERSION_FILE) if folder.has(_VERSION_FILE) else None

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a new hidden staging path. Anything left unpublished is deleted on exit."""
        staging_path = self.path(f"_drafts/{uuid.uuid4().hex}")
        try:
            yield staging_path
        finally:
            Folder(self.spark, staging_path).remove()

    def put(self, staging_path: str, name: str, version: str | None = None) -> None:
        """Publish a completed staging folder as ``name``, replacing any previous version."""
        if version is not None:
            Folder(self.spark, staging_path).publish_text(_VERSION_FILE, version)
        self.withdraw(name)
        Folder(self.spark, staging_path).move(self.path(name))

    def withdraw(self, name: str) -> None:
        folder = Folder(self.spark, self.path(name))
        if folder.exists():
            folder.move(self.path(f"_replaced/{uuid.uuid4().hex}/{name}"))
