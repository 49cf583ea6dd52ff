"""Access small metadata files using Spark's Hadoop filesystems and credentials."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible storage. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        path = self._hadoop.Path(str(location))
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(path)

    @property
    def location(self) -> str:
        """The fully qualified path including its scheme, not URL-encoded."""
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The fully qualified path including its scheme, URL-encoded."""
        return self._path.toUri().toASCIIString()

    def names(self) -> list[str]:
        """List the names of the files and subfolders directly under this folder."""
        if not self._files.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop.Path(self._path, name))

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def move(self, location: str) -> None:
        """Rename to ``location``. Raise FileExistsError if the target already exists."""
        target_path = self._hadoop.Path(location)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._path, target_path
        ):
            raise FileExistsError(location)

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders that the caller has just created."""
        self._files.delete(self._path, True)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop.Path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise FileExistsError if it already exists."""
        temp_path = self._hadoop.Path(self._path, f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._hadoop.Path(self._path, name)
        ):
            raise FileExistsError(f"{self.location}/{name}")
