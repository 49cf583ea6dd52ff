"""Read folders of files into DataFrames and write them back. Content I/O runs on the executors."""

import functools
import itertools
import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from fnmatch import fnmatchcase
from operator import itemgetter
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    contains,
    expr,
    lit,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)

from tallyhouse.sources.folder import Folder
from tallyhouse.sources.tables import estimate_size_bytes, build_stream_reader

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_SCHEMA = "file_path string, length bigint, modified_ns bigint"
_IGNORED_PATH_PATTERN = re.compile(r"(^|/)[._]|\._COPYING_$")
_REBALANCE_BYTES_PER_CORE = 128 * 2**20

# Regex patterns that would allow path traversal or hide a file from Spark's file listing,
# mapped to their percent-encoded replacements.
_NAME_ESCAPES = {
    "%": "%25",
    ":": "%3A",
    "(?<![^/])/|/$": "%2F",
    "(?<![^/])[.]": "%2E",
    "(?<![^/])_|_$": "%5F",
}


def escape_path(path: Column | str) -> Column:
    """Escape an untrusted name into a safe relative path. Ordinary names are unchanged."""
    for pattern, replacement in _NAME_ESCAPES.items():
        path = regexp_replace(path, pattern, replacement)
    return path


def unescape_path(path: Column | str) -> Column:
    """Decode a percent-encoded path. Unlike form decoding, this preserves plus signs."""
    decoded = url_decode(replace(path, lit("+"), lit("%2B")))
    return coalesce(when(contains(path, lit("%")), decoded), path)


def relative_path(spark: SparkSession, folder: str) -> Column:
    """Return each row's source file path relative to the scanned ``folder``."""
    uri_parts = urlsplit(Folder(spark, folder).uri)
    root = f"{unquote(uri_parts.netloc + uri_parts.path).rstrip('/')}/".lstrip("/")
    strip_scheme_sql = (
        "substr(_metadata.file_path, instr(_metadata.file_path, ':') + 1)"
    )
    path = expr(f"trim(LEADING '/' FROM {strip_scheme_sql})")
    return substr(unescape_path(path), lit(len(root) + 1))


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Return ``file_path, length, modified_ns`` for each file whose name matches ``pattern``.

    Unlike Spark's file scans, this includes empty files. Like them, it skips hidden files and
    in-progress copies. Subfolders are distributed across tasks and listed in parallel.
    """
    list_entries = functools.partial(
        _list_entries, uri=Folder(spark, folder).uri, pattern=pattern
    )
    root_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS file_path", "bigint(NULL) AS length"
    )
    top_level_df = root_df.mapInArrow(
        functools.partial(list_entries, recursive=False), _LISTING_SCHEMA
    )
    return top_level_df.repartition(_get_task_count(spark), "file_path").mapInArrow(
        functools.partial(list_entries, recursive=True), _LISTING_SCHEMA
    )


def distribute_file_paths(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    """Return the ``file_path`` of each matching file, repartitioned evenly across tasks."""
    paths_df = list_files(spark, folder, pattern).select("file_path")
    return paths_df.repartition(_get_task_count(spark), "file_path")


def read_files(
    paths_df: DataFrame,
    folder: str,
    parse: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
    schema: str = "file_path string, content binary",
) -> DataFrame:
    """Read the listed files under ``folder`` as ``file_path, content``, optionally parsing them.

    ``parse`` receives one file at a time, in the Python worker that read it. A separate parsing
    step would need a second worker per task and would receive thousands of files per batch.
    """
    uri = Folder(paths_df.sparkSession, folder).uri
    return paths_df.mapInArrow(
        lambda batches: parse(_read_partition(batches, uri)), schema
    )


def escape_glob_paths(folder: str, names: Iterable[str]) -> list[str]:
    """Build paths with glob characters escaped, so that Spark's readers treat them literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{folder}/{name}") for name in names]


def watch_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files that arrive under ``folder`` as ``file_path, content`` rows.

    Files are opened only if ``content`` is selected. Empty files trigger a batch but yield no row.
    """
    reader = build_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch).format(
        "binaryFile"
    )
    files_df = reader.option("recursiveFileLookup", True).load(folder)
    return files_df.select(relative_path(spark, folder).alias("file_path"), "content")


def rebalance_files(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition files or file chunks evenly across cores before expensive parsing.

    Spark bin-packs small files largest first, which skews the largest into one task. The skew
    matters only when there are few tasks per core, so large inputs are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_large = estimate_size_bytes(df) > num_cores * _REBALANCE_BYTES_PER_CORE
    return df if is_large else df.repartition(num_cores, *partition_cols)


def write_files(chunks_df: DataFrame, folder: str, opening: str = "") -> None:
    """Write ``file_path, content`` rows as files under ``folder``, overwriting matching paths.

    Consecutive rows in a partition with the same path form one file, so no file has to fit in
    memory. Each file is renamed into place only once complete, so task retries are idempotent.
    """
    target = Folder(chunks_df.sparkSession, folder)
    target.create()
    write_partition = functools.partial(
        _write_partition, uri=target.uri, opening=opening.encode()
    )
    binary_df = chunks_df.select("file_path", col("content").cast("binary"))
    binary_df.mapInArrow(write_partition, "file_path string").count()


def restore_archive(
    archive_df: DataFrame, folder: str, content_col: str = "content"
) -> None:
    """Write each row of an archive table to ``folder`` as a file at its escaped ``file_path``."""
    files_df = archive_df.select(
        escape_path("file_path").alias("file_path"), col(content_col).alias("content")
    )
    write_files(files_df, folder)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a PyArrow filesystem and path for use on executors."""
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _get_task_count(spark: SparkSession) -> int:
    """Return an explicit partition count, so Spark does not coalesce small listings to one task."""
    return spark.sparkContext.defaultParallelism


def _list_entries(
    batches: Iterator[pa.RecordBatch], uri: str, pattern: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Expand folder rows (null ``length``) into their entries and pass file rows through."""
    filesystem, root = resolve_filesystem(uri)

    def list_folder(folder: str) -> Iterator[dict]:
        selector = fs.FileSelector(posixpath.join(root, folder), recursive=recursive)
        for entry in filesystem.get_file_info(selector):
            path = posixpath.relpath(entry.path, root)
            is_included = (
                fnmatchcase(entry.base_name, pattern)
                if entry.is_file
                else not recursive
            )
            if is_included and not _IGNORED_PATH_PATTERN.search(path):
                length = entry.size if entry.is_file else None
                yield {
                    "file_path": path,
                    "length": length,
                    "modified_ns": entry.mtime_ns,
                }

    input_rows = (row for batch in batches for row in batch.to_pylist())
    rows = itertools.chain.from_iterable(
        list_folder(row["file_path"]) if row["length"] is None else [row]
        for row in input_rows
    )
    schema = pa.schema(
        {"file_path": pa.string(), "length": pa.int64(), "modified_ns": pa.int64()}
    )
    while batch_rows := list(itertools.islice(rows, 10_000)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _read_partition(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(uri)
    for path in (path for batch in batches for path in batch["file_path"].to_pylist()):
        with filesystem.open_input_file(posixpath.join(root, path)) as file:
            yield pa.record_batch({"file_path": [path], "content": [file.read()]})


def _concat_adjacent_chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Concatenate consecutive chunks one file at a time, to avoid copying the whole batch."""
    runs = pc.run_end_encode(batch["file_path"])
    contents = pa.ListArray.from_arrays(
        [0, *runs.run_ends.to_pylist()], batch["content"]
    )
    for index, path in enumerate(runs.values.to_pylist()):
        yield path, pc.binary_join(contents.slice(index, 1), b"")[0].as_py()


def _write_partition(
    batches: Iterator[pa.RecordBatch], uri: str, opening: bytes
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(uri)
    chunks = itertools.chain.from_iterable(map(_concat_adjacent_chunks, batches))
    for path, file_chunks in itertools.groupby(chunks, itemgetter(0)):
        if path.startswith("/") or ".." in path.split("/"):
            raise ValueError(f"{path!r} leads out of the output folder")
        target_path = posixpath.join(root, path)
        parent_dir = posixpath.dirname(target_path)
        temp_path = posixpath.join(parent_dir, f".{uuid.uuid4().hex}.part")
        filesystem.create_dir(parent_dir)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            stream.write(opening)
            for _, content in file_chunks:
                stream.write(content)
        filesystem.move(temp_path, target_path)
        yield pa.record_batch({"file_path": [path]})
