"""Spark data source for reading and writing web archives (WARC).

Pushed-down filters are evaluated as early as possible: on the file path before it is opened, on a
record's WARC headers, and then on its HTTP status and headers. Payloads are read only for matching
records, and only if requested. In uncompressed files the rest is skipped by seeking; gzipped files
must be decompressed to reach the next record, but the skipped bytes are not retained or decoded.
"""

import gzip
import io
import operator
import posixpath
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.warc_records import HEADER_COLUMNS, format_record, read_records
from tallyhouse.sources.files import resolve_filesystem
from tallyhouse.sources.folder import Folder

# ``headers`` holds the headers that have no dedicated column, keyed by lower-case name.
# ``http_content_type`` is the lower-case media type from ``http_headers``, without parameters.
COLUMNS = {
    "file_path": "string",
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "bigint",
    "headers": "map<string, string>",
    "http_status": "int",
    "http_content_type": "string",
    "http_headers": "map<string, string>",
    "payload": "binary",
}

# Record type of the placeholder row emitted for the unreadable remainder of a corrupt file.
DAMAGED = "damaged"

_READABLE_COLUMNS = COLUMNS | {"payload_text": "string"}
_FILTER_COLUMNS = {"file_path", *HEADER_COLUMNS, "http_status", "http_content_type"}
_TARGET_FILE_BYTES = 128 * 2**20
_BATCH_BYTES = 4 * 2**20
_HEADER_OVERHEAD_BYTES = 512
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, values: value in values or (None if None in values else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    report_damage: bool = False,
) -> DataFrame:
    """Read records from one archive, or from all ``.warc`` and ``.warc.gz`` files under a folder.

    Spark does not push column pruning down to Python sources, so list what you need in ``columns``.
    Filters are pushed down, except those on the maps and the payload. Spark keeps one set of pushed
    filters per call, so call this separately for each branch of a join or union.

    ``payload`` is the raw body. Request ``payload_text`` to get it decompressed and decoded from
    its charset; that column is empty for revisit records, and null if decompression fails.

    A corrupt file fails the read. With ``report_damage``, its records up to the corruption are
    returned, followed by one ``DAMAGED`` row whose ``error`` header describes the problem. Storage
    errors always fail the task, so that Spark retries it.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    fields = (
        f"{name} {_READABLE_COLUMNS[name]}"
        for name in dict.fromkeys([*columns, "content_length"])
    )
    reader = spark.read.format(WarcSource.name()).schema(", ".join(fields))
    reader = reader.options(
        min_partitions=spark.sparkContext.defaultParallelism,
        report_damage=report_damage,
    )
    # Always add a filter: an unfiltered query would inherit the previous query's pushed filters.
    return (
        reader.load(Folder(spark, path).uri)
        .where("content_length >= 0")
        .select(*columns)
    )


def write_warc(
    records: DataFrame,
    folder: str,
    gzip_level: int = 1,
    file_bytes: int = _TARGET_FILE_BYTES,
) -> None:
    """Append archives of about ``file_bytes`` to a folder, gzipped per record unless at level 0.

    Accepts any of ``COLUMNS``; ``record_type``, ``record_id`` and ``date`` are required.
    Files stay hidden until all tasks have succeeded, so task retries do not duplicate records.
    """
    spark = records.sparkSession
    spark.dataSource.register(WarcSource)
    target = Folder(spark, folder)
    target.create()
    projected = records.select(*(name for name in records.columns if name in COLUMNS))
    writer = projected.write.format(WarcSource.name()).mode("append")
    writer.save(target.uri, gzip_level=gzip_level, file_bytes=file_bytes)


class WarcSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> "WarcReader":
        min_partitions = int(self.options.get("min_partitions", 1))
        report_damage = self.options.get("report_damage", "false").lower() == "true"
        return WarcReader(self.options["path"], schema, min_partitions, report_damage)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only ever added to a folder; use mode 'append'"
            )
        gzip_level = self.options.get("gzip_level", 1)
        file_bytes = self.options.get("file_bytes", _TARGET_FILE_BYTES)
        return WarcWriter(self.options["path"], int(gzip_level), int(file_bytes))


class WarcReader(ds.DataSourceReader):
    def __init__(
        self, uri: str, schema: StructType, min_partitions: int, report_damage: bool
    ):
        self.uri = uri
        self.min_partitions = min_partitions
        self.report_damage = report_damage
        self.schema = to_arrow_schema(schema)
        self.filters: list[tuple[str, ds.Filter]] = []

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        self.filters = [
            (_get_filter_column(condition), condition)
            for condition in filters
            if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[ds.InputPartition]:
        """Bin-pack whole files. They are not splittable, as a payload may look like a record."""
        filesystem, root = resolve_filesystem(self.uri)
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                entry
                for entry in entries
                if entry.is_file and _is_archive(entry.path, root)
            ]
        files = [file for file in files if self._may_pass({"file_path": file.path})]
        target_bytes = min(
            _TARGET_FILE_BYTES, sum(file.size for file in files) / self.min_partitions
        )
        groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if group_bytes and group_bytes + file.size > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(file.path)
            group_bytes += file.size
        return [ds.InputPartition(paths) for paths in groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for record in (
            record for path in partition.value for record in self._read_file(path)
        ):
            rows.append(record)
            batch_bytes += _HEADER_OVERHEAD_BYTES + len(record.get("payload") or b"")
            batch_bytes += len(record.get("payload_text") or "")
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _may_pass(self, record: dict) -> bool:
        """Return whether the record passes all filters on the columns read so far."""
        return all(
            _evaluate_filter(condition, record[column])
            for column, condition in self.filters
            if column in record
        )

    def _read_file(self, path: str) -> Iterator[dict]:
        filesystem, _ = resolve_filesystem(self.uri)
        columns = {*self.schema.names, *(column for column, _ in self.filters)}
        with filesystem.open_input_file(path) as file:
            is_gzip = path.endswith(".gz")
            stream = (
                gzip.GzipFile(fileobj=file, mode="rb")
                if is_gzip
                else io.BufferedReader(file)
            )
            try:
                for record in read_records(stream, self._may_pass, columns):
                    yield record | {"file_path": path}
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                if not self.report_damage:
                    raise ValueError(f"{path} is damaged: {error}") from error
                error_row = dict.fromkeys(COLUMNS) | {
                    "file_path": path,
                    "record_type": DAMAGED,
                }
                error_row |= {"content_length": 0, "headers": {"error": str(error)}}
                if self._may_pass(error_row):
                    yield error_row


@dataclass
class _PendingFiles(ds.WriterCommitMessage):
    """Commit message with the final names of the files a task has staged with a dot prefix."""

    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    def __init__(self, uri: str, gzip_level: int, file_bytes: int):
        self.uri = uri
        self.gzip_level = gzip_level
        self.file_bytes = file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _PendingFiles:
        filesystem, root = resolve_filesystem(self.uri)
        records = (
            format_record(row) for batch in iterator for row in batch.to_pylist()
        )
        if self.gzip_level:
            records = (
                gzip.compress(record, self.gzip_level, mtime=0) for record in records
            )
        names, record = [], next(records, None)
        while record:
            names.append(f"{uuid.uuid4().hex}.warc{'.gz' if self.gzip_level else ''}")
            staging_path = f"{root}/.{names[-1]}"
            bytes_written = 0
            with filesystem.open_output_stream(
                staging_path, compression=None, buffer_size=2**20
            ) as stream:
                while record and bytes_written < self.file_bytes:
                    bytes_written += stream.write(record)
                    record = next(records, None)
        return _PendingFiles(names)

    def commit(self, messages: list[_PendingFiles]) -> None:
        filesystem, root = resolve_filesystem(self.uri)
        for name in (name for message in messages for name in message.names):
            filesystem.move(f"{root}/.{name}", f"{root}/{name}")

    def abort(self, messages: list[_PendingFiles | None]) -> None:
        filesystem, root = resolve_filesystem(self.uri)
        for name in (name for message in messages if message for name in message.names):
            filesystem.delete_file(f"{root}/.{name}")


def _is_archive(path: str, root: str) -> bool:
    parts = posixpath.relpath(path, root).split("/")
    return path.endswith((".warc", ".warc.gz")) and not any(
        part[0] in "._" for part in parts
    )


def _get_filter_column(condition: ds.Filter) -> str:
    if isinstance(condition, ds.Not):
        return _get_filter_column(condition.child)
    return ".".join(condition.attribute)


def _is_header_filter(condition: ds.Filter) -> bool:
    if isinstance(condition, ds.Not):
        return _is_header_filter(condition.child)
    is_supported = isinstance(
        condition, (*_COMPARISONS, ds.EqualNullSafe, ds.IsNull, ds.IsNotNull)
    )
    return is_supported and _get_filter_column(condition) in _FILTER_COLUMNS


def _evaluate_filter(condition: ds.Filter, value: str | int | None) -> bool | None:
    """Evaluate a filter with SQL three-valued logic, where comparing with null returns None."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, value)
        return None if child_result is None else not child_result
    if isinstance(condition, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    return _COMPARISONS[type(condition)](value, condition.value)
