"""Batch and streaming readers for Parquet input tables."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.model import Table
from tallyhouse.session import apply_defaults
from tallyhouse.sources.folder import Folder

# Cap micro-batch input per core, so that a failure partway through a backlog loses little work.
BATCH_BYTES_PER_CORE = 256 * 2**20


def read_table(spark: SparkSession, table: Table, location: str) -> DataFrame:
    """Read Parquet with the table's declared schema to skip schema inference."""
    return spark.read.schema(table.ddl).parquet(location)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimised plan's size estimate, based on input file sizes. Runs no Spark job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def build_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Build a file stream reader that limits micro-batch size and accepts files of any age."""
    # By default, Spark silently skips files over a week older than the latest one it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", batch_bytes)


def stream_table(
    spark: SparkSession, table: Table, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a growing Parquet folder, or a single Parquet file, as a stream."""
    reader = build_stream_reader(spark, table.ddl, files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(re.sub(r"\.parquet\Z", ".{parquet}", location))


class DataFolder:
    """A folder containing one ``NAME.parquet`` file or folder per table.

    The constructor applies this workload's defaults to any unset Spark session settings.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = apply_defaults(spark)
        self.location = str(location).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"

    def has(self, table: Table) -> bool:
        return Folder(self.spark, self.path(table.name)).exists()

    def read(self, table: Table) -> DataFrame:
        return read_table(self.spark, table, self.path(table.name))

    def stream(self, table: Table) -> DataFrame:
        return stream_table(self.spark, table, self.path(table.name))
