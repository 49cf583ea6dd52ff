"""Spark session configuration tuned for this workload."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that can be applied to a running session. They affect performance, not results.
RUNTIME_DEFAULTS = {
    # Deliveries are small files and staging compresses to a few bytes per row. The 4 MB default
    # would limit a task to 32 workbooks, yet leave a million staged rows in one partition.
    "spark.sql.files.openCostInBytes": "131072",
    # Let a task writing a month of report dates keep one writer open per date instead of sorting.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Sketch and list buffers are small, so avoid the default sort-based fallback at 128 keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # File contents and strings are large, and by default Spark sends Python 64 MB Arrow batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Settings that take effect only when the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Prevent long-running streams from accumulating checkpoints of completed batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One load generates more than the 100 classes cached by default, and streams repeat the load.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults without overriding values already set on the session."""
    defaults = {
        **RUNTIME_DEFAULTS,
        # A landing folder has one subfolder per feed; a listing task for each is mostly overhead.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(spark.sparkContext.defaultParallelism, 16)
        ),
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Give streams started in this context ``count`` state partitions, each written every batch."""
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, count)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, with ``settings`` overriding this module's defaults."""
    builder = SparkSession.builder.appName("tallyhouse")
    return apply_defaults(
        builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    )
