"""Repartition staged data based on row count.

Spark sizes tasks by compressed bytes, and a staged row compresses to about 1/50 of its in-memory
size. Nearly all rows are also distinct, so map-side aggregation would buffer or spill a whole scan
without reducing the shuffle. Rows are therefore repartitioned before they are aggregated.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when, xxhash64

# Session config key for the target number of rows that each task aggregates or sorts.
TASK_ROWS_SETTING = "spark.tallyhouse.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000

# Up to this many partitions, Spark writes a shuffle without buffering rows in memory. Staying
# within the threshold is worth giving each task several times its target row count.
_BYPASS_MERGE_THRESHOLD = 200
_MAX_OVERLOAD_FACTOR = 5

# Keys are counted in hash buckets to bound memory use. Must be a power of two.
_NUM_BUCKETS = 2**14


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses all cores and bounds the rows per task at any input size."""
    target_tasks = row_count / _get_rows_per_task(spark)
    num_tasks = max(
        min(target_tasks, _BYPASS_MERGE_THRESHOLD), target_tasks / _MAX_OVERLOAD_FACTOR
    )
    return max(math.ceil(num_tasks), spark.sparkContext.defaultParallelism)


def aggregate_within_files(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column, small_tasks: bool = False
) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*agg_exprs)``, where ``keys`` must include ``source_file``.

    A file's rows repeat a few strings, so co-locating them compresses shuffle and output data much
    better. A file too large for that is spread across all tasks. Use ``small_tasks`` when the
    result is not written directly, so extra tasks do not create extra output files.
    """
    spark = df.sparkSession
    file_hash = xxhash64("source_file")
    file_row_counts = df.groupBy("source_file").count()
    # Several files share a task, so limit an unsplit file to 1/8 of the target rows per task.
    large_file_hash = when(col("count") * 8 > _get_rows_per_task(spark), file_hash)
    row_count, large_file_hashes = file_row_counts.select(
        F.sum("count"), collect_list(large_file_hash)
    ).first()
    partition_key = when(file_hash.isin(large_file_hashes), xxhash64(*keys)).otherwise(
        file_hash
    )
    get_task_count = _get_small_task_count if small_tasks else task_count
    num_tasks = get_task_count(spark, row_count or 0)
    partitioned_df = df.withColumn("_share", partition_key).repartition(
        num_tasks, "_share"
    )
    return partitioned_df.groupBy("_share", *keys).agg(*agg_exprs).drop("_share")


def with_bucket(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Add the hash bucket column that ``repartition_for_sum`` uses to detect skewed ``keys``."""
    return df.withColumn("_bucket", F.hash(*keys).bitwiseAND(_NUM_BUCKETS - 1))


def repartition_for_sum(
    df: DataFrame,
    partition_cols: Sequence[str],
    keys: Sequence[str],
    value_col: str,
    source_df: DataFrame,
) -> DataFrame:
    """Repartition ``df`` by a subset of ``keys`` in preparation for summing ``value_col`` per key.

    ``source_df`` is the ``with_bucket`` table that ``df`` derives from, which is cheaper to count.
    Buckets that exceed the target rows per task, such as those with a hot key, are pre-aggregated.
    """
    spark, bucket = df.sparkSession, col("_bucket")
    bucket_row_counts = source_df.groupBy(bucket).count()
    hot_bucket = when(col("count") > _get_rows_per_task(spark), bucket)
    row_count, hot_buckets = bucket_row_counts.select(
        F.sum("count"), collect_list(hot_bucket)
    ).first()
    rows_to_sum = df.filter(~bucket.isin(hot_buckets)).select(*keys, value_col)
    if hot_buckets:
        rows_to_sum = rows_to_sum.union(
            df.filter(bucket.isin(hot_buckets)).groupBy(*keys).sum(value_col)
        )
    return rows_to_sum.repartition(
        _get_small_task_count(spark, row_count or 0), *partition_cols
    )


def _get_small_task_count(spark: SparkSession, row_count: int) -> int:
    """Return up to twice the usual task count, as partial and final aggregates both hold groups."""
    num_tasks = task_count(spark, row_count)
    return max(num_tasks, min(2 * num_tasks, _BYPASS_MERGE_THRESHOLD))


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
