"""Deduplicate staged rows and count their occurrences with minimal shuffling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, xxhash64

from tallyhouse.operators.joins import is_surely_small
from tallyhouse.operators.partitions import aggregate_within_files
from tallyhouse.sources.scratch import materialise, materialise_as_table


def deduplicate_with_counts(staged_df: DataFrame) -> DataFrame:
    """Return distinct rows with a ``copies`` count, ready for a write partitioned by report date.

    Duplicates are rare, so row hashes are shuffled instead of full rows. Rows with a unique hash
    skip the shuffle. The rest are compared in full, so hash collisions do not affect the result.
    If there are too many duplicate hashes to broadcast, all rows are compared in full.
    """
    if not _can_write_unsorted(staged_df):
        return _count_identical_rows(staged_df)
    hash_cols = [F.hash("source_file"), F.hash(*staged_df.columns)]
    row_hashes = staged_df.select(*hash_cols).toDF("source_file", "content")
    duplicate_hashes = _count_identical_rows(row_hashes, small_tasks=True).filter(
        "copies > 1"
    )
    duplicate_keys = materialise_as_table(
        duplicate_hashes.select(xxhash64(*row_hashes.columns).alias("_mark"))
    )
    if not is_surely_small(duplicate_keys):
        return _count_identical_rows(staged_df)
    keyed_df = staged_df.withColumn("_mark", xxhash64(*hash_cols))
    unique_rows = keyed_df.join(broadcast(duplicate_keys), "_mark", "left_anti").drop(
        "_mark"
    )
    candidate_duplicates = keyed_df.join(
        broadcast(duplicate_keys), "_mark", "left_semi"
    ).drop("_mark")
    return unique_rows.selectExpr("*", "1L AS copies").unionByName(
        _count_identical_rows(materialise(candidate_duplicates))
    )


def _count_identical_rows(df: DataFrame, small_tasks: bool = False) -> DataFrame:
    count_expr = expr("count(*) AS copies")
    return aggregate_within_files(df, df.columns, count_expr, small_tasks=small_tasks)


def _can_write_unsorted(staged_df: DataFrame) -> bool:
    """Return whether a task can keep a writer open per date, avoiding a sort of its whole input."""
    max_writers = int(
        staged_df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    )
    return staged_df.select("report_date").distinct().count() < max_writers
