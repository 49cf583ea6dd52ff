"""Compute row numbers, ranks and top-k rows without sorting a whole table in a single task."""

from collections.abc import Sequence
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, xxhash64

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialise


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``row_number() OVER (PARTITION BY within ORDER BY order)`` for a few very large groups.

    Rows are range-partitioned, then sorted and numbered within each partition. Each number is then
    offset by the row count of the preceding partitions.
    """
    sort_cols = [*within, *order]
    partitioned_df = materialise(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
        .withColumn("_group", xxhash64(lit(0), *within))
    )
    # Safe to collect: one row per partition plus one per group, regardless of the input size.
    partition_stats = partitioned_df.groupBy("_range", "_group").agg(
        expr("count(*)"), expr("min(_id)")
    )
    partition_offsets = {}
    group_offsets = {}
    cumulative_rows = 0
    for partition_id, group_hash, row_count, first_id in sorted(
        partition_stats.collect(), key=itemgetter(-1)
    ):
        partition_offsets.setdefault(partition_id, cumulative_rows - first_id)
        group_offsets.setdefault(group_hash, cumulative_rows)
        cumulative_rows += row_count

    max_partition_id = max(partition_offsets, default=0)
    partition_offsets_sql = ", ".join(
        f"{partition_offsets.get(i, 0)}L" for i in range(max_partition_id + 1)
    )
    group_offsets_sql = (
        ", ".join(
            f"{group_hash}L, {offset}L" for group_hash, offset in group_offsets.items()
        )
        or "0L, 0L"
    )
    row_number = expr(
        f"_id + array({partition_offsets_sql})[_range] - map({group_offsets_sql})[_group] + 1"
    )
    return partitioned_df.withColumn(output_col, row_number).drop(
        "_range", "_id", "_group"
    )


def rank_rows(
    df: DataFrame, measure: str, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank by descending ``measure``, with gaps after ties as in SQL ``rank()``."""
    numbered_df = number_rows(df, [desc(measure)], output_col, within)
    ranks = numbered_df.groupBy(*within, measure).agg(
        F.min(output_col).alias(output_col)
    )
    return lookup_join(numbered_df.drop(output_col), ranks, [*within, measure])


def top_k(df: DataFrame, k: int, measure: str, tie_break: str) -> DataFrame:
    """Return the top ``k`` rows, ordered by descending ``measure`` then ascending ``tie_break``."""
    return df.orderBy(desc(measure), tie_break).limit(k)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], k: int, measure: str, tie_break: str
) -> DataFrame:
    """Return the ``top_k`` rows of each group, with a 1-based ``position``.

    Each task prunes its rows before the shuffle.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(desc(measure), tie_break)
    return df.withColumn("position", F.row_number().over(rank_window)).filter(
        col("position") <= k
    )
