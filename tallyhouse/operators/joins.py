"""Broadcast and salted joins that handle skewed keys and lookup tables of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.sources.scratch import materialise
from tallyhouse.sources.tables import estimate_size_bytes

# Session config key for the maximum size, in bytes, of a broadcast lookup table.
BROADCAST_LIMIT_SETTING = "spark.tallyhouse.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 96 * 2**20
# Maximum number of keys to salt. Any other key has less than 1 / HOT_KEY_BOUND of the rows.
HOT_KEY_BOUND = 1000

# Spark estimates size from compressed files, so estimates must be below the limit by this factor.
_COMPRESSION_FACTOR = 8


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with one or a few rows per key: inner, left, semi or anti.

    A small table is broadcast to avoid shuffling ``df``. Larger tables fall back to
    ``salted_join``.
    """
    table, is_broadcastable = _check_broadcastable(table)
    if is_broadcastable:
        return _join(df, broadcast(table), _as_list(on), how, condition)
    return salted_join(df, table, on, how, condition, key_counts)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a single shuffle join, salting hot keys (such as London) to spread them across tasks.

    Each hot key gets salt values in proportion to its row count, and its rows in ``table`` are
    replicated for each salt. Adaptive query execution splits any partition that is still too large.
    Pass ``key_counts``, the join keys of ``df`` with a ``count``, to skip scanning it for hot keys.
    """
    join_keys = _as_list(on)
    if key_counts is None:
        key_counts = df.select(*join_keys, lit(1).alias("count"))
    salt_counts = _compute_salt_counts(key_counts, join_keys)
    if not salt_counts:
        return _join(df, table, join_keys, how, condition)
    key_hash = xxhash64(*join_keys)
    salt_count_map = expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in salt_counts.items())})"
    )
    num_salts = when(key_hash.isin(*salt_counts), salt_count_map[key_hash]).otherwise(1)
    # Derive the salt from the row's contents so that it is deterministic across task retries.
    salted_df = df.withColumn("_salt", pmod(F.hash("*"), num_salts))
    replicated_table = table.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return _join(
        salted_df, replicated_table, [*join_keys, "_salt"], how, condition
    ).drop("_salt")


def is_surely_small(table: DataFrame) -> bool:
    """Return whether Spark's size estimate alone guarantees a broadcast in ``lookup_join``."""
    return estimate_size_bytes(table) * _COMPRESSION_FACTOR <= _get_broadcast_limit(
        table
    )


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _get_broadcast_limit(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )


def _check_broadcastable(table: DataFrame) -> tuple[DataFrame, bool]:
    """Return the table and whether it is small enough to broadcast.

    If the size estimate is inconclusive, the table is materialised and measured.
    """
    if is_surely_small(table):
        return table, True
    table = materialise(table)
    size_bytes = table.select(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return table, (size_bytes or 0) <= _get_broadcast_limit(table)


def _compute_salt_counts(key_counts: DataFrame, join_keys: list[str]) -> dict[int, int]:
    """Map each hot key's hash to its number of salt values.

    Hashing avoids special handling for null and composite keys.
    """
    hashed_keys = key_counts.select(xxhash64(*join_keys).alias("hash"), "count")
    hash_counts = hashed_keys.rollup("hash").agg(F.sum("count").alias("size"))
    top_counts = dict(
        hash_counts.orderBy(desc("size")).limit(HOT_KEY_BOUND + 1).collect()
    )
    total_rows = top_counts.pop(None, 0)
    num_partitions = int(
        key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Several salts may hash to the same partition, so limit each to 1/8 of an average partition.
    salt_counts = {
        key: math.ceil(8 * num_partitions * row_count / total_rows)
        for key, row_count in top_counts.items()
    }
    return {key: count for key, count in salt_counts.items() if count > 1}


def _join(
    df: DataFrame,
    table: DataFrame,
    join_keys: list[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return df.join(table, join_keys, how)
    key_aliases = {key: f"_{key}" for key in join_keys}
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    joined = df.join(
        table.withColumnsRenamed(key_aliases), [*key_conditions, condition], how
    )
    return joined.drop(*key_aliases.values())
