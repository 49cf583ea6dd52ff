"""Incremental exact deduplication for a corpus ingested in batches.

Each batch is deduplicated internally and written as an immutable *snapshot*: its distinct texts
keyed by a 64-bit digest, plus binary fuse filters over those digests. The batch's digests are then
probed against the filters of earlier snapshots. Only the candidate matches are joined to the stored
texts with the same digest and compared byte for byte.

Texts are duplicates if they are identical after collapsing each ASCII whitespace run to one space.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, regexp_replace, sha2, xxhash64

from tallyhouse.llm.batches import text_or_empty
from tallyhouse.llm.fuse_filter import FuseFilter, build_filter
from tallyhouse.operators.joins import lookup_join, salted_join
from tallyhouse.sources.scratch import ScratchSpace, materialise_as_table, scratch_space

# Target number of digests per filter, and per group of digests probed against a filter.
DIGESTS_PER_FILTER = 2**16

_TEXTS_SCHEMA = (
    "digest bigint, text string, text_sha256 string, first_id bigint, copies bigint"
)
_FILTERS_SCHEMA = (
    "shard bigint, shards bigint, seed bigint, segment_length bigint, cells binary"
)


@dataclass(frozen=True)
class Snapshot:
    """An immutable stored batch. Each filter covers digests where ``digest % shards == shard``."""

    texts: DataFrame
    filters: DataFrame


def find_exact_duplicates(
    documents: DataFrame,
    num_batches: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Flag duplicates across a corpus in ``num_batches`` id ranges, keeping the smallest id.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row. Texts are compared in
    full, and null is treated as empty. Duplicate rows are each counted and get the same decision.
    A row with a null id is kept only if all its duplicates also have null ids. Empty input returns
    an empty DataFrame.
    """
    normalised_df = _normalise_documents(documents, id_column, text_column)
    probabilities = [i / num_batches for i in range(1, num_batches)]
    quantiles = (
        normalised_df.approxQuantile("doc_id", probabilities, 0.01)
        if probabilities
        else []
    )
    bounds = sorted({min(int(quantile), 2**63 - 1) for quantile in quantiles})
    with scratch_space(documents.sparkSession, "exact-dedup") as scratch:
        snapshots, decisions, remaining_df = [], [], normalised_df
        for in_batch in [*(col("doc_id") <= bound for bound in bounds), lit(True)]:
            snapshot = _write_snapshot(
                remaining_df.filter(in_batch), scratch.new_path()
            )
            decisions.append(_resolve_duplicate_groups(snapshot, snapshots, scratch))
            snapshots.append(snapshot)
            remaining_df = normalised_df.filter(~in_batch | isnull("doc_id"))
        groups = reduce(DataFrame.union, decisions).groupBy("text_sha256", "keep_id")
        return _build_dedup_decisions(
            normalised_df, groups.agg(expr("max(group_size) AS group_size")), scratch
        )


def deduplicate_batch(
    batch: DataFrame,
    location: str,
    previous_locations: Sequence[str] = (),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write a batch snapshot to ``location`` and flag duplicates against ``previous_locations``.

    Returns the columns of ``find_exact_duplicates`` for the batch's rows, where ``group_size`` is
    the cumulative number of copies. Snapshots are never modified, so the first snapshot containing
    a text determines its ``keep_id``. The location must not already exist.
    """
    spark = batch.sparkSession
    normalised_df = _normalise_documents(batch, id_column, text_column)
    history = [open_snapshot(spark, path) for path in previous_locations]
    with scratch_space(spark, "exact-dedup") as scratch:
        return _build_dedup_decisions(
            normalised_df,
            _resolve_duplicate_groups(
                _write_snapshot(normalised_df, location), history, scratch
            ),
            scratch,
        )


def open_snapshot(spark: SparkSession, location: str) -> Snapshot:
    return Snapshot(
        spark.read.schema(_TEXTS_SCHEMA).parquet(f"{location}/texts"),
        spark.read.schema(_FILTERS_SCHEMA).parquet(f"{location}/filters"),
    )


def prefilter_digests(digests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the ``digest`` rows that may be in a snapshot, reading only its filters."""
    num_shards = snapshot.filters.agg(F.max("shards")).first()[0]
    if not num_shards:
        return digests.limit(0)
    # Salt a batch that is much larger than the snapshot, replicating each filter per salt value.
    num_salts = max(math.ceil(digests.count() / num_shards / DIGESTS_PER_FILTER), 1)
    probes = digests.selectExpr(
        "digest",
        f"pmod(digest, {num_shards}) AS shard",
        f"pmod(hash(digest), {num_salts}) AS lot",
    )
    filters = snapshot.filters.selectExpr(
        "*", f"explode(sequence(0, {num_salts - 1})) AS lot"
    )
    cogrouped = probes.groupBy("shard", "lot").cogroup(filters.groupBy("shard", "lot"))
    return cogrouped.applyInArrow(_probe_filters, "digest bigint")


def _normalise_documents(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    # The pattern skips single spaces to avoid a replacement after every word.
    text = regexp_replace(
        text_or_empty(text_column), r"[ \t-\r](?:[ \t-\r]+|(?<! ))", " "
    )
    return documents.select(
        col(id_column).cast("bigint").alias("doc_id"), text.alias("text")
    )


def _write_snapshot(df: DataFrame, location: str) -> Snapshot:
    # Partial aggregation shuffles each text once per task, regardless of how often it occurs.
    grouped = df.groupBy("text").agg(
        expr("min(doc_id) first_id"), expr("count(*) copies")
    )
    texts = grouped.withColumns(
        {"digest": xxhash64("text"), "text_sha256": sha2("text", 256)}
    )
    texts.write.parquet(f"{location}/texts")

    digests = df.sparkSession.read.schema("digest bigint").parquet(f"{location}/texts")
    num_shards = max(math.ceil(digests.count() / DIGESTS_PER_FILTER), 1)
    sharded = digests.selectExpr(
        "digest", f"pmod(digest, {num_shards}) shard", f"{num_shards}L shards"
    )
    filters = sharded.groupBy("shard").applyInArrow(_build_filter_row, _FILTERS_SCHEMA)
    filters.write.parquet(f"{location}/filters")
    return open_snapshot(df.sparkSession, location)


def _resolve_duplicate_groups(
    incoming: Snapshot, history: Sequence[Snapshot], scratch: ScratchSpace
) -> DataFrame:
    """Return ``text_sha256, keep_id, group_size`` for each distinct text in a batch."""
    occurrences = [incoming.texts.withColumn("age", lit(0))]
    for age, snapshot in enumerate(reversed(history), start=1):
        filter_hits = scratch.table(
            prefilter_digests(incoming.texts.select("digest"), snapshot)
        )
        incoming_candidates = lookup_join(
            incoming.texts, filter_hits, "digest", "left_semi"
        )
        stored_candidates = lookup_join(
            snapshot.texts, filter_hits, "digest", "left_semi"
        )
        matches = stored_candidates.join(
            incoming_candidates, ["digest", "text"], "left_semi"
        )
        occurrences.append(matches.withColumn("age", lit(age)))
    return (
        reduce(DataFrame.unionByName, occurrences)
        .groupBy("text_sha256")
        .agg(
            expr("max_by(first_id, age) AS keep_id"), expr("sum(copies) AS group_size")
        )
    )


def _build_dedup_decisions(
    df: DataFrame, groups: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    groups = scratch.table(groups)
    hashed_df = df.select("doc_id", sha2("text", 256).alias("text_sha256"))
    group_sizes = groups.withColumnRenamed("group_size", "count")
    joined_df = salted_join(
        hashed_df, groups, "text_sha256", "left", key_counts=group_sizes
    )
    return materialise_as_table(
        joined_df.selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "text_sha256",
        )
    )


def _build_filter_row(shard: pa.Table) -> pa.Table:
    fuse = build_filter(shard["digest"].to_numpy())
    row = shard.select(["shard", "shards"]).slice(0, 1).to_pylist()[0]
    row |= {
        "seed": fuse.seed,
        "segment_length": fuse.segment_length,
        "cells": fuse.cells.tobytes(),
    }
    return pa.Table.from_pylist([row])


def _probe_filters(asked: pa.Table, filters: pa.Table) -> pa.Table:
    is_candidate = np.zeros(len(asked), bool)
    for row in filters.to_pylist():
        fuse = FuseFilter(
            row["seed"], row["segment_length"], np.frombuffer(row["cells"], np.uint8)
        )
        is_candidate |= fuse.may_contain(asked["digest"].to_numpy())
    return asked.select(["digest"]).filter(is_candidate)
