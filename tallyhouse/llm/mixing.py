"""Weighted sampling of a training mixture from a tree of domains, languages and sources.

The token budget is allocated top-down by weight. A node's shortfall is redistributed to its
siblings, and only their combined shortfall propagates up the tree. Each leaf then samples its
documents in epochs, each with its own seeded order, until it reaches its allocation.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    from_json,
    lit,
    regexp_count,
    sequence,
    to_json,
    xxhash64,
)

from tallyhouse.sources.scratch import materialise_as_table, scratch_space

# Maximum number of leaves in the tree, since one row per leaf is collected and broadcast.
MAX_LEAVES = 200_000

Path = tuple[str | None, ...]


@dataclass(frozen=True)
class MixtureConfig:
    """The columns defining the tree, top level first, and node weights relative to siblings.

    ``weights`` sets weights by column and value, and ``overrides`` sets them for individual nodes
    by path. All other nodes, including those for null values, default to a weight of 1. Each leaf
    is sampled for at most ``max_epochs`` epochs.
    """

    levels: tuple[str, ...] = ("domain", "lang", "source")
    weights: Mapping[str, Mapping[str | None, float]] = field(default_factory=dict)
    overrides: Mapping[Path, float] = field(default_factory=dict)
    max_epochs: float = 4
    seed: int = 0

    def weight(self, path: Path) -> Fraction:
        level_weights = self.weights.get(self.levels[len(path) - 1], {})
        weight = self.overrides.get(path, level_weights.get(path[-1], 1))
        if weight < 0:
            raise ValueError(f"the weight of {path} is negative")
        return Fraction(str(weight))


def mix(
    documents: DataFrame,
    config: MixtureConfig,
    token_budget: int | None = None,
    tokens: Column | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """Sample documents up to ``token_budget``, which defaults to the corpus's total token count.

    Returns one row per sampled document and epoch, with ``doc_id``, the configured level columns,
    zero-based ``epoch``, ``draw`` (the sort key within the epoch), ``n_tokens``, ``tokens_taken``
    (less than ``n_tokens`` only for a leaf's last sample) and ``leaf_budget``. Token counts come
    from ``tokens``, or default to the word count of ``text``. Texts are read once and never
    shuffled.

    Documents with no tokens are never sampled. Null is treated as a regular value in the level
    columns. Rows with the same id, or with null ids, are sampled together. Empty input returns an
    empty DataFrame.
    """
    tokens = regexp_count("text", lit(r"\S+")) if tokens is None else tokens
    path = array(*(col(level).cast("string") for level in config.levels))
    projected_df = documents.select(
        col(id_column).alias("doc_id"),
        to_json(path).alias("leaf"),
        tokens.cast("bigint").alias("n_tokens"),
    )
    with scratch_space(documents.sparkSession, "mixing") as scratch:
        token_counts = scratch.table(projected_df).filter("n_tokens > 0")
        planned_df = token_counts.join(
            broadcast(_plan_leaves(token_counts, config, token_budget)), "leaf"
        )
        cutoffs = scratch.table(_find_sampling_cutoffs(planned_df, config.seed))
        sampled_df = (
            planned_df.drop("wanted")
            .join(broadcast(cutoffs), "leaf")
            .withColumn("epoch", explode(sequence(lit(0), "last_epoch")))
            .withColumn("draw", _sampling_hash(config.seed, "epoch"))
            .filter("epoch < last_epoch OR draw <= last_draw")
        )
        level_values = from_json("leaf", "array<string>")
        level_columns = (
            level_values[i].alias(level) for i, level in enumerate(config.levels)
        )
        tokens_taken = expr(
            "if(epoch = last_epoch AND draw = last_draw, least(wanted, n_tokens), n_tokens)"
        ).alias("tokens_taken")
        return materialise_as_table(
            sampled_df.select(
                "doc_id",
                *level_columns,
                "epoch",
                "draw",
                "n_tokens",
                tokens_taken,
                "leaf_budget",
            )
        )


def allocate_token_budget(
    available_tokens: Mapping[Path, int], budget: int, config: MixtureConfig
) -> dict[Path, int]:
    """Allocate tokens to each leaf, totalling the budget or the tree's capacity if that is less."""
    capacities = {
        leaf: math.floor(tokens * Fraction(str(config.max_epochs)))
        for leaf, tokens in available_tokens.items()
        if all(config.weight(leaf[: depth + 1]) for depth in range(len(leaf)))
    }
    allocations: dict[Path, int] = {(): budget}
    for depth in range(len(config.levels)):
        capacities_by_parent: dict[Path, dict[Path, int]] = defaultdict(
            lambda: defaultdict(int)
        )
        for leaf, capacity in capacities.items():
            capacities_by_parent[leaf[:depth]][leaf[: depth + 1]] += capacity
        for parent, child_capacities in capacities_by_parent.items():
            allocations |= _allocate_among_siblings(
                allocations[parent], child_capacities, config
            )
    return {leaf: allocations.get(leaf, 0) for leaf in available_tokens}


def _allocate_among_siblings(
    budget: int, capacities: Mapping[Path, int], config: MixtureConfig
) -> dict[Path, int]:
    """Split a budget among siblings by weight, capped at each node's capacity.

    Nodes with the lowest capacity-to-weight ratio go first, so the rest absorb their shortfall.
    """
    weights = {node: config.weight(node) for node in capacities}
    remaining_weight = sum(weights.values())
    allocations = {}
    for node in sorted(
        capacities, key=lambda node: (capacities[node] / weights[node], repr(node))
    ):
        allocations[node] = min(
            capacities[node], math.ceil(budget * weights[node] / remaining_weight)
        )
        budget -= allocations[node]
        remaining_weight -= weights[node]
    return allocations


def _plan_leaves(
    token_counts: DataFrame, config: MixtureConfig, token_budget: int | None
) -> DataFrame:
    """Return each leaf's budget, last epoch and tokens needed from that epoch (``wanted``)."""
    totals = token_counts.groupBy("leaf").agg(F.sum("n_tokens"), count("*"))
    leaves = totals.orderBy("leaf").limit(MAX_LEAVES + 1).collect()
    if len(leaves) > MAX_LEAVES:
        raise ValueError(
            f"the levels {config.levels} make more than {MAX_LEAVES} leaves"
        )
    available_tokens = {tuple(json.loads(leaf)): tokens for leaf, tokens, _ in leaves}
    budget = sum(available_tokens.values()) if token_budget is None else token_budget
    plan = [
        (
            leaf,
            allocation,
            (allocation - 1) // tokens,
            (allocation - 1) % tokens + 1,
            num_rows.bit_length() // 2 + 1,
        )
        for (leaf, tokens, num_rows), allocation in zip(
            leaves, allocate_token_budget(available_tokens, budget, config).values()
        )
        if allocation > 0
    ]
    schema = (
        "leaf string, leaf_budget bigint, last_epoch int, wanted bigint, range_bits int"
    )
    return token_counts.sparkSession.createDataFrame(plan, schema)


def _sampling_hash(seed: int, epoch_column: str) -> Column:
    return xxhash64(lit(seed), epoch_column, "doc_id")


def _find_sampling_cutoffs(planned_df: DataFrame, seed: int) -> DataFrame:
    """Find each leaf's cutoff: first the hash range, then the exact hash within that range.

    This avoids sorting a whole leaf. For a leaf of n documents, each step sorts about sqrt(n) rows.
    """
    hashed_df = planned_df.withColumn(
        "last_draw", _sampling_hash(seed, "last_epoch")
    ).withColumn("draw_range", expr("shiftright(last_draw, 64 - range_bits)"))
    cutoff_ranges = broadcast(_find_budget_cutoff(hashed_df, "draw_range"))
    return _find_budget_cutoff(
        hashed_df.drop("wanted").join(cutoff_ranges, ["leaf", "draw_range"]),
        "last_draw",
    )


def _find_budget_cutoff(df: DataFrame, order_column: str) -> DataFrame:
    """Find the ``order_column`` value at which each leaf's running token total reaches ``wanted``.

    In the result, ``wanted`` is the number of tokens still needed from the rows with that value.
    """
    totals = df.groupBy("leaf", "wanted", order_column).agg(
        expr("sum(n_tokens) AS tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_column)
    ) - col("tokens")
    remaining_df = totals.withColumn("wanted", col("wanted") - preceding_tokens)
    return remaining_df.filter("wanted BETWEEN 1 AND tokens").select(
        "leaf", order_column, "wanted"
    )
