"""Find connected components of any size or diameter in a document graph.

Each task contracts its own edges locally. Components that span partitions are merged with the
alternating star contraction of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.operators.joins import salted_join
from tallyhouse.sources.scratch import ScratchSpace

EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(
    edges: DataFrame, scratch: ScratchSpace, edges_per_task: int = 2**20
) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, returned as ``parent``.

    Input edges must point from a ``node`` to a smaller ``parent``. The smallest node of a component
    has no output row. A task holds about ``edges_per_task`` edges in memory at a time.
    """
    collapse_fn = functools.partial(_collapse_partition, limit=edges_per_task)

    def contract_locally(df: DataFrame) -> DataFrame:
        stored_df = scratch.table(df)
        num_partitions = max(math.ceil(stored_df.count() / edges_per_task), 1)
        return scratch.table(
            stored_df.coalesce(num_partitions).mapInArrow(collapse_fn, EDGE_SCHEMA)
        )

    edges = contract_locally(edges)
    while not _has_converged(edges):
        edges = contract_locally(_small_star(contract_locally(_large_star(edges))))
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(expr("min(parent) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's smallest parent."""
    min_parents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(edges, min_parents, "parent", "left")
    return joined.selectExpr("node", "nvl(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that one."""
    joined = salted_join(edges, _get_min_parents(edges), "node")
    new_edges = joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
    return new_edges.distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has multiple parent edges or is both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_child) AND count(*) > 1 AS is_loose")
    )
    return nodes.filter("is_loose").isEmpty()


def _collapse_partition(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(np.column_stack([batch["node"], batch["parent"]]))
        if sum(map(len, buffer)) >= limit:
            yield _collapse_edges(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield _collapse_edges(np.concatenate(buffer))


def _collapse_edges(node_pairs: np.ndarray) -> pa.RecordBatch:
    nodes, edges = np.unique(node_pairs.ravel(), return_inverse=True)
    edges = edges.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
    is_child = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots][is_child]})
