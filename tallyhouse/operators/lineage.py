"""Group codes into families across revisions, each of which may change a code or its text."""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tallyhouse.operators.dimensions import MEMBER_KEY
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialise, materialise_as_table

# Pickle the mapInArrow function by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each edge points from a code to a smaller code in the same family.
_EDGE_COLUMNS = [*MEMBER_KEY, "parent"]


def find_code_families(members: DataFrame) -> DataFrame:
    """Find the connected components of codes linked, directly or transitively, by shared texts.

    Takes ``dimension, code, member_text``; returns ``dimension, code, family_code, family_size``.
    Uses the alternating star contraction of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The number of iterations is logarithmic in the length of the longest path.
    """
    code_texts = materialise(members.select(*MEMBER_KEY, "member_text").distinct())
    # Linking each code to its text's smallest code connects them without generating every pair.
    min_codes = (
        code_texts.groupBy("dimension", "member_text")
        .agg(expr("min(code) AS parent"), expr("count(*) AS codes"))
        .filter("codes > 1")
    )
    edges = _compress_paths(
        lookup_join(code_texts, min_codes, ["dimension", "member_text"])
    )
    while not _has_converged(edges):
        edges = _compress_paths(_small_star(_compress_paths(_large_star(edges))))

    families = (
        code_texts.select(*MEMBER_KEY)
        .distinct()
        .join(edges, MEMBER_KEY, "left")
        .withColumn("parent", coalesce("parent", "code"))
    )
    child_counts = edges.groupBy("dimension", "parent").agg(
        expr("count(*) AS children")
    )
    return lookup_join(
        families, child_counts, ["dimension", "parent"], "left"
    ).selectExpr(
        *MEMBER_KEY, "parent AS family_code", "nvl(children, 0) + 1 AS family_size"
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy(*MEMBER_KEY).agg(expr("min(parent) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each code's children to that code's smallest parent."""
    min_parents = _get_min_parents(edges).withColumnRenamed("code", "parent")
    joined = lookup_join(edges, min_parents, ["dimension", "parent"], "left")
    return joined.selectExpr(*MEMBER_KEY, "nvl(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each code's smallest parent, and attach its other parents to that one."""
    joined = lookup_join(edges, _get_min_parents(edges), MEMBER_KEY)
    return joined.selectExpr(
        "dimension", "if(parent = lowest, code, parent) AS code", "lowest AS parent"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no code has multiple parents or is both a parent and a child."""
    endpoints = edges.selectExpr(
        "dimension", "stack(2, code, true, parent, false) AS (code, is_child)"
    )
    nodes = endpoints.groupBy(*MEMBER_KEY).agg(
        expr("bool_or(is_child) AND count(*) > 1 AS is_loose")
    )
    return nodes.filter("is_loose").isEmpty()


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Compress paths within each Arrow batch using union-find, to reduce the iteration count."""
    distinct_edges = edges.filter("code != parent").select(*_EDGE_COLUMNS).distinct()
    compressed_edges = distinct_edges.sortWithinPartitions(
        "dimension", "parent"
    ).mapInArrow(_compress_batch_paths, "dimension string, code string, parent string")
    return materialise_as_table(compressed_edges)


def _compress_batch_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parents: dict[tuple[str, str], tuple[str, str]] = {}
        for dimension, code, parent in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            min_root, max_root = sorted(
                _root(parents, (dimension, endpoint)) for endpoint in (code, parent)
            )
            if min_root != max_root:
                parents[max_root] = min_root
        rows = [(*node, _root(parents, node)[1]) for node in parents]
        if rows:
            yield pa.record_batch(list(zip(*rows)), names=_EDGE_COLUMNS)


def _root(parents: dict, node: tuple[str, str]) -> tuple[str, str]:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
