"""Near-duplicate clustering with bottom-k MinHash and exact Jaccard verification.

1. Hash the shingles with a single hash function and keep each document's k smallest values as its
   sketch. Documents with identical shingle sets are collapsed to one representative.
2. Build an inverted index on the sketch values to find overlapping sketches. A matching pair must
   share many values, so only each document's rarest values are indexed (prefix filtering). This
   keeps common passages from making every pair a candidate.
3. Choose the most typical member of each posting list as its *pivot*, and merge lists with the same
   pivot into a *candidate group*. Tasks process these in bounded blocks, filter pairs by the
   estimate from their union's sketch, verify by exact Jaccard, and return only a spanning forest.
4. If a multi-block candidate group still has several components, compare the documents outside
   its largest component against every block, so no candidate pair is missed.
"""

import functools
import itertools
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    size,
)

from tallyhouse.llm.batches import (
    add_computed_columns,
    iter_chunk_slices,
    text_or_empty,
)
from tallyhouse.llm.components import EDGE_SCHEMA, connected_components
from tallyhouse.llm.selection import deduplicate_hot_keys
from tallyhouse.llm.shingles import (
    SimilarityConfig,
    merge_similar,
    compute_shingle_sets,
)
from tallyhouse.operators.joins import salted_join
from tallyhouse.sources.scratch import ScratchSpace, materialise_as_table, scratch_space

# Each document counts as at least this many shingles, which also bounds the pairs per block.
_MIN_DOCUMENT_WEIGHT = 512


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = 2**20,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` per row, keeping each cluster's lowest id.

    Texts are not truncated. Null texts and texts without words match nothing. Duplicate rows get
    the same decision. A row with a null id never connects other rows: it takes the component of a
    document with the same shingle set, or else is kept with a null component. Empty input gives
    empty output. ``block_shingles`` bounds task memory and does not affect the result.
    """
    texts = documents.select(
        col(id_column).cast("bigint").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    with scratch_space(documents.sparkSession, "near-dedup") as scratch:
        sketches = scratch.table(_compute_sketches(texts, similarity))
        by_shingle_set = sketches.filter(
            "n_shingles > 0 AND doc_id IS NOT NULL"
        ).groupBy("fingerprint", "n_shingles", "sketch")
        unique_sets = scratch.table(
            by_shingle_set.agg(expr("min(doc_id) doc_id"), expr("count(*) count"))
        )
        candidates = _build_candidate_groups(
            _build_prefix_postings(unique_sets, similarity, scratch), scratch
        )
        deduped_texts = deduplicate_hot_keys(texts, sketches)
        components = _cluster_candidates(
            candidates, deduped_texts, similarity, block_shingles, scratch
        )

        set_components = _with_component(unique_sets, components).select(
            "fingerprint", "component"
        )
        joined = salted_join(
            sketches.drop("sketch"),
            set_components,
            "fingerprint",
            "left",
            key_counts=unique_sets,
        )
        clustered = joined.selectExpr(
            "doc_id", "n_shingles", "nvl(component, doc_id) AS component_id"
        )
        return materialise_as_table(
            clustered.selectExpr("*", "doc_id <=> component_id AS kept")
        )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(text_batch: pa.Array) -> tuple[list, list, list]:
        shingle_sets = compute_shingle_sets(text_batch, similarity.shingle_words)
        return (
            [len(shingles) for shingles in shingle_sets],
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
            [shingles[: similarity.sketch_size] for shingles in shingle_sets],
        )

    schema = "n_shingles bigint, fingerprint binary, sketch array<bigint>"
    return add_computed_columns(texts, col("text"), sketch_batch, schema).drop("text")


def _build_prefix_postings(
    sketches: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Build the inverted index, omitting each sketch's ``min_overlap - 1`` most frequent values.

    Two sketches that share ``min_overlap`` values still share the posting list of the rarest one.
    """
    postings = sketches.select("doc_id", "n_shingles", explode("sketch").alias("value"))
    value_counts = scratch.table(postings.groupBy("value").count().filter("count > 1"))
    # The table of shared values grows with the corpus, so avoid broadcasting it even when small.
    shared_values = (
        salted_join(
            postings, value_counts.hint("merge"), "value", key_counts=value_counts
        )
        .groupBy("doc_id", "n_shingles")
        .agg(
            expr("sort_array(collect_list(struct(count, value))).value AS by_rarity"),
            expr("sum(count) AS typicality"),
        )
    )
    sketch_size = least("n_shingles", lit(similarity.sketch_size))
    min_overlap = ceil(sketch_size * similarity.lowest_estimate()).cast("int")
    prefix = F.slice(
        "by_rarity", 1, greatest(size("by_rarity") - min_overlap + 1, lit(0))
    )
    weight = greatest("n_shingles", lit(_MIN_DOCUMENT_WEIGHT)).alias("weight")
    return scratch.table(
        shared_values.select(
            "doc_id", weight, "typicality", explode(prefix).alias("value")
        )
    )


def _build_candidate_groups(postings: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``pivot, doc_id, weight``, where documents in the same posting list share a pivot."""
    posting_stats = postings.groupBy("value").agg(
        expr("min(struct(-typicality, doc_id)).doc_id AS pivot"),
        expr("count(*) AS count"),
    )
    pivots = scratch.table(posting_stats.filter("count > 1"))
    candidates = salted_join(postings, pivots, "value", key_counts=pivots)
    return scratch.table(candidates.select("pivot", "doc_id", "weight").distinct())


def _cluster_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the connected components of near-duplicates that share a candidate group."""
    block_counts = candidates.groupBy("pivot").agg(
        ceil(F.sum("weight") / block_shingles).alias("blocks")
    )
    candidate_texts = scratch.table(
        salted_join(candidates, block_counts, "pivot").join(
            texts.hint("merge"), "doc_id"
        )
    )
    components = connected_components(
        _find_similarity_edges(_assign_blocks(candidate_texts), similarity), scratch
    )
    multi_block = candidate_texts.filter("blocks > 1")
    if multi_block.isEmpty():
        return components
    tiles = _build_block_pairs(
        _with_component(multi_block, components), block_shingles, scratch
    )
    return connected_components(
        components.union(_find_similarity_edges(tiles, similarity)), scratch
    )


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """Hash each candidate to one block and replicate the pivot to all to link matches across them."""
    blocks_expr = "if(doc_id = pivot, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
    return candidates.selectExpr("*", f"explode({blocks_expr}) AS block").selectExpr(
        "concat_ws(' ', pivot, block) AS tile",
        "false AS leads",
        "doc_id AS component",
        "text",
    )


def _build_block_pairs(
    candidates: DataFrame, block_shingles: int, scratch: ScratchSpace
) -> DataFrame:
    """Pair each block outside a candidate group's largest component with all the group's blocks."""
    component_weights = candidates.groupBy("pivot", "component").agg(
        expr("sum(weight) AS weight")
    )
    layouts = component_weights.groupBy("pivot").agg(
        expr("max(struct(weight, component)).component AS main"),
        expr(f"ceil(max(weight) / {block_shingles}) AS main_blocks"),
        expr(f"ceil((sum(weight) - max(weight)) / {block_shingles}) AS stray_blocks"),
        expr("sum(weight) AS count"),
    )
    layouts = scratch.table(layouts.filter("stray_blocks > 0"))
    block_pairs = salted_join(
        candidates, layouts, "pivot", key_counts=layouts
    ).selectExpr(
        "pivot",
        "component",
        "text",
        """if(component = main, stray_blocks + pmod(xxhash64(doc_id), main_blocks),
              pmod(xxhash64(doc_id), stray_blocks)) AS own""",
        "explode(sequence(0, stray_blocks + if(component = main, 0, main_blocks) - 1)) AS other",
    )
    tile_expr = "concat_ws(' ', pivot, least(own, other), greatest(own, other)) AS tile"
    return block_pairs.selectExpr(
        tile_expr, "own < other AS leads", "component", "text"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("parent", "doc_id")).drop("parent")


def _find_similarity_edges(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find edges between components per tile: one block, or two with ``leads`` marking the first."""
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", desc("leads"), "component"
    )
    return sorted_tiles.mapInArrow(
        functools.partial(_compare_tiles, similarity=similarity), EDGE_SCHEMA
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"])
    )
    rows = itertools.chain.from_iterable(
        zip(
            *(chunk[name].to_pylist() for name in ("tile", "leads", "component")),
            compute_shingle_sets(chunk["text"], similarity.shingle_words),
        )
        for chunk in chunks
    )
    tiles = (tile for _, tile in itertools.groupby(rows, itemgetter(0)))
    edges = itertools.chain.from_iterable(
        _find_tile_edges(tile, similarity) for tile in tiles
    )
    while edge_batch := list(itertools.islice(edges, 10_000)):
        yield pa.record_batch(list(zip(*edge_batch)), names=["node", "parent"])


def _find_tile_edges(
    rows: Iterator[tuple], similarity: SimilarityConfig
) -> list[tuple[int, int]]:
    # Deduplicate rows, since block sizing counts each document only once.
    shingle_sets = {
        (leads, label, shingles.tobytes()): shingles
        for _, leads, label, shingles in rows
    }
    leads, labels, _ = zip(*shingle_sets)
    merged_labels = merge_similar(
        list(shingle_sets.values()), np.array(labels), similarity, leaders=sum(leads)
    )
    return sorted(
        {(old, new) for old, new in zip(labels, merged_labels.tolist()) if old != new}
    )
