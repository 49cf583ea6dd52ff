"""Exact top-k search by inner product, without sorting or shuffling the scores.

Queries are sent to the candidate partitions in bounded blocks. In each pass, tasks score all their
candidates and return histograms, which are summed to narrow the range containing each query's k-th
score. Once that score is known, a final pass keeps all higher scores and breaks ties by smallest id.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from tallyhouse.sources.scratch import materialise_as_table, scratch_space

_BIN_BITS = 8
_SCORES_PER_BATCH = 2**19
_SELF_MATCH_SCORE = np.iinfo(np.int64).min
_MATCHES_SCHEMA = "slot bigint, query_id bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class _SearchState:
    """Search state for a query block. Each query's k-th score is in ``[floor, floor + 2**bits)``.

    ``wanted`` is k minus the number of the query's scores above that range.
    """

    ids: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray
    wanted: np.ndarray
    bits: int

    @property
    def finer_bits(self) -> int:
        return max(self.bits - _BIN_BITS, 0)


def quantise(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component. Non-finite components become null."""

    def quantise_component(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < math.inf, floor(value * scale))

    return transform(vector, quantise_component)


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    queries_per_block: int = 4096,
) -> DataFrame:
    """Return up to k top-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Vectors must hold integers; see ``quantise``. Ties are broken by smallest id, and candidates with
    the query's own id are excluded. Rows with a null id, vector or component are ignored. Shorter
    vectors are zero-padded. Queries are deduplicated, but duplicate candidates are each ranked.
    Raises ValueError if the scores might not fit in 62 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    with scratch_space(spark, "top-k") as scratch:
        valid_queries = scratch.table(
            _filter_valid_vectors(queries, id_column, vector_column).distinct()
        )
        valid_candidates = scratch.table(
            _filter_valid_vectors(candidates, id_column, vector_column)
        )
        (query_count, query_norm), (_, candidate_norm) = _get_count_and_max_norm(
            valid_queries
        ), _get_count_and_max_norm(valid_candidates)
        # No inner product exceeds the product of the norms; the margin covers rounding.
        bits = math.ceil(query_norm * candidate_norm * 1.001).bit_length() + 1
        if bits > 62:
            raise ValueError(
                "the vectors are too long for exact scores; use a smaller scale"
            )

        num_blocks = max(math.ceil(query_count / queries_per_block), 1)
        results_path = scratch.new_path()
        for block in range(num_blocks):
            block_queries = valid_queries.filter(
                pmod(xxhash64("id"), lit(num_blocks)) == block
            ).toArrow()
            search = _init_search(block_queries, k, bits)
            while search.bits:
                search = _refine_score_ranges(search, valid_candidates)
            ranked = _select_top_k(search, valid_candidates, k)
            ranked.write.mode("append").parquet(results_path)
        return materialise_as_table(
            spark.read.schema(ranked.schema).parquet(results_path)
        )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        col(id_column).cast("bigint").alias("id"),
        col(vector_column).cast("array<bigint>").alias("vector"),
    )
    return vectors.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _get_count_and_max_norm(df: DataFrame) -> tuple[int, float]:
    """Return the number of vectors and their maximum L2 norm."""
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    return tuple(
        df.selectExpr("count(*)", f"nvl(sqrt(max({squared_norm})), 0D)").first()
    )


def _init_search(queries: pa.Table, k: int, bits: int) -> _SearchState:
    # Floating-point multiplication is much faster, and exact while every sum fits in the mantissa.
    dtype = np.float32 if bits <= 24 else np.float64 if bits <= 53 else np.int64
    vectors = _to_matrix(queries["vector"].combine_chunks(), dtype)
    floors = np.full(len(queries), -(1 << bits - 1))
    return _SearchState(
        queries["id"].to_numpy(), vectors, floors, np.full(len(queries), k), bits
    )


def _refine_score_ranges(search: _SearchState, candidates: DataFrame) -> _SearchState:
    """Narrow each query's score range to the histogram bin that contains its k-th score."""
    compute_histograms = functools.partial(_compute_histograms, search=search)
    partial_counts = candidates.mapInArrow(
        compute_histograms, "slot bigint, bin bigint, n bigint, wanted bigint"
    )
    bins = partial_counts.groupBy("slot", "wanted", "bin").agg(expr("sum(n) AS n"))
    count_above = F.sum("n").over(
        Window.partitionBy("slot").orderBy(desc("bin"))
    ) - col("n")
    top_bins = bins.withColumn("wanted", col("wanted") - count_above).filter(
        "wanted > 0"
    )
    cutoffs = top_bins.groupBy("slot").agg(F.min("bin"), F.min("wanted")).toArrow()
    slots, lowest_bins, remaining = (column.to_numpy() for column in cutoffs.columns)
    floors = search.floors.copy()
    wanted = search.wanted.copy()
    floors[slots] += lowest_bins << search.finer_bits
    wanted[slots] = remaining
    return replace(search, floors=floors, wanted=wanted, bits=search.finer_bits)


def _select_top_k(search: _SearchState, candidates: DataFrame, k: int) -> DataFrame:
    matches = candidates.mapInArrow(
        functools.partial(_find_matches, search=search), _MATCHES_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("slot").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _to_matrix(vectors: pa.Array, dtype: type) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _compute_scores(
    batches: Iterator[pa.RecordBatch], search: _SearchState
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and score matrix (one row per query) for each chunk of candidates."""
    chunk_size = max(_SCORES_PER_BATCH // max(len(search.ids), 1), 1 << _BIN_BITS)
    for batch in batches:
        for chunk in (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        ):
            ids = chunk["id"].to_numpy()
            vectors = _to_matrix(chunk["vector"], search.vectors.dtype)
            num_dims = min(vectors.shape[1], search.vectors.shape[1])
            scores = (search.vectors[:, :num_dims] @ vectors[:, :num_dims].T).astype(
                np.int64
            )
            scores[search.ids[:, None] == ids] = _SELF_MATCH_SCORE
            yield ids, scores


def _compute_histograms(
    batches: Iterator[pa.RecordBatch], search: _SearchState
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(search.ids), 1 << _BIN_BITS), np.int64)
    floors = search.floors[:, None]
    row_offsets = np.arange(len(counts))[:, None] << _BIN_BITS
    for _, scores in _compute_scores(batches, search):
        in_range = (scores >= floors) & (scores < floors + (1 << search.bits))
        scores -= floors
        scores >>= search.finer_bits
        scores += row_offsets
        counts += np.bincount(scores[in_range], minlength=counts.size).reshape(
            counts.shape
        )
    # Prune bins below this partition's local top-k cutoff: they cannot hold the global k-th score.
    count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    slots, bins = np.nonzero((counts > 0) & (count_above < search.wanted[:, None]))
    yield pa.record_batch(
        {
            "slot": slots,
            "bin": bins,
            "n": counts[slots, bins],
            "wanted": search.wanted[slots],
        }
    )


def _find_matches(
    batches: Iterator[pa.RecordBatch], search: _SearchState
) -> Iterator[pa.RecordBatch]:
    """Yield the matches above each query's k-th score (fewer than k) and the smallest tied ids."""
    matches = np.empty((0, 3), np.int64)
    for ids, scores in _compute_scores(batches, search):
        slots, columns = np.nonzero(scores >= search.floors[:, None])
        matches = np.vstack(
            [matches, np.column_stack([slots, scores[slots, columns], ids[columns]])]
        )
        if len(matches) > _SCORES_PER_BATCH:
            matches = _drop_excess_ties(matches, search)
    slots, scores, ids = _drop_excess_ties(matches, search).T
    yield pa.record_batch(
        {"slot": slots, "query_id": search.ids[slots], "vec_id": ids, "score": scores}
    )


def _drop_excess_ties(matches: np.ndarray, search: _SearchState) -> np.ndarray:
    matches = matches[np.lexsort(matches.T[::-1])]
    slots, scores, _ = matches.T
    positions = np.arange(len(matches)) - np.searchsorted(slots, slots)
    return matches[(scores > search.floors[slots]) | (positions < search.wanted[slots])]
