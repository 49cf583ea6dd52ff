"""Test top-k search against a brute-force Python reference that sorts all scores."""

import math
import operator
import random
from collections import Counter

import pytest

from tallyhouse.llm.top_k import quantise, find_top_inner_products
from tests.compare import collect_rows
from tests.llm.builders import table

SCHEMA = "vec_id bigint, embedding array<bigint>"


def reference_top_k(queries: list[tuple], candidates: list[tuple], k: int) -> Counter:
    expected = Counter()
    for query_id, query in queries:
        scores = [
            (-sum(map(operator.mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        expected.update(
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k
        )
    return expected


def search(
    spark, queries: list[tuple], candidates: list[tuple], k: int, **options
) -> Counter:
    queries_df, candidates_df = (
        table(spark, SCHEMA, rows).selectExpr("*", "1 AS id", "NULL AS score")
        for rows in (queries, candidates)
    )
    return collect_rows(
        find_top_inner_products(queries_df, candidates_df, k, **options)
    )


@pytest.mark.parametrize("largest", [1, 10**4, 2**29])
def test_matches_reference_across_score_ranges_with_duplicate_vectors(
    spark, as_if_large, largest
):
    rng = random.Random(largest)
    rows = [
        (
            vec_id,
            [
                rng.randint(-largest, largest) if vec_id % 3 else largest
                for _ in range(4)
            ],
        )
        for vec_id in range(-50, 900)
    ]
    assert search(spark, rows[::20], rows, 7) == reference_top_k(rows[::20], rows, 7)


def test_matches_reference_with_multiple_query_blocks(spark):
    rows = [(vec_id, [vec_id % 5 - 2, vec_id % 3]) for vec_id in range(30)]
    assert search(spark, rows, rows, 2, queries_per_block=12) == reference_top_k(
        rows, rows, 2
    )


def test_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, -2]), (2, [3]), (3, []), (4, [0, 0]), (5, [-1, 2, 9])]
    rows = [*valid_rows, valid_rows[0], (None, [1, 1]), (6, None), (7, [1, None])]
    assert search(spark, rows, rows, 20) == reference_top_k(
        valid_rows, [*valid_rows, valid_rows[0]], 20
    )


@pytest.mark.parametrize(("queries", "candidates"), [(0, 1), (1, 0), (1, 1)])
def test_empty_input_or_self_match_returns_no_rows(spark, queries, candidates):
    assert search(spark, [(1, [2])] * queries, [(1, [2])] * candidates, 3) == {}


def test_rejects_vectors_whose_scores_would_overflow(spark):
    with pytest.raises(ValueError, match="too long"):
        search(spark, [(1, [2**40])], [(2, [2**40])], 1)


def test_quantise_floors_scaled_values_and_maps_non_finite_to_null(spark):
    values = [0.5, -0.001, 0.0, 0.999, math.nan, math.inf, -math.inf, None]
    embeddings = table(spark, "embedding array<float>", [(values,), (None,)])
    expected = {((32, -1, 0, 63, None, None, None, None),): 1, (None,): 1}
    assert collect_rows(embeddings.select(quantise("embedding", 64))) == expected
