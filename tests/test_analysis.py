"""Test estimates, peer groups and code families against exact or brute-force results."""

import bisect
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.operators.estimates import estimate_coverage, estimate_total_quantiles
from tallyhouse.operators.lineage import find_code_families
from tallyhouse.operators.peers import cluster_peer_groups
from tallyhouse.plans import analysis
from tallyhouse.plans.sql import equivalent_sql
from tests.compare import connect_duckdb, collect_rows


def assert_quantiles(row, values: list[int]) -> None:
    assert (row.fact_count, row.max_total) == (len(values), values[-1])
    for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        min_rank = bisect.bisect_left(values, estimate) + 1
        max_rank = bisect.bisect(values, estimate)
        tolerance = 0.01 * len(values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
        )


def best_reference_kmeans_cost(points: np.ndarray, k: int) -> float:
    rng, costs = np.random.default_rng(0), []

    def squared_distances(centroids) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    for _ in range(10):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            weights = squared_distances(centroids).min(axis=1)
            centroids.append(rng.choice(points, p=weights / weights.sum()))
        for _ in range(50):
            labels = squared_distances(centroids).argmin(axis=1)
            centroids = [
                points[labels == cluster].mean(axis=0) for cluster in set(labels)
            ]
        costs.append(squared_distances(centroids).min(axis=1).sum())
    return min(costs)


def assert_clustering_quality(rows: list, points: np.ndarray) -> None:
    k = min(5, len(np.unique(points, axis=0)))
    labels = np.array([row.cluster for row in rows])
    assert set(labels) == set(range(k))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(k)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.98
    assert (assigned_distances**2).sum() <= 1.5 * best_reference_kmeans_cost(
        points, k
    ) + 1e-18


def test_coverage_is_within_five_percent(spark, data_dir):
    clean = connect_duckdb(data_dir).sql(equivalent_sql("staging_clean_view"))
    rows = clean.select("report_date, icd_code, sex, region_code").fetchall()
    estimates = sorted(analysis.approx_coverage_counts(spark, data_dir).collect())
    assert [row.report_date for row in estimates] == sorted({row[0] for row in rows})
    seen_cells = set()
    for report_date, row_count, *estimated in estimates:
        cells = [row[1:] for row in rows if row[0] == report_date]
        seen_cells.update(cells)
        exact = [len({cell[2] for cell in cells}), len(set(cells)), len(seen_cells)]
        assert row_count == len(cells)
        assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    sql = """SELECT (icd_code, report_date), list_sort(list(cumulative_totals))
             FROM fact_registrations JOIN dim_icd USING (icd_key) GROUP BY ALL"""
    groups = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    for row in analysis.approx_total_quantiles(spark, data_dir).collect():
        assert_quantiles(row, groups.pop(row[:2]))
    assert not groups


def test_sketches_stay_accurate_at_high_cardinality(spark):
    size = 200_000
    df = spark.range(size).selectExpr(
        "DATE '2024-04-01' AS report_date",
        "'C50' AS icd_code",
        "string(id % 2) AS sex",
        "string(id DIV 4) AS region_code",
        f"{2**60} + (id * 7919) % {size} AS cumulative_totals",
    )
    assert estimate_coverage(df).first()[2:] == pytest.approx(
        [size / 4, size / 2, size / 2], 0.05
    )
    assert_quantiles(
        estimate_total_quantiles(df).first(), list(range(2**60, 2**60 + size))
    )


def test_region_clustering_is_comparable_to_reference_kmeans(spark, data_dir):
    facts = connect_duckdb(data_dir).sql(equivalent_sql("latest_site_facts"))
    totals = (
        facts.filter("cumulative_totals > 0")
        .select("region_code, left(icd_code, 1) AS chapter, cumulative_totals")
        .df()
        .pivot_table("cumulative_totals", "region_code", "chapter", "sum", fill_value=0)
    )
    rows = sorted(analysis.region_mix_clusters(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(totals.sum(axis=1).items())
    assert_clustering_quality(rows, totals.div(totals.sum(axis=1), axis=0).to_numpy())


@pytest.mark.parametrize(
    "shares",
    [
        [0.2] * 30 + [0.4, 0.9],
        [0.5] * 300 + [0.0, 0.1, 0.3, 0.8, 0.81, 1.0],
        [0.0, 1.0, *(0.5 + n * 1e-5 for n in (0, 1, 3, 7))],
    ],
    ids=["few mixes", "one common mix", "nearly equal mixes"],
)
def test_no_cluster_is_empty(spark, shares):
    points = np.array([[share, 1 - share] for share in shares])
    features_df = spark.createDataFrame(
        pa.table({"id": range(len(points)), "mix": points.tolist()})
    )
    assert_clustering_quality(
        sorted(cluster_peer_groups(features_df).collect()), points
    )


def test_code_families_handle_long_chains_and_hot_keys_across_partitions(
    spark, as_if_large, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    codes = [f"{number:03}" for number in range(300)]
    random.Random(0).shuffle(codes)
    chain = codes[:150]
    clique = codes[150:280]
    singletons = codes[280:]
    members = [
        ("icd", code, f"text {n + step}")
        for n, code in enumerate(chain)
        for step in (0, 1)
    ]
    members += [("icd", code, "Other") for code in clique] + [
        ("icd", code, code) for code in singletons
    ]
    members += [("region", chain[0], "Other")]

    families = [chain, clique, *([code] for code in singletons)]
    expected = [
        ("icd", code, min(family), len(family))
        for family in families
        for code in family
    ]
    result = find_code_families(
        spark.createDataFrame(members, ["dimension", "code", "member_text"])
    )
    assert collect_rows(result) == Counter(
        [*expected, ("region", chain[0], chain[0], 1)]
    )
