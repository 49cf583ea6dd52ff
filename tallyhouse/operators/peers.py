"""Cluster regions into peer groups with a similar mix of sites."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    broadcast,
    col,
    collect_set,
    expr,
    lit,
    sort_array,
    sqrt,
    transform,
    zip_with,
)

from tallyhouse.functions.labels import extract_chapter
from tallyhouse.model import ICD, REGION
from tallyhouse.operators.reports import Star
from tallyhouse.sources.scratch import materialise


def compute_chapter_mixes(star: Star) -> DataFrame:
    """Return each region's total at the latest date, with its per-chapter shares as ``mix``."""
    chapter = extract_chapter("icd_code").alias("chapter")
    # Chapters are single characters, so the collected set is small.
    chapters = star.tables[ICD].select(sort_array(collect_set(chapter))).scalar()
    region_totals = (
        star.latest(ICD, REGION)
        .filter("cumulative_totals > 0")
        .groupBy("region_code", chapter)
        .agg(expr("sum(cumulative_totals) AS total"))
        .groupBy("region_code")
        .agg(
            expr("sum(total) AS total_incidence"),
            expr("map_from_entries(collect_list(struct(chapter, total))) AS totals"),
        )
    )
    mix_expr = "transform(chapters, c -> nvl(try_element_at(totals, c), 0) / total_incidence) AS mix"
    with_chapters = region_totals.withColumn("chapters", chapters)
    return with_chapters.selectExpr("region_code", "total_incidence", mix_expr)


def cluster_peer_groups(
    mixes: DataFrame, num_clusters: int = 5, num_restarts: int = 4
) -> DataFrame:
    """Replace ``mix`` with a k-means ``cluster`` and the ``distance`` to that cluster's mean mix.

    There are fewer than ``num_clusters`` clusters only if there are fewer distinct mixes.
    """
    mixes = materialise(mixes)
    centroids = lit(_fit_centroids(mixes, num_clusters, num_restarts)).cast(
        "array<array<double>>"
    )
    distances = transform(centroids, _distance_to)
    nearest_cluster = (array_position("distances", array_min("distances")) - 1).cast(
        "int"
    )
    assignments = mixes.withColumn("distances", distances).withColumn(
        "cluster", nearest_cluster
    )
    cluster_means = (
        assignments.selectExpr("cluster", "posexplode(mix) AS (chapter, share)")
        .groupBy("cluster", "chapter")
        .agg(expr("avg(share) AS share"))
        .groupBy("cluster")
        .agg(expr("sort_array(collect_list(struct(chapter, share))).share AS mean"))
    )
    # Safe to broadcast: there is only one row per cluster.
    return assignments.join(broadcast(cluster_means), "cluster").select(
        *(column for column in mixes.columns if column != "mix"),
        "cluster",
        _distance_to(col("mean")).alias("distance"),
    )


def _distance_to(centre: Column) -> Column:
    squared_diffs = zip_with("mix", centre, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _fit_centroids(
    mixes: DataFrame, num_clusters: int, num_restarts: int
) -> list[list[float]]:
    """Return the centroids of the best of several k-means runs, to avoid poor local optima."""
    # Deduplicate mixes into weighted points, so a common mix causes no skew and isn't picked twice.
    points = materialise(mixes.groupBy("mix").count())
    sample_points = points.take(num_clusters + 1)
    if len(sample_points) <= num_clusters:
        return sorted(point.mix for point in sample_points)
    features = points.select(array_to_vector(col("mix")).alias("features"), "count")

    def fit_model(seed: int, init_mode: str = "k-means||") -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            initMode=init_mode,
            weightCol="count",
            maxIter=100,
        )
        return kmeans.fit(features)

    with ThreadPoolExecutor(num_restarts) as pool:
        wrap_thread_target = inheritable_thread_target(mixes.sparkSession)
        futures = [
            pool.submit(wrap_thread_target(fit_model), seed)
            for seed in range(num_restarts)
        ]
    best_model = max((future.result() for future in futures), key=_score_model)
    if _score_model(best_model)[0] < num_clusters:
        # Distance-based initialisation can miss near-identical mixes; random initialisation cannot.
        best_model = max(
            (fit_model(seed, "random") for seed in range(num_restarts)),
            key=_score_model,
        )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _score_model(model: KMeansModel) -> tuple[int, float]:
    """Return the number of non-empty clusters and the negated training cost; higher is better."""
    summary = model.summary
    return sum(size > 0 for size in summary.clusterSizes), -summary.trainingCost
