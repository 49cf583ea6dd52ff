"""Analytical queries: time series, approximate aggregates, code lineage and region clustering."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.warehouse import read_star, read_dimension_versions
from tallyhouse.model import ICD, STAGED, TYPE_2_DIMENSIONS
from tallyhouse.operators import estimates, peers, series
from tallyhouse.operators.cleaning import clean_rows
from tallyhouse.operators.dimensions import MEMBER_KEY, explode_members
from tallyhouse.operators.lineage import find_code_families
from tallyhouse.operators.partitions import task_count
from tallyhouse.sources.tables import DataFolder


def series_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's running totals and the increment since its previous delivery."""
    num_tasks = _get_staging_task_count(spark, data_dir)
    return series.compute_increments(
        series.get_running_totals(_read_clean_rows(spark, data_dir), num_tasks),
        num_tasks,
    )


def series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries where a running total decreased or grew far more than usual."""
    return series.find_outliers(series_increments(spark, data_dir))


def series_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each running total's daily rate and forecast it one week past its last date."""
    num_tasks = _get_staging_task_count(spark, data_dir)
    totals_df = series.get_running_totals(_read_clean_rows(spark, data_dir), num_tasks)
    return series.forecast_trend(totals_df, tasks=num_tasks)


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct region and cell counts, per report date and cumulatively."""
    return estimates.estimate_coverage(_read_clean_rows(spark, data_dir))


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of cell totals for each site and report date."""
    return estimates.estimate_total_quantiles(
        read_star(DataFolder(spark, data_dir), [ICD]).joined(ICD)
    )


def member_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group site and region codes into families: connected components linked by shared labels."""
    edge_columns = [*MEMBER_KEY, "member_text"]
    versions_df = read_dimension_versions(
        DataFolder(spark, data_dir), TYPE_2_DIMENSIONS
    )
    staged_df = explode_members(_read_clean_rows(spark, data_dir), TYPE_2_DIMENSIONS)
    return find_code_families(
        versions_df.select(*edge_columns).union(staged_df.select(*edge_columns))
    )


def region_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regions into five peer groups by site mix, for like-for-like comparisons."""
    star = read_star(DataFolder(spark, data_dir), TYPE_2_DIMENSIONS)
    return peers.cluster_peer_groups(peers.compute_chapter_mixes(star))


def _read_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rows(DataFolder(spark, data_dir).read(STAGED))


def _get_staging_task_count(spark: SparkSession, data_dir: str) -> int:
    """Derive the task count from Parquet's row count, since counting clean rows needs a scan."""
    return task_count(spark, DataFolder(spark, data_dir).read(STAGED).count())
