"""Queries that audit or correct the loaded warehouse. Corrections run on an isolated copy."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import corrections
from tallyhouse.jobs.warehouse import read_dimension_tables, read_dimension_versions
from tallyhouse.model import DIM_REGION, FACTS, REGION, STAGED, TYPE_2_DIMENSIONS
from tallyhouse.operators import warehouse_checks
from tallyhouse.operators.cell_totals import find_restatement_changes
from tallyhouse.operators.corrections import with_fact_counts
from tallyhouse.operators.dimensions import to_dimension_table
from tallyhouse.operators.facts import count_key_usage
from tallyhouse.plans.workspace import Workspace
from tallyhouse.sources.tables import DataFolder


def dimension_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inverted date ranges, overlaps, gaps and codes without exactly one open version."""
    versions_df = read_dimension_versions(
        DataFolder(spark, data_dir), TYPE_2_DIMENSIONS
    )
    return warehouse_checks.find_history_violations(versions_df)


def dimension_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each description or name change as a rename, a typo or a cosmetic edit."""
    versions_df = read_dimension_versions(
        DataFolder(spark, data_dir), TYPE_2_DIMENSIONS
    )
    return warehouse_checks.classify_text_changes(versions_df)


def fact_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts per date that are orphaned, duplicated or outside their version's date range."""
    source = DataFolder(spark, data_dir)
    return warehouse_checks.count_fact_violations(
        source.read(FACTS), read_dimension_tables(source)
    )


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that restated deliveries would add, remove or change on loaded dates."""
    source = DataFolder(spark, data_dir)
    return find_restatement_changes(
        source.read(STAGED), source.read(FACTS), read_dimension_tables(source)
    )


def fact_replace_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the facts for late-arriving and restated dates and return the full fact table."""
    workspace = Workspace(spark, data_dir, "fact_replace_dates")
    store = workspace.warehouse()
    corrections.reload_past_dates(store, workspace.read(STAGED))
    return store.read(FACTS)


def dim_region_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving deliveries into the region history and return their codes' versions."""
    workspace = Workspace(spark, data_dir, "dim_region_late_merge")
    store = workspace.warehouse((FACTS, DIM_REGION))
    versions_df = corrections.merge_late_members(store, workspace.read(STAGED), REGION)
    return to_dimension_table(versions_df, REGION, "is_new")


def dim_region_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the region history and its facts; return each old key with its surviving version."""
    store = Workspace(spark, data_dir, "dim_region_repair").warehouse(
        (FACTS, DIM_REGION)
    )
    mapping_df = to_dimension_table(
        corrections.repair_dimension(store, REGION), REGION, "old_key", "fact_rows"
    )
    return mapping_df.select("old_key", *DIM_REGION.columns, "fact_rows")


def delivery_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the latest load and return the remaining versions with their fact counts."""
    store = Workspace(spark, data_dir, "delivery_rollback").warehouse()
    versions_df = corrections.roll_back_latest(store)
    return with_fact_counts(
        versions_df, count_key_usage(store.read(FACTS), TYPE_2_DIMENSIONS)
    )
