"""Queries that load the star schema. Each uses an isolated warehouse and returns what it wrote."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import is_after_date, is_in_dates
from tallyhouse.jobs import loading
from tallyhouse.jobs.end_to_end import build_from_csv
from tallyhouse.jobs.warehouse import (
    read_dimension_tables,
    read_latest_star,
    read_star,
    read_dimension_versions,
)
from tallyhouse.model import (
    CSV_FILES,
    DIMENSIONS,
    FACTS,
    GENDER,
    ICD,
    REGION,
    STAGED,
    TYPE_2_DIMENSIONS,
    Dimension,
)
from tallyhouse.operators.cleaning import clean_rows, get_first_clean_date
from tallyhouse.operators.dimensions import get_delivered_members, preview_merge
from tallyhouse.operators.facts import join_dimensions
from tallyhouse.operators.reports import build_standard_reports
from tallyhouse.operators.snapshots import get_latest_date
from tallyhouse.plans.workspace import Workspace
from tallyhouse.sources.tables import DataFolder


def dim_gender_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new sex values from the pending rows and return the full dimension."""
    return _load_dimension(spark, data_dir, GENDER)


def dim_icd_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending site descriptions into the SCD Type 2 history and return the full dimension."""
    return _load_dimension(spark, data_dir, ICD)


def dim_icd_load_case_blind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``dim_icd_load``, but changes in case or trailing spaces do not create a new version."""
    return _load_dimension(spark, data_dir, ICD, ignore_case=True)


def dim_region_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending region names into the SCD Type 2 history and return the full dimension."""
    return _load_dimension(spark, data_dir, REGION)


def dim_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both SCD Type 2 dimensions from staging alone and return their versions."""
    workspace = Workspace(spark, data_dir, "dim_history_rebuild")
    loading.rebuild_dimensions(workspace.store, workspace.read(STAGED))
    return read_dimension_versions(workspace.store, TYPE_2_DIMENSIONS)


def dim_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next daily load's effect on each site and region without writing anything."""
    source = DataFolder(spark, data_dir)
    staged_df = source.read(STAGED)
    next_date = get_first_clean_date(
        staged_df.filter(is_after_date(get_latest_date(source.read(FACTS))))
    )
    members_df = get_delivered_members(
        clean_rows(staged_df.filter(is_in_dates([next_date]))), TYPE_2_DIMENSIONS
    )
    preview_df = preview_merge(
        read_dimension_versions(source, TYPE_2_DIMENSIONS), members_df
    )
    return preview_df if next_date else preview_df.limit(0)


def fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending rows using the current surrogate keys and return the appended facts."""
    return _load_facts(spark, data_dir, ignore_case=False)


def fact_load_case_blind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``fact_load``, but code and sex lookups ignore case and trailing spaces."""
    return _load_facts(spark, data_dir, ignore_case=True)


def fact_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all staged dates using point-in-time dimension lookups and return the facts."""
    workspace = Workspace(spark, data_dir, "fact_history_load")
    store = workspace.warehouse(tuple(dimension.table for dimension in DIMENSIONS))
    loading.load_fact_history(store, workspace.read(STAGED))
    return store.read(FACTS)


def warehouse_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load dimensions and facts for the next pending date and return its facts with labels."""
    workspace = Workspace(spark, data_dir, "warehouse_daily_load")
    store = workspace.warehouse()
    loaded_date = loading.load_next_delivery(store, workspace.read(STAGED))
    facts_df = join_dimensions(
        store.read(FACTS, [loaded_date] if loaded_date else []),
        read_dimension_tables(store),
    )
    return facts_df.select(
        *FACTS.columns, *(dimension.text for dimension in DIMENSIONS)
    )


def warehouse_catch_up_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every pending date in order and return the full fact table."""
    workspace = Workspace(spark, data_dir, "warehouse_catch_up_load")
    store = workspace.warehouse()
    loading.catch_up(store, workspace.read(STAGED))
    return store.read(FACTS)


def warehouse_case_blind_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every pending date and build the three reports, ignoring case and trailing spaces."""
    workspace = Workspace(spark, data_dir, "warehouse_case_blind_run")
    store = workspace.warehouse()
    loading.catch_up(store, workspace.read(STAGED), ignore_case=True)
    return build_standard_reports(read_latest_star(store, ignore_case=True))


def csv_to_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse from ``csv_files`` and return its facts with codes and labels."""
    workspace = Workspace(spark, data_dir, "csv_to_star_schema")
    build_from_csv(workspace.store, workspace.unpack(CSV_FILES, "exchange"))
    dimension_columns = [
        "icd_code",
        "icd_description",
        "sex",
        "region_code",
        "region_name",
    ]
    return (
        read_star(workspace.store)
        .joined(*DIMENSIONS)
        .select(*FACTS.columns, *dimension_columns)
    )


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension, ignore_case: bool = False
) -> DataFrame:
    workspace = Workspace(spark, data_dir, f"{dimension.table.name}_load")
    store = workspace.warehouse((FACTS, dimension.table))
    loading.load_dimension(store, workspace.read(STAGED), dimension, ignore_case)
    return store.read(dimension.table)


def _load_facts(spark: SparkSession, data_dir: str, ignore_case: bool) -> DataFrame:
    workspace = Workspace(spark, data_dir, "fact_load")
    store = workspace.warehouse()
    return store.read(
        FACTS, loading.load_facts(store, workspace.read(STAGED), ignore_case)
    )
