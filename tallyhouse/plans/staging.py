"""Queries that load, clean and validate the staging table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.jobs import staging
from tallyhouse.jobs.warehouse import read_dimension_tables
from tallyhouse.model import CSV_FILES, QUARANTINE, RECORD_FIELDS, STAGED, STAGED_LINES
from tallyhouse.operators import reconciliation, staging_checks
from tallyhouse.operators.cleaning import clean_rows
from tallyhouse.plans.workspace import Workspace
from tallyhouse.sources.files import unescape_path
from tallyhouse.sources.tables import DataFolder


def csv_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack and stage the files in ``csv_files`` and return the lines that match the schema."""
    workspace = Workspace(spark, data_dir, "csv_to_staging")
    staging.stage_exchange_folder(
        workspace.store, workspace.unpack(CSV_FILES, "exchange")
    )
    return _read_staged_lines(workspace).drop("staged_in_run")


def staging_incremental_load(
    spark: SparkSession, data_dir: str, first_run: str = "2024-04-25 00:00:00"
) -> DataFrame:
    """Stage files that landed before ``first_run``, then the rest, then rerun with no new files.

    Returns the staged lines, each with the number of the run that wrote it.
    """
    workspace = Workspace(spark, data_dir, "staging_incremental_load")
    is_before_first_run = col("modified_at") < lit(first_run).cast("timestamp_ntz")
    for batch_filter in (is_before_first_run, ~is_before_first_run):
        staging.stage_exchange_folder(
            workspace.store, workspace.unpack(CSV_FILES, "exchange", batch_filter)
        )
    staging.stage_exchange_folder(workspace.store, workspace.folder("exchange"))
    return _read_staged_lines(workspace)


def staging_clean_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view ``clean_registrations``: valid detail rows, sex normalised, region label split."""
    return staging.create_clean_view(_read_staged(spark, data_dir))


def staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and invalid rows to separate tables and return the invalid rows with reasons."""
    workspace = Workspace(spark, data_dir, "staging_quarantine")
    staging.quarantine_rows(workspace.store, workspace.read(STAGED))
    return workspace.store.read(QUARANTINE)


def staging_latest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated staging rows from the latest copy of each file."""
    workspace = Workspace(spark, data_dir, "staging_latest_arrival")
    staging.compact(workspace.store, workspace.read(STAGED))
    return workspace.store.read(staging.COMPACTED)


def staging_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, excluded, clean and duplicate rows in each delivery."""
    return staging_checks.audit_deliveries(_read_staged(spark, data_dir))


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staging column: nulls, distinct values, min/max and length violations."""
    return staging_checks.profile_columns(_read_staged(spark, data_dir))


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes with conflicting labels on the same date. A load keeps only one of the labels."""
    return staging_checks.find_text_conflicts(clean_rows(_read_staged(spark, data_dir)))


def unmatched_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged codes with no current dimension match and the volume of data affected."""
    source = DataFolder(spark, data_dir)
    return staging_checks.find_unmatched_members(
        clean_rows(source.read(STAGED)), read_dimension_tables(source)
    )


def national_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matrix rows whose England total differs from the sum of their regions."""
    return reconciliation.find_national_total_mismatches(_read_staged(spark, data_dir))


def grouped_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find code ranges whose count differs from the sum of their individual codes."""
    return reconciliation.find_code_range_mismatches(_read_staged(spark, data_dir))


def persons_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells whose persons count differs from the sum of the female and male counts."""
    return reconciliation.find_persons_mismatches(_read_staged(spark, data_dir))


def withheld_cell_disclosure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suppressed counts that can be derived from their row's England total."""
    return reconciliation.find_recoverable_cells(_read_staged(spark, data_dir))


def delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery counts and delays per feed and report date, including missing dates."""
    return staging_checks.build_feed_calendar(_read_staged(spark, data_dir))


def _read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).read(STAGED)


def _read_staged_lines(workspace: Workspace) -> DataFrame:
    lines_df = staging.read_current_lines(workspace.store, STAGED_LINES)
    source_file = unescape_path("source_file").alias("source_file")
    return lines_df.select(source_file, *RECORD_FIELDS, "staged_in_run")
