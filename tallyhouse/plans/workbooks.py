"""Queries over the landed workbooks in ``workbook_files``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.jobs.conversion import convert_workbooks, extract_cells
from tallyhouse.jobs.end_to_end import build_from_workbooks
from tallyhouse.model import WORKBOOK_FILES
from tallyhouse.operators.intake import convert, find_duplicate_files
from tallyhouse.plans.workspace import Workspace
from tallyhouse.sources.files import rebalance_files, unescape_path
from tallyhouse.sources.tables import DataFolder


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all non-empty cells from readable workbooks, with their sheet and position."""
    workspace = Workspace(spark, data_dir, "workbook_cells")
    return extract_cells(workspace.store, workspace.read(WORKBOOK_FILES))


def workbook_intake_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's conversion status, any failure reason and any file it duplicates."""
    files_df = DataFolder(spark, data_dir).read(WORKBOOK_FILES)
    statuses_df = convert(rebalance_files(files_df, "file_path")).statuses()
    return statuses_df.join(find_duplicate_files(files_df), "file_path", "left")


def workbook_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the workbooks to a landing folder, publish each as CSV and return the records."""
    workspace = Workspace(spark, data_dir, "workbook_to_csv")
    landing_dir = workspace.unpack(WORKBOOK_FILES, "landing")
    records_df = convert_workbooks(
        spark, landing_dir, workspace.folder("exchange")
    ).records()
    return records_df.select(
        unescape_path("file_path").alias("file_path"),
        "icd_code",
        "icd_description",
        "sex",
        "region_label",
        col("raw_value").alias("registration_totals"),
        "report_date",
    )


def workbooks_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process workbooks through CSV, staging and a new warehouse into the three standard reports."""
    workspace = Workspace(spark, data_dir, "workbooks_to_reports")
    landing_dir = workspace.unpack(WORKBOOK_FILES, "landing")
    return build_from_workbooks(
        workspace.store, landing_dir, workspace.folder("exchange")
    )
