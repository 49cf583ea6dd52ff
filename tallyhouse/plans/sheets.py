"""Queries over extracted sheets in ``sheet_rows`` and typed matrices in ``region_matrix``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.conversion import unpivot_any_layout, unpivot_grid
from tallyhouse.model import LAYOUT_SHEETS, SHEET_ROWS
from tallyhouse.operators import sheet_checks
from tallyhouse.operators.reshape import unpivot
from tallyhouse.operators.sheets import (
    extract_body_rows,
    explode_headers,
    outline_sheets,
    unpivot_sheets,
)
from tallyhouse.plans.workspace import Workspace
from tallyhouse.sources.scratch import materialise
from tallyhouse.sources.tables import DataFolder

MATRIX_ID_COLUMNS = ["file_path", "report_date", "icd_code", "icd_description", "sex"]


def sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each column's four header rows and classify the column as id, region or blank."""
    return explode_headers(outline_sheets(_read_grid(spark, data_dir)))


def sheet_body_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop each sheet's preamble, headers, footer, blank rows and empty first column."""
    grid_df = _read_grid(spark, data_dir)
    return extract_body_rows(grid_df, outline_sheets(grid_df))


def sheet_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot sheets into dated records with typed counts, one per data row and region column."""
    workspace = Workspace(spark, data_dir, "sheet_unpivot")
    return unpivot_grid(workspace.store, workspace.read(SHEET_ROWS))


def sheet_count_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of suppression markers and other text values in count cells."""
    grid_df = _read_grid(spark, data_dir)
    return sheet_checks.count_markers(
        unpivot_sheets(grid_df, materialise(outline_sheets(grid_df)))
    )


def sheet_footnotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the footer dropped from each sheet and how many of its rows contain numeric data."""
    grid_df = _read_grid(spark, data_dir)
    return sheet_checks.extract_footnotes(grid_df, outline_sheets(grid_df))


def sheet_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect where each sheet's table starts, to catch sheets that fixed offsets would misread."""
    return sheet_checks.locate_tables(_read_grid(spark, data_dir))


def sheet_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find region columns added or removed between a feed's consecutive report dates."""
    return sheet_checks.detect_header_drift(outline_sheets(_read_grid(spark, data_dir)))


def sheet_free_layout_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and unpivot sheet tables without relying on fixed offsets or header names.

    Reads ``sheet_rows``, plus ``layout_sheets`` if it exists in the data folder.
    """
    workspace = Workspace(spark, data_dir, "sheet_free_layout_unpivot")
    grid_df = workspace.read(SHEET_ROWS)
    if workspace.has(LAYOUT_SHEETS):
        grid_df = grid_df.union(workspace.read(LAYOUT_SHEETS))
    return unpivot_any_layout(workspace.store, grid_df)


def matrix_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot a wide matrix to long format, treating every non-id column as a region."""
    matrix_df = spark.read.parquet(DataFolder(spark, data_dir).path("region_matrix"))
    return unpivot(matrix_df, MATRIX_ID_COLUMNS)


def _read_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).read(SHEET_ROWS)
