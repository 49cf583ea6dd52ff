"""Reports and exports from the star schema."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.labels import FEMALE
from tallyhouse.jobs import exports
from tallyhouse.jobs.warehouse import read_star
from tallyhouse.model import DIMENSIONS, GENDER, ICD, REGION, STAGED, Dimension
from tallyhouse.operators import reports, trends
from tallyhouse.operators.reports import LONDON, NORTH_EAST, SOUTH_WEST, Star
from tallyhouse.plans.workspace import Workspace
from tallyhouse.sources.tables import DataFolder, read_table


def report_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total incidence per region at the latest report date, highest first."""
    return reports.region_totals(_open_star(spark, data_dir, REGION))


def report_top_sites(
    spark: SparkSession,
    data_dir: str,
    region: str = LONDON,
    sex: str = FEMALE,
    count: int = 3,
) -> DataFrame:
    """Return the top sites by incidence for one region and sex at the latest report date."""
    return reports.top_sites(
        _open_star(spark, data_dir, *DIMENSIONS), region, sex, count
    )


def report_region_gap(
    spark: SparkSession,
    data_dir: str,
    first: str = NORTH_EAST,
    second: str = SOUTH_WEST,
) -> DataFrame:
    """Compare two regions by site at the latest report date, largest difference first."""
    return reports.region_gap(_open_star(spark, data_dir, ICD, REGION), first, second)


def report_gap_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each site's North East vs. South West gap is significant given region sizes."""
    return reports.compute_gap_significance(_open_star(spark, data_dir, ICD, REGION))


def report_top_sites_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sites per region and sex at the latest report date."""
    return reports.get_top_sites_by_region(_open_star(spark, data_dir, *DIMENSIONS))


def report_region_sex_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return female, male and combined totals per region, without double-counting ``persons``."""
    return reports.compute_region_sex_split(_open_star(spark, data_dir, GENDER, REGION))


def report_site_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's highest and lowest region and the gap between them."""
    return reports.find_site_extremes(_open_star(spark, data_dir, ICD, REGION))


def report_site_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how over- or under-represented each site is in each region."""
    return reports.compute_site_concentration(_open_star(spark, data_dir, ICD, REGION))


def report_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of subtotals by region, code chapter and sex, including the grand total."""
    return reports.compute_subtotals(_open_star(spark, data_dir, *DIMENSIONS))


def report_region_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's total and change per report date, tracking regions across renames."""
    return trends.compute_region_trend(_open_star(spark, data_dir, REGION))


def report_top_sites_history(
    spark: SparkSession,
    data_dir: str,
    region: str = LONDON,
    sex: str = FEMALE,
    count: int = 3,
) -> DataFrame:
    """Return the top sites for one region and sex per report date, with point-in-time labels."""
    return trends.get_top_sites_history(
        _open_star(spark, data_dir, *DIMENSIONS), region, sex, count
    )


def report_month_end_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's monthly new cases and running total at the month's last report date."""
    return trends.compute_month_end_totals(_open_star(spark, data_dir, ICD))


def report_totals_carried_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return region totals, forward-filled so an incomplete latest delivery does not lower them."""
    return trends.compute_forward_filled_totals(
        _open_star(spark, data_dir, ICD, REGION)
    )


def report_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's latest rank and the places gained since the previous report date."""
    return trends.compute_rank_changes(_open_star(spark, data_dir, REGION))


def report_matrix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest facts as a CSV matrix with a column per named region, and return it."""
    workspace = Workspace(spark, data_dir, "report_matrix_export")
    return exports.export_matrix(read_star(workspace), workspace.folder("export"))


def star_flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return all facts as a denormalised table with historical and current labels."""
    workspace = Workspace(spark, data_dir, "star_flat_export")
    location = exports.export_flat(read_star(workspace), workspace.folder("export"))
    return read_table(spark, exports.FLAT_EXPORT, location).select(
        exports.FLAT_EXPORT.columns
    )


def current_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed one total per cell from the facts, upsert the staged rows and return the table."""
    workspace = Workspace(spark, data_dir, "current_totals_upsert")
    exports.seed_current_totals(workspace.store, read_star(workspace))
    exports.upsert_current_totals(workspace.store, workspace.read(STAGED))
    return workspace.store.read(exports.CURRENT_TOTALS)


def _open_star(spark: SparkSession, data_dir: str, *dimensions: Dimension) -> Star:
    return read_star(DataFolder(spark, data_dir), dimensions)
