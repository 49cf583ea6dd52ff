"""Table exports for consumers outside the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.model import ICD, REGION, Table
from tallyhouse.operators.cell_totals import (
    get_latest_totals,
    compute_loaded_totals,
    compute_staged_totals,
    upsert_totals,
)
from tallyhouse.operators.facts import join_dimensions, with_current_text
from tallyhouse.operators.reports import NAMED_REGIONS, Star, build_published_matrix
from tallyhouse.sources.outlet import OutputPublisher
from tallyhouse.sources.scratch import materialise
from tallyhouse.sources.store import TableStore

FLAT_EXPORT = Table(
    "flat_registrations",
    {
        "report_date": "date",
        "icd_code": "string",
        "icd_description": "string",
        "current_description": "string",
        "sex": "string",
        "region_code": "string",
        "region_name": "string",
        "current_region_name": "string",
        "cumulative_totals": "bigint",
    },
    by_date=True,
)
CURRENT_TOTALS = Table(
    "current_totals",
    {
        "icd_code": "string",
        "sex": "string",
        "region_code": "string",
        "report_date": "date",
        "current_total": "bigint",
        "origin": "string",
    },
)


def export_flat(star: Star, output_folder: str) -> str:
    """Export all facts, denormalised with both historical and current dimension attributes.

    Writes plain Parquet, partitioned by date, to the ``flat_registrations`` subfolder, replacing
    the previous export. Returns the output path.
    """
    tables = {
        **star.tables,
        ICD: with_current_text(star.tables[ICD], ICD, "current_description"),
        REGION: with_current_text(star.tables[REGION], REGION, "current_region_name"),
    }
    denormalised = join_dimensions(star.facts, tables, how="left").select(
        FLAT_EXPORT.columns
    )
    publisher = OutputPublisher(denormalised.sparkSession, output_folder)
    with publisher.draft() as temp_path:
        denormalised.write.parquet(temp_path, partitionBy="report_date")
        publisher.put(temp_path, FLAT_EXPORT.name)
    return publisher.path(FLAT_EXPORT.name)


def export_matrix(
    star: Star, output_folder: str, regions: Sequence[str] = NAMED_REGIONS
) -> DataFrame:
    """Export the latest date as CSV in the published layout, replacing the ``matrix`` subfolder."""
    matrix = materialise(build_published_matrix(star, regions))
    publisher = OutputPublisher(matrix.sparkSession, output_folder)
    with publisher.draft() as temp_path:
        matrix.write.csv(
            temp_path,
            header=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        publisher.put(temp_path, "matrix")
    return matrix


def seed_current_totals(store: TableStore, star: Star) -> None:
    """Initialise ``current_totals`` with each cell's latest loaded total."""
    totals = get_latest_totals(compute_loaded_totals(star.facts, star.tables), "loaded")
    with store.change() as change:
        change.replace(CURRENT_TOTALS, totals)


def upsert_current_totals(store: TableStore, staged: DataFrame) -> None:
    """Upsert staged deliveries into ``current_totals``. Older dates never overwrite newer ones."""
    updates = get_latest_totals(compute_staged_totals(staged), "staged")
    with store.change() as change:
        change.replace(
            CURRENT_TOTALS, upsert_totals(store.read(CURRENT_TOTALS), updates)
        )
