"""End-to-end warehouse builds from files. Each stage overwrites its output and is safe to rerun."""

from pyspark.sql import DataFrame

from tallyhouse.jobs.conversion import convert_workbooks, derive_csv_paths
from tallyhouse.jobs.loading import rebuild_warehouse
from tallyhouse.jobs.staging import read_staging, stage_exchange_folder
from tallyhouse.jobs.warehouse import create_warehouse, read_latest_star
from tallyhouse.model import REJECTED_WORKBOOKS, STANDARD_LAYOUT, SheetLayout
from tallyhouse.operators.reports import build_standard_reports
from tallyhouse.sources.exchange import RECORD_END
from tallyhouse.sources.store import TableStore


def build_from_csv(store: TableStore, exchange_folder: str) -> None:
    """Create the warehouse and load it from all CSV files in the exchange folder."""
    create_warehouse(store)
    stage_exchange_folder(store, exchange_folder, anew=True)
    rebuild_warehouse(store, read_staging(store))


def build_from_workbooks(
    store: TableStore,
    landing_folder: str,
    exchange_folder: str,
    layout: SheetLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Convert, stage and load all landed workbooks, then return the three standard reports.

    Other files in the exchange folder are not staged.
    """
    create_warehouse(store)
    conversion = convert_workbooks(
        store.spark, landing_folder, exchange_folder, layout, store
    )
    accepted = conversion.files().join(
        store.read(REJECTED_WORKBOOKS), "file_path", "left_anti"
    )
    stage_exchange_folder(
        store,
        exchange_folder,
        anew=True,
        only=derive_csv_paths(accepted),
        line_end=RECORD_END,
    )
    rebuild_warehouse(store, read_staging(store))
    return build_standard_reports(read_latest_star(store))
