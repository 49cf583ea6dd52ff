"""Conversion of landed workbooks to CSV files in the exchange folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import endswith, lit

from tallyhouse.functions.parsing import WORKBOOK_SUFFIX
from tallyhouse.model import (
    REJECTED_SHEETS,
    REJECTED_WORKBOOKS,
    STANDARD_LAYOUT,
    TABLELESS_SHEETS,
    SheetLayout,
)
from tallyhouse.operators.free_layout import infer_layouts, unpivot_free_layout
from tallyhouse.operators.intake import WorkbookConversion, convert
from tallyhouse.operators.sheets import (
    find_incomplete_sheets,
    outline_sheets,
    unpivot_sheets,
)
from tallyhouse.sources.exchange import to_csv_path, truncate_csv_files, publish_csv
from tallyhouse.sources.files import list_files, distribute_file_paths, rebalance_files
from tallyhouse.sources.folder import Folder
from tallyhouse.sources.scratch import materialise
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.workbooks import (
    get_file_statuses,
    get_sheet_grid,
    unpack_workbooks,
)


def open_conversion_store(spark: SparkSession, output_folder: str) -> TableStore:
    """Open a CSV folder's metadata store in ``_intake``, a subfolder that file readers ignore."""
    return TableStore(spark, f"{output_folder}/_intake")


def convert_workbooks(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    layout: SheetLayout = STANDARD_LAYOUT,
    store: TableStore | None = None,
    pattern: str = "*",
) -> WorkbookConversion:
    """Convert each valid workbook to a CSV file with the same base name, and record rejections.

    ``pattern`` filters workbooks by name, e.g. to one date. A rerun overwrites each CSV file and
    truncates those whose workbook is now rejected. Rejections go to the ``rejected_workbooks``
    table in ``store``, which defaults to ``open_conversion_store`` on the output folder. Entries
    for workbooks outside this run are preserved.
    """
    store = store or open_conversion_store(spark, output_folder)
    is_rerun = bool(Folder(spark, output_folder).names())
    conversion = convert(
        distribute_file_paths(spark, landing_folder, pattern), layout, landing_folder
    )
    retained_rejections = store.read(REJECTED_WORKBOOKS).join(
        conversion.files(), "file_path", "left_anti"
    )
    with store.change() as change:
        change.replace(
            REJECTED_WORKBOOKS, conversion.rejected().union(retained_rejections)
        )
        if is_rerun:
            rejected = conversion.rejected().filter(
                endswith("file_path", lit(WORKBOOK_SUFFIX))
            )
            stale = list_files(spark, output_folder).join(
                derive_csv_paths(rejected), "file_path"
            )
            truncate_csv_files(stale, output_folder)
        publish_csv(conversion.records(), output_folder, to_csv_path("file_path"))
    return conversion


def derive_csv_paths(workbooks: DataFrame) -> DataFrame:
    """Return the ``file_path`` of each workbook's CSV file."""
    return workbooks.select(to_csv_path("file_path").alias("file_path"))


def extract_cells(store: TableStore, files: DataFrame) -> DataFrame:
    """Extract non-empty cells from all sheets. Unreadable files go to ``rejected_workbooks``."""
    unpacked = materialise(unpack_workbooks(rebalance_files(files, "file_path")))
    unreadable = get_file_statuses(unpacked).filter("problem IS NOT NULL")
    with store.change() as change:
        change.replace(
            REJECTED_WORKBOOKS, unreadable.withColumnRenamed("problem", "reason")
        )
    cells = get_sheet_grid(unpacked).selectExpr(
        "file_path",
        "sheet_name",
        "row_idx",
        "posexplode(cells) AS (col_idx, cell_text)",
    )
    return cells.filter("cell_text IS NOT NULL")


def unpivot_grid(
    store: TableStore, grid: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Unpivot extracted sheets. Those that lack an id column go to ``rejected_sheets``."""
    outlines = materialise(outline_sheets(grid, layout))
    with store.change() as change:
        change.replace(REJECTED_SHEETS, find_incomplete_sheets(outlines))
        records = unpivot_sheets(grid, outlines, layout)
    return records


def unpivot_any_layout(store: TableStore, grid: DataFrame) -> DataFrame:
    """Unpivot sheets of unknown layout. Those without a table go to ``tableless_sheets``."""
    layouts = infer_layouts(grid)
    with store.change() as change:
        change.replace(TABLELESS_SHEETS, layouts.filter("reason IS NOT NULL"))
        records = unpivot_free_layout(grid, layouts)
    return records
