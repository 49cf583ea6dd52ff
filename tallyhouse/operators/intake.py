"""Convert landed workbooks to records and report the reason for each rejected workbook."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.parsing import report_date_from_path
from tallyhouse.model import STANDARD_LAYOUT, SheetLayout
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sheets import data_rows, outline_sheets, unpivot_sheets
from tallyhouse.sources.scratch import materialise
from tallyhouse.sources.workbooks import (
    get_file_statuses,
    get_sheet_grid,
    unpack_workbooks,
)


@dataclass(frozen=True)
class WorkbookConversion:
    """A set of workbooks, parsed once, with the records and statuses derived from them."""

    unpacked: DataFrame
    outlines: DataFrame
    layout: SheetLayout

    def files(self) -> DataFrame:
        """Return the ``file_path`` of every workbook, including rejected ones."""
        return get_file_statuses(self.unpacked).select("file_path")

    def records(self) -> DataFrame:
        """Return the records of all convertible workbooks, in the ``unpivot_sheets`` schema."""
        records = unpivot_sheets(
            get_sheet_grid(self.unpacked), self.outlines, self.layout
        )
        return records.filter("report_date IS NOT NULL")

    def statuses(self) -> DataFrame:
        """Return one row per workbook: ``file_path, status, report_date, record_count``."""
        sheet_shapes = self.outlines.selectExpr(
            "file_path", "marker_row", "size(regions) AS regions"
        )
        cell_counts = (
            data_rows(get_sheet_grid(self.unpacked), sheet_shapes, self.layout)
            .groupBy("file_path")
            .agg(expr("sum(regions) AS cells"))
        )
        status_expr = """
            CASE WHEN problem IS NOT NULL THEN problem
                 WHEN report_date IS NULL THEN 'bad_date'
                 WHEN missing_headers IS NULL OR size(missing_headers) > 0 THEN 'missing_header'
                 WHEN nvl(cells, 0) = 0 THEN 'no_data'
                 ELSE 'ok'
            END"""
        return (
            get_file_statuses(self.unpacked)
            .join(
                self.outlines.select("file_path", "missing_headers"),
                "file_path",
                "left",
            )
            .join(cell_counts, "file_path", "left")
            .withColumn("report_date", report_date_from_path("file_path"))
            .withColumn("status", expr(status_expr))
            .selectExpr(
                "file_path",
                "status",
                "report_date",
                "if(status = 'ok', cells, 0) AS record_count",
            )
        )

    def rejected(self) -> DataFrame:
        """Return ``file_path, reason`` for workbooks that produce no records."""
        return (
            self.statuses()
            .filter("status != 'ok'")
            .selectExpr("file_path", "status AS reason")
        )


def convert(
    files: DataFrame, layout: SheetLayout = STANDARD_LAYOUT, folder: str | None = None
) -> WorkbookConversion:
    """Parse each workbook's matrix sheet, given ``file_path, content`` or paths in ``folder``."""
    unpacked = materialise(unpack_workbooks(files, layout.sheet_name, folder))
    return WorkbookConversion(
        unpacked, materialise(outline_sheets(get_sheet_grid(unpacked), layout)), layout
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return ``file_path, copy_of`` for files with the same content as an earlier file."""
    digests = materialise(
        files.selectExpr("file_path", "modified_at", "sha2(content, 256) AS digest")
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            expr("min(struct(modified_at, file_path)).file_path AS copy_of"),
            expr("count(*) AS files"),
        )
        .filter("files > 1")
    )
    duplicates = lookup_join(digests, originals, "digest").filter(
        "file_path != copy_of"
    )
    return duplicates.select("file_path", "copy_of")
