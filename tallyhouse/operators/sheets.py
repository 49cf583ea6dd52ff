"""Parse human-readable spreadsheets into long-format records.

The input is a *grid*: ``file_path, sheet_name, row_idx, cells``. Rows may be unordered and empty
rows may be omitted. Each sheet is aggregated to one metadata row (its *outline*), which is joined
back to its rows, so a whole sheet never has to be collected in one partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.functions.cells import first_position, has_content, has_marker
from tallyhouse.functions.parsing import parse_count, report_date_from_path
from tallyhouse.functions.text import join_stripped
from tallyhouse.model import STANDARD_LAYOUT, SheetLayout
from tallyhouse.operators.joins import lookup_join

# SQL fragments evaluated for the ``header`` at index ``i`` of a sheet's ``headers``.
_IS_DUPLICATE_HEADER = "array_position(headers, header) <= i"
_COLUMN_ROLE = f"""
    CASE WHEN header = '' THEN 'blank'
         WHEN array_contains(id_headers, header) AND NOT {_IS_DUPLICATE_HEADER} THEN 'id'
         ELSE 'region'
    END"""
_REGION_COLUMNS = """
    filter(transform(headers, (header, col_idx) -> struct(col_idx, header)),
           (_, i) -> roles[i] = 'region' AND NOT (first_dropped AND i = 0))"""


def filter_matrix_sheets(
    grid: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the rows of the matrix sheet (``layout.sheet_name``) from each file that has one."""
    return grid.filter(col("sheet_name") == layout.sheet_name).drop("sheet_name")


def get_rows_below_headers(
    grid: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the non-blank rows after the preamble and headers, including the footer."""
    rows = filter_matrix_sheets(grid, layout).filter(
        col("row_idx") >= layout.first_data_row
    )
    return rows.filter(has_content("cells"))


def outline_sheets(grid: DataFrame, layout: SheetLayout = STANDARD_LAYOUT) -> DataFrame:
    """Return one row per sheet with the metadata needed to parse each of its rows.

    ``headers`` and ``roles`` have one entry per column, and ``width`` is the column count.
    ``marker_row`` is the first footer row, if any. ``first_dropped`` is true if no data row uses
    the first column. ``missing_headers`` lists the missing ID columns, and ``regions`` holds the
    index and header of each column to unpivot.
    """
    row_idx = col("row_idx")
    is_header = row_idx.between(layout.preamble_rows, layout.first_data_row - 1)
    is_below_header = row_idx >= layout.first_data_row
    starts_footer = is_below_header & has_marker("cells", layout.footer_marker)
    uses_first_column = (
        is_below_header & expr("get(cells, 0) IS NOT NULL") & has_content("cells")
    )
    sheets = (
        filter_matrix_sheets(grid, layout)
        .groupBy("file_path")
        .agg(
            expr("max(size(cells)) AS width"),
            sort_array(collect_list(when(is_header, struct(row_idx, "cells")))).alias(
                "top"
            ),
            F.min(when(starts_footer, row_idx)).alias("marker_row"),
            F.min(when(uses_first_column, row_idx)).alias("first_use"),
        )
    )
    header_parts = "transform(array_repeat(0, width), (_, i) -> transform(top.cells, r -> get(r, i)))"
    with_headers = sheets.select(
        "file_path",
        "width",
        transform(expr(header_parts), join_stripped).alias("headers"),
        "marker_row",
        expr("first_use IS NULL OR (first_use >= marker_row) IS TRUE").alias(
            "first_dropped"
        ),
    )
    with_roles = with_headers.withColumn(
        "id_headers", lit(list(layout.id_headers.values()))
    ).selectExpr(
        "* EXCEPT (id_headers)",
        f"transform(headers, (header, i) -> {_COLUMN_ROLE}) AS roles",
        "array_except(id_headers, headers) AS missing_headers",
    )
    return with_roles.selectExpr("*", f"{_REGION_COLUMNS} AS regions")


def explode_headers(outlines: DataFrame) -> DataFrame:
    """Return one row per sheet and column: ``file_path, col_idx, header, role, repeated``."""
    return outlines.selectExpr("*", "posexplode(headers) AS (i, header)").selectExpr(
        "file_path",
        "i AS col_idx",
        "header",
        "roles[i] AS role",
        f"header != '' AND {_IS_DUPLICATE_HEADER} AS repeated",
    )


def extract_body_rows(
    grid: DataFrame, outlines: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the data rows padded to the sheet width, dropping the first column if unused."""
    metadata = outlines.select("file_path", "marker_row", "width", "first_dropped")
    padded = "concat(cells, array_repeat(CAST(NULL AS string), width - size(cells)))"
    return data_rows(grid, metadata, layout).selectExpr(
        "file_path",
        "row_idx",
        f"slice({padded}, if(first_dropped, 2, 1), width) AS cells",
        "first_dropped",
    )


def data_rows(
    grid: DataFrame, outlines: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the non-blank rows between the headers and footer, joined to their sheet outline."""
    rows = lookup_join(get_rows_below_headers(grid, layout), outlines, "file_path")
    return rows.filter("marker_row IS NULL OR row_idx < marker_row")


def unpivot_sheets(
    grid: DataFrame, outlines: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Unpivot sheets that have all ID columns to one dated record per data row and region column.

    ``raw_value`` is the original cell text and ``registration_totals`` is the parsed count or null.
    Columns are resolved by position, so regions may vary by file and headers may be duplicated.
    """
    ids = layout.id_headers
    metadata = outlines.filter("size(missing_headers) = 0").select(
        "file_path",
        "marker_row",
        *(
            first_position("headers", header).alias(f"{name}_at")
            for name, header in ids.items()
        ),
        "regions",
        report_date_from_path("file_path").alias("report_date"),
    )
    with_ids = data_rows(grid, metadata, layout).selectExpr(
        "*", *(f"get(cells, {name}_at) AS {name}" for name in ids)
    )
    records = with_ids.selectExpr(
        "*", "inline(regions) AS (col_idx, region_label)"
    ).selectExpr("*", "get(cells, col_idx) AS raw_value")
    return records.select(
        "file_path",
        "row_idx",
        "col_idx",
        *ids,
        "region_label",
        "raw_value",
        parse_count("raw_value").alias("registration_totals"),
        "report_date",
    )


def find_incomplete_sheets(outlines: DataFrame) -> DataFrame:
    """Return the sheets that cannot be unpivoted, with their missing ID headers."""
    return outlines.filter("size(missing_headers) > 0").select(
        "file_path", "missing_headers"
    )
