"""Data quality checks for content that fixed-layout sheet parsing drops or may misread."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    exists,
    expr,
    lag,
    lead,
    size,
    transform,
    when,
)

from tallyhouse.functions.cells import first_position, has_content, has_marker
from tallyhouse.functions.parsing import (
    WORKBOOK_SUFFIX,
    feed_from_path,
    report_date_from_path,
)
from tallyhouse.functions.text import join_stripped, strip_white_space
from tallyhouse.model import SHEET_KEY_COLUMNS, STANDARD_LAYOUT, SheetLayout
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sheets import get_rows_below_headers, explode_headers
from tallyhouse.sources.scratch import materialise


def count_markers(records: DataFrame) -> DataFrame:
    """Count unparseable cell values by pattern, e.g. ``<5`` and ``<10`` both map to ``<9``."""
    marker = expr("regexp_replace(trim(nvl(raw_value, '')), '[0-9]+', '9') AS marker")
    return (
        records.filter("registration_totals IS NULL")
        .groupBy(marker)
        .agg(
            expr("count(*) AS cell_count"),
            expr("count(DISTINCT file_path) AS file_count"),
            expr("min(raw_value) AS example"),
        )
    )


def extract_footnotes(
    grid: DataFrame, outlines: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return each sheet's footer as one string. ``numeric_rows`` flags possibly dropped data."""
    markers = outlines.select("file_path", "marker_row")
    rows = lookup_join(get_rows_below_headers(grid, layout), markers, "file_path")
    footer = rows.filter("row_idx >= marker_row")
    has_number = exists(
        "cells", lambda cell: strip_white_space(cell).rlike(r"\A[0-9]+\z")
    )
    lines = footer.withColumns(
        {"line": join_stripped("cells"), "has_figure": has_number}
    )
    sorted_lines = expr("sort_array(collect_list(struct(row_idx, line))).line")
    return (
        lines.filter("line != ''")
        .groupBy("file_path", "marker_row")
        .agg(
            array_join(sorted_lines, "\n").alias("notes"),
            expr("count(*) AS line_count"),
            expr("count_if(has_figure) AS numeric_rows"),
        )
    )


def locate_tables(grid: DataFrame, layout: SheetLayout = STANDARD_LAYOUT) -> DataFrame:
    """Find the first ID header in each sheet and its row offset from the expected layout."""
    anchor = next(iter(layout.id_headers.values()))
    anchor_col = first_position(transform("cells", strip_white_space), anchor)
    # Materialise the flags so that the three passes below do not rescan the cells.
    row_flags = materialise(
        grid.select(
            *SHEET_KEY_COLUMNS,
            "row_idx",
            size("cells").alias("width"),
            when(has_marker("cells", anchor), anchor_col).alias("anchor_col"),
            has_marker("cells", layout.footer_marker).alias("is_marker"),
            has_content("cells").alias("is_filled"),
        )
    )
    anchor_row = "if(anchor_col IS NOT NULL, row_idx, NULL)"
    sheets = row_flags.groupBy(*SHEET_KEY_COLUMNS).agg(
        expr(f"min({anchor_row}) AS header_row"),
        expr(f"min_by(anchor_col, {anchor_row}) AS code_col"),
        expr("max(width) AS column_count"),
    )
    below_header = lookup_join(
        row_flags, sheets.select(*SHEET_KEY_COLUMNS, "header_row"), SHEET_KEY_COLUMNS
    ).filter("row_idx > header_row")
    end_rows = (
        below_header.filter("is_marker")
        .groupBy(*SHEET_KEY_COLUMNS)
        .agg(expr("min(row_idx) AS end_row"))
    )
    row_counts = (
        lookup_join(
            below_header.filter("is_filled"), end_rows, SHEET_KEY_COLUMNS, "left"
        )
        .groupBy(*SHEET_KEY_COLUMNS)
        .agg(expr("count_if(end_row IS NULL OR row_idx < end_row) AS data_rows"))
    )
    return sheets.join(row_counts, SHEET_KEY_COLUMNS, "left").selectExpr(
        *SHEET_KEY_COLUMNS,
        "header_row",
        "code_col",
        f"header_row - {layout.first_data_row - 1} AS row_shift",
        "if(header_row IS NULL, NULL, nvl(data_rows, 0)) AS data_rows",
        "column_count",
    )


def detect_header_drift(outlines: DataFrame) -> DataFrame:
    """Return the region headers that each feed added or removed since its previous report date."""
    delivery_keys = [
        feed_from_path("file_path").alias("feed"),
        report_date_from_path("file_path").alias("report_date"),
    ]
    sheets = outlines.filter(col("file_path").endswith(WORKBOOK_SUFFIX))
    feed_window = Window.partitionBy("feed").orderBy("report_date")
    calendar = (
        sheets.select(*delivery_keys)
        .filter("report_date IS NOT NULL")
        .distinct()
        .withColumn("date_before", lag("report_date").over(feed_window))
        .withColumn("date_after", lead("report_date").over(feed_window))
    )
    regions = (
        explode_headers(sheets)
        .filter("role = 'region'")
        .select(*delivery_keys, "header")
    )
    header_window = Window.partitionBy("feed", "header").orderBy("report_date")
    occurrences = (
        lookup_join(regions.distinct(), calendar, ["feed", "report_date"])
        .withColumn("seen_before", lag("report_date").over(header_window))
        .withColumn("seen_after", lead("report_date").over(header_window))
    )
    candidates = occurrences.selectExpr(
        "feed",
        "header",
        """stack(2,
            'added', date_before, report_date, seen_before <=> date_before,
            'removed', report_date, date_after, seen_after <=> date_after
        ) AS (change, previous_date, report_date, is_steady)""",
    )
    changes = candidates.filter("NOT is_steady")
    return changes.select("feed", "report_date", "header", "change", "previous_date")
