"""Unpivot sheets with an unknown layout by inferring it from their cell types.

Each row is encoded as a *pattern*, one character per cell, and the layout is inferred from these:

1. Rows with a number to the right of a text cell determine the column types. The id columns end at
   the last dense text column before the numeric ones, and the rest are *value columns*.
2. A row with an id and a number in a value column is a table row. The first table row is treated
   as a header of years or numeric codes if its ids do not match their column types.
3. A note starts the footer only if no table row follows it, regardless of its text. Worked examples
   do not count as table rows: they are labelled as such, or have a placeholder 1 in every column.
4. The header consists of the rows between the last title and the data.

Each step aggregates to one row per sheet and joins that back, so no task holds a whole sheet.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    expr,
    get,
    last,
    lead,
    lit,
    max_by,
    split,
    transform,
    translate,
    when,
)

from tallyhouse.functions.parsing import parse_count, report_date_from_path
from tallyhouse.functions.text import strip_white_space
from tallyhouse.model import SHEET_KEY_COLUMNS
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialise

# Sex and worked-example labels in English, French, German, Welsh and Japanese.
_SEX_LABEL_PATTERN = "(fe)?males?|persons?|(wo)?men|hommes|femmes|männlich|weiblich|dynion|menywod|[男女]性?"
_EXAMPLE_LABEL_PATTERN = (
    r"\b(example|exemple|(rechen)?beispiel|enghraifft)\b|\A(計算|記入)?例\z"
)

# Cell type codes for row patterns; the first match wins. Other text is "w", an empty cell ".".
_CELL_TYPE_PATTERNS = {
    # A year or an age band: numeric, but may also be a column header.
    "y": r"\A((19|20)[0-9]{2}|[0-9]+ ?[-–] ?[0-9]+|<[0-9]{2}|[0-9]+\+)\z",
    # Any other number, or a placeholder for one: no letters, a formula error, "n/a" or "[c]".
    "#": r"(?i)\A(\P{L}+|[-+.0-9]+e[-+]?[0-9]+|#\S+|n/?a|\[\w\])\z",
    # A site code, alone or followed by its description.
    "c": r"\A\p{Lu}[0-9]{2}\S*\z",
    "d": r"\A\p{Lu}[0-9]{2}\S*\s",
    "s": rf"(?iu)\A({_SEX_LABEL_PATTERN})\z",
    "e": rf"(?iu){_EXAMPLE_LABEL_PATTERN}",
    # A single letter, such as a chapter, and a multi-word phrase.
    "l": r"\A[A-Z]\z",
    "p": r"\s",
}
_ALL_ONES_PATTERN = r"\p{L}[^|\p{L}]*+\|1(\|1)++\z"
_ROWS_PER_BLOCK = 4096

# SQL expressions on a row's pattern. They require the sheet's inferred id columns.
_VALUE_CELL_TYPES = "substr(pattern, last_id_col + 2)"
_CELL_TYPE = "translate(substr(pattern, c.col_idx + 1, 1), 'y', '#')"
_IS_FILLED = f"{_CELL_TYPE} NOT IN ('', '.')"
_HAS_ID = f"exists(columns, c -> c.is_dense AND {_IS_FILLED})"
_HAS_LAST_ID = "substr(pattern, last_id_col + 1, 1) NOT IN ('', '.')"
_HAS_SINGLE_CELL = "length(replace(pattern, '.')) = 1"
_HAS_NUMERIC_VALUES = f"({_HAS_ID} AND {_VALUE_CELL_TYPES} RLIKE '[#y]')"
# A row with no counts is still a table row, not a note, if it has a code or sex where expected.
_IS_TABLE_ROW = f"""({_HAS_NUMERIC_VALUES} OR {_HAS_LAST_ID}
    AND exists(columns, c -> c.kind IN ('c', 'd', 's') AND c.kind = {_CELL_TYPE}))"""
_HAS_DISTINCTIVE_IDS = "exists(columns, c -> c.kind != 'w')"
_HAS_NON_EXAMPLE_VALUES = (
    f"{_HAS_NUMERIC_VALUES} AND NOT contains(left(pattern, last_id_col + 1), 'e')"
)
_IS_REGULAR_ROW = f"""({_HAS_NON_EXAMPLE_VALUES}
    AND if({_HAS_DISTINCTIVE_IDS},
           exists(columns, c -> c.kind != 'w' AND c.kind = {_CELL_TYPE}),
           {_VALUE_CELL_TYPES} NOT RLIKE '^[^#]*y[^#]*y[^#]*$'))"""


def infer_layouts(grid: DataFrame) -> DataFrame:
    """Return one row per sheet describing its inferred layout.

    If a sheet has no table, ``reason`` is ``no_data`` or ``no_header``. Otherwise ``ids`` describes
    its id columns, the data runs from ``first_data_row`` up to but excluding ``footer_row`` (null
    if there is no footer), and ``regions`` lists the value columns that have a header.
    """
    only_ones = array_join("cells", "|").rlike(_ALL_ONES_PATTERN).alias("only_ones")
    patterns = materialise(
        grid.select(*SHEET_KEY_COLUMNS, "row_idx", _build_row_pattern(), only_ones)
    )
    extents = materialise(
        _infer_data_extents(patterns, materialise(_infer_id_columns(patterns)))
    )
    reason_expr = "CASE WHEN columns IS NULL THEN 'no_data' WHEN regions IS NULL THEN 'no_header' END"
    # Merged id columns and margin notes are both sparse, but only id columns have a header.
    is_id = "nvl(c.col_idx >= first_headed_col, c.is_dense OR c.kind = 'c')"
    return materialise(
        patterns.select(*SHEET_KEY_COLUMNS)
        .distinct()
        .join(extents, SHEET_KEY_COLUMNS, "left")
        .join(_find_footers(patterns, extents), SHEET_KEY_COLUMNS, "left")
        .join(_infer_headers(grid, extents), SHEET_KEY_COLUMNS, "left")
        .selectExpr(
            "*", f"array_min(filter(columns, c -> {is_id}).col_idx) AS first_id_col"
        )
        .selectExpr("*", "filter(columns, c -> c.col_idx >= first_id_col) AS ids")
        .withColumn("reason", expr(reason_expr))
    )


def unpivot_free_layout(grid: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Unpivot each sheet's table into one record per data row and value column with a header.

    ``row_labels`` holds all of the row's id cells, left to right, regardless of their type.
    Leading ids that span several rows are forward-filled.
    """
    layouts = (infer_layouts(grid) if layouts is None else layouts).filter(
        "reason IS NULL"
    )
    body_rows = lookup_join(grid, layouts, SHEET_KEY_COLUMNS).filter(
        "row_idx >= first_data_row AND (footer_row IS NULL OR row_idx < footer_row)"
    )
    has_all_ids = f"size(ids) > 1 AND forall(ids, c -> {_IS_FILLED})"
    data_rows = body_rows.select("*", _build_row_pattern()).filter(
        f"{_IS_TABLE_ROW} OR {has_all_ids}"
    )
    labelled_rows = data_rows.selectExpr(
        *SHEET_KEY_COLUMNS,
        "row_idx",
        "ids",
        "transform(ids, c -> get(cells, c.col_idx)) AS row_labels",
        "transform(regions, r -> (r.col_idx, r.region_label, get(cells, r.col_idx))) AS values",
    )
    max_id_columns = layouts.selectExpr("nvl(max(size(ids)), 1)").first()[0]
    description_column = "array_max(filter(ids, c -> c.kind IN ('d', 'w')))"
    return (
        _forward_fill_labels(materialise(labelled_rows), max_id_columns)
        .withColumns(
            {
                "icd_code": _get_row_label("get(filter(ids, c -> c.kind = 'c'), 0)"),
                "icd_description": _get_row_label(description_column),
                "sex": _get_row_label("get(filter(ids, c -> c.kind = 's'), 0)"),
                "report_date": report_date_from_path("file_path"),
            }
        )
        .selectExpr("*", "inline(values) AS (col_idx, region_label, raw_value)")
        .select(
            *SHEET_KEY_COLUMNS,
            "row_idx",
            "col_idx",
            "row_labels",
            "icd_code",
            "icd_description",
            "sex",
            "region_label",
            "raw_value",
            parse_count("raw_value").alias("registration_totals"),
            "report_date",
        )
    )


def _build_row_pattern() -> Column:
    def classify_cell(text: Column) -> Column:
        cell_type = when(coalesce(text, lit("")) == "", ".")
        for type_code, regex in _CELL_TYPE_PATTERNS.items():
            cell_type = cell_type.when(text.rlike(regex), type_code)
        return cell_type.otherwise("w")

    cell_types = transform(transform("cells", strip_white_space), classify_cell)
    return array_join(cell_types, "").alias("pattern")


def _get_row_label(id_column: str) -> Column:
    return expr(
        f"get(row_labels, int(array_position(ids.col_idx, {id_column}.col_idx)) - 1)"
    )


def _infer_id_columns(patterns: DataFrame) -> DataFrame:
    """Return each sheet's ``last_id_col`` and the populated ``columns`` up to and including it.

    The column structs compare by phrase count first.
    """
    cells = (
        patterns.filter("pattern RLIKE '[^.#y][.]*[#y]' AND NOT contains(pattern, 'e')")
        .withColumn("kinds", split(translate("pattern", "y", "#"), ""))
        .selectExpr(*SHEET_KEY_COLUMNS, "posexplode(kinds) AS (col_idx, kind)")
        .filter("kind != '.'")
    )
    majority_type_cases = " ".join(
        f"WHEN 2 * count_if(kind = '{t}') >= count(*) THEN '{t}'" for t in "#cdsl"
    )
    column_stats = cells.groupBy(*SHEET_KEY_COLUMNS, "col_idx").agg(
        expr("count(*) AS filled"),
        expr("count_if(kind IN ('d', 'p')) AS phrases"),
        expr(f"CASE {majority_type_cases} ELSE 'w' END AS kind"),
    )
    sheet_window, is_dense_text = (
        Window.partitionBy(*SHEET_KEY_COLUMNS),
        "is_dense AND kind != '#'",
    )

    def find_col_idx(agg_func: str, condition: str) -> Column:
        return expr(f"{agg_func}(if({condition}, col_idx, NULL))").over(sheet_window)

    return (
        column_stats.withColumn(
            "is_dense", 2 * col("filled") > F.max("filled").over(sheet_window)
        )
        .withColumn("first_word_col", find_col_idx("min", is_dense_text))
        .withColumn(
            "first_figure_col",
            find_col_idx("min", "kind = '#' AND col_idx > first_word_col"),
        )
        .withColumn(
            "last_id_col",
            find_col_idx("max", f"{is_dense_text} AND col_idx < first_figure_col"),
        )
        .filter("col_idx <= last_id_col")
        .selectExpr("*", "struct(phrases, col_idx, kind, is_dense) AS column")
        .groupBy(*SHEET_KEY_COLUMNS, "last_id_col")
        .agg(
            expr("sort_array(collect_list(struct(col_idx, column))).column AS columns")
        )
    )


def _infer_data_extents(patterns: DataFrame, id_columns: DataFrame) -> DataFrame:
    def find_first_row(condition: str, alias: str) -> Column:
        return expr(f"min(if({condition}, row_idx, NULL)) AS {alias}")

    # An all-ones row counts as the last numeric row only if every numeric row is all ones.
    last_row_sort_key = f"if({_HAS_NON_EXAMPLE_VALUES}, (NOT only_ones, row_idx), NULL)"
    rows_by_sheet = lookup_join(patterns, id_columns, SHEET_KEY_COLUMNS).groupBy(
        *SHEET_KEY_COLUMNS
    )
    boundaries = rows_by_sheet.agg(
        find_first_row(f"{_VALUE_CELL_TYPES} RLIKE '[^.]'", "first_values"),
        find_first_row(f"{_HAS_LAST_ID} AND NOT {_HAS_SINGLE_CELL}", "first_ids"),
        find_first_row(_IS_TABLE_ROW, "first_table_row"),
        find_first_row(
            f"{_IS_TABLE_ROW} AND NOT {_HAS_NUMERIC_VALUES} OR {_IS_REGULAR_ROW}",
            "first_regular",
        ),
        max_by("row_idx", expr(last_row_sort_key)).alias("last_figures"),
    )
    starts_with_header = f"""
        greatest(first_values, first_ids) >= first_table_row
        AND (nvl(first_table_row < first_regular, true)
             OR first_table_row = first_values AND NOT {_HAS_DISTINCTIVE_IDS})"""
    extents = id_columns.join(boundaries, SHEET_KEY_COLUMNS).selectExpr(
        *id_columns.columns,
        "first_regular",
        "last_figures",
        f"first_table_row + int({starts_with_header}) AS first_data_row",
    )
    return extents.filter("first_data_row <= last_figures")


def _find_footers(patterns: DataFrame, extents: DataFrame) -> DataFrame:
    trailing_rows = lookup_join(patterns, extents, SHEET_KEY_COLUMNS).filter(
        "row_idx > last_figures"
    )
    is_note = f"contains(pattern, 'e') OR pattern RLIKE '[^.]' AND NOT {_IS_TABLE_ROW}"
    note_rows = trailing_rows.filter(is_note)
    return note_rows.groupBy(*SHEET_KEY_COLUMNS).agg(expr("min(row_idx) AS footer_row"))


def _infer_headers(grid: DataFrame, extents: DataFrame) -> DataFrame:
    """Infer ``regions`` and ``first_headed_col`` from the rows between the titles and the data."""
    sheet_window = Window.partitionBy(*SHEET_KEY_COLUMNS)
    has_values = f"{_VALUE_CELL_TYPES} RLIKE '[^.]'"

    def find_row_idx(agg_func: str, condition: str) -> Column:
        row_idx = expr(f"{agg_func}(if({condition}, row_idx, NULL))").over(sheet_window)
        return coalesce(row_idx, lit(-1))

    left_margin = (
        "left(pattern, greatest(filter(columns, c -> c.is_dense)[0].col_idx, 1))"
    )
    is_title = (
        f"{_HAS_SINGLE_CELL} AND {left_margin} RLIKE '[^.]' AND row_idx < last_heading"
    )
    is_multi_column_header = (
        f"{_VALUE_CELL_TYPES} RLIKE '[^.][.]*[^.]' AND row_idx > last_title"
    )
    header_rows = (
        lookup_join(grid, extents, SHEET_KEY_COLUMNS)
        .filter("row_idx < greatest(first_data_row, first_regular)")
        .select("*", _build_row_pattern())
        .filter(f"row_idx < first_data_row OR NOT {_HAS_ID}")
        .withColumn("last_heading", find_row_idx("max", has_values))
        .withColumn("last_title", find_row_idx("max", is_title))
        .withColumn("first_wide", find_row_idx("min", is_multi_column_header))
        .withColumn("next_row", lead("row_idx").over(sheet_window.orderBy("row_idx")))
        .withColumn(
            "next_pattern", lead("pattern").over(sheet_window.orderBy("row_idx"))
        )
    )
    # A title may also be centred over the value columns, separated from the header by a blank row.
    precedes_blank_row = "next_row > row_idx + 1 OR next_pattern NOT RLIKE '[^.]'"
    is_centred_title = (
        f"row_idx < first_wide AND {_HAS_SINGLE_CELL} AND ({precedes_blank_row})"
    )
    header_cells = (
        header_rows.filter(f"row_idx > last_title AND NOT ({is_centred_title})")
        .selectExpr("*", "posexplode(cells) AS (col_idx, text)")
        .withColumn("text", strip_white_space(col("text")))
        .filter(f"text != '' AND (col_idx > last_id_col OR NOT {_HAS_SINGLE_CELL})")
    )
    label_expr = "array_join(sort_array(collect_list(struct(row_idx, text))).text, ' ') AS region_label"
    region_expr = "if(col_idx > last_id_col, struct(col_idx, region_label), NULL)"
    return (
        header_cells.groupBy(*SHEET_KEY_COLUMNS, "last_id_col", "col_idx")
        .agg(expr(label_expr))
        .groupBy(*SHEET_KEY_COLUMNS)
        .agg(
            expr(f"sort_array(collect_list({region_expr})) AS regions"),
            expr("min(if(col_idx <= last_id_col, col_idx, NULL)) AS first_headed_col"),
        )
        .filter("size(regions) > 0")
    )


def _forward_fill_labels(df: DataFrame, max_id_columns: int) -> DataFrame:
    """Forward-fill leading empty labels from the same row block, falling back to earlier blocks."""
    block_key = [*SHEET_KEY_COLUMNS, "block"]
    df = df.withColumns(
        {
            "block": expr(f"row_idx DIV {_ROWS_PER_BLOCK}"),
            "own": transform(
                "row_labels", lambda x: when(strip_white_space(x) != "", x)
            ),
        }
    )
    labels = [get("own", i) for i in range(max_id_columns)]

    def get_last_non_null_labels(window: Window) -> Column:
        return array(*(last(label, ignorenulls=True).over(window) for label in labels))

    last_label_exprs = (
        max_by(label, when(label.isNotNull(), col("row_idx"))) for label in labels
    )
    block_last_labels = df.groupBy(*block_key).agg(
        array(*last_label_exprs).alias("own")
    )
    preceding_blocks = (
        Window.partitionBy(*SHEET_KEY_COLUMNS)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fill_expr = """transform(row_labels, (label, n) ->
        if(size(array_compact(slice(own, 1, n + 1))) = 0, nvl(above[n], carried[n]), label))"""
    return (
        df.join(
            block_last_labels.select(
                *block_key, get_last_non_null_labels(preceding_blocks).alias("carried")
            ),
            block_key,
        )
        .withColumn(
            "above",
            get_last_non_null_labels(Window.partitionBy(*block_key).orderBy("row_idx")),
        )
        .withColumn("row_labels", expr(fill_expr))
    )
