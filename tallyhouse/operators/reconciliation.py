"""Reconcile each delivery's national, code range and persons totals against their components."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, isnull

from tallyhouse.functions.labels import (
    FEMALE,
    MALE,
    PERSONS,
    is_grouped_code,
    is_total_label,
)
from tallyhouse.model import DELIVERY_KEY_COLUMNS
from tallyhouse.operators.cleaning import clean_rows
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialise

_MATRIX_ROW_KEY = [*DELIVERY_KEY_COLUMNS, "icd_code", "sex"]
_CODE_RANGE_PATTERN = r"\A[A-Z][0-9]{2}-[A-Z][0-9]{2}\z"


def find_national_total_mismatches(staged_df: DataFrame) -> DataFrame:
    """Return the matrix rows whose national total differs from the sum of their regions."""
    row_totals = _aggregate_matrix_rows(staged_df.dropna(subset=["region_label"]))
    mismatches = row_totals.filter("stated_total != region_total").drop("total_cells")
    return mismatches.selectExpr("*", "stated_total - region_total AS difference")


def find_recoverable_cells(staged_df: DataFrame) -> DataFrame:
    """Return suppressed cells that can be derived from the national total, with the implied value.

    Small counts are suppressed to protect patients, which fails if a row has only one such cell:
    it equals the total minus the other cells, including unlabelled ones. Duplicate rows count once.
    """
    cells = staged_df.select(*_MATRIX_ROW_KEY, "region_label", "registration_totals")
    suppressed_cells = cells.filter(
        isnull("registration_totals") & ~is_total_label("region_label")
    )
    candidate_rows = materialise(
        suppressed_cells.groupBy(*_MATRIX_ROW_KEY)
        .agg(
            expr("min(region_label) AS withheld"),
            expr("max(region_label) AS last_withheld"),
        )
        .filter("withheld = last_withheld")
    )
    candidate_cells = lookup_join(
        cells, candidate_rows.select(*_MATRIX_ROW_KEY), _MATRIX_ROW_KEY, "left_semi"
    ).distinct()
    recoverable_rows = _aggregate_matrix_rows(candidate_cells).filter(
        "total_cells = 1 AND withheld_cells = 1 AND stated_total >= region_total"
    )
    return recoverable_rows.join(candidate_rows, _MATRIX_ROW_KEY).selectExpr(
        *_MATRIX_ROW_KEY,
        "withheld AS region_label",
        "stated_total - region_total AS implied_total",
    )


def find_persons_mismatches(staged_df: DataFrame) -> DataFrame:
    """Return the cells whose ``persons`` count differs from females plus males in that delivery.

    Two columns help explain a difference: ``withheld_cells`` counts rows with a null count, and
    ``repeated_rows`` counts additional rows for any of the three sex values.
    """
    sex_by_alias = {"stated_total": PERSONS, "female_total": FEMALE, "male_total": MALE}
    flagged_df = staged_df.withColumn("is_withheld", isnull("registration_totals"))
    cleaned_df = clean_rows(flagged_df.fillna(0, "registration_totals"))
    # Few feeds report persons, so filter out the other deliveries before the shuffle.
    persons_deliveries = (
        cleaned_df.filter(col("sex") == PERSONS)
        .select(*DELIVERY_KEY_COLUMNS)
        .distinct()
    )
    known_sex_rows = cleaned_df.filter(col("sex").isin(*sex_by_alias.values()))
    comparable_rows = lookup_join(
        known_sex_rows, persons_deliveries, DELIVERY_KEY_COLUMNS, "left_semi"
    )
    total_exprs = (
        expr(
            f"sum(registration_totals) FILTER (WHERE sex = '{sex}' AND NOT is_withheld) {alias}"
        )
        for alias, sex in sex_by_alias.items()
    )
    distinct_sex_count = " + ".join(
        f"max(int(sex = '{sex}'))" for sex in sex_by_alias.values()
    )
    cell_totals = comparable_rows.groupBy(
        *DELIVERY_KEY_COLUMNS, "icd_code", "region_code"
    ).agg(
        *total_exprs,
        expr("count_if(is_withheld) AS withheld_cells"),
        expr(f"count(*) - ({distinct_sex_count}) AS repeated_rows"),
    )
    difference_expr = (
        "stated_total - nvl(female_total, 0) - nvl(male_total, 0) AS difference"
    )
    return cell_totals.selectExpr("*", difference_expr).filter(
        "difference != 0 AND nvl(female_total, male_total) IS NOT NULL"
    )


def find_code_range_mismatches(staged_df: DataFrame) -> DataFrame:
    """Return the code ranges, such as ``J00-J49``, whose count differs from the sum of their codes.

    Uses prefix sums to avoid a range join. Each range defines two boundaries in the sorted codes,
    each matrix column is summed between consecutive boundaries, and a range's total is the
    difference between the running sums at its two boundaries.
    """
    # Put the timestamp first: it distinguishes deliveries faster than their long, similar paths.
    matrix_column_key = ["arrived_at", "source_file", "sex", "region_label"]
    cells = staged_df.dropna(
        subset=["icd_code", "sex", "region_label", "registration_totals"]
    )
    range_totals = materialise(
        cells.filter(
            is_grouped_code("icd_code") & col("icd_code").rlike(_CODE_RANGE_PATTERN)
        )
        .selectExpr(
            *matrix_column_key, "icd_code", "registration_totals AS stated_total"
        )
        .distinct()
    )
    # The upper boundary is exclusive: the first string that sorts after the range's last code.
    boundaries = range_totals.selectExpr(
        "*",
        r"stack(2, left(icd_code, 3), -1, right(icd_code, 3) || '\0', 1) AS (cut, sign)",
    )
    # Codes are a letter and two digits, so there are at most 5,200 boundaries per delivery.
    distinct_boundaries = boundaries.select(*DELIVERY_KEY_COLUMNS, "cut").distinct()
    delivery_boundaries = distinct_boundaries.groupBy(*DELIVERY_KEY_COLUMNS).agg(
        expr("collect_list(cut) AS cuts")
    )
    single_code_cells = cells.filter(~is_grouped_code("icd_code")).selectExpr(
        "*", "left(icd_code, 3) AS stem"
    )
    interval_totals = (
        lookup_join(single_code_cells, delivery_boundaries, DELIVERY_KEY_COLUMNS)
        .groupBy(
            *matrix_column_key,
            expr("array_min(filter(cuts, cut -> cut > stem)) AS cut"),
        )
        .agg(expr("sum(registration_totals) AS total"), expr("count(*) AS size"))
    )
    running_window = Window.partitionBy(*matrix_column_key).orderBy(
        asc_nulls_last("cut")
    )
    weight_expr = "if(left(icd_code, 3) <= right(icd_code, 3), sign, 0)"
    return (
        interval_totals.unionByName(boundaries, allowMissingColumns=True)
        .withColumns(
            {
                "total": F.sum("total").over(running_window),
                "size": F.sum("size").over(running_window),
            }
        )
        .filter("sign IS NOT NULL")
        .groupBy(
            *DELIVERY_KEY_COLUMNS, "icd_code", "sex", "region_label", "stated_total"
        )
        .agg(
            expr(f"sum({weight_expr} * nvl(total, 0)) AS member_total"),
            expr(f"sum({weight_expr} * nvl(size, 0)) AS member_rows"),
        )
        .filter("stated_total != member_total")
    )


def _aggregate_matrix_rows(staged_df: DataFrame) -> DataFrame:
    return (
        staged_df.dropna(subset=["icd_code", "sex"])
        .withColumn("is_total", is_total_label("region_label").eqNullSafe(True))
        .groupBy(*_MATRIX_ROW_KEY)
        .agg(
            expr("sum(if(is_total, registration_totals, NULL)) AS stated_total"),
            expr("sum(if(is_total, 0, nvl(registration_totals, 0))) AS region_total"),
            expr(
                "count_if(NOT is_total AND registration_totals IS NULL) AS withheld_cells"
            ),
            expr("count_if(is_total) AS total_cells"),
        )
    )
