"""Staging and warehouse totals per cell (a combination of site, sex and region codes)."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tallyhouse.functions.dates import is_in_dates
from tallyhouse.functions.labels import extract_region_code
from tallyhouse.model import CELL_KEY_COLUMNS
from tallyhouse.operators.cleaning import clean_rows, keep_latest_arrival
from tallyhouse.operators.facts import DimensionTables, join_dimensions
from tallyhouse.operators.partitions import repartition_for_sum, with_bucket
from tallyhouse.operators.snapshots import list_report_dates
from tallyhouse.sources.scratch import materialise

_DATED_CELL_KEY_COLUMNS = ["report_date", *CELL_KEY_COLUMNS]


def compute_loaded_totals(facts: DataFrame, tables: DimensionTables) -> DataFrame:
    """Compute the ``total`` per date and cell from facts that match every dimension."""
    bucketed = with_bucket(facts, *(dimension.key for dimension in tables))
    return _sum_by_date_and_cell(
        join_dimensions(bucketed, tables), "cumulative_totals", bucketed
    )


def compute_staged_totals(
    staged: DataFrame, dates: list[date] | None = None
) -> DataFrame:
    """Compute the ``total`` per date and cell from clean rows in each file's latest delivery."""
    filtered = staged if dates is None else staged.filter(is_in_dates(dates))
    bucketed = with_bucket(
        filtered, "icd_code", "sex", extract_region_code("region_label")
    )
    latest_rows = keep_latest_arrival(clean_rows(bucketed), staged)
    return _sum_by_date_and_cell(latest_rows, "registration_totals", bucketed)


def get_latest_totals(totals: DataFrame, origin: str) -> DataFrame:
    """Return the latest total for each cell, tagged with ``origin``."""
    latest = totals.groupBy(*CELL_KEY_COLUMNS).agg(
        expr("max(report_date) AS report_date"),
        expr("max_by(total, report_date) AS current_total"),
    )
    return latest.withColumn("origin", lit(origin))


def upsert_totals(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``get_latest_totals`` output by cell, ignoring updates older than the target row."""
    existing, incoming = (
        df.selectExpr(
            *CELL_KEY_COLUMNS, f"struct(report_date, current_total, origin) AS {alias}"
        )
        for df, alias in ((target, "held"), (updates, "offered"))
    )
    latest_expr = "if(held IS NULL OR offered.report_date >= held.report_date, offered, held) AS winner"
    return (
        existing.join(incoming, CELL_KEY_COLUMNS, "full")
        .selectExpr(*CELL_KEY_COLUMNS, latest_expr)
        .select(*CELL_KEY_COLUMNS, "winner.*")
    )


def find_restatement_changes(
    staged: DataFrame, facts: DataFrame, tables: DimensionTables
) -> DataFrame:
    """Find cells whose staged and loaded totals differ, for dates present on both sides."""
    restated = materialise(compute_staged_totals(staged, list_report_dates(facts)))
    loaded = materialise(
        compute_loaded_totals(
            facts.filter(is_in_dates(list_report_dates(restated))), tables
        )
    )
    restated = restated.filter(is_in_dates(list_report_dates(loaded)))
    joined = loaded.withColumnRenamed("total", "loaded_total").join(
        restated.withColumnRenamed("total", "staged_total"),
        _DATED_CELL_KEY_COLUMNS,
        "full",
    )
    change_expr = """
        CASE WHEN loaded_total IS NULL THEN 'added'
             WHEN staged_total IS NULL THEN 'removed'
             ELSE 'changed'
        END AS change"""
    return joined.filter("loaded_total IS DISTINCT FROM staged_total").selectExpr(
        "*", change_expr
    )


def _sum_by_date_and_cell(
    df: DataFrame, value_column: str, source: DataFrame
) -> DataFrame:
    """Sum by date and cell, partitioning by cell to avoid a shuffle in ``get_latest_totals``."""
    repartitioned = repartition_for_sum(
        df, CELL_KEY_COLUMNS, _DATED_CELL_KEY_COLUMNS, value_column, source
    )
    return repartitioned.groupBy(*_DATED_CELL_KEY_COLUMNS).agg(
        F.sum(value_column).alias("total")
    )
