"""Trend reports across report dates. Series are keyed by code, so renames do not break them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lag, trunc

from tallyhouse.functions.dates import date_array, is_in_dates
from tallyhouse.functions.labels import FEMALE
from tallyhouse.functions.validity import is_valid_on_report_date
from tallyhouse.model import GENDER, ICD, REGION
from tallyhouse.operators.ordering import rank_rows, top_k_per_group
from tallyhouse.operators.reports import LONDON, Star, sum_incidence_by
from tallyhouse.operators.snapshots import get_latest_date, list_report_dates


def compute_region_trend(star: Star) -> DataFrame:
    """Return each region's total per date and the change since that region's previous date."""
    totals = (
        _aggregate_daily(star.facts, "region_key")
        .join(star.tables[REGION], "region_key")
        .repartition("region_code")
        .groupBy("region_code", "report_date")
        .agg(
            expr("max_by(region_name, region_key) AS region_name"),
            expr("sum(total) AS total_incidence"),
        )
    )
    region_window = Window.partitionBy("region_code").orderBy("report_date")
    return totals.withColumns(
        {
            "previous_date": lag("report_date").over(region_window),
            "change": col("total_incidence")
            - lag("total_incidence").over(region_window),
        }
    )


def get_top_sites_history(
    star: Star, region: str = LONDON, sex: str = FEMALE, limit: int = 3
) -> DataFrame:
    """Return the top sites per date for one region and sex, using point-in-time dimension texts."""
    filtered = star.only(REGION, region).only(GENDER, sex)
    facts = filtered.joined(REGION, GENDER, ICD, validity=is_valid_on_report_date())
    totals = sum_incidence_by(facts, "report_date", "icd_description")
    top_sites = top_k_per_group(
        totals, ["report_date"], limit, "total_incidence", "icd_description"
    )
    return top_sites.select(
        "report_date", "position", "icd_description", "total_incidence"
    )


def compute_month_end_totals(star: Star) -> DataFrame:
    """Return site totals on each month's last report date, with the month-over-month change."""
    month_ends = list(
        {(day.year, day.month): day for day in list_report_dates(star.facts)}.values()
    )
    totals = (
        _aggregate_daily(star.facts.filter(is_in_dates(month_ends)), "icd_key")
        .join(star.tables[ICD], "icd_key")
        .filter(is_valid_on_report_date())
        .repartition("icd_code")
        .groupBy("icd_code", "report_date")
        .agg(
            expr("max_by(icd_description, icd_key) AS icd_description"),
            expr("sum(total) AS total_incidence"),
        )
        .withColumn(
            "snapshot", array_position(date_array(month_ends), col("report_date"))
        )
    )
    prev_snapshot_window = (
        Window.partitionBy("icd_code").orderBy("snapshot").rangeBetween(-1, -1)
    )
    increment = col("total_incidence") - F.max("total_incidence").over(
        prev_snapshot_window
    )
    return totals.select(
        trunc("report_date", "month").alias("month_start"),
        "icd_code",
        "report_date",
        "icd_description",
        "total_incidence",
        increment.alias("new_registrations"),
    )


def compute_forward_filled_totals(star: Star) -> DataFrame:
    """Return region totals using each cell's last known value, with a count of stale cells."""
    cell_keys = ["region_code", "icd_code", "gender_key"]
    latest_values = (
        sum_incidence_by(star.joined(ICD, REGION), *cell_keys, "report_date")
        .groupBy(*cell_keys)
        .agg(
            expr("max(report_date) AS report_date"),
            expr("max_by(total_incidence, report_date) AS total"),
        )
        .withColumn("is_stale", ~is_in_dates([get_latest_date(star.facts)]))
    )
    return latest_values.groupBy("region_code").agg(
        expr("sum(total) AS carried_total"),
        expr("count(*) AS cell_count"),
        expr("count_if(is_stale) AS stale_cells"),
        expr("sum(if(is_stale, total, 0)) AS stale_total"),
        expr("min(report_date) AS oldest_date"),
    )


def compute_rank_changes(star: Star) -> DataFrame:
    """Compare region rankings between the latest and previous report dates."""
    last_two_dates = list_report_dates(star.facts)[-2:]
    totals = (
        _aggregate_daily(star.facts.filter(is_in_dates(last_two_dates)), "region_key")
        .join(star.tables[REGION], "region_key")
        .groupBy("region_code", is_in_dates(last_two_dates[-1:]).alias("is_latest"))
        .agg(expr("sum(total) AS total"))
    )
    rankings = (
        rank_rows(totals, "total", "place", within=["is_latest"])
        .groupBy("region_code")
        .agg(
            expr("max(total) FILTER (WHERE is_latest) AS latest_total"),
            expr("max(place) FILTER (WHERE is_latest) AS latest_rank"),
            expr("max(total) FILTER (WHERE NOT is_latest) AS previous_total"),
            expr("max(place) FILTER (WHERE NOT is_latest) AS previous_rank"),
        )
    )
    return rankings.selectExpr("*", "previous_rank - latest_rank AS places_gained")


def _aggregate_daily(facts: DataFrame, key: str) -> DataFrame:
    """Pre-aggregate to one row per key and date to avoid skew in later joins and windows."""
    return facts.groupBy(key, "report_date").agg(
        expr("sum(cumulative_totals) AS total")
    )
