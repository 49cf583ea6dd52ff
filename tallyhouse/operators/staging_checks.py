"""Data quality checks on the staging table, for review before loading the warehouse."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lag, lit, window

from tallyhouse.functions.dates import date_array
from tallyhouse.functions.parsing import feed_from_path
from tallyhouse.model import RECORD_FIELDS, STAGING_MAX_LENGTHS, TYPE_2_DIMENSIONS
from tallyhouse.operators.cleaning import CLEAN_STATUS, EXCLUDED_STATUS, with_status
from tallyhouse.operators.dimensions import (
    MEMBER_KEY,
    union_dimensions,
    get_delivered_members,
    explode_members,
)
from tallyhouse.operators.facts import DimensionTables
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.partitions import aggregate_within_files
from tallyhouse.operators.snapshots import list_report_dates
from tallyhouse.sources.scratch import materialise


def audit_deliveries(staged: DataFrame) -> DataFrame:
    """Count the total, rejected, excluded, clean and duplicate rows in each delivery."""
    row_count = expr("count(*) AS copies")
    deduplicated = with_status(
        aggregate_within_files(staged, staged.columns, row_count, small_tasks=True)
    )
    is_clean = f"status = '{CLEAN_STATUS}'"
    is_excluded = f"status = '{EXCLUDED_STATUS}'"
    return deduplicated.groupBy("source_file", "arrived_at").agg(
        expr("sum(copies) AS rows_read"),
        expr(f"sum(if({is_clean} OR {is_excluded}, 0, copies)) AS rows_rejected"),
        expr(f"sum(if({is_excluded}, copies, 0)) AS rows_excluded"),
        expr(f"sum(if({is_clean}, copies, 0)) AS rows_clean"),
        expr("sum(copies - 1) AS rows_repeated"),
        expr(f"sum(if({is_clean}, copies * registration_totals, 0)) AS clean_total"),
    )


def profile_columns(staged: DataFrame) -> DataFrame:
    """Profile the six record fields in one scan: null and distinct counts, min/max and lengths."""
    # Stack into one column per data type so that numbers and dates are not compared as strings.
    stack_rows = [
        *(f"'{column}', {column}, NULL, NULL" for column in STAGING_MAX_LENGTHS),
        "'registration_totals', NULL, registration_totals, NULL",
        "'report_date', NULL, NULL, report_date",
    ]
    values = staged.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, text, number, day)"
    )
    max_lengths = ", ".join(
        f"'{column}', {limit}" for column, limit in STAGING_MAX_LENGTHS.items()
    )
    # Add a zero-count null row per column so that all columns appear even if the table is empty.
    placeholders = staged.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(RECORD_FIELDS))).alias("column_name"), lit(0).alias("copies")
    )
    value_counts = (
        values.groupBy(*values.columns)
        .agg(expr("count(*) AS copies"))
        .unionByName(placeholders, allowMissingColumns=True)
        .withColumn("is_null", expr("text IS NULL AND number IS NULL AND day IS NULL"))
        .withColumn("allowed", expr(f"try_element_at(map({max_lengths}), column_name)"))
    )
    return value_counts.groupBy("column_name").agg(
        expr("sum(if(is_null, copies, 0)) AS null_count"),
        expr("count_if(NOT is_null) AS distinct_count"),
        expr("coalesce(min(text), string(min(number)), string(min(day))) AS min_value"),
        expr("coalesce(max(text), string(max(number)), string(max(day))) AS max_value"),
        expr("max(length(text)) AS max_length"),
        expr("sum(copies * int(nvl(length(text), 0) > allowed)) AS over_limit"),
    )


def find_text_conflicts(clean: DataFrame) -> DataFrame:
    """Find codes with conflicting texts on the same date, with their row and file counts.

    Conflicts are rare, so they are identified first and files are counted only for those keys.
    """
    keys = [*MEMBER_KEY, "report_date"]
    conflicts = materialise(
        get_delivered_members(clean, TYPE_2_DIMENSIONS)
        .groupBy(*keys)
        .agg(expr("sort_array(collect_list(member_text)) AS texts"))
        .filter("size(texts) > 1")
    )
    members = explode_members(clean, TYPE_2_DIMENSIONS)
    counts = (
        lookup_join(members, conflicts.select(*keys), keys, "left_semi")
        .groupBy(*keys)
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT source_file) AS file_count"),
        )
    )
    return conflicts.join(counts, keys)


def find_unmatched_members(clean: DataFrame, tables: DimensionTables) -> DataFrame:
    """Find codes with no open version, with the row count and total a fact load would drop."""
    delivered = (
        explode_members(clean, list(tables))
        .groupBy(*MEMBER_KEY)
        .agg(
            expr("count(*) AS row_count"),
            expr("sum(registration_totals) AS lost_total"),
            expr("min(report_date) AS first_date"),
            expr("max(report_date) AS last_date"),
        )
    )
    existing = (
        union_dimensions(tables)
        .groupBy(*MEMBER_KEY)
        .agg(expr("bool_or(end_date IS NULL) AS is_open"))
    )
    unmatched = delivered.join(existing, MEMBER_KEY, "left").filter(
        "is_open IS NOT TRUE"
    )
    return unmatched.selectExpr(
        "dimension",
        "code AS member",
        "if(is_open IS NULL, 'unknown', 'closed') AS reason",
        "row_count",
        "lost_total",
        "first_date",
        "last_date",
    )


def build_feed_calendar(staged: DataFrame) -> DataFrame:
    """Check each feed for missing, resent or out-of-order deliveries, using all feeds' dates."""
    deliveries = (
        staged.filter("report_date IS NOT NULL")
        .select("source_file", "arrived_at", "report_date")
        .distinct()
        .groupBy(
            feed_from_path("source_file").alias("feed"),
            expr("report_date AS delivered"),
        )
        .agg(expr("count(*) AS files"), expr("min(arrived_at) AS earliest"))
    )
    date_desc_window = Window.partitionBy("feed").orderBy(desc("delivered"))
    later_dates_window = date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    sequenced = deliveries.withColumns(
        {
            "next_delivered": lag("delivered").over(date_desc_window),
            "overtaken": F.min("earliest").over(later_dates_window) < col("earliest"),
            "calendar": date_array(list_report_dates(staged)),
        }
    )
    # Expand each delivery to include the dates its feed skipped before the next delivery.
    covered_dates = (
        "filter(calendar, d -> d = delivered OR (d > delivered AND d < next_delivered))"
    )
    feed_dates = sequenced.selectExpr(
        "*", f"explode({covered_dates}) AS report_date"
    ).withColumn("first_arrival", expr("if(report_date = delivered, earliest, NULL)"))
    return feed_dates.selectExpr(
        "feed",
        "report_date",
        "if(report_date = delivered, files, 0) AS arrivals",
        "first_arrival",
        "datediff(CAST(first_arrival AS date), report_date) AS lag_days",
        """CASE WHEN report_date != delivered THEN 'missing'
                WHEN overtaken THEN 'out_of_order'
                ELSE 'in_order'
           END AS status""",
    )


def count_hourly_arrivals(staged: DataFrame) -> DataFrame:
    """Count rows, rows with nulls and rows over a day late per hour. Also supports streaming."""
    has_null = " OR ".join(f"{column} IS NULL" for column in staged.columns)
    days_late = "datediff(CAST(arrived_at AS date), report_date)"
    hourly_counts = staged.groupBy(window("arrived_at", "1 hour")).agg(
        expr("count(*) AS row_count"),
        expr(f"count_if({has_null}) AS null_rows"),
        expr(f"count_if({days_late} > 1) AS late_rows"),
        expr("min(report_date) AS oldest_date"),
    )
    return hourly_counts.selectExpr("window.start AS window_start", "* EXCEPT (window)")
