"""Streaming aggregations over staged rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.model import Table
from tallyhouse.operators.cleaning import clean_rows
from tallyhouse.operators.staging_checks import count_hourly_arrivals
from tallyhouse.session import state_partitions
from tallyhouse.sources.store import Change, TableStore
from tallyhouse.streaming.runner import start_stream

LIVE_REGION_TOTALS = Table(
    "live_region_totals",
    {
        "region_code": "string",
        "region_name": "string",
        "report_date": "date",
        "total_incidence": "bigint",
        "row_count": "bigint",
    },
)
HOURLY_ARRIVALS = Table(
    "hourly_arrivals",
    {
        "window_start": "timestamp_ntz",
        "row_count": "bigint",
        "null_rows": "bigint",
        "late_rows": "bigint",
        "oldest_date": "date",
    },
)

# A few partitions suffice: a year has under 9,000 hours, and rows are pre-aggregated map-side.
_HOUR_PARTITIONS = 4


def track_region_totals(
    staged: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``live_region_totals`` with each region's total for its latest report date.

    Superseded dates cannot affect the result, so the output table is the only state required.
    """

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        batch_totals = (
            clean_rows(batch_df)
            .groupBy("region_code", "region_name", "report_date")
            .agg(
                expr("sum(registration_totals) AS total_incidence"),
                expr("count(*) AS row_count"),
            )
        )
        latest_totals = (
            batch_totals.unionByName(store.read(LIVE_REGION_TOTALS))
            .groupBy("region_code", "report_date")
            .agg(
                expr("min(region_name) AS region_name"),
                expr("sum(total_incidence) AS total_incidence"),
                expr("sum(row_count) AS row_count"),
            )
            .groupBy("region_code")
            .agg(
                expr(
                    "max(struct(report_date, region_name, total_incidence, row_count)) AS day"
                )
            )
        )
        change.replace(LIVE_REGION_TOTALS, latest_totals.select("region_code", "day.*"))

    return start_stream(staged, store, "region_totals", process_batch, interval)


def track_arrivals(
    staged: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``hourly_arrivals``. State is one small row per hour, so it is never evicted."""

    def process_batch(change: Change, hourly_counts: DataFrame) -> None:
        change.replace(HOURLY_ARRIVALS, hourly_counts)

    with state_partitions(staged.sparkSession, _HOUR_PARTITIONS):
        return start_stream(
            count_hourly_arrivals(staged),
            store,
            "arrivals",
            process_batch,
            interval,
            "complete",
        )
