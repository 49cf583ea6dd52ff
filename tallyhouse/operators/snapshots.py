"""Report date selection. Deliveries restate cumulative totals, so each date is a snapshot."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.functions.dates import is_in_dates


def get_latest_date(df: DataFrame) -> date | None:
    """Return the latest report date, or None if there are no rows."""
    return df.select(F.max("report_date")).first()[0]


def get_latest_snapshot(df: DataFrame) -> DataFrame:
    """Return the rows for the latest report date.

    Filtering on a date literal enables partition and row group pruning, which a join would not.
    """
    latest_date = get_latest_date(df)
    return df.filter(is_in_dates([latest_date] if latest_date else []))


def list_report_dates(df: DataFrame) -> list[date]:
    """Return the distinct report dates, ascending. One row per date is small enough to collect."""
    dates = df.select("report_date").filter("report_date IS NOT NULL").distinct()
    return sorted(row.report_date for row in dates.collect())


def compute_delivery_signatures(staged: DataFrame) -> dict[date | None, str]:
    """Return a hash per report date that changes when rows are added or removed.

    Reads only two narrow columns. Unlike a high-water mark on arrival time, it also detects new
    files with old timestamps.
    """
    arrivals = staged.groupBy("report_date", "arrived_at").count()
    signature = expr("hex(bit_xor(xxhash64(arrived_at, count)))")
    return dict(arrivals.groupBy("report_date").agg(signature).collect())
