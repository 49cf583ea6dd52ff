"""Time series operations on each feed's running totals.

A series is identified by feed and cell key. It is first deduplicated to one row per date, so window
partitions are bounded by the number of dates no matter how often a file is redelivered.

Steps that sort first repartition their input into ``tasks`` partitions, scaled to the row count by
default. Passing a precomputed ``task_count`` avoids the extra scan that counts the rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, median

from tallyhouse.functions.parsing import feed_from_path
from tallyhouse.model import CELL_KEY_COLUMNS
from tallyhouse.operators.partitions import task_count

SERIES_COLUMNS = ["feed", *CELL_KEY_COLUMNS]

# Column order for grouping and sorting. Region comes first because it is the most selective.
_SERIES_KEY = SERIES_COLUMNS[::-1]


def get_running_totals(clean: DataFrame, tasks: int | None = None) -> DataFrame:
    """Return the last ``running_total`` to arrive per series and date, or the highest on a tie."""
    df = clean.withColumn("feed", feed_from_path("source_file"))
    df = _repartition_by_keys(df, tasks, *_SERIES_KEY, "report_date")
    latest = "max(struct(arrived_at, registration_totals)).registration_totals"
    totals = df.groupBy(*_SERIES_KEY, "report_date").agg(
        expr(latest).alias("running_total")
    )
    return totals.select(*SERIES_COLUMNS, "report_date", "running_total")


def compute_increments(totals: DataFrame, tasks: int | None = None) -> DataFrame:
    """Add the series' ``previous_date`` and the ``increment`` since then, which may be negative."""
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy("report_date")
    return _repartition_by_keys(totals, tasks, *_SERIES_KEY).withColumns(
        {
            "previous_date": lag("report_date").over(series_window),
            "increment": col("running_total")
            - lag("running_total").over(series_window),
        }
    )


def find_outliers(
    increments: DataFrame, tolerance: float = 5, min_increments: int = 5
) -> DataFrame:
    """Return increments that are negative (``fall``) or unusually large (``spike``).

    ``usual_step`` is the series' median increment and ``spread`` is its median absolute deviation
    (MAD). A spike's daily rate exceeds the median by more than ``tolerance * max(MAD, 1)``. Spikes
    are only detected in series with at least ``min_increments`` increments.
    """
    # Increments are already sorted by series, so the window buffers one series at a time.
    # Collecting them into lists would sort each partition two more times.
    series_window = Window.partitionBy(*_SERIES_KEY)
    abs_deviation = F.abs(col("increment") - col("usual_step"))
    with_stats = (
        increments.filter("increment IS NOT NULL")
        .withColumn("step_count", count("*").over(series_window))
        .withColumn("usual_step", median("increment").over(series_window))
        .withColumn("spread", median(abs_deviation).over(series_window))
    )
    elapsed_days = "datediff(report_date, previous_date)"
    threshold = (
        f"{elapsed_days} * (usual_step + {float(tolerance)}D * greatest(spread, 1))"
    )
    kind = f"""
        CASE WHEN increment < 0 THEN 'fall'
             WHEN step_count >= {int(min_increments)} AND increment > {threshold} THEN 'spike'
        END AS kind"""
    classified = with_stats.selectExpr(
        *SERIES_COLUMNS, "report_date", "increment", "usual_step", "spread", kind
    )
    return classified.filter("kind IS NOT NULL")


def forecast_trend(
    totals: DataFrame,
    days_ahead: int = 7,
    min_points: int = 3,
    tasks: int | None = None,
) -> DataFrame:
    """Fit a least-squares line to each series and forecast ``days_ahead`` past its last date."""
    # Sum in date order so that floating-point rounding does not depend on the partition count.
    points = _repartition_by_keys(totals, tasks, *_SERIES_KEY).sortWithinPartitions(
        "report_date"
    )
    fits = points.groupBy(*_SERIES_KEY).agg(
        expr("count(*) AS point_count"),
        expr("max(report_date) AS last_date"),
        expr("regr_slope(running_total, unix_date(report_date)) AS daily_rate"),
        expr("avg(running_total) AS mean_total"),
        expr("sum(unix_date(report_date)) AS day_sum"),
    )
    # Extrapolate from the mean using exact day counts; the intercept at the epoch is imprecise.
    day_offset = f"(point_count * (unix_date(last_date) + {int(days_ahead)}) - day_sum) / point_count"
    return fits.filter(col("point_count") >= min_points).selectExpr(
        *SERIES_COLUMNS,
        "point_count",
        "last_date",
        "daily_rate",
        f"mean_total + daily_rate * {day_offset} AS forecast_total",
    )


def _repartition_by_keys(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    return df.repartition(tasks or task_count(df.sparkSession, df.count()), *keys)
