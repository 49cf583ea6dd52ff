"""Corrections to loaded history: late-arriving data, dimension repair and load rollback."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lag, last, lit, when

from tallyhouse.functions.validity import is_valid_on_report_date
from tallyhouse.operators.dimensions import MEMBER_KEY, OBSERVATION_COLUMNS


def get_loaded_members(key_usage: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the surrogate keys referenced by facts on each date, with their code and text."""
    return key_usage.join(versions, ["dimension", "version_key"]).select(
        *OBSERVATION_COLUMNS, "version_key"
    )


def override_members(loaded: DataFrame, restated: DataFrame) -> DataFrame:
    """Select the minimum restated text per code and date, or else the minimum loaded text."""
    combined = loaded.selectExpr(*OBSERVATION_COLUMNS, "false AS is_restated").union(
        restated.selectExpr(*OBSERVATION_COLUMNS, "true")
    )
    text_expr = "nvl(min(member_text) FILTER (WHERE is_restated), min(member_text)) AS member_text"
    return combined.groupBy(*MEMBER_KEY, "report_date").agg(expr(text_expr))


def find_key_remappings(loaded: DataFrame, timeline: DataFrame) -> DataFrame:
    """Map referenced keys that are no longer valid in ``timeline`` to a ``new_key``, by date."""
    intervals = timeline.selectExpr(
        *MEMBER_KEY, "start_date", "end_date", "version_key AS new_key"
    )
    loaded_keys = loaded.select(*MEMBER_KEY, "report_date", "version_key")
    remappings = (
        loaded_keys.join(intervals, MEMBER_KEY)
        .filter(is_valid_on_report_date())
        .filter("version_key != new_key")
    )
    return remappings.select("dimension", "version_key", "report_date", "new_key")


def map_surviving_versions(versions: DataFrame) -> DataFrame:
    """Map each version (``old_key``) to its surviving version in the repaired history.

    Among versions with the same start date, the highest key is kept. Consecutive versions with the
    same text merge into the first. Stored end dates are not trusted: each surviving version ends
    when the next starts. Deduplicating first limits each window partition to one row per date.
    """
    deduplicated = (
        versions.groupBy(*MEMBER_KEY, "start_date")
        .agg(expr("max(struct(version_key, member_text, start_date)) AS winner"))
        .withColumnRenamed("start_date", "old_start")
    )
    history_window = Window.partitionBy(*MEMBER_KEY).orderBy("old_start")
    later_versions_window = (
        Window.partitionBy(*MEMBER_KEY)
        .orderBy(desc("old_start"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    text = col("winner.member_text")
    text_changed = ~text.eqNullSafe(lag(text).over(history_window))
    repaired = deduplicated.withColumn(
        "survivor", when(text_changed, col("winner"))
    ).select(
        *MEMBER_KEY,
        "old_start",
        last("survivor", ignorenulls=True).over(history_window).alias("heir"),
        F.min("survivor.start_date").over(later_versions_window).alias("end_date"),
    )
    old_keys = versions.selectExpr(
        *MEMBER_KEY, "start_date AS old_start", "version_key AS old_key"
    )
    return old_keys.join(repaired, [*MEMBER_KEY, "old_start"]).select(
        *MEMBER_KEY, "old_key", "heir.*", "end_date"
    )


def roll_back_versions(versions: DataFrame, day: date | None) -> DataFrame:
    """Remove the versions opened on ``day`` and reopen those closed on it, flagged ``reopened``."""
    rollback_date = lit(day).cast("date")
    return (
        versions.filter(~col("start_date").eqNullSafe(rollback_date))
        .withColumn("reopened", coalesce(col("end_date") == rollback_date, lit(False)))
        .withColumn("end_date", expr("if(reopened, NULL, end_date)"))
    )


def with_fact_counts(
    versions: DataFrame, key_usage: DataFrame, key_column: str = "version_key"
) -> DataFrame:
    """Add ``fact_rows``, the number of facts referencing ``key_column``, from ``key_usage``."""
    counts = key_usage.groupBy("dimension", col("version_key").alias(key_column)).agg(
        expr("sum(fact_rows) AS fact_rows")
    )
    return versions.join(counts, ["dimension", key_column], "left").fillna(
        0, "fact_rows"
    )
