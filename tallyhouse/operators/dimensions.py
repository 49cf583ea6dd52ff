"""Loading slowly changing dimensions (SCDs).

All dimensions are processed together in a common *versions* schema: ``dimension, version_key, code,
member_text, start_date, end_date``. A load therefore scans the staged rows once for all three. An
insert-only dimension is the special case in which the text is the code, and so never changes.

Multiple report dates are applied in one pass, with the same result as applying them day by day.
Rows are aggregated to one per code and date before any window function runs, so window partitions
are bounded by the number of dates, even for a skewed code that accounts for a third of all rows.
"""

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    expr,
    isnull,
    lag,
    lead,
    lit,
)

from tallyhouse.functions.text import normalise_for_comparison
from tallyhouse.functions.validity import is_valid_on_report_date, is_open
from tallyhouse.model import Dimension
from tallyhouse.operators.ordering import number_rows
from tallyhouse.sources.scratch import materialise

MEMBER_KEY = ["dimension", "code"]
OBSERVATION_COLUMNS = ["dimension", "code", "member_text", "report_date"]
VERSION_COLUMNS = [
    "dimension",
    "version_key",
    "code",
    "member_text",
    "start_date",
    "end_date",
]

_MEMBER_MATCH_KEY = ["dimension", "match_code"]


@dataclass(frozen=True)
class MergeResult:
    """The result of merging deliveries into dimensions.

    ``versions`` holds the full dimensions after the merge. ``timeline`` covers only the delivered
    codes and gives the ``version_key`` for each from ``start_date`` to ``end_date``. Its intervals
    never overlap, and ``is_new`` flags the keys generated by this merge.
    """

    versions: DataFrame
    timeline: DataFrame


def union_dimensions(tables: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Union dimension tables into the versions schema. Insert-only members have null dates."""
    null_date_exprs = [
        "CAST(NULL AS date) AS start_date",
        "CAST(NULL AS date) AS end_date",
    ]
    aligned_tables = (
        table.selectExpr(
            f"'{dimension.name}' AS dimension",
            f"{dimension.key} AS version_key",
            f"{dimension.code} AS code",
            f"{dimension.text} AS member_text",
            *(
                ["start_date", "end_date"]
                if dimension.keeps_history
                else null_date_exprs
            ),
        )
        for dimension, table in tables.items()
    )
    return functools.reduce(DataFrame.union, aligned_tables)


def to_dimension_table(
    versions: DataFrame, dimension: Dimension, *extra_columns: str
) -> DataFrame:
    """Select one dimension's versions in its own table schema, followed by ``extra_columns``."""
    column_mapping = {
        dimension.key: "version_key",
        dimension.text: "member_text",
        dimension.code: "code",
    }
    columns = (
        f"{column_mapping.get(name, name)} AS {name}"
        for name in dimension.table.columns
    )
    return versions.filter(f"dimension = '{dimension.name}'").selectExpr(
        *columns, *extra_columns
    )


def explode_members(cleaned: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Explode each row into one row per dimension, adding ``dimension, code, member_text``."""
    stack_args = ", ".join(
        f"'{dim.name}', {dim.code}, {dim.text}" for dim in dimensions
    )
    return cleaned.selectExpr(
        "*", f"stack({len(dimensions)}, {stack_args}) AS (dimension, code, member_text)"
    )


def get_delivered_members(
    cleaned: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Return the distinct ``dimension, code, member_text, report_date`` values in clean rows."""
    return explode_members(cleaned, dimensions).select(*OBSERVATION_COLUMNS).distinct()


def count_member_rows(cleaned: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Return ``get_delivered_members`` output with a row ``count`` and the latest ``arrived_at``.

    This single aggregation provides the dates, members and hot keys for a load.
    """
    grouped = explode_members(cleaned, dimensions).groupBy(*OBSERVATION_COLUMNS)
    return grouped.agg(expr("count(*) AS count"), expr("max(arrived_at) AS arrived_at"))


def resolve_daily_texts(members: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Select the minimum text per code and date; ``text_count`` is the number of candidates."""
    return (
        members.withColumns(_build_match_columns(ignore_case))
        .groupBy(*_MEMBER_MATCH_KEY, "report_date")
        .agg(
            expr("min(struct(member_text, code)) AS chosen"),
            expr("count(*) AS text_count"),
        )
        .select("dimension", "chosen.*", "report_date", "text_count")
    )


def build_text_intervals(
    daily_texts: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Collapse ``resolve_daily_texts`` output into intervals of unchanged text per code.

    Intervals span dates on which the code is absent.
    """
    history_window = Window.partitionBy(*_MEMBER_MATCH_KEY).orderBy("report_date")
    changes = (
        daily_texts.withColumns(_build_match_columns(ignore_case))
        .withColumn("text_before", lag("match_text").over(history_window))
        .filter("match_text IS DISTINCT FROM text_before")
        .withColumn("end_date", lead("report_date").over(history_window))
    )
    return changes.selectExpr(
        *MEMBER_KEY,
        "member_text",
        "match_code",
        "match_text",
        "report_date AS start_date",
        "end_date",
        "text_before IS NULL AS is_first",
    )


def assign_surrogate_keys(intervals: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign a ``version_key`` to intervals without one and flag them ``is_new``.

    Keys continue without gaps from each dimension's maximum key, ordered by start date and code.
    """
    intervals = materialise(intervals.withColumn("is_new", isnull("version_key")))
    numbered = number_rows(
        intervals.filter("is_new"), ["start_date", "code"], "number", ["dimension"]
    )
    # Safe to broadcast: there is only one row per dimension.
    max_keys = broadcast(
        existing.groupBy("dimension").agg(expr("max(version_key) AS highest"))
    )
    new_versions = numbered.join(max_keys, "dimension", "left").withColumn(
        "version_key", expr("nvl(highest, 0) + number")
    )
    return intervals.filter("NOT is_new").union(new_versions.select(intervals.columns))


def insert_members(
    existing: DataFrame, members: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Apply an insert-only load: return the existing members plus any new delivered codes.

    With ``ignore_case``, equivalent codes are inserted once, using the spelling that sorts first
    on their earliest date.
    """
    match_columns = _build_match_columns(ignore_case)
    first_seen = (
        members.withColumns(match_columns)
        .groupBy(*_MEMBER_MATCH_KEY)
        .agg(expr("min(struct(report_date AS start_date, code)) AS first"))
    )
    new_members = first_seen.join(
        existing.withColumns(match_columns), _MEMBER_MATCH_KEY, "left_anti"
    ).selectExpr(
        "dimension",
        "first.*",
        "first.code AS member_text",
        "bigint(NULL) AS version_key",
        "date(NULL) AS end_date",
    )
    return existing.unionByName(
        assign_surrogate_keys(new_members, existing).select(*VERSION_COLUMNS)
    )


def close_versions(
    existing: DataFrame, intervals: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Close each open version on the first date its code was delivered with a different text."""
    first_intervals = intervals.filter("is_first").selectExpr(
        *_MEMBER_MATCH_KEY,
        "match_text AS first_text",
        "start_date AS first_date",
        "end_date AS change_date",
    )
    end_date = expr(
        "nvl(end_date, if(match_text = first_text, change_date, first_date))"
    )
    first_intervals = first_intervals.distinct() if ignore_case else first_intervals
    joined = existing.withColumns(_build_match_columns(ignore_case)).join(
        first_intervals, _MEMBER_MATCH_KEY, "left"
    )
    return joined.withColumn("end_date", end_date).select(*VERSION_COLUMNS)


def merge_versions(
    existing: DataFrame, daily_texts: DataFrame, ignore_case: bool = False
) -> MergeResult:
    """Apply an SCD Type 2 merge: close changed versions and open new ones.

    ``daily_texts`` is ``resolve_daily_texts`` output for dates after the existing history.
    Existing versions change only in ``end_date``. With ``ignore_case``, codes and texts that differ
    only in case or trailing spaces compare equal, as under a case-insensitive SQL collation. The
    timeline then has a row for each existing spelling of a code that stays open.
    """
    # Only a code's first interval can extend an open version; later intervals follow a change.
    join_keys = [*_MEMBER_MATCH_KEY, "match_text", "is_first"]
    open_keys = (
        existing.filter(is_open())
        .withColumns({**_build_match_columns(ignore_case), "is_first": lit(True)})
        .groupBy(*join_keys, expr("code AS stored_code"))
        .agg(expr("max(version_key) AS version_key"))
    )
    intervals = build_text_intervals(daily_texts, ignore_case).join(
        open_keys, join_keys, "left"
    )
    timeline = assign_surrogate_keys(
        intervals.withColumn("code", coalesce("stored_code", "code")), existing
    )
    new_versions = timeline.filter("is_new").select(*VERSION_COLUMNS)
    return MergeResult(
        close_versions(existing, timeline, ignore_case).union(new_versions), timeline
    )


def rebuild_versions(existing: DataFrame, daily_texts: DataFrame) -> MergeResult:
    """Rebuild the history of the codes in ``daily_texts``, which must cover all their dates.

    Used to apply out-of-order deliveries. An existing version with the same text and start date
    keeps its surrogate key. Other codes are unchanged.
    """
    old_keys = existing.groupBy(
        expr("dimension AS old_dimension"),
        expr("code AS old_code"),
        expr("member_text AS old_text"),
        expr("start_date AS old_start"),
    ).agg(expr("max(version_key) AS version_key"))
    is_same_version = expr(
        """dimension = old_dimension AND code = old_code AND member_text = old_text
           AND (old_start IS NULL OR start_date = old_start)"""
    )
    intervals = (
        build_text_intervals(daily_texts)
        .join(old_keys, is_same_version, "left")
        .select(*VERSION_COLUMNS)
    )
    timeline = assign_surrogate_keys(intervals, existing)
    unchanged = existing.join(timeline.filter(is_open()), MEMBER_KEY, "left_anti")
    return MergeResult(
        timeline.select(*VERSION_COLUMNS).unionByName(unchanged), timeline
    )


def find_conflicting_codes(
    existing: DataFrame, late_observations: DataFrame
) -> DataFrame:
    """Find existing codes with a late-arriving text that matches no version valid on its date."""
    versions = existing.filter("start_date IS NOT NULL").withColumnRenamed(
        "member_text", "held_text"
    )
    has_match = bool_or(
        is_valid_on_report_date() & expr("held_text = member_text")
    ).alias("agrees")
    observations = (
        late_observations.join(versions, MEMBER_KEY)
        .groupBy(*OBSERVATION_COLUMNS)
        .agg(has_match)
    )
    return observations.filter("NOT agrees").select(*MEMBER_KEY).distinct()


def preview_merge(existing: DataFrame, members: DataFrame) -> DataFrame:
    """Dry-run a merge of one date's members, returning the action per delivered or open code."""
    delivered = members.groupBy(*MEMBER_KEY).agg(expr("min(member_text) AS new_text"))
    comparison = (
        existing.filter(is_open())
        .join(delivered, MEMBER_KEY, "full")
        .groupBy(*MEMBER_KEY, "new_text")
        .agg(
            expr("max_by(member_text, version_key) AS old_text"),
            expr("count_if(member_text != new_text) AS versions_to_close"),
            expr("bool_or(member_text = new_text) AS is_held"),
        )
    )
    action_expr = """
        CASE WHEN new_text IS NULL THEN 'absent'
             WHEN old_text IS NULL THEN 'insert'
             WHEN is_held THEN 'keep'
             ELSE 'replace'
        END AS action"""
    return comparison.selectExpr(
        *MEMBER_KEY, action_expr, "old_text", "new_text", "versions_to_close"
    )


def _build_match_columns(ignore_case: bool) -> dict[str, Column]:
    return {
        "match_code": normalise_for_comparison("code", ignore_case),
        "match_text": normalise_for_comparison("member_text", ignore_case),
    }
