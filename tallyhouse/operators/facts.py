"""Lookups between business keys (codes) and surrogate keys for the fact table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    map_from_entries,
    max_by,
    struct,
    when,
)

from tallyhouse.functions.text import normalise_for_comparison
from tallyhouse.functions.validity import is_valid_on_report_date, is_open
from tallyhouse.model import DIMENSIONS, FACTS, UNMATCHED_ROWS, Dimension
from tallyhouse.operators.dimensions import to_dimension_table
from tallyhouse.operators.joins import lookup_join

DimensionTables = Mapping[Dimension, DataFrame]


def get_current_keys(tables: DimensionTables) -> DimensionTables:
    """Return each code's open version key per dimension, using the highest if several are open."""
    return {
        dimension: _get_max_key(
            table.filter(is_open()) if dimension.keeps_history else table, dimension
        )
        for dimension, table in tables.items()
    }


def get_effective_dated_keys(tables: DimensionTables) -> DimensionTables:
    """Return each dimension's keys by code and validity interval, using the highest on overlap."""
    return {
        dimension: (
            _build_disjoint_intervals(table, dimension)
            if dimension.keeps_history
            else _get_max_key(table, dimension)
        )
        for dimension, table in tables.items()
    }


def get_timeline_keys(timeline: DataFrame) -> DimensionTables:
    """Split a merge timeline into per-dimension key lookups for the merge's source rows."""
    return {
        dimension: to_dimension_table(timeline, dimension) for dimension in DIMENSIONS
    }


def join_dimension_keys(
    cleaned: DataFrame,
    key_tables: DimensionTables,
    ignore_case: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add each dimension's surrogate key, null if unmatched, without dropping or duplicating rows.

    ``key_tables`` comes from ``get_current_keys``, ``get_effective_dated_keys`` or
    ``get_timeline_keys``. With ``ignore_case`` (not supported for effective-dated keys), a code
    with no exact match falls back to the oldest member that matches ignoring case and trailing
    spaces. Pass the rows' ``count_member_rows`` output as ``counts`` to avoid scanning for hot keys
    when joining a large dimension.
    """
    for dimension, table in key_tables.items():
        validity_columns = [
            name for name in ("start_date", "end_date") if name in table.columns
        ]
        match_code = normalise_for_comparison(dimension.code, ignore_case).alias(
            "match_code"
        )
        if ignore_case:
            keys_by_code = map_from_entries(
                collect_list(struct(dimension.code, dimension.key))
            )
            candidates = struct(
                keys_by_code.alias("exact"), F.min(dimension.key).alias("oldest")
            )
            lookup = table.groupBy(match_code, *validity_columns).agg(
                candidates.alias("choice")
            )
            surrogate_key = expr(f"nvl(choice.exact[{dimension.code}], choice.oldest)")
        else:
            lookup = table.select(
                match_code, *validity_columns, col(dimension.key).alias("choice")
            )
            surrogate_key = col("choice")
        dimension_counts = counts and counts.filter(
            col("dimension") == dimension.name
        ).withColumn("match_code", normalise_for_comparison("code", ignore_case))
        condition = is_valid_on_report_date() if validity_columns else None
        source = cleaned.select("*", match_code)
        joined = lookup_join(
            source, lookup, "match_code", "left", condition, dimension_counts
        )
        cleaned = joined.withColumn(dimension.key, surrogate_key).drop(
            "match_code", "choice", *validity_columns
        )
    return cleaned


def to_facts(keyed_rows: DataFrame) -> DataFrame:
    """Project the rows that have all their surrogate keys onto the fact table schema."""
    matched = keyed_rows.dropna(subset=[dimension.key for dimension in DIMENSIONS])
    renamed = matched.withColumnRenamed("registration_totals", "cumulative_totals")
    return renamed.selectExpr(*FACTS.columns)


def with_destination(keyed_rows: DataFrame) -> DataFrame:
    """Add ``destination``: the fact table, or the unmatched rows table if any key is null.

    ``missing_in`` lists the dimensions whose key lookup failed.
    """
    missing_dimension_exprs = ", ".join(
        f"if({dim.key} IS NULL, '{dim.name}', NULL)" for dim in DIMENSIONS
    )
    has_null_key = " OR ".join(f"{dimension.key} IS NULL" for dimension in DIMENSIONS)
    return keyed_rows.selectExpr(
        "*",
        "registration_totals AS cumulative_totals",
        f"split(concat_ws(' ', {missing_dimension_exprs}), ' ') AS missing_in",
        f"if({has_null_key}, '{UNMATCHED_ROWS.name}', '{FACTS.name}') AS destination",
    )


def join_dimensions(
    facts: DataFrame,
    tables: DimensionTables,
    validity: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Star-join facts to dimensions on surrogate keys, adding each dimension's code and text.

    With ``validity``, such as ``is_current()``, only SCD Type 2 versions that satisfy it match.
    """
    for dimension, table in tables.items():
        condition = validity if dimension.keeps_history else None
        facts = lookup_join(facts, table, dimension.key, how, condition).drop(
            "start_date", "end_date"
        )
    return facts


def with_current_text(
    table: DataFrame, dimension: Dimension, output_column: str
) -> DataFrame:
    """Add each code's current text to all its versions, or null if it has no open version."""
    # Window partitions grow with the number of loads, not the number of facts.
    open_key = when(is_open(), col(dimension.key))
    current_text = max_by(dimension.text, open_key).over(
        Window.partitionBy(dimension.code)
    )
    return table.withColumn(output_column, current_text)


def count_key_usage(
    facts: DataFrame, dimensions: Sequence[Dimension], *group_columns: str
) -> DataFrame:
    """Count facts as ``fact_rows`` per ``dimension``, ``version_key`` and ``group_columns``."""
    keys = facts.selectExpr(
        *group_columns, *(f"{dim.key} AS {dim.name}" for dim in dimensions)
    )
    unpivoted = keys.unpivot(
        list(group_columns),
        [dim.name for dim in dimensions],
        "dimension",
        "version_key",
    )
    return unpivoted.groupBy("dimension", "version_key", *group_columns).agg(
        expr("count(*) AS fact_rows")
    )


def repoint_facts(
    facts: DataFrame, remappings: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Update foreign keys from ``remappings``: ``dimension, version_key, report_date, new_key``."""
    for dimension in dimensions:
        key_mapping = remappings.filter(f"dimension = '{dimension.name}'").selectExpr(
            f"version_key AS {dimension.key}", "report_date", "new_key"
        )
        joined = lookup_join(facts, key_mapping, [dimension.key, "report_date"], "left")
        facts = joined.withColumn(dimension.key, coalesce("new_key", dimension.key))
        facts = facts.selectExpr(*FACTS.columns)
    return facts


def _get_max_key(
    table: DataFrame, dimension: Dimension, *group_columns: str
) -> DataFrame:
    return table.groupBy(dimension.code, *group_columns).agg(
        F.max(dimension.key).alias(dimension.key)
    )


def _build_disjoint_intervals(table: DataFrame, dimension: Dimension) -> DataFrame:
    """Split each code's history into non-overlapping intervals at every start and end date.

    Resolving overlaps here avoids a post-join aggregation on the much larger fact side. A code's
    distinct intervals are bounded by the possible date ranges, however often it was loaded.
    """
    boundaries_expr = (
        "sort_array(array_union(spans.start_date, array_compact(spans.end_date)))"
    )
    intervals_by_code = (
        _get_max_key(table, dimension, "start_date", "end_date")
        .groupBy(dimension.code)
        .agg(
            expr(
                f"collect_list(struct(start_date, end_date, {dimension.key} AS key)) AS spans"
            )
        )
        .withColumn("cuts", expr(boundaries_expr))
    )
    valid_versions_expr = (
        "filter(spans, s -> s.start_date <= cut AND nvl(cut < s.end_date, true))"
    )
    intervals_expr = f"""
        transform(cuts, (cut, i) -> struct(
            array_max({valid_versions_expr}.key) AS {dimension.key},
            cut AS start_date,
            get(cuts, i + 1) AS end_date))"""
    return intervals_by_code.selectExpr(
        dimension.code, f"inline({intervals_expr})"
    ).dropna(subset=[dimension.key])
