"""Integrity checks for the star schema's keys and validity intervals, which are otherwise unenforced.

Each window partition holds one code's versions, so it grows with the number of loads rather than
the size of the fact table.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count_if, expr, isnull, lag, lead, levenshtein

from tallyhouse.functions.text import fold_case
from tallyhouse.functions.validity import is_valid_on_report_date, is_open
from tallyhouse.operators.dimensions import MEMBER_KEY, union_dimensions
from tallyhouse.operators.facts import DimensionTables, count_key_usage

# Maximum Levenshtein distance for a text change to be classified as a typo.
MAX_TYPO_DISTANCE = 2

_HISTORY_CHECKS = {
    "reversed": "end_date < start_date",
    "overlap": "next_start IS NOT NULL AND (end_date IS NULL OR end_date > next_start)",
    "gap": "end_date < next_start",
    "several_open": "end_date IS NULL AND open_versions > 1",
    "none_open": "next_start IS NULL AND open_versions = 0",
}


def find_history_violations(versions: DataFrame) -> DataFrame:
    """Return one row per SCD Type 2 version and interval violation; empty if history is valid."""
    window = Window.partitionBy(*MEMBER_KEY)
    history = versions.withColumns(
        {
            "next_start": lead("start_date").over(
                window.orderBy("start_date", "version_key")
            ),
            "open_versions": count_if(is_open()).over(window),
        }
    )
    checks = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in _HISTORY_CHECKS.items()
    )
    violation_expr = f"explode(array_compact(array({checks}))) AS problem"
    return history.selectExpr("dimension", "version_key", violation_expr, "code")


def classify_text_changes(versions: DataFrame) -> DataFrame:
    """Classify text changes between consecutive versions of each code by edit distance."""
    window = Window.partitionBy(*MEMBER_KEY).orderBy("start_date", "version_key")
    changes = (
        versions.withColumn("old_text", lag("member_text").over(window))
        .filter("old_text IS NOT NULL")
        .withColumn(
            "distance", levenshtein(fold_case("old_text"), fold_case("member_text"))
        )
    )
    return changes.selectExpr(
        "dimension",
        "version_key",
        "code",
        "start_date AS change_date",
        "old_text",
        "member_text AS new_text",
        "distance",
        f"""CASE WHEN old_text = member_text THEN 'same'
                 WHEN distance = 0 THEN 'cosmetic'
                 WHEN distance <= {MAX_TYPO_DISTANCE} THEN 'typo'
                 ELSE 'rename'
            END AS kind""",
    )


def count_fact_violations(facts: DataFrame, tables: DimensionTables) -> DataFrame:
    """Count facts per date that are orphaned, outside their version's validity, or duplicated."""
    row_counts = (
        facts.groupBy(*facts.columns)
        .agg(expr("count(*) AS copies"))
        .groupBy("report_date")
        .agg(expr("sum(copies) AS fact_rows"), expr("sum(copies - 1) AS repeated_rows"))
    )
    key_usage = (
        count_key_usage(facts, list(tables), "report_date")
        .join(union_dimensions(tables), ["dimension", "version_key"], "left")
        .withColumns({"orphan": isnull("code"), "outside": ~is_valid_on_report_date()})
    )
    checks = [("orphan", dimension.name) for dimension in tables]
    checks += [
        ("outside", dimension.name) for dimension in tables if dimension.keeps_history
    ]
    violations = key_usage.groupBy("report_date").agg(
        *(
            expr(
                f"sum(if(dimension = '{name}' AND {check}, fact_rows, 0)) AS {check}_{name}"
            )
            for check, name in checks
        )
    )
    violation_columns = [f"{check}_{name}" for check, name in checks]
    joined = row_counts.join(violations, "report_date")
    return joined.select(
        "report_date", "fact_rows", *violation_columns, "repeated_rows"
    )
