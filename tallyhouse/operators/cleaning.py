"""Validation, normalisation and deduplication of staged rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tallyhouse.functions.dates import is_in_dates
from tallyhouse.functions.labels import (
    RANGE_SEPARATOR,
    SEX_LABEL_MAPPING,
    TOTAL_LABEL,
    is_grouped_code,
    is_total_label,
    extract_region_code,
    extract_region_name,
    normalise_sex,
)
from tallyhouse.model import (
    DELIVERY_KEY_COLUMNS,
    ICD_CODE_MAX_LENGTH,
    RECORD_FIELDS,
    REGION_CODE_LENGTH,
    STAGING_MAX_LENGTHS,
    Table,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.repeats import deduplicate_with_counts
from tallyhouse.operators.snapshots import list_report_dates

CLEAN_STATUS = "clean"
EXCLUDED_STATUS = "excluded"


def _exceeds_length_sql(column: str, limit: int) -> str:
    # Short-circuit on byte length: it is already known and is an upper bound on character length.
    return f"(octet_length({column}) > {limit} AND length({column}) > {limit})"


def _build_validation_rules(staged: DataFrame) -> dict[str, Column]:
    """Map each rejection or exclusion reason to its condition, in order of precedence."""
    length_checks = (
        _exceeds_length_sql(column, limit)
        for column, limit in STAGING_MAX_LENGTHS.items()
    )
    return {
        "null_field": expr(
            " OR ".join(f"`{column}` IS NULL" for column in staged.columns)
        ),
        "too_long": expr(" OR ".join(length_checks)),
        # Aggregate rows are valid, but loading them would double-count registrations.
        EXCLUDED_STATUS: is_grouped_code("icd_code") | is_total_label("region_label"),
        "long_code": expr(_exceeds_length_sql("icd_code", ICD_CODE_MAX_LENGTH)),
        "short_label": expr(f"length(rtrim(region_label)) <= {REGION_CODE_LENGTH}"),
    }


def with_status(staged: DataFrame, output_column: str = "status") -> DataFrame:
    """Add a column with the first validation rule each row fails, or ``clean`` if all pass."""
    violations = (
        when(is_violated, status)
        for status, is_violated in _build_validation_rules(staged).items()
    )
    return staged.withColumn(output_column, coalesce(*violations, lit(CLEAN_STATUS)))


def get_rejected_rows(staged: DataFrame) -> DataFrame:
    """Return rows that violate a not-null or length constraint, unchanged, with a ``reason``."""
    classified = with_status(staged, "reason")
    return classified.filter(~col("reason").isin(CLEAN_STATUS, EXCLUDED_STATUS))


def clean_rows(staged: DataFrame) -> DataFrame:
    """Return valid detail rows for all loads, with sex normalised and the region label split.

    Columns other than the six record fields, such as ``source_file``, pass through and come first.
    """
    passthrough_columns = [
        column for column in staged.columns if column not in RECORD_FIELDS
    ]
    valid_rows = staged
    for is_violated in _build_validation_rules(staged).values():
        valid_rows = valid_rows.filter(~is_violated)
    return valid_rows.select(
        *passthrough_columns,
        "icd_code",
        "icd_description",
        normalise_sex("sex").alias("sex"),
        extract_region_code("region_label").alias("region_code"),
        extract_region_name("region_label").alias("region_name"),
        "registration_totals",
        "report_date",
    )


def clean_rows_sql(staging_table: Table) -> str:
    """Build the Spark SQL equivalent of ``clean_rows`` for sessions without this library."""
    passthrough_columns = [
        column for column in staging_table.columns if column not in RECORD_FIELDS
    ]
    sex_expr = "lower(sex)"
    label_expr = "rtrim(region_label)"
    code_length = REGION_CODE_LENGTH
    for raw_label, normalised_label in SEX_LABEL_MAPPING.items():
        sex_expr = f"replace({sex_expr}, '{raw_label}', '{normalised_label}')"
    max_lengths = STAGING_MAX_LENGTHS | {"icd_code": ICD_CODE_MAX_LENGTH}
    conditions = [
        *(f"{column} IS NOT NULL" for column in staging_table.columns),
        *(f"length({column}) <= {limit}" for column, limit in max_lengths.items()),
        f"NOT contains(icd_code, '{RANGE_SEPARATOR}')",
        f"lower({label_expr}) != '{TOTAL_LABEL}'",
        f"length({label_expr}) > {code_length}",
    ]
    return (
        f"SELECT {', '.join(passthrough_columns)}, icd_code, icd_description,\n  {sex_expr} AS sex,\n"
        f"  trim(right({label_expr}, {code_length})) AS region_code,\n"
        f"  trim(left({label_expr}, length({label_expr}) - {code_length})) AS region_name,\n"
        f"  registration_totals, report_date\nFROM {staging_table.name}\nWHERE "
    ) + "\n  AND ".join(conditions)


def classify_rows(staged: DataFrame) -> DataFrame:
    """Return clean and rejected rows in a single scan.

    The ``clean_rows`` columns are valid only where ``reason`` is null.
    """
    classified = with_status(staged, "reason").filter(col("reason") != EXCLUDED_STATUS)
    is_clean = col("reason") == CLEAN_STATUS
    return classified.withColumns(
        {
            "sex": when(is_clean, normalise_sex("sex")).otherwise(col("sex")),
            "region_code": extract_region_code("region_label"),
            "region_name": extract_region_name("region_label"),
            "reason": when(~is_clean, col("reason")),
        }
    )


def get_first_clean_date(staged: DataFrame) -> date | None:
    """Return the earliest date with a clean row. For later dates, only the date column is read."""
    report_dates = list_report_dates(staged)
    clean_dates = (
        day
        for day in report_dates
        if not clean_rows(staged.filter(is_in_dates([day]))).isEmpty()
    )
    return next(clean_dates, None)


def keep_latest_arrival(df: DataFrame, staged: DataFrame) -> DataFrame:
    """Filter ``df``, which is derived from ``staged``, to the latest delivery of each file.

    A resent file fully supersedes earlier deliveries even if cleaning drops all its rows, so
    arrival times come from the uncleaned table. The lookup holds only superseded deliveries: a list
    of all files would outgrow a broadcast much sooner and force a shuffle of every row.
    """
    last_arrival = F.max("arrived_at").over(Window.partitionBy("source_file"))
    deliveries = (
        staged.select(*DELIVERY_KEY_COLUMNS)
        .distinct()
        .withColumn("last_arrival", last_arrival)
    )
    superseded = deliveries.filter("arrived_at < last_arrival").select(
        *DELIVERY_KEY_COLUMNS
    )
    return lookup_join(
        df.dropna(subset=DELIVERY_KEY_COLUMNS),
        superseded,
        DELIVERY_KEY_COLUMNS,
        "left_anti",
    )


def compact_staging(staged: DataFrame) -> DataFrame:
    """Return each file's latest delivery, deduplicated, with occurrence counts in ``copies``."""
    return keep_latest_arrival(deduplicate_with_counts(staged), staged)
