"""Predicates on a dimension version's half-open validity interval, ``[start_date, end_date)``."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def is_open() -> Column:
    """Check whether the version is open (not yet superseded)."""
    return expr("end_date IS NULL")


def is_current() -> Column:
    """Check whether the version is open and started on or before the row's ``report_date``."""
    return expr("start_date <= report_date AND end_date IS NULL")


def is_valid_on_report_date() -> Column:
    """Check whether the version was effective on the row's ``report_date``, even if now closed."""
    return expr(
        "start_date <= report_date AND (end_date IS NULL OR report_date < end_date)"
    )
