"""Report date expressions built from literals so that filters push down and prune file scans."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr


def date_array(dates: Iterable[date]) -> Column:
    """Return the dates as an array literal."""
    return expr(f"CAST(array({_format_date_literals(dates)}) AS array<date>)")


def is_in_dates(dates: Iterable[date | None]) -> Column:
    """Check whether ``report_date`` is in ``dates``. A None entry matches null dates."""
    dates = list(dates)
    literals = _format_date_literals(day for day in dates if day)
    condition = f"report_date IN ({literals})" if literals else "false"
    return expr(f"{condition} OR report_date IS NULL" if None in dates else condition)


def is_after_date(cutoff: date | None) -> Column:
    """Check whether ``report_date`` is after ``cutoff``. None matches every non-null date."""
    return expr(
        f"report_date > {_format_date_literals([cutoff])}"
        if cutoff
        else "report_date IS NOT NULL"
    )


def _format_date_literals(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
