"""Strict parsers for counts, dates and file names that return null on invalid input."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, replace, right, substring_index, when

WORKBOOK_SUFFIX = ".xlsx"

_PLAIN_INTEGER = r"\A[0-9]+\z"
# Capture groups: sign, integer part, fractional part, exponent.
_DECIMAL_NUMBER = (
    r"\A *([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))? *\z"
)
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_BIGINT_DIGITS = 19


def parse_count(column: str) -> Column:
    """Parse a decimal string as a bigint, returning null unless it is an integer within range.

    ``12.0`` parses to 12 and ``1.0E3`` to 1000; ``12.6``, ``1,234`` and ``*`` return null. The
    point is shifted in the string because a cast to decimal or double would lose tiny fractions.
    """
    sign, integer_part, fractional_part, exponent = (
        f"regexp_extract({column}, r'{_DECIMAL_NUMBER}', {group})"
        for group in (1, 2, 3, 4)
    )
    digits = f"trim(TRAILING '0' FROM {integer_part} || {fractional_part})"
    power = f"try_cast(if({exponent} = '', '0', {exponent}) AS int)"
    trailing_zeros = f"bigint({power}) + length({integer_part}) - length({digits})"
    expanded_sql = f"""
        CASE WHEN {column} RLIKE r'{_PLAIN_INTEGER}' THEN {column}
             WHEN {column} NOT RLIKE r'{_DECIMAL_NUMBER}' THEN NULL
             WHEN {digits} = '' THEN '0'
             WHEN {trailing_zeros} >= 0
             THEN {sign} || {digits} || repeat('0', int(least({trailing_zeros}, {_BIGINT_DIGITS})))
        END"""
    return expr(f"try_cast({expanded_sql} AS bigint)")


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def report_date_from_path(path: Column | str) -> Column:
    """The date that ends a workbook's name, as in ``registrations_2024-04-01.xlsx``."""
    suffix = right(path, lit(len("yyyy-MM-dd" + WORKBOOK_SUFFIX)))
    return parse_date(replace(suffix, lit(WORKBOOK_SUFFIX)))


def feed_from_path(path: Column | str) -> Column:
    """Extract a file's source registry from the first segment of its path."""
    return substring_index(path, "/", 1)
