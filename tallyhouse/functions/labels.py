"""Parsing and normalisation of the row and column labels in published workbooks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    left,
    length,
    lit,
    lower,
    octet_length,
    replace,
    rtrim,
    substring,
    trim,
)

from tallyhouse.functions.text import fold_case
from tallyhouse.model import REGION_CODE_LENGTH

# The label of the row total column, and the separator in a code range such as J00-J49.
TOTAL_LABEL = "england"
RANGE_SEPARATOR = "-"

# Map published sex values to warehouse values. "females" must be first as it contains "males".
FEMALE = "Female"
MALE = "Male"
PERSONS = "persons"
SEX_LABEL_MAPPING = {"females": FEMALE, "males": MALE}


def normalise_sex(sex: Column | str) -> Column:
    """Lowercase the value, then map ``females`` to ``Female`` and ``males`` to ``Male``."""
    result = lower(sex)
    for raw_label, normalised_label in SEX_LABEL_MAPPING.items():
        result = replace(result, lit(raw_label), lit(normalised_label))
    return result


def extract_region_code(
    label: Column | str, code_length: int = REGION_CODE_LENGTH
) -> Column:
    """The code that ends a region label such as ``London E12000007``."""
    return trim(substring(rtrim(label), -code_length, code_length))


def extract_region_name(
    label: Column | str, code_length: int = REGION_CODE_LENGTH
) -> Column:
    """Return a region label without its trailing code."""
    trimmed = rtrim(label)
    return trim(left(trimmed, length(trimmed) - code_length))


def is_total_label(label: Column | str) -> Column:
    """Check whether a region label is the national total, ignoring case and trailing spaces."""
    # Check the length first to skip lowercasing for almost all labels.
    same_length = octet_length(rtrim(label)) == len(TOTAL_LABEL)
    return same_length & (fold_case(label) == TOTAL_LABEL)


def is_grouped_code(code: Column | str) -> Column:
    """Check whether a site code is a range, whose count is a subtotal of the codes it covers."""
    return contains(code, lit(RANGE_SEPARATOR))


def extract_chapter(code: Column | str) -> Column:
    """Extract the chapter (first character) of a site code."""
    return substring(code, 1, 1)
