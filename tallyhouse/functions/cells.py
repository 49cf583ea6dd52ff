"""Column expressions over a sheet row, represented as an array of cell strings."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, array_position, nullifzero


def has_content(cells: Column | str) -> Column:
    """Check whether any cell is neither null nor empty. Whitespace and ``0`` count as content."""
    return array_join(cells, "") != ""


def has_marker(cells: Column | str, marker: str) -> Column:
    """Check whether any single cell contains ``marker``."""
    # Searching the joined string uses codegen, whereas ``exists`` is interpreted per cell.
    return array_join(cells, "\0").contains(marker)


def first_position(cells: Column | str, text: str) -> Column:
    """Return the zero-based index of the first cell equal to ``text``, or null if none matches."""
    return (nullifzero(array_position(cells, text)) - 1).cast("int")
