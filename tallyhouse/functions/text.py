"""Trimming and comparing text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    col,
    lit,
    lower,
    rtrim,
    transform,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip_white_space(text: Column) -> Column:
    """Strip Unicode whitespace from both ends; SQL's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def join_stripped(texts: Column) -> Column:
    """Strip each element of an array and join the non-empty ones with one space."""
    stripped = transform(texts, strip_white_space)
    return array_join(array_remove(stripped, ""), " ")


def fold_case(text: Column | str) -> Column:
    """Lowercase text and trim trailing spaces to match a case-insensitive SQL collation."""
    return lower(rtrim(text))


def normalise_for_comparison(text: Column | str, ignore_case: bool) -> Column:
    """Apply ``fold_case`` if ``ignore_case`` is set; otherwise return the column unchanged."""
    text = col(text) if isinstance(text, str) else text
    return fold_case(text) if ignore_case else text
