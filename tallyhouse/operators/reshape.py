"""Reshape DataFrames between wide and long formats."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when


def unpivot(
    df: DataFrame,
    ids: Sequence[str],
    variable_column: str = "region",
    value_column: str = "registration_totals",
) -> DataFrame:
    """Unpivot to one row per input row and non-ID column, keeping null values."""
    missing = [name for name in ids if name not in df.columns]
    if missing:
        raise ValueError(f"the matrix lacks the id columns {missing}")
    id_columns = [_quote_identifier(name) for name in ids]
    unpivot_columns = [
        _quote_identifier(name) for name in df.columns if name not in ids
    ]
    if not unpivot_columns:
        nulls = {
            variable_column: lit(None).cast("string"),
            value_column: lit(None).cast("bigint"),
        }
        return df.select(*id_columns).withColumns(nulls).limit(0)
    return df.unpivot(id_columns, unpivot_columns, variable_column, value_column)


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    conditions: Mapping[str, Column],
    default: int | None = 0,
) -> DataFrame:
    """Group by ``keys`` and sum ``measure`` into one column per named condition.

    If no rows match a condition, its sum is 0, or null with ``default=None``.
    """
    value = col(measure)
    return df.groupBy(*keys).agg(
        *(
            F.sum(when(condition, value).otherwise(default)).alias(name)
            for name, condition in conditions.items()
        )
    )


def _quote_identifier(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"
