"""Registry of all named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import (
    analysis,
    corrections,
    loads,
    reports,
    sheets,
    staging,
    streams,
    upkeep,
    workbooks,
)

_QUERY_MODULES = (
    workbooks,
    sheets,
    staging,
    loads,
    corrections,
    upkeep,
    reports,
    analysis,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
