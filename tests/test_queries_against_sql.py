"""Test that every named query with a SQL equivalent matches its reference SQL."""

from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pytest

from tallyhouse.plans.catalogue import QUERIES
from tallyhouse.plans.sql import equivalent_sql, list_sql_queries
from tests.compare import assert_same_table, connect_duckdb


@dataclass
class QueryRun:
    data_dir: str
    has_rows: bool
    results: dict[str, Future]


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    return connect_duckdb(data_dir).sql(equivalent_sql(name)).to_arrow_table()


@pytest.fixture(scope="module", params=["sample_data", "awkward_data", "empty_data"])
def run(request, spark) -> QueryRun:
    """Run the selected queries on one dataset concurrently, since each leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    cases = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    query_names = [case["name"] for case in cases if case.get("run") == request.param]

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(run_query, name) for name in query_names}
    return QueryRun(data_dir, request.param != "empty_data", futures)


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(run, name):
    expected = run_reference_sql(name, run.data_dir)
    assert expected.num_rows > 0 or not run.has_rows
    assert_same_table(run.results[name].result(), expected)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(list_sql_queries())))
def test_queries_without_reference_sql_return_no_rows_for_empty_tables(
    spark, empty_data, name
):
    assert QUERIES[name](spark, empty_data).collect() == []


@pytest.mark.parametrize(
    "name",
    [
        "sheet_unpivot",
        "staging_latest_arrival",
        "warehouse_catch_up_load",
        "fact_history_load",
        "dim_region_late_merge",
        "star_flat_export",
        "report_top_sites_by_region",
        "report_rank_moves",
    ],
)
def test_query_matches_reference_sql_without_broadcast(
    spark, awkward_data, as_if_large, name
):
    result = QUERIES[name](spark, awkward_data).toArrow()
    assert_same_table(result, run_reference_sql(name, awkward_data))
