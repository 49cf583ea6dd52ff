"""Test the physical plan properties that queries need to scale to large tables."""

import contextlib
import io

import pytest

from tallyhouse.plans.catalogue import QUERIES


@pytest.fixture
def plan_of(spark, sample_data):
    def explain(name: str) -> str:
        with contextlib.redirect_stdout(io.StringIO()) as buffer:
            QUERIES[name](spark, sample_data).explain("formatted")
        return buffer.getvalue()

    return explain


@pytest.mark.parametrize(
    "name", ["report_region_totals", "report_top_sites", "report_region_gap"]
)
def test_latest_date_filter_is_pushed_down_to_fact_scan(plan_of, name):
    assert "EqualTo(report_date," in plan_of(name)


def test_region_totals_prune_unused_columns(plan_of):
    assert "icd_key" not in plan_of("report_region_totals")


def test_top_sites_push_down_region_filter_and_avoid_global_sort(plan_of):
    plan = plan_of("report_top_sites")
    assert "EqualTo(region_name,London)" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["staging_clean_view", "matrix_unpivot"])
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_outliers_reuse_increment_partitioning(plan_of):
    assert plan_of("series_outliers").count("hashpartitioning") == 2


@pytest.mark.parametrize(
    "name", ["report_rank_moves", "delivery_calendar", "grouped_code_check"]
)
def test_plan_has_no_single_partition_or_cross_join(plan_of, name):
    plan = plan_of(name)
    assert not [
        operator
        for operator in ("SinglePartition", "Cartesian", "NestedLoop")
        if operator in plan
    ]
