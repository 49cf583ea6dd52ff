"""Test lookup joins, row numbering and reshaping against their built-in Spark equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, expr, rank, row_number, spark_partition_id

from tallyhouse.operators.joins import BROADCAST_LIMIT_SETTING, lookup_join
from tallyhouse.operators.ordering import number_rows, rank_rows
from tallyhouse.operators.reshape import unpivot
from tests.compare import collect_rows

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark):
    """Return skewed rows: a third have key 0, up to a tenth a null key, and the rest unique keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 != 1 THEN id END AS key"
    return spark.range(ROW_COUNT, numPartitions=10).selectExpr(
        "id", key_expr, "id % 2 AS half"
    )


@pytest.fixture
def table(spark):
    return spark.range(0, ROW_COUNT, 2).selectExpr("id AS key", "id + 5 AS value")


@pytest.fixture
def no_room_to_broadcast(as_if_large, settings):
    settings({BROADCAST_LIMIT_SETTING: "1000", "spark.sql.shuffle.partitions": "20"})


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(skewed, table, no_room_to_broadcast, how):
    assert collect_rows(lookup_join(skewed, table, "key", how)) == collect_rows(
        skewed.join(table, "key", how)
    )


def test_skew_join_spreads_hot_key_across_partitions(
    skewed, table, no_room_to_broadcast
):
    def max_partition_size(df) -> int:
        return max(collect_rows(df.select(spark_partition_id())).values())

    assert max_partition_size(skewed.join(table, "key", "left")) > ROW_COUNT / 3
    assert (
        max_partition_size(lookup_join(skewed, table, "key", "left")) < ROW_COUNT / 10
    )


def test_left_lookup_join_with_condition_keeps_unmatched_rows(skewed, table):
    joined = lookup_join(skewed, table, "key", "left", expr("id < value"))
    expected = skewed.join(table, "key", "left").selectExpr(
        "id", "key", "half", "if(id < value, value, NULL)"
    )
    assert collect_rows(joined) == collect_rows(expected)


@pytest.mark.parametrize("within", [[], ["half"]])
def test_row_numbers_and_ranks_match_window_functions(skewed, as_if_large, within):
    df = skewed.fillna(-1)
    window = Window.partitionBy(*within)
    row_numbers = row_number().over(window.orderBy("key", "id"))
    ranks = rank().over(window.orderBy(desc("key")))
    numbered = number_rows(df, ["key", "id"], "n", within)
    assert collect_rows(numbered) == collect_rows(df.select("*", row_numbers))
    ranked = rank_rows(df, "key", "n", within).select(*df.columns, "n")
    assert collect_rows(ranked) == collect_rows(df.select("*", ranks))


def test_unpivot_requires_id_columns_but_not_region_columns(table):
    with pytest.raises(ValueError, match="sex"):
        unpivot(table, ["key", "sex"])
    result = unpivot(table, ["key", "value"])
    assert result.columns == ["key", "value", "region", "registration_totals"]
    assert result.isEmpty()
