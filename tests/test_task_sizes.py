"""Test that per-task memory use, shuffle volume and output stay bounded as staging grows."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from tallyhouse.jobs.warehouse import read_star
from tallyhouse.model import DIM_GENDER, DIM_ICD, DIM_REGION, FACTS, STAGED
from tallyhouse.operators.cell_totals import (
    get_latest_totals,
    compute_loaded_totals,
    compute_staged_totals,
)
from tallyhouse.operators.cleaning import compact_staging, keep_latest_arrival
from tallyhouse.operators.joins import BROADCAST_LIMIT_SETTING
from tallyhouse.operators.partitions import (
    TASK_ROWS_SETTING,
    repartition_for_sum,
    aggregate_within_files,
    task_count,
    with_bucket,
)
from tallyhouse.operators.staging_checks import audit_deliveries
from tallyhouse.plans import analysis, reports, staging
from tallyhouse.sources.tables import DataFolder, stream_table
from tallyhouse.streaming.ingest import DISTINCT_RECORDS, drop_resent_records
from tests.builders import day, make_df, make_staged_row, write_tables
from tests.compare import collect_rows

FILE_COUNT = 20
ROWS = [
    make_staged_row(f"C{code}", on=on)
    for on in range(1, FILE_COUNT + 1)
    for code in range(30)
]
# Cells with multiple surrogate keys and spellings, duplicates, orphan keys, nulls and a resent file.
CELL_TABLES = {
    DIM_ICD: [
        (key, code, "Site", day(1), None) for key, code in enumerate(["C1", "C1", "C2"])
    ],
    DIM_GENDER: [(1, "Female")],
    DIM_REGION: [(1, "E12000007", "London", day(1), None)],
    FACTS: [
        *[(0, 1, 1, 10, day(5))] * 3,
        (1, 1, 1, 1, day(5)),
        (1, 1, 1, 99, day(4)),
        (0, 1, 7, 99, day(9)),
        (None, 1, 1, 99, day(9)),
        (2, 1, 1, 99, day(5)),
    ],
    STAGED: [
        make_staged_row("C1", on=4, total=99),
        *[make_staged_row("C2", on=5, total=20)] * 3,
        make_staged_row("C2", on=5, total=2, sex="FEMALES"),
        make_staged_row("C2", on=5, total=99, hour=5),
        make_staged_row("C2", on=6, total=None),
        make_staged_row("C2", on=None),
        make_staged_row(None, label=None),
        make_staged_row("C3", total=3),
    ],
}


@pytest.fixture
def send(spark, store, tmp_path):
    """Stream rows as one micro-batch and return all deduplicated records written so far."""

    def run(rows: list[tuple]):
        folder = str(tmp_path / "in")
        make_df(spark, STAGED, rows).write.parquet(folder, mode="append")
        drop_resent_records(
            stream_table(spark, STAGED, folder), store
        ).awaitTermination()
        return store.read(DISTINCT_RECORDS)

    return run


@pytest.mark.parametrize("row_count", [0, 10**7, 10**9, 10**11])
def test_rows_per_task_are_bounded(spark, row_count):
    assert row_count / task_count(spark, row_count) <= 2_500_000


def test_large_file_is_split_across_tasks(spark, settings):
    settings({TASK_ROWS_SETTING: "400"})
    file_expr = (
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN string(id % 500) ELSE 'large' END"
    )
    df = spark.range(8000).selectExpr(
        f"{file_expr} AS source_file", "nullif(id % 6000, 2) AS value"
    )
    counts_df = aggregate_within_files(df, df.columns, F.count("*"))
    assert collect_rows(counts_df) == collect_rows(df.groupBy(*df.columns).count())
    assert max(collect_rows(counts_df.select(spark_partition_id())).values()) < 600


def test_records_from_same_source_file_share_output_file(send, as_if_large):
    counts_by_file = collect_rows(
        send(ROWS + ROWS).select("source_file", input_file_name())
    )
    assert list(counts_by_file.values()) == [len(ROWS) // FILE_COUNT] * FILE_COUNT


def test_resent_records_with_null_source_file_are_deduplicated(send, as_if_large):
    null_file_row = (None, *make_staged_row()[1:])
    corrected_row = (None, *make_staged_row(total=2)[1:])
    send([null_file_row, make_staged_row()])
    records_df = send([null_file_row, corrected_row]).select(
        "source_file", "registration_totals"
    )
    assert collect_rows(records_df) == {
        (None, 1): 1,
        (None, 2): 1,
        ("feed/1.csv", 1): 1,
    }


def test_compaction_colocates_rows_by_source_file(spark, as_if_large):
    compacted_df = compact_staging(make_df(spark, STAGED, ROWS + ROWS))
    partition_counts = collect_rows(
        compacted_df.select("source_file", spark_partition_id())
    )
    assert list(partition_counts.values()) == [len(ROWS) // FILE_COUNT] * FILE_COUNT
    assert collect_rows(compacted_df) == {(*row, 2): 1 for row in ROWS}


def test_compaction_does_not_shuffle_unique_rows(spark):
    staged = make_df(spark, STAGED, [*ROWS, ROWS[0]]).coalesce(1)
    partitions_df = compact_staging(staged).select("copies", spark_partition_id())
    assert collect_rows(partitions_df)[1, 0] == len(ROWS) - 1


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_compaction_counts_edge_case_rows_with_and_without_broadcast(
    spark, settings, limit
):
    settings({BROADCAST_LIMIT_SETTING: limit, TASK_ROWS_SETTING: "16"})
    row_counts = {
        make_staged_row(): 3,
        make_staged_row(description=None): 2,
        make_staged_row(description=""): 1,
        # Spark's hash functions skip nulls, so these two rows collide.
        make_staged_row("C1", None): 1,
        make_staged_row(None, "C1"): 1,
        (*make_staged_row()[:2], *[None] * 6): 2,
    }
    rows = [row for row, count in row_counts.items() for _ in range(count)]
    dropped_rows = [make_staged_row(hour=5), (None, *make_staged_row()[1:])] * 2
    compacted_df = compact_staging(make_df(spark, STAGED, rows + dropped_rows))
    assert collect_rows(compacted_df) == {
        (*row, count): 1 for row, count in row_counts.items()
    }
    assert compact_staging(make_df(spark, STAGED, [])).isEmpty()


def test_compaction_repartitions_when_date_count_hits_writer_limit(spark, settings):
    settings(
        {
            "spark.sql.maxConcurrentOutputFileWriters": str(FILE_COUNT),
            TASK_ROWS_SETTING: "60",
        }
    )
    compacted_df = compact_staging(make_df(spark, STAGED, ROWS).coalesce(1))
    assert max(collect_rows(compacted_df.select(spark_partition_id())).values()) < 120


def test_broadcast_lookup_excludes_files_sent_once(spark, settings, capsys):
    settings(
        {BROADCAST_LIMIT_SETTING: "500", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    staged = make_df(spark, STAGED, [*ROWS, make_staged_row(hour=5)])
    latest_df = keep_latest_arrival(staged, staged)
    latest_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert collect_rows(latest_df) == dict.fromkeys(ROWS, 1)


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_latest_arrival_drops_rows_with_null_source_file_or_arrival_time(
    spark, settings, limit
):
    settings(
        {BROADCAST_LIMIT_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    row = make_staged_row()
    null_key_rows = [
        (None, *row[1:]),
        (row[0], None, *row[2:]),
        ("other.csv", None, *row[2:]),
    ]
    staged = make_df(
        spark,
        STAGED,
        [make_staged_row(hour=4), row, *null_key_rows, make_staged_row(hour=5), row],
    )
    assert collect_rows(keep_latest_arrival(staged, staged)) == {row: 2}


def test_audit_does_not_aggregate_in_scan_stage(spark, tmp_path, capsys, settings):
    settings({TASK_ROWS_SETTING: "20"})
    staging.staging_load_audit(spark, write_tables(tmp_path, {STAGED: ROWS})).explain()
    scan_stage = capsys.readouterr().out.rpartition("Exchange")[2]
    assert "FileScan" in scan_stage
    assert "Aggregate" not in scan_stage
    assert int(re.search(r", (\d+)\), REPARTITION", scan_stage)[1]) >= len(ROWS) / 20


@pytest.mark.parametrize("task_rows", ["8", "1000"])
def test_audit_counts_edge_case_rows_in_split_and_unsplit_files(
    spark, settings, task_rows
):
    settings({TASK_ROWS_SETTING: task_rows})
    row = make_staged_row(total=5)
    resent_row = make_staged_row(total=5, hour=7)
    invalid_rows = [
        make_staged_row(total=None),
        make_staged_row(description=None),
        (*row[:2], *[None] * 6),
    ]
    null_key_rows = [(None, *row[1:]), (row[0], None, *row[2:])]
    unique_rows = [
        resent_row,
        make_staged_row(description="", total=5),
        make_staged_row("C00-C97"),
    ]
    audit_df = audit_deliveries(
        make_df(spark, STAGED, [row, *invalid_rows, *null_key_rows] * 2 + unique_rows)
    )
    assert collect_rows(audit_df) == {
        (*row[:2], 10, 6, 1, 3, 4, 15): 1,
        (*resent_row[:2], 1, 0, 0, 1, 0, 5): 1,
        (None, row[1], 2, 2, 0, 0, 1, 0): 1,
        (row[0], None, 2, 2, 0, 0, 1, 0): 1,
    }
    assert audit_deliveries(make_df(spark, STAGED, [])).isEmpty()


def test_cell_totals_shuffle_once_and_do_not_aggregate_in_scan_stage(
    spark, tmp_path, capsys
):
    data = DataFolder(spark, write_tables(tmp_path, CELL_TABLES))
    star = read_star(data)
    for totals in (
        compute_loaded_totals(star.facts, star.tables),
        compute_staged_totals(data.read(STAGED)),
    ):
        get_latest_totals(totals, "any").explain()
        plan_above_joins = capsys.readouterr().out.partition("Join")[0]
        _, scan_stage = plan_above_joins.split("Exchange")
        assert "Aggregate" not in scan_stage


def test_skewed_keys_are_preaggregated_before_shuffle(spark, settings):
    settings({TASK_ROWS_SETTING: "400"})
    key_expr = "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END"
    df = with_bucket(
        spark.range(8000).selectExpr(f"{key_expr} AS key", "id % 3 AS day", "id"), "key"
    )
    repartitioned_df = repartition_for_sum(df, ["key"], ["key", "day"], "id", df)
    actual_df, expected_df = (
        input_df.groupBy("key", "day").sum("id") for input_df in (repartitioned_df, df)
    )
    assert collect_rows(actual_df) == collect_rows(expected_df)
    assert (
        max(collect_rows(repartitioned_df.select(spark_partition_id())).values()) < 400
    )


@pytest.mark.parametrize("task_rows", ["2", "1000"])
def test_current_totals_handle_edge_case_rows_with_and_without_skew(
    spark, tmp_path, settings, as_if_large, task_rows
):
    settings({TASK_ROWS_SETTING: task_rows})
    totals_df = reports.current_totals_upsert(
        spark, write_tables(tmp_path, CELL_TABLES)
    )
    assert collect_rows(totals_df.drop("sex", "region_code")) == {
        ("C1", day(5), 31, "loaded"): 1,
        ("C2", day(5), 62, "staged"): 1,
        ("C3", day(1), 3, "staged"): 1,
    }


@pytest.mark.parametrize(
    "query",
    [
        analysis.series_increments,
        analysis.series_outliers,
        analysis.series_trend_forecast,
    ],
)
def test_series_queries_do_not_sort_in_scan_stage(spark, tmp_path, capsys, query):
    query(spark, write_tables(tmp_path, {STAGED: ROWS})).explain()
    scan_stage = capsys.readouterr().out.rpartition("Exchange")[2]
    assert "FileScan" in scan_stage
    assert "Sort" not in scan_stage


def test_increments_partition_count_scales_with_row_count(spark, tmp_path, settings):
    settings({TASK_ROWS_SETTING: "20"})
    increments_df = analysis.series_increments(
        spark, write_tables(tmp_path, {STAGED: ROWS})
    )
    assert increments_df.rdd.getNumPartitions() >= len(ROWS) / 20
    assert increments_df.count() == len(ROWS)


def test_outliers_partition_count_scales_with_row_count(spark, tmp_path, settings):
    settings({TASK_ROWS_SETTING: "20"})
    rows = [*ROWS, make_staged_row("C7", on=FILE_COUNT + 1, total=0)]
    outliers_df = analysis.series_outliers(
        spark, write_tables(tmp_path, {STAGED: rows})
    )
    assert outliers_df.rdd.getNumPartitions() >= len(rows) / 20
    assert collect_rows(outliers_df.select("icd_code", "increment", "kind")) == {
        ("C7", -1, "fall"): 1
    }


def test_outliers_add_no_buffering_operators_to_increments_plan(
    spark, tmp_path, capsys
):
    data_dir = write_tables(tmp_path, {STAGED: ROWS})

    def count_buffering_operators(query) -> dict[str, int]:
        query(spark, data_dir).explain()
        plan = capsys.readouterr().out
        return {
            operator: plan.count(operator)
            for operator in ("Exchange", "Sort [", "HashAggregate")
        }

    assert count_buffering_operators(
        analysis.series_outliers
    ) == count_buffering_operators(analysis.series_increments)
