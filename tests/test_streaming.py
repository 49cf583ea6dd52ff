"""Test that streaming jobs match batch results regardless of micro-batch boundaries or crashes."""

import json
import os
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.jobs.corrections import roll_back_latest
from tallyhouse.jobs.staging import read_staging
from tallyhouse.jobs.warehouse import read_dimension_tables, read_dimension_versions
from tallyhouse.model import (
    CSV_FILES,
    DIM_GENDER,
    DIM_ICD,
    DIM_REGION,
    FACTS,
    QUARANTINE,
    REJECTED_LINES,
    REJECTED_WORKBOOKS,
    SIGHTINGS,
    STAGED,
    TYPE_2_DIMENSIONS,
    Table,
)
from tallyhouse.operators.warehouse_checks import count_fact_violations
from tallyhouse.plans.sql import equivalent_sql
from tallyhouse.plans.workspace import Workspace
from tallyhouse.sources.files import escape_path, unescape_path, watch_files
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming import ingest, monitors
from tallyhouse.streaming.warehouse import facts_with_versions, maintain_warehouse
from tests.builders import (
    make_arrow_table,
    day,
    make_published_sheet,
    write_test_files,
    read_rows,
    make_staged_row,
    make_workbook,
)
from tests.compare import assert_same_table, connect_duckdb, collect_rows
from tests.stops import crash_after_commit, crash_before_commit


def write_batches(folder: Path, table: Table, batches: list[list[tuple]]) -> None:
    folder.mkdir(exist_ok=True)
    for rows in batches:
        file_index = len(os.listdir(folder))
        pq.write_table(make_arrow_table(table, rows), folder / f"{file_index}.parquet")
        os.utime(folder / f"{file_index}.parquet", (file_index, file_index))


def make_batch_predicate(batch_id: int):
    return lambda text: batch_id in json.loads(text)["marks"].values()


@pytest.fixture
def run_with_stops(spark, tmp_path, awkward_data):
    """Stream a table in three micro-batches, crashing once before a commit and once after."""

    def run(job, table: Table, sort_key=None) -> TableStore:
        rows = read_rows(awkward_data, table)
        rows = sorted(rows, key=sort_key) if sort_key else rows
        batch_size = len(rows) // 3
        write_batches(
            tmp_path / "in",
            table,
            [rows[-batch_size:], rows[:batch_size], rows[batch_size:-batch_size]],
        )

        def run_stream() -> TableStore:
            store = TableStore(spark, str(tmp_path / "tables"))
            source_df = stream_table(
                spark, table, str(tmp_path / "in"), files_per_batch=1
            )
            job(source_df, store).awaitTermination()
            return store

        for crash in (
            crash_before_commit(make_batch_predicate(1)),
            crash_after_commit(make_batch_predicate(1)),
        ):
            with pytest.raises(StreamingQueryException, match="Stop"), crash:
                run_stream()
        return run_stream()

    return run


@pytest.fixture
def stated(awkward_data):
    return (
        lambda name: connect_duckdb(awkward_data)
        .sql(equivalent_sql(name))
        .to_arrow_table()
    )


@pytest.mark.parametrize(
    ("job", "result", "name"),
    [
        (ingest.drop_resent_records, ingest.DISTINCT_RECORDS, "stream_resend_dedup"),
        (
            monitors.track_region_totals,
            monitors.LIVE_REGION_TOTALS,
            "stream_region_totals",
        ),
        (monitors.track_arrivals, monitors.HOURLY_ARRIVALS, "stream_arrival_windows"),
    ],
)
def test_staging_streams_match_reference_sql(run_with_stops, stated, job, result, name):
    assert_same_table(run_with_stops(job, STAGED).read(result).toArrow(), stated(name))


def test_csv_lines_are_ingested_exactly_once(
    spark, awkward_data, run_with_stops, stated
):
    folder = Workspace(spark, awkward_data, "watched").unpack(CSV_FILES, "exchange")
    store = run_with_stops(
        lambda files_df, store: ingest.ingest_csv(
            files_df.withColumn("file_path", escape_path("file_path")), store, folder
        ),
        CSV_FILES,
    )
    expected_metrics = stated("stream_csv_ingest")
    metrics_df = store.read(ingest.INGESTED_FILES).withColumn(
        "file_path", unescape_path("file_path")
    )
    staged = read_staging(store).withColumn("source_file", unescape_path("source_file"))
    assert_same_table(metrics_df.toArrow(), expected_metrics)
    assert_same_table(staged.drop("arrived_at").toArrow(), stated("csv_to_staging"))
    assert store.read(REJECTED_LINES).count() == sum(
        expected_metrics["rejected_lines"].to_pylist()
    )


@pytest.mark.parametrize(
    "order", [None, lambda row: str(row[-1])], ids=["mixed", "latest first"]
)
def test_warehouse_stream_handles_late_arriving_rows(run_with_stops, stated, order):
    store = run_with_stops(maintain_warehouse, STAGED, order)
    versions_df = read_dimension_versions(store, TYPE_2_DIMENSIONS).drop("version_key")
    assert_same_table(
        versions_df.toArrow(), stated("dim_history_rebuild").drop("version_key")
    )
    assert_same_table(
        facts_with_versions(store).toArrow(), stated("stream_warehouse_load")
    )
    assert_same_table(store.read(QUARANTINE).toArrow(), stated("staging_quarantine"))
    assert set(collect_rows(store.read(DIM_GENDER).select("sex")).values()) == {1}


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Stream rows into the store as one micro-batch and return the fact partition folders."""

    def run(*rows: tuple) -> set[str]:
        write_batches(tmp_path / "in", STAGED, [list(rows)])
        staged = stream_table(spark, STAGED, str(tmp_path / "in"))
        maintain_warehouse(staged, store).awaitTermination()
        return set(store.folders(FACTS))

    return run


def test_in_order_batch_skips_old_sightings_and_unchanged_dimensions(store, deliver):
    deliver(make_staged_row(on=1), make_staged_row(on=2))
    versions_before = {
        table: store.version(table) for table in (DIM_ICD, DIM_GENDER, DIM_REGION)
    }
    with patch.object(store, "read", wraps=store.read) as read_spy:
        deliver(
            make_staged_row(on=2),
            make_staged_row("C18", on=2),
            make_staged_row(description="Chest", on=3),
        )
    sighting_reads = [
        call.args[1:] for call in read_spy.call_args_list if call.args[0] is SIGHTINGS
    ]
    assert sighting_reads == [([day(2), day(3)],)]
    assert [
        table
        for table in versions_before
        if store.version(table) != versions_before[table]
    ] == [DIM_ICD]
    assert collect_rows(store.read(FACTS).select("icd_key")) == {
        (1,): 3,
        (2,): 1,
        (3,): 1,
    }


def test_later_batch_does_not_restore_rolled_back_versions(store, deliver):
    deliver(make_staged_row(on=2), make_staged_row(description="Mistake", on=3))
    roll_back_latest(store)
    deliver(make_staged_row(description="Earlier", on=1), make_staged_row(on=4))
    assert sorted(
        collect_rows(store.read(DIM_ICD).drop("icd_key", "icd_code")).elements()
    ) == [
        ("Breast", day(2), None),
        ("Earlier", day(1), day(2)),
    ]


def test_late_arriving_row_rewrites_only_affected_partitions(store, deliver):
    first_folders = deliver(make_staged_row(on=1), make_staged_row(on=3))
    second_folders = deliver(make_staged_row(description="Renamed", on=4))
    third_folders = deliver(make_staged_row(description="Interlude", on=2))
    assert first_folders < second_folders
    assert [folder.rpartition("=")[2] for folder in second_folders - third_folders] == [
        str(day(3))
    ]
    violations_df = count_fact_violations(
        store.read(FACTS), read_dimension_tables(store)
    )
    assert collect_rows(
        violations_df.select("fact_rows", "orphan_icd", "outside_icd")
    ) == {(1, 0, 0): 4}


def test_stream_rejects_warehouse_loaded_by_other_jobs(
    spark, awkward_warehouse, tmp_path
):
    with pytest.raises(ValueError, match="did not come from the stream"):
        maintain_warehouse(
            stream_table(spark, STAGED, str(tmp_path)), awkward_warehouse
        )


def test_file_stream_converts_each_workbook_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "exchange"
    sheet = make_published_sheet(
        ["London E12000007"], [["C50", "Breast", "Females", 7]]
    )
    valid_workbook = make_workbook({"Table 4": sheet})

    def run() -> TableStore:
        store = TableStore(spark, str(tmp_path / "tables"))
        files_df = watch_files(spark, str(landing_dir))
        query = ingest.ingest_workbooks(
            files_df, store, str(output_dir), landing_folder=str(landing_dir)
        )
        query.awaitTermination()
        return store

    write_test_files(
        landing_dir,
        {
            "a/r_2024-04-01.xlsx": valid_workbook,
            "a/cut_2024-04-01.xlsx": valid_workbook[:50],
        },
    )
    write_test_files(landing_dir, {"a/empty.xlsx": b""})
    with pytest.raises(StreamingQueryException, match="Stop"), crash_after_commit():
        run()
    original_mtime = (output_dir / "a/r_2024-04-01.csv").stat().st_mtime_ns

    write_test_files(landing_dir, {"b/r_2024-04-01.xlsx": valid_workbook})
    os.utime(landing_dir / "b/r_2024-04-01.xlsx", (1, 1))
    store = run()
    assert collect_rows(store.read(ingest.CONVERSION_METRICS)) == {
        (day(1), 2, 2, 2, 14): 1
    }
    assert collect_rows(store.read(REJECTED_WORKBOOKS)) == {
        ("a/cut_2024-04-01.xlsx", "unreadable"): 1,
        ("a/empty.xlsx", "unreadable"): 1,
    }
    assert (output_dir / "a/r_2024-04-01.csv").stat().st_mtime_ns == original_mtime
    assert (output_dir / "b/r_2024-04-01.csv").exists()


def test_file_stream_records_empty_csv_files(spark, store, tmp_path):
    for files in (
        {"a.csv": "", "b.csv": "h\nC50,Breast,Males,London,7,2024-04-01"},
        {"c.csv": ""},
    ):
        folder = write_test_files(tmp_path / "in", files)
        ingest.ingest_csv(watch_files(spark, folder), store, folder).awaitTermination()
    assert sorted(collect_rows(store.read(ingest.INGESTED_FILES)).elements()) == [
        ("a.csv", 0, 0, 0, None),
        ("b.csv", 1, 0, 7, day(1)),
        ("c.csv", 0, 0, 0, None),
    ]
