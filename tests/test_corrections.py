"""Test the state of the stored tables after corrections and exports."""

import csv
from collections import Counter

import pytest

from tallyhouse.jobs import corrections, exports, loading
from tallyhouse.jobs.warehouse import (
    read_dimension_tables,
    read_star,
    read_dimension_versions,
)
from tallyhouse.model import (
    DIM_REGION,
    FACTS,
    LATE_ROWS,
    LOAD_LOG,
    REGION,
    STAGED,
    UNMATCHED_ROWS,
)
from tallyhouse.operators.warehouse_checks import (
    count_fact_violations,
    find_history_violations,
)
from tallyhouse.sources.store import TableStore
from tests.builders import day, make_df, write_test_files, make_staged_row
from tests.compare import collect_rows, collect_star_tables
from tests.stops import Stop, crash_before_commit


def facts_by_region_code(store: TableStore) -> Counter:
    facts = store.read(FACTS).join(store.read(DIM_REGION), "region_key", "left")
    code_expr = "nvl(region_code, string(region_key))"
    return collect_rows(
        facts.selectExpr(code_expr, "icd_key", "cumulative_totals", "report_date")
    )


def test_rollback_restores_previous_load_and_allows_reload(spark, store):
    rows = [
        make_staged_row(on=1),
        make_staged_row("C50", "Chest", on=2, label="Capital E12000007"),
    ]
    staged = make_df(spark, STAGED, rows)
    loading.load_next_delivery(store, staged)
    first_snapshot = collect_star_tables(store)
    loading.load_next_delivery(store, staged)
    second_snapshot = collect_star_tables(store)

    with pytest.raises(Stop), crash_before_commit():
        corrections.roll_back_latest(store)
    assert collect_star_tables(TableStore(spark, store.root)) == second_snapshot
    corrections.roll_back_latest(store)
    assert collect_star_tables(store) == first_snapshot
    loading.load_next_delivery(store, staged)
    assert collect_star_tables(store) == second_snapshot
    assert store.read(LOAD_LOG).count() == 2


def test_reload_rewrites_only_restated_dates(spark, store):
    loading.catch_up(
        store, make_df(spark, STAGED, [make_staged_row(on=n) for n in (1, 3, 4, 5)])
    )
    folders_before = store.folders(FACTS)
    restated = [
        make_staged_row(on=2, total=20),
        make_staged_row(on=3, total=99, hour=7),
        make_staged_row(on=3, total=30, hour=8),
        make_staged_row("X99", on=4),
    ]
    staged = make_df(spark, STAGED, restated)
    for _ in range(2):
        assert corrections.reload_past_dates(store, staged) == [day(2), day(3), day(4)]

    totals = store.read(FACTS).select("report_date", "cumulative_totals")
    assert collect_rows(totals) == Counter(
        [(day(1), 1), (day(2), 20), (day(3), 30), (day(5), 1)]
    )
    assert set(folders_before) & set(store.folders(FACTS)) == {
        folders_before[0],
        folders_before[-1],
    }
    assert collect_rows(store.read(UNMATCHED_ROWS).select("icd_code")) == {("X99",): 1}
    loading.catch_up(store, staged)
    assert store.read(LATE_ROWS).isEmpty()


def test_repair_fixes_history_and_preserves_facts(awkward_warehouse):
    store = awkward_warehouse
    facts_before = facts_by_region_code(store)
    corrections.repair_dimension(store, REGION)
    assert find_history_violations(read_dimension_versions(store, [REGION])).isEmpty()
    assert facts_by_region_code(store) == facts_before

    repaired = collect_star_tables(store)
    corrections.repair_dimension(store, REGION)
    assert collect_star_tables(store) == repaired


def test_late_merge_rekeys_facts_and_preserves_unstaged_codes(
    spark, awkward_warehouse, awkward_staged
):
    store = awkward_warehouse
    unstaged_region = 7, "E99999999", "Never delivered", day(9), day(1)
    with store.change() as transaction:
        transaction.append(DIM_REGION, make_df(spark, DIM_REGION, [unstaged_region]))
    facts_before = facts_by_region_code(store)

    timeline = corrections.merge_late_members(store, awkward_staged, REGION)
    assert collect_rows(store.read(DIM_REGION))[unstaged_region] == 1
    assert store.read(DIM_REGION).count() == timeline.count() + 1
    assert facts_by_region_code(store) == facts_before
    violations = count_fact_violations(store.read(FACTS), read_dimension_tables(store))
    assert set(collect_rows(violations.select("outside_region"))) == {(0,)}


def test_upsert_is_idempotent(awkward_warehouse, awkward_staged):
    store = awkward_warehouse
    exports.seed_current_totals(store, read_star(store))
    exports.upsert_current_totals(store, awkward_staged)
    first_result = collect_rows(store.read(exports.CURRENT_TOTALS))
    exports.upsert_current_totals(store, awkward_staged)
    assert collect_rows(store.read(exports.CURRENT_TOTALS)) == first_result


def test_flat_export_overwrites_previous_export(spark, awkward_warehouse, tmp_path):
    store = awkward_warehouse
    folder = write_test_files(tmp_path / "out", {"readme.txt": "not ours"})
    export_path = exports.export_flat(read_star(store), folder)
    corrections.roll_back_latest(store)
    assert exports.export_flat(read_star(store), folder) == export_path
    columns = ["report_date", "cumulative_totals"]
    assert collect_rows(spark.read.parquet(export_path)[columns]) == collect_rows(
        store.read(FACTS)[columns]
    )
    assert (tmp_path / "out/readme.txt").exists()


def test_matrix_export_writes_csv_with_header_and_is_idempotent(
    awkward_warehouse, tmp_path
):
    for _ in range(2):
        matrix = exports.export_matrix(read_star(awkward_warehouse), str(tmp_path))
    written_rows = Counter()
    for path in (tmp_path / "matrix").glob("*.csv"):
        header, *lines = csv.reader(path.read_text().splitlines())
        assert header == matrix.columns
        written_rows.update(map(tuple, lines))
    expected = (
        tuple("" if cell is None else str(cell) for cell in row)
        for row in matrix.collect()
    )
    assert written_rows == Counter(expected)
