"""Test warehouse loads against a day-by-day Python reference, including reruns and crash recovery."""

from collections import Counter
from pathlib import Path

import pytest

from tallyhouse.jobs import loading, staging
from tallyhouse.jobs.warehouse import create_warehouse, read_latest_star
from tallyhouse.model import (
    CLEAN,
    DIM_GENDER,
    DIM_ICD,
    DIM_REGION,
    DIMENSIONS,
    FACTS,
    ICD,
    LATE_ROWS,
    LOAD_LOG,
    QUARANTINE,
    STAGED,
    TEXT_CONFLICTS,
    UNMATCHED_ROWS,
)
from tallyhouse.operators.reports import top_sites
from tallyhouse.plans.loads import warehouse_case_blind_run
from tallyhouse.sources.store import TableStore
from tests import awkward, by_hand
from tests.builders import day, make_df, read_rows, make_staged_row
from tests.compare import collect_rows, collect_star_tables
from tests.stops import Stop, crash_before_commit


@pytest.fixture
def staged(spark):
    """Staged rows with a reverted rename, a conflicting description, a total and an invalid row."""
    rows = [
        make_staged_row(on=1),
        make_staged_row(on=1, label="England"),
        make_staged_row(description="Breasts", on=2),
        make_staged_row(description="Chest", on=2),
        make_staged_row(on=2, total=None),
        make_staged_row(on=3, sex="Males"),
    ]
    return make_df(spark, STAGED, rows)


BREAST_HISTORY = Counter(
    [
        (1, "C50", "Breast", day(1), day(2)),
        (2, "C50", "Breasts", day(2), day(3)),
        (3, "C50", "Breast", day(3), None),
    ]
)


@pytest.mark.parametrize("seed", [2, 3, 4])
def test_catch_up_matches_daily_reference_load(spark, store, seed):
    tables = awkward.tables(seed)
    star_tables = [DIM_ICD, DIM_GENDER, DIM_REGION, FACTS]
    with store.change() as change:
        for table in star_tables:
            change.replace(table, make_df(spark, table, tables[table]))
    loading.catch_up(store, make_df(spark, STAGED, tables[STAGED]))

    by_hand.Warehouse(*map(tables.get, star_tables)).load(
        by_hand.clean_records([r[2:] for r in tables[STAGED]])
    )
    assert collect_star_tables(store) == {
        table.name: Counter(tables[table]) for table in star_tables
    }


def test_resumed_catch_up_matches_daily_loads(spark, store, staged, tmp_path):
    loaded_dates = [loading.load_next_delivery(store, staged) for _ in range(4)]
    assert loaded_dates == [day(1), day(2), day(3), None]
    assert collect_rows(store.read(DIM_ICD)) == BREAST_HISTORY

    root = str(tmp_path / "stopped")
    with pytest.raises(Stop), crash_before_commit(
        lambda text: day(3).isoformat() in text
    ):
        loading.catch_up(TableStore(spark, root), staged, dates_per_commit=2)
    resumed_store = TableStore(spark, root)
    assert resumed_store.dates(FACTS) == [day(1), day(2)]
    assert resumed_store.read(DIM_ICD).count() == 2
    assert loading.catch_up(resumed_store, staged) == [day(3)]
    assert loading.catch_up(resumed_store, staged) == []

    assert collect_star_tables(resumed_store) == collect_star_tables(store)
    arrived_at = staged.first().arrived_at
    for warehouse in (store, resumed_store):
        assert collect_rows(warehouse.read(LOAD_LOG)) == {
            (day(n), arrived_at): 1 for n in (1, 2, 3)
        }
        assert collect_rows(warehouse.read(QUARANTINE)) == {
            (*make_staged_row(on=2, total=None), "null_field"): 1
        }
        assert collect_rows(warehouse.read(TEXT_CONFLICTS)) == {
            ("icd", "C50", day(2), "Breasts", 2): 1
        }
        assert warehouse.read(LATE_ROWS).isEmpty()


def test_late_arriving_rows_are_recorded_but_not_loaded(spark, store, staged):
    assert loading.load_next_delivery(store, staged, day(3)) == day(3)
    assert loading.load_next_delivery(store, staged, day(3)) is None
    with pytest.raises(ValueError, match="late"):
        loading.load_next_delivery(store, staged, day(2))

    resent_df = make_df(spark, STAGED, [make_staged_row(on=3, total=9, hour=7)])
    assert loading.catch_up(store, staged.union(resent_df)) == []
    late_df = store.read(LATE_ROWS).select("report_date", "registration_totals")
    assert collect_rows(late_df) == {(day(1), 1): 1, (day(2), 1): 2, (day(3), 9): 1}
    assert store.read(FACTS).count() == 1


def test_dimensions_and_facts_load_as_separate_jobs(store, staged):
    create_warehouse(store)
    assert loading.load_facts(store, staged) == []
    assert collect_rows(store.read(UNMATCHED_ROWS).select("missing_in")) == {
        (("icd", "gender", "region"),): 4
    }

    for dimension in (*DIMENSIONS, *DIMENSIONS):
        loading.load_dimension(store, staged, dimension)
    assert collect_rows(store.read(DIM_ICD)) == BREAST_HISTORY
    assert collect_rows(store.read(DIM_GENDER)) == Counter([(1, "Female"), (2, "Male")])
    assert store.read(TEXT_CONFLICTS).count() == 1
    with pytest.raises(ValueError, match="ahead of the facts"):
        loading.catch_up(store, staged)

    assert loading.load_facts(store, staged) == [day(1), day(2), day(3)]
    assert loading.load_facts(store, staged) == []
    assert collect_rows(store.read(FACTS).select("icd_key")) == {(3,): 4}
    assert store.read(UNMATCHED_ROWS).isEmpty()


def test_dimension_load_includes_second_feed_for_latest_date(spark, store):
    rows = [
        make_staged_row(on=1),
        make_staged_row("C50", "Chest", on=2),
        make_staged_row("C50", "Rival", on=2),
    ]
    loading.load_dimension(store, make_df(spark, STAGED, rows), ICD)
    loading.load_dimension(
        store, make_df(spark, STAGED, [*rows, make_staged_row("C18", "Colon", 2)]), ICD
    )
    assert sorted(collect_rows(store.read(DIM_ICD)).elements()) == [
        (1, "C50", "Breast", day(1), day(2)),
        (2, "C50", "Chest", day(2), None),
        (3, "C18", "Colon", day(2), None),
    ]
    assert store.read(TEXT_CONFLICTS).count() == 1


def test_crash_before_commit_does_not_expire_or_insert_scd2_rows(spark, store, staged):
    loading.load_next_delivery(store, staged)
    before = collect_star_tables(store)
    with pytest.raises(Stop), crash_before_commit():
        loading.load_dimension(store, staged, ICD)
    assert collect_star_tables(TableStore(spark, store.root)) == before


def test_warehouse_rebuild_is_idempotent(store, staged):
    loading.rebuild_warehouse(store, staged)
    first_snapshot = collect_star_tables(store)
    loading.rebuild_warehouse(store, staged)
    assert collect_star_tables(store) == first_snapshot
    assert first_snapshot[DIM_ICD.name] == BREAST_HISTORY
    assert store.read(LOAD_LOG).count() == 3
    with pytest.raises(ValueError, match="orphan"):
        loading.rebuild_dimensions(store, staged)


def test_fact_and_unmatched_counts_sum_to_clean_row_count(
    awkward_warehouse, awkward_staged
):
    store = awkward_warehouse
    staging.quarantine_rows(store, awkward_staged)
    loading.load_fact_history(store, awkward_staged)
    expected = by_hand.clean_records(
        [row[2:] for row in collect_rows(awkward_staged).elements()]
    )
    assert collect_rows(store.read(CLEAN).drop("source_file", "arrived_at")) == Counter(
        expected
    )
    assert store.read(FACTS).count() + store.read(UNMATCHED_ROWS).count() == len(
        expected
    )


def test_clean_view_is_queryable_with_sql(spark, staged):
    staging.create_clean_view(staged)
    assert (
        spark.sql("SELECT * FROM clean_registrations WHERE sex = 'Female'").count() == 3
    )


def test_daily_load_quarantines_null_dates_and_dates_without_valid_rows(spark, store):
    invalid_rows = [
        make_staged_row(on=None),
        make_staged_row(on=1, total=None),
        make_staged_row(on=3, sex=None),
    ]
    staged = make_df(spark, STAGED, [*invalid_rows, make_staged_row(on=2)])
    assert [loading.load_next_delivery(store, staged) for _ in range(3)] == [
        day(2),
        None,
        None,
    ]
    assert collect_rows(store.read(QUARANTINE).drop("reason")) == Counter(invalid_rows)


def test_catch_up_reprocesses_only_changed_dates(spark, store, staged):
    loading.catch_up(store, staged)
    files = set(Path(store.root).rglob("*"))
    quarantine_folders = store.folders(QUARANTINE)
    assert loading.catch_up(store, staged) == []
    assert set(Path(store.root).rglob("*")) == files

    # This row's arrival timestamp is earlier than that of every row already checked.
    backdated_row = make_staged_row(on=1, total=None, hour=1)
    loading.catch_up(store, staged.union(make_df(spark, STAGED, [backdated_row])))
    assert set(quarantine_folders) < set(store.folders(QUARANTINE))
    assert store.read(QUARANTINE).count() == 2


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (loading.load_facts, 2),
        (loading.load_fact_history, 2),
        (loading.load_next_delivery, 4),
        (loading.catch_up, 4),
    ],
)
def test_staging_scan_count_without_broadcast(
    spark, awkward_warehouse, as_if_large, job, scans
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    staged = make_df(
        spark,
        STAGED,
        [make_staged_row(), make_staged_row("C18"), make_staged_row(total=None)],
    )
    job(awkward_warehouse, staged.mapInArrow(count_rows, STAGED.ddl))
    assert rows_read.value == 3 * scans


def load_stepwise(store: TableStore, staged, ignore_case: bool) -> None:
    for dimension in DIMENSIONS:
        loading.load_dimension(store, staged, dimension, ignore_case)
    loading.load_facts(store, staged, ignore_case)


@pytest.mark.parametrize(
    "job", [load_stepwise, loading.load_next_delivery, loading.catch_up]
)
def test_case_insensitive_loads_preserve_dimension_members_and_reports(
    spark, store, job
):
    sites = [(1, "C50", "Breast", day(1), None), (2, "c50", "BREAST", day(1), None)]
    initial_dimensions = {
        DIM_ICD: sites,
        DIM_GENDER: [(1, "Female"), (2, "female ")],
        DIM_REGION: [(7, "E12000007", "LONDON", day(1), None)],
    }
    with store.change() as change:
        for table, rows in initial_dimensions.items():
            change.replace(table, make_df(spark, table, rows))
    rows = [
        make_staged_row("C50", "breast", 2, 1, "Females"),
        make_staged_row("c50", "Breast ", 2, 2, "FEMALE ", "london e12000007"),
        make_staged_row("C50 ", "Breast", 2, 4, "female"),
        make_staged_row("c18", "colon", 2, 8, "Females "),
        make_staged_row("C18", "Colon", 2, 16, "male"),
        make_staged_row("C18", "Colon", 2, 32, "Males"),
    ]
    job(store, make_df(spark, STAGED, rows), ignore_case=True)

    rows_by_table = {
        name: sorted(rows.elements())
        for name, rows in collect_star_tables(store).items()
    }
    assert rows_by_table[DIM_ICD.name] == [*sites, (3, "C18", "Colon", day(2), None)]
    assert rows_by_table[DIM_GENDER.name] == [
        *initial_dimensions[DIM_GENDER],
        (3, "Male"),
    ]
    assert rows_by_table[DIM_REGION.name] == initial_dimensions[DIM_REGION]
    keys_by_total = {
        total: (icd_key, gender_key)
        for icd_key, gender_key, _, total, _ in rows_by_table[FACTS.name]
    }
    assert keys_by_total == {
        1: (1, 1),
        2: (2, 2),
        4: (1, 1),
        8: (3, 1),
        16: (3, 3),
        32: (3, 3),
    }
    star = read_latest_star(store, ignore_case=True)
    assert top_sites(star).collect() == [("Colon", 8), ("BREAST", 7)]


def test_case_insensitive_run_matches_daily_reference_load(spark, data_dir):
    tables = [
        read_rows(data_dir, table) for table in (DIM_ICD, DIM_GENDER, DIM_REGION, FACTS)
    ]
    rows = by_hand.clean_records([row[2:] for row in read_rows(data_dir, STAGED)])
    expected = Counter(by_hand.build_case_insensitive_reports(tables, rows))
    assert collect_rows(warehouse_case_blind_run(spark, data_dir)) == expected
