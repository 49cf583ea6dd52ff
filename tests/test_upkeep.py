"""Test file compaction and warehouse publishing for readers that do not use this library."""

from collections import Counter
from pathlib import Path

import pytest

from tallyhouse.jobs.compaction import compact_files, get_file_stats
from tallyhouse.jobs.corrections import roll_back_latest
from tallyhouse.jobs.loading import load_next_delivery
from tallyhouse.jobs.publishing import publish_warehouse
from tallyhouse.model import FACTS, STAR_TABLES
from tallyhouse.operators.cleaning import clean_rows
from tallyhouse.plans.upkeep import fact_compaction
from tallyhouse.sources.store import TableStore
from tests.builders import day, make_df, read_rows
from tests.compare import collect_rows, collect_star_tables
from tests.stops import Stop, crash_before_commit


def test_published_views_expose_current_rows_to_plain_spark_session(
    spark, awkward_warehouse, awkward_staged, tmp_path
):
    store = awkward_warehouse
    folder = tmp_path / "it's public"
    reader = spark.newSession()

    def publish_and_verify() -> set[Path]:
        publish_warehouse(store, awkward_staged, str(folder))
        for statement in (folder / "views.sql").read_text().split(";")[:-1]:
            reader.sql(statement)
        published_tables = {
            table.name: collect_rows(reader.table(table.name)) for table in STAR_TABLES
        }
        assert published_tables == collect_star_tables(store)
        return set(folder.glob("*_registrations/*/*.parquet"))

    first_files = publish_and_verify()
    assert collect_rows(reader.table("staged_registrations")) == collect_rows(
        awkward_staged
    )
    assert (
        reader.table("staging_clean_view").dtypes == clean_rows(awkward_staged).dtypes
    )
    assert collect_rows(reader.table("staging_clean_view")) == collect_rows(
        clean_rows(awkward_staged)
    )

    latest_date = [load_next_delivery(store, awkward_staged) for _ in range(2)][-1]
    with pytest.raises(Stop), crash_before_commit(
        store.version(FACTS, latest_date).__eq__
    ):
        publish_and_verify()
    second_files = publish_and_verify()
    roll_back_latest(store)
    assert first_files < publish_and_verify() < second_files


def test_publish_rejects_warehouse_root_as_destination(
    awkward_warehouse, awkward_staged
):
    with pytest.raises(ValueError, match="another folder"):
        publish_warehouse(
            awkward_warehouse, awkward_staged, awkward_warehouse.root + "/"
        )


def append_facts(store: TableStore, rows: list[tuple]) -> None:
    with store.change() as change:
        change.append(FACTS, make_df(store.spark, FACTS, rows).coalesce(1))


def test_compaction_merges_small_files_and_deletes_only_current_run_files(spark, store):
    rows = [(1, 1, 1, 5, day(n)) for n in (1, 2, 2, 2, 3, 3)]
    append_facts(store, rows[:2])
    unchanged_folder, previous_run_folder = store.folders(FACTS)
    store = TableStore(spark, store.root)
    append_facts(store, rows[2:5])
    append_facts(store, rows[5:])

    with pytest.raises(Stop), crash_before_commit():
        compact_files(store, FACTS)
    assert collect_rows(TableStore(spark, store.root).read(FACTS)) == Counter(rows)
    assert [compact_files(store, FACTS) for _ in range(2)] == [{day(2), day(3)}, set()]
    assert [file_count for file_count, _ in get_file_stats(store, FACTS).values()] == [
        1,
        1,
        1,
    ]
    assert unchanged_folder in store.folders(FACTS)
    assert store.unused_folders() == [previous_run_folder]

    append_facts(store, rows)
    assert collect_rows(store.read(FACTS)) == Counter(rows * 2)


def test_large_partition_is_compacted_into_files_near_target_size(spark, store):
    facts_df = spark.range(40_000, numPartitions=20).selectExpr(
        "xxhash64(id)", "1L", "1L", "id", "DATE '2024-04-01'"
    )
    with store.change() as change:
        change.append(FACTS, facts_df.toDF(*FACTS.columns))
    compact_files(store, FACTS, target_bytes=150_000)
    (folder,) = store.folders(FACTS)
    assert all(
        75_000 < path.stat().st_size <= 150_000
        for path in Path(folder).glob("*.parquet")
    )
    assert collect_rows(store.read(FACTS)) == collect_rows(facts_df)


def test_fact_compaction_preserves_all_rows(spark, awkward_data):
    facts = read_rows(awkward_data, FACTS)
    metrics = fact_compaction(spark, awkward_data).collect()
    assert sum(row.fact_rows for row in metrics) == len(facts)
    for row in metrics:
        partition_facts = [fact for fact in facts if fact[4] == row.report_date]
        assert row[1:4] == (
            len(partition_facts),
            len(set(partition_facts)),
            sum(fact[3] for fact in partition_facts),
        )
        assert (
            row.files_before >= len({fact[0] % 4 for fact in partition_facts})
            and row.files_after == 1
        )
