"""Test that multi-table commits are atomic and never delete files from earlier runs."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tallyhouse.model import DIM_GENDER, FACTS, Table
from tallyhouse.sources.folder import Folder
from tallyhouse.sources.scratch import scratch_space, get_shared_folder
from tallyhouse.sources.store import TableStore
from tests.builders import day, make_df, write_tables
from tests.compare import collect_rows

# Same columns as the fact table, but null dates are allowed.
LOOSE_TABLE = Table("loose", FACTS.fields, by_date=True)


def facts(total: int, *days: int | None) -> list[tuple]:
    return [(1, 1, 1, total, day_number and day(day_number)) for day_number in days]


def snapshot_files(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_failed_write_rolls_back_transaction(spark, store):
    with store.change() as change:
        change.replace(DIM_GENDER, make_df(spark, DIM_GENDER, [(1, "old")]))
    failing_df = (
        make_df(spark, FACTS, facts(1, 1))
        .repartition(2)
        .filter(raise_error("lost").isNull())
    )
    with pytest.raises(PySparkException), store.change() as change:
        change.replace(DIM_GENDER, make_df(spark, DIM_GENDER, [(1, "new")]))
        change.append(FACTS, failing_df)

    for reader in (store, TableStore(spark, store.root)):
        assert list(collect_rows(reader.read(DIM_GENDER))) == [(1, "old")]
        assert not reader.has(FACTS)
    (orphaned_folder,) = store.unused_folders()
    assert list(collect_rows(spark.read.parquet(orphaned_folder))) == [(1, "new")]


def test_stale_writer_fails_with_commit_conflict(spark, store):
    stale_store = TableStore(spark, store.root)
    with store.change() as change:
        change.set_mark("winner", "first")
    with pytest.raises(FileExistsError), stale_store.change() as change:
        change.set_mark("winner", "second")
    assert TableStore(spark, store.root).mark("winner") == "first"


def test_replace_dates_preserves_existing_files(spark, store, tmp_path):
    source_dir = write_tables(
        tmp_path / "given", {LOOSE_TABLE: facts(10, 1, 2, 3, None)}
    )
    with store.change() as change:
        change.adopt(LOOSE_TABLE, f"{source_dir}/{LOOSE_TABLE.name}.parquet")
        change.append(LOOSE_TABLE, make_df(spark, LOOSE_TABLE, facts(20, 3, 4, 5)))
    store_before = TableStore(spark, store.root)
    files_before = snapshot_files(tmp_path)

    with store.change() as change:
        change.replace_dates(
            LOOSE_TABLE,
            make_df(spark, LOOSE_TABLE, facts(30, 3, None)),
            [day(2), day(5)],
        )

    assert collect_rows(store.read(LOOSE_TABLE)) == Counter(
        facts(10, 1) + facts(20, 4) + facts(30, 3, None)
    )
    assert collect_rows(store.read(LOOSE_TABLE, [day(1), day(2), None])) == Counter(
        facts(10, 1) + facts(30, None)
    )
    assert store.dates(LOOSE_TABLE) == [day(1), day(3), day(4)]
    assert store_before.read(LOOSE_TABLE).count() == 7
    assert files_before.items() <= snapshot_files(tmp_path).items()


def test_null_in_required_column_aborts_transaction(spark, store):
    with pytest.raises(
        PySparkException, match="must not be null"
    ), store.change() as change:
        change.append(FACTS, make_df(spark, FACTS, facts(1, 1, None)))
    assert not store.has(FACTS)


def test_single_date_read_prunes_other_partitions(spark, store):
    with store.change() as change:
        change.append(FACTS, make_df(spark, FACTS, facts(1, 1, 2)))
    (input_file,) = store.read(FACTS, [day(2)]).inputFiles()
    assert "/report_date=2024-04-02/" in input_file
    assert len(store.folders(FACTS)) == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_space_is_cleaned_up_on_error(spark):
    with pytest.raises(KeyError), scratch_space(spark, "test") as scratch:
        assert scratch.table(spark.range(3)).count() == 3
        raise KeyError
    assert not Folder(spark, scratch.root).exists()
