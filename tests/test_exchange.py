"""Test reading and writing the CSV exchange folder."""

import gzip
import itertools
import os
import tracemalloc
from collections import Counter
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tallyhouse.jobs import staging
from tallyhouse.jobs.staging import (
    read_current_lines,
    read_staging,
    stage_exchange_folder,
)
from tallyhouse.model import (
    RECORD_FIELDS,
    REJECTED_LINES,
    STAGED,
    STAGED_FILES,
    STAGED_LINES,
    WORKBOOK_FILES,
)
from tallyhouse.sources.exchange import RECORD_END, publish_csv, read_exchange
from tallyhouse.sources.files import _write_partition, write_files
from tallyhouse.sources.store import TableStore
from tests.builders import day, make_df, write_test_files, make_staged_row
from tests.compare import collect_rows
from tests.stops import Stop, crash_before_commit

VALID_CSV_LINE = 'C50,"Breast, \\"all\\"", Males ,London E12000007,12.0,2024-04-01'


def test_every_line_is_staged_or_rejected_with_a_reason(store, tmp_path):
    # Synthetic invalid lines, mapped to their expected rejection reasons.
    invalid_lines = {
        "C50;Breast;Males;London;1;2024-04-01": "field_count",
        f"{VALID_CSV_LINE},": "field_count",
        " ": "field_count",
        'C50,"Breast, cut': "field_count",
        'C50,"",Males,London,1,2024-04-01': "empty_field",
        "C50,Breast,Not recorded,London,1,2024-04-01": "too_long",
        'C50,Breast,Males,London,"1,234",2024-04-01': "bad_count",
        "C50,Breast,Males,London,1,2024-04-31": "bad_date",
    }
    csv_text = "\r\n".join(
        [VALID_CSV_LINE, VALID_CSV_LINE, "", *invalid_lines, VALID_CSV_LINE]
    )
    folder = write_test_files(
        tmp_path / "in", {"feed/a.csv": csv_text, "feed/empty.csv": ""}
    )
    for _ in range(2):
        stage_exchange_folder(store, folder)

    record = (
        "feed/a.csv",
        "C50",
        'Breast, "all"',
        " Males ",
        "London E12000007",
        12,
        day(1),
    )
    assert collect_rows(read_staging(store).drop("arrived_at")) == {record: 2}
    rejected = Counter(
        ("feed/a.csv", line, reason) for line, reason in invalid_lines.items()
    )
    assert collect_rows(store.read(REJECTED_LINES).drop("staged_in_run")) == rejected


def test_skips_only_first_line_of_split_or_compressed_files(spark, tmp_path, settings):
    lines = [f"C50,Breast,Males,London,{n},2024-04-01" for n in range(300)]
    files = {"big.csv": "\n".join(lines), "blank first.csv": "\r\n".join(["", *lines])}
    files["packed.csv.gz"] = gzip.compress(files["big.csv"].encode())
    folder = write_test_files(tmp_path, files | {"small.csv": "\n".join(lines[:3])})
    unsplit_rows = collect_rows(read_exchange(spark, folder))
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    assert spark.read.text(folder).rdd.getNumPartitions() > 10
    assert collect_rows(read_exchange(spark, folder)) == unsplit_rows
    assert unsplit_rows.total() == 299 + 300 + 2 + 299


def test_backslash_escapes_only_quotes(spark, tmp_path):
    fields = {
        r'"a\\b"': r"a\\b",
        r"a\\b": r"a\\b",
        r'"a\\"b"': r"a\"b",
        r"a\"b": r"a\"b",
    }
    lines = [
        f"C50,{field},Males,London,{n},2024-04-01" for n, field in enumerate(fields)
    ]
    parsed_df = read_exchange(
        spark, write_test_files(tmp_path, {"a.csv": "\n".join(["header", *lines])})
    )
    descriptions = dict(
        parsed_df.select("registration_totals", "icd_description").collect()
    )
    assert descriptions == dict(enumerate(fields.values()))


def make_csv_text(*counts: object) -> str:
    return "\n".join(
        ["header", *(f"C50,Breast,Males,London,{n},2024-04-01" for n in counts)]
    )


def test_only_new_and_changed_files_are_parsed(spark, store, tmp_path):
    def collect_lines(table, column: str) -> list[tuple]:
        lines = read_current_lines(TableStore(spark, store.root), table)
        return sorted(
            map(tuple, lines.select("source_file", column, "staged_in_run").collect())
        )

    files = {
        "a[1]": make_csv_text(1, "*"),
        "b": make_csv_text(2, 3, "*"),
        "gone": make_csv_text(4),
        "empty": "",
    }
    folder = write_test_files(tmp_path / "in", files)
    assert stage_exchange_folder(store, folder) == 4
    lines_before = collect_lines(STAGED_LINES, "registration_totals")
    folders_before = store.folders(STAGED_LINES)

    write_test_files(
        tmp_path / "in", {"b": make_csv_text(5), "c": make_csv_text(1, "")}
    )
    os.remove(f"{folder}/gone")
    with pytest.raises(Stop), crash_before_commit():
        stage_exchange_folder(store, folder)
    assert collect_lines(STAGED_LINES, "registration_totals") == lines_before

    assert [stage_exchange_folder(store, folder) for _ in range(2)] == [2, 0]
    assert collect_lines(STAGED_LINES, "registration_totals") == [
        ("a[1]", 1, 1),
        ("b", 5, 2),
        ("c", 1, 2),
    ]
    assert collect_lines(REJECTED_LINES, "reason") == [
        ("a[1]", "bad_count", 1),
        ("c", "empty_field", 2),
    ]
    assert sorted(row[0] for row in store.read(STAGED_FILES).collect()) == [
        "a[1]",
        *"bc",
        "empty",
    ]
    assert set(folders_before) < set(store.folders(STAGED_LINES))


def test_large_backlog_is_staged_in_multiple_commits(store, tmp_path):
    folder = write_test_files(
        tmp_path / "in", {f"{n}.csv": make_csv_text(n) for n in range(3)}
    )
    with patch.object(staging, "FILES_PER_COMMIT", 2):
        assert stage_exchange_folder(store, folder, anew=True) == 3
    assert sorted(row.registration_totals for row in read_staging(store).collect()) == [
        0,
        1,
        2,
    ]


def test_csv_round_trip_preserves_text(spark, tmp_path):
    characters = ["a", " ", '"', ",", "\\", "\n", "\r", "#", "é"]
    texts = [
        "".join(t) for n in (1, 2, 3) for t in itertools.product(characters, repeat=n)
    ]
    records = make_df(
        spark, STAGED, [make_staged_row(text, text) for text in texts]
    ).withColumns({"raw_value": lit("1"), "row_idx": lit(0), "col_idx": lit(0)})
    publish_csv(records, str(tmp_path), lit("a.csv"))
    parsed_df = read_exchange(spark, str(tmp_path), line_end=RECORD_END).filter(
        "reason IS NULL"
    )
    assert collect_rows(parsed_df.select(*RECORD_FIELDS)) == collect_rows(
        records.select(*RECORD_FIELDS)
    )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files = make_df(spark, WORKBOOK_FILES, [("../escaped", None, b"x")])
    with pytest.raises(PythonException, match="leads out"):
        write_files(files, str(tmp_path / "out"))
    assert not (tmp_path / "escaped").exists()


def test_write_partition_does_not_copy_entire_batch(tmp_path):
    files = {f"{number}.bin": bytes([number]) * 100_000 for number in range(100)}
    batch = pa.record_batch({"file_path": list(files), "content": list(files.values())})
    tracemalloc.start()
    try:
        list(_write_partition(iter([batch]), tmp_path.as_uri(), b""))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < batch.nbytes / 4
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == files
