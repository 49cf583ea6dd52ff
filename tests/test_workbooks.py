"""Tests for parsing workbooks and converting them to CSV files."""

import io
import random
import zipfile
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest

from tallyhouse.jobs.conversion import (
    convert_workbooks,
    extract_cells,
    open_conversion_store,
    unpivot_grid,
)
from tallyhouse.jobs.end_to_end import build_from_workbooks
from tallyhouse.model import (
    REJECTED_SHEETS,
    REJECTED_WORKBOOKS,
    SHEET_ROWS,
    WORKBOOK_FILES,
    SheetLayout,
)
from tallyhouse.operators import intake
from tallyhouse.plans import streams, workbooks
from tests import by_hand
from tests.builders import (
    make_df,
    make_published_sheet,
    write_test_files,
    make_raw_workbook,
    read_rows,
    make_workbook,
)
from tests.compare import collect_rows


@pytest.fixture
def converted(data_dir) -> dict[str, tuple[str, list[tuple]]]:
    files = read_rows(data_dir, WORKBOOK_FILES)
    return {path: by_hand.convert_workbook(path, content) for path, _, content in files}


def test_cells_match_reference_parser(spark, data_dir):
    expected = Counter(
        (path, sheet_name, *position, text)
        for path, _, content in read_rows(data_dir, WORKBOOK_FILES)
        for sheet_name, cells in (by_hand.parse_sheets(content) or {}).items()
        for position, text in cells.items()
    )
    assert collect_rows(workbooks.workbook_cells(spark, data_dir)) == expected


def test_records_match_reference_conversion(spark, data_dir, converted):
    expected = Counter(
        (path, *row) for path, (_, rows) in converted.items() for row in rows
    )
    assert collect_rows(workbooks.workbook_to_csv(spark, data_dir)) == expected


def test_intake_check_reports_status_and_duplicates(spark, data_dir, converted):
    files = read_rows(data_dir, WORKBOOK_FILES)
    expected = Counter()
    for path, _, content in files:
        _, original = min(
            (landed_at, name) for name, landed_at, data in files if data == content
        )
        status, records = converted[path]
        duplicate_of = None if original == path else original
        expected[
            path, status, by_hand.parse_filename_date(path), len(records), duplicate_of
        ] += 1
    assert collect_rows(workbooks.workbook_intake_check(spark, data_dir)) == expected


def test_reports_match_reference_pipeline(spark, data_dir, converted):
    records = [row for _, rows in converted.values() for row in rows]
    typed_records = [
        (*row[:4], by_hand.whole_number(row[4]), row[5]) for row in records
    ]
    expected = by_hand.Warehouse().load(by_hand.clean_records(typed_records)).reports()
    assert {report for report, _, _ in expected} == {
        "region_totals",
        "top_sites",
        "region_gap",
    }
    assert collect_rows(workbooks.workbooks_to_reports(spark, data_dir)) == Counter(
        expected
    )


def test_streaming_aggregates_match_reference_conversion(spark, data_dir, converted):
    records = [
        (path, *row[4:]) for path, (_, rows) in converted.items() for row in rows
    ]
    expected = Counter()
    for report_date in {record[2] for record in records}:
        paths, texts, _ = zip(
            *(record for record in records if record[2] == report_date)
        )
        counts = [
            count for count in map(by_hand.whole_number, texts) if count is not None
        ]
        expected[
            report_date, len(set(paths)), len(texts), len(counts), sum(counts)
        ] += 1
    assert collect_rows(streams.stream_workbook_ingest(spark, data_dir)) == expected


def test_parses_all_cell_storage_types(spark, store):
    rows_xml = """
        <row r="2">
          <c r="B2" t="s"><v>0</v></c>
          <c t="inlineStr"><is><r><t>a &amp; </t></r><r><t>b</t></r></is></c>
          <c r="AB2"><f>SUM(A1:A9)</f><v>1.0E3</v></c>
        </row>
        <row>
          <c t="e"><v>#N/A</v></c>
          <c><f>NOW()</f></c>
          <c t="str"><f>A1</f><v> </v></c>
          <c t="s"><v>1</v></c>
        </row>"""
    shared_strings = "<si><t>東京</t><rPh><t>トウキョウ</t></rPh></si><si><t/></si>"
    files_df = make_df(
        spark,
        WORKBOOK_FILES,
        [("f", None, make_raw_workbook({"R&D": rows_xml}, shared_strings))],
    )
    assert sorted(row[1:] for row in extract_cells(store, files_df).collect()) == [
        ("R&D", 1, 1, "東京"),
        ("R&D", 1, 2, "a & b"),
        ("R&D", 1, 27, "1.0E3"),
        ("R&D", 2, 0, "#N/A"),
        ("R&D", 2, 2, " "),
    ]


def test_merges_row_split_across_xml_elements(spark, store):
    rows_xml = """
        <row><c r="B1"><v>1</v></c><c r="E1"><v>2</v></c></row>
        <row><c r="C2"><v>3</v></c></row>
        <row><c r="B1"><v>4</v></c><c r="C1"><v>5</v></c></row>"""
    files_df = make_df(
        spark, WORKBOOK_FILES, [("f", None, make_raw_workbook({"s": rows_xml}))]
    )
    cells = sorted(row[2:] for row in extract_cells(store, files_df).collect())
    assert cells == [(0, 1, "4"), (0, 2, "5"), (0, 4, "2"), (1, 2, "3")]


def test_corrupt_workbook_yields_no_cells_and_is_rejected(spark, store):
    # Synthetic files, deliberately corrupted for this test.
    valid_row = '<row><c r="A1"><v>1</v></c></row>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_LZMA) as archive:
        archive.writestr("xl/workbook.xml", "<workbook/>" * 99)
    corrupt_files = {
        "bad LZMA stream": buffer.getvalue()[:49]
        + b"\xff" * 9
        + buffer.getvalue()[58:],
        "open tag": make_raw_workbook({"first": valid_row, "second": "<row>"}),
        "no such string": make_raw_workbook(
            {"s": valid_row + '<row><c t="s"><v>7</v></c></row>'}
        ),
        "bad address": make_raw_workbook({"s": '<row><c r="1A"><v>1</v></c></row>'}),
        "null character": make_raw_workbook(
            {"s": '<row><c t="str"><v>a&#0;b</v></c></row>'}
        ),
        "row zero": make_raw_workbook({"s": '<row><c r="A0"><v>1</v></c></row>'}),
    }
    files_df = make_df(
        spark,
        WORKBOOK_FILES,
        [(name, None, data) for name, data in corrupt_files.items()],
    )
    assert extract_cells(store, files_df).collect() == []
    assert dict(store.read(REJECTED_WORKBOOKS).collect()) == dict.fromkeys(
        corrupt_files, "unreadable"
    )


def test_single_byte_corruption_does_not_fail_job(spark, store):
    # Copies of one synthetic workbook, each corrupted at a different byte offset.
    workbook = make_workbook({"s": [["text", "1"]]})
    rng = random.Random(0)
    files = [
        (
            str(i),
            None,
            workbook[:i]
            + bytes([workbook[i] ^ rng.randint(1, 255)])
            + workbook[i + 1 :],
        )
        for i in range(len(workbook))
    ]
    cells_df = extract_cells(store, make_df(spark, WORKBOOK_FILES, files))
    assert {row.cell_text for row in cells_df.collect()} == {"text", "1"}
    assert cells_df.count() // 2 + store.read(REJECTED_WORKBOOKS).count() == len(files)


def test_writes_one_csv_per_workbook_and_overwrites_on_rerun(spark, tmp_path):
    def write_landing_files(*data_rows: list) -> str:
        sheet = make_published_sheet(["England", "London E12000007"], data_rows)
        files = {
            "a b/r_2024-04-01.xlsx": make_workbook({"Matrix": sheet}),
            "a b/undated.xlsx": make_workbook({"Matrix": sheet}),
            "a b/other_2024-04-01.xlsx": make_workbook({"Table 4": sheet}),
            "a b/empty_2024-04-01.xlsx": b"",
        }
        return write_test_files(tmp_path / "landing zone", files)

    output_dir = tmp_path / "out put"
    layout = SheetLayout(sheet_name="Matrix")
    convert_workbooks(
        spark,
        write_landing_files(["C18", "Colon", "Males", 1, 1]),
        str(output_dir),
        layout,
    )
    landing_dir = write_landing_files(
        ["C50", 'Breast, "all"', "Females ", 9, "*"], ["C61", "Prostate", "Males", 4]
    )
    convert_workbooks(spark, landing_dir, str(output_dir), layout)

    assert [path.name for path in (output_dir / "a b").iterdir()] == [
        "r_2024-04-01.csv"
    ]
    assert Path(output_dir / "a b/r_2024-04-01.csv").read_text().splitlines() == [
        "ICD-10 code,Site description,Sex,Region,registrationTotals,ReportDate",
        'C50,"Breast, \\"all\\"",Females ,England,9,2024-04-01',
        "C61,Prostate,Males,England,4,2024-04-01",
        'C50,"Breast, \\"all\\"",Females ,London E12000007,*,2024-04-01',
        "C61,Prostate,Males,London E12000007,,2024-04-01",
    ]
    assert dict(
        open_conversion_store(spark, str(output_dir)).read(REJECTED_WORKBOOKS).collect()
    ) == {
        "a b/undated.xlsx": "bad_date",
        "a b/other_2024-04-01.xlsx": "no_sheet",
        "a b/empty_2024-04-01.xlsx": "unreadable",
    }


def test_unpivots_custom_layout_and_rejects_incomplete_sheets(spark, store):
    layout = SheetLayout("Data", 1, 1, "END", {"item": "Item"})
    rows = [["title"], ["Item", "North"], ["pears", "3"], ["END"], ["plums", "4"]]
    grid = [("good", "Data", n, row) for n, row in enumerate(rows)] + [
        ("bad", "Data", 1, ["No"])
    ]
    records_df = unpivot_grid(store, make_df(spark, SHEET_ROWS, grid), layout)
    assert list(collect_rows(records_df)) == [
        ("good", 2, 1, "pears", "North", "3", 3, None)
    ]
    assert list(collect_rows(store.read(REJECTED_SHEETS))) == [("bad", ("Item",))]


def make_london_workbook(total: int, site: str = "Breast") -> bytes:
    sheet = make_published_sheet(
        ["London E12000007"], [["C50", site, "Females", total]]
    )
    return make_workbook({"Table 4": sheet})


def test_reports_exclude_workbook_rejected_on_rerun(spark, store, tmp_path):
    files = {"a_2024-04-01.xlsx": make_london_workbook(7, "Breast,\nall")}
    landing_dir = write_test_files(
        tmp_path / "in", files | {"b_2024-04-01.xlsx": make_london_workbook(100)}
    )
    orphan_csv = "header\nC50,Breast,Females,London E12000007,1000,2024-04-01\r\n"
    exchange_dir = write_test_files(tmp_path / "out", {"stray.csv": orphan_csv * 2})
    convert_workbooks(spark, landing_dir, exchange_dir)
    write_test_files(tmp_path / "in", {"b_2024-04-01.xlsx": b"no longer a workbook"})

    assert sorted(build_from_workbooks(store, landing_dir, exchange_dir).collect()) == [
        ("region_totals", "London", 7),
        ("top_sites", "Breast,\nall", 7),
    ]
    assert len((tmp_path / "out/b_2024-04-01.csv").read_text().splitlines()) == 1


def test_partial_rerun_preserves_rejections_for_other_files(spark, tmp_path):
    landing_dir = write_test_files(
        tmp_path / "in", {"a_2024-04-01.xlsx": b"", "a_2024-04-02.xlsx": b"x"}
    )
    output_dir = str(tmp_path / "out")
    convert_workbooks(spark, landing_dir, output_dir)
    write_test_files(tmp_path / "in", {"a_2024-04-02.xlsx": make_london_workbook(1)})
    convert_workbooks(spark, landing_dir, output_dir, pattern="*-02.xlsx")
    rejected_df = open_conversion_store(spark, output_dir).read(REJECTED_WORKBOOKS)
    assert collect_rows(rejected_df) == {("a_2024-04-01.xlsx", "unreadable"): 1}


def test_reads_and_parses_workbook_in_single_map_in_arrow(spark, tmp_path, capsys):
    landing_dir = write_test_files(
        tmp_path / "landing", {"a.xlsx": make_workbook({"Cover": [["Title"]]})}
    )
    with patch.object(
        intake, "materialise", wraps=intake.materialise
    ) as materialise_spy:
        conversion = convert_workbooks(spark, landing_dir, str(tmp_path / "exchange"))
    materialise_spy.call_args_list[0].args[0].explain()
    parsing_stage = capsys.readouterr().out.partition("Exchange")[0]
    assert parsing_stage.count("MapInArrow") == 1
    assert collect_rows(conversion.rejected()) == {("a.xlsx", "no_sheet"): 1}
