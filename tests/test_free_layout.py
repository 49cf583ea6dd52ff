"""Test automatic table detection in sheets with no predefined layout."""

import re
from collections import Counter

import pytest

from tallyhouse.jobs.conversion import unpivot_any_layout
from tallyhouse.model import LAYOUT_SHEETS, SHEET_ROWS, TABLELESS_SHEETS
from tallyhouse.operators.free_layout import unpivot_free_layout
from tallyhouse.plans import sheets
from tests.builders import make_df, make_published_sheet, read_rows
from tests.compare import collect_rows

RECORD_COLUMNS = ["icd_code", "icd_description", "sex", "region_label", "raw_value"]

# The same four values in several layouts.
LAYOUTS = {
    "published": make_published_sheet(
        ["North A1", "South B2"],
        [["C50", "Breast", "Males", "*", "<5"], ["C34", "Lung", "Males", 3, 4]],
    ),
    "bare": [
        ["Kode", "Tekst", "Kjønn", "North A1", "South B2"],
        ["C50", "Breast", "Males", "*", "<5"],
        ["C34", "Lung", "Males", "3", "4"],
    ],
    "reordered, with a remark and a worked example": [
        ["Annual figures"],
        ["Published", None, None, "in spring"],
        ["All ages"],
        [None, None, None, "North", "South"],
        ["Who", "What", "Id", "A1\n", "\u00a0B2"],
        ["Males", "Breast", "C50", "*", "<5"],
        [None, "Revised since last year"],
        [],
        ["Males", "Lung", "C34", "3", "4"],
        ["Source: the registry"],
        ["Males", "Example", "C99", "1", "1"],
    ],
    "indented, with a centred title, margin remarks and flags": [
        [*[None] * 6, "Registrations by site, sex and region in the year"],
        [],
        [*[None] * 6, "North A1", None, "South B2"],
        ["new", None, "C50", "Breast", "Males", None, "*", "p", "<5"],
        [None, None, "C34", "Lung", "Males", None, "3", "r", "4"],
        ["Anmerkung: vorläufig"],
        [None, None, "C99", "Example", "Males", None, "1", None, "1"],
    ],
}


def make_sheet_rows_df(spark, layouts: dict):
    rows = [
        ("f", name, n, row)
        for name, rows in layouts.items()
        for n, row in enumerate(rows)
    ]
    return make_df(spark, SHEET_ROWS, rows)


def test_all_layouts_produce_same_records(spark):
    extra_sheets = {
        "contents": [["Contents"], ["Table 4", "Registrations"]],
        "empty": [[], [None, ""]],
        "one id": [
            ["Fruit sold"],
            [None, "Shop", "Stall"],
            ["Kind"],
            ["Pears", "3", "n/a"],
        ],
    }
    records = unpivot_free_layout(make_sheet_rows_df(spark, LAYOUTS | extra_sheets))
    expected = [
        (name, code, text, "Males", region, value)
        for name in LAYOUTS
        for code, text, values in (
            ("C50", "Breast", ["*", "<5"]),
            ("C34", "Lung", ["3", "4"]),
        )
        for region, value in zip(["North A1", "South B2"], values)
    ]
    single_id_prefix = "one id", None, "Pears", None
    expected += [(*single_id_prefix, "Shop", "3"), (*single_id_prefix, "Stall", "n/a")]
    assert collect_rows(records.select("sheet_name", *RECORD_COLUMNS)) == Counter(
        expected
    )


def test_inferred_layout_matches_fixed_layout_and_recovers_shifted_tables(
    spark, sample_data
):
    columns = ["file_path", "row_idx", "col_idx", *RECORD_COLUMNS]
    layout_checks = (
        sheets.sheet_layout_check(spark, sample_data)
        .filter("sheet_name = 'Table 4'")
        .collect()
    )
    standard_files = {row.file_path for row in layout_checks if row.row_shift == 0}
    shifted_files = {
        row.file_path
        for row in layout_checks
        if row.row_shift != 0 and row.data_rows != 0
    }
    footer_row_by_file = dict(
        row[:2] for row in sheets.sheet_footnotes(spark, sample_data).collect()
    )

    inferred = sheets.sheet_free_layout_unpivot(spark, sample_data).filter(
        "sheet_name = 'Table 4'"
    )
    actual = set(collect_rows(inferred.select(columns)))
    fixed_layout_rows = collect_rows(
        sheets.sheet_unpivot(spark, sample_data).select(columns)
    )
    # The fixed layout also turns notes between data rows into records with no code or sex.
    expected = {
        row
        for row in fixed_layout_rows
        if row[0] in standard_files and row[3] and row[5]
    }
    assert expected <= actual
    # Any extra rows must be data the fixed layout dropped after a note containing the footer marker.
    extra_rows = [row for row in actual - expected if row[0] in standard_files]
    assert all(
        row[1] > footer_row_by_file[row[0]] and row[4] != "Worked example"
        for row in extra_rows
    )
    assert shifted_files and shifted_files <= {row[0] for row in actual}


ID_HEADERS = ["Code", "Site", "Sex"]
DATA_ROWS = [
    ["C50", "Breast", "Men", "1", "2"],
    ["C50", "Breast", "Women", "2001", "2002"],
    ["C34", "Lung", "Men", "*", None],
    ["C34", "Lung", "Women", None, None],
]
LONG_NAME = "Borough of the Upper and Lower Vale with Cross"

# Sheet name -> (rows, value column headers). Every sheet represents the records in DATA_ROWS.
EDGE_CASE_SHEETS = {
    "years": ([["2024"], [*ID_HEADERS, "2022", "2023"], *DATA_ROWS], ["2022", "2023"]),
    "age bands": ([[*ID_HEADERS, "0-49", "50+"], *DATA_ROWS], ["0-49", "50+"]),
    "numeric codes": (
        [[None, None, None, "North", "South"], [*ID_HEADERS, "101", "102"], *DATA_ROWS],
        ["North 101", "South 102"],
    ),
    "ids on top": (
        [
            [*ID_HEADERS, "North", "North"],
            [None, None, None, "2022", "2023"],
            ["1. Organs"],
            *DATA_ROWS,
        ],
        ["North 2022", "North 2023"],
    ),
    "merged ids": (
        [
            [*ID_HEADERS, "A", "B"],
            DATA_ROWS[0],
            [None, "", *DATA_ROWS[1][2:]],
            DATA_ROWS[2],
            ["", None, *DATA_ROWS[3][2:]],
        ],
        ["A", "B"],
    ),
    "sections and remarks": (
        [
            [*ID_HEADERS, "A", "B"],
            DATA_ROWS[0],
            ["* provisional"],
            DATA_ROWS[1],
            ["Notes: see below"],
            [],
        ]
        + [["2. Chest organs"], *DATA_ROWS[2:], ["Notes:"], ["1", "Revised"]]
        + [["C99", "Worked example", "Men", "1", "1"]],
        ["A", "B"],
    ),
    "one long name": (
        [
            ["Title"],
            [None, None, None, LONG_NAME],
            [],
            [*ID_HEADERS, "E1"],
            *(row[:4] for row in DATA_ROWS),
        ],
        [f"{LONG_NAME} E1"],
    ),
}


@pytest.fixture(scope="module")
def hard_records(spark) -> Counter:
    sheet_rows_df = make_sheet_rows_df(
        spark, {name: rows for name, (rows, _) in EDGE_CASE_SHEETS.items()}
    )
    return collect_rows(
        unpivot_free_layout(sheet_rows_df).select("sheet_name", *RECORD_COLUMNS)
    )


@pytest.mark.parametrize("name", EDGE_CASE_SHEETS)
def test_edge_case_sheets_have_no_missing_or_extra_records(hard_records, name):
    headers = EDGE_CASE_SHEETS[name][1]
    expected = [
        (*row[:3], *cell) for row in DATA_ROWS for cell in zip(headers, row[3:])
    ]
    actual = (row[1:] for row in hard_records.elements() if row[0] == name)
    assert Counter(actual) == Counter(expected)


def test_merged_id_is_forward_filled_over_any_number_of_rows(spark):
    data_rows = [[{0: "C50", 9000: "C34"}.get(n), "Men", str(n)] for n in range(9500)]
    records = unpivot_free_layout(
        make_sheet_rows_df(spark, {"long": [["Code", "Sex", "North"], *data_rows]})
    )
    assert collect_rows(records.select("icd_code")) == {("C50",): 9000, ("C34",): 500}


def test_last_row_with_unusual_ids_is_kept_after_a_note(spark):
    rows = [
        [*ID_HEADERS, "A", "B"],
        *DATA_ROWS[:2],
        ["Notes:"],
        [None, None, "All", "7", "8"],
    ]
    records = unpivot_free_layout(make_sheet_rows_df(spark, {"s": rows})).filter(
        "row_idx = 4"
    )
    assert collect_rows(records.select("row_labels")) == {
        (("C50", "Breast", "All"),): 2
    }


def test_sheets_without_a_table_are_listed(spark, store):
    layouts = {
        "empty": [[]],
        "text": [["About"], ["Sender", "the registry"]],
        "headers": [
            [*ID_HEADERS, "2022", "2023"],
            ["Notes:"],
            [*["Worked example"] * 3, "1", "1"],
        ],
        "figures": DATA_ROWS,
    }
    assert unpivot_any_layout(store, make_sheet_rows_df(spark, layouts)).collect() == []
    reasons = dict(
        store.read(TABLELESS_SHEETS).select("sheet_name", "reason").collect()
    )
    assert reasons == dict.fromkeys(layouts, "no_data") | {"figures": "no_header"}


def test_sample_layouts_yield_exactly_the_rows_with_a_site_or_sex(spark, sample_data):
    sex_labels = "Men|Women|Hommes|Femmes|männlich|weiblich|Dynion|Menywod|男|女"
    other_labels = "All|Ensemble|zusammen|Unknown"
    match_row_label = re.compile(
        rf"[A-Z][0-9]{{2}}\b.*|{sex_labels}|{other_labels}"
    ).fullmatch
    rows = read_rows(sample_data, LAYOUT_SHEETS)
    expected = {
        row[:3] for row in rows if any(match_row_label(cell or "") for cell in row[3])
    }
    records = unpivot_free_layout(make_df(spark, LAYOUT_SHEETS, rows))
    assert (
        set(collect_rows(records.select("file_path", "sheet_name", "row_idx")))
        == expected
    )
