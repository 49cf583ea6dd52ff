"""Test queries on small inline datasets against hand-computed results. All data is synthetic."""

from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tallyhouse.model import DIM_GENDER, DIM_ICD, DIM_REGION, FACTS, SHEET_ROWS, STAGED
from tallyhouse.plans.catalogue import QUERIES
from tests.builders import day, make_staged_row, write_tables
from tests.compare import collect_rows

JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 29)
LATEST = day(2)
SOURCE_FILE = ("feed/1.csv", datetime(2024, 5, 1, 6))
LONDON = "London E12000007"
NORTH = "North East E12000001"

# "Lung" has been renamed, two codes share "Breast", and foreign key 9 has no dimension row.
STAR_SCHEMA_TABLES = {
    DIM_ICD: [
        (1, "C50", "Breast", JANUARY, None),
        (2, "C34", "Lung", JANUARY, day(1)),
        (3, "C34", "Lungs", day(1), None),
        (4, "D05", "Breast", JANUARY, None),
    ],
    DIM_REGION: [
        (1, "E12000007", "London", JANUARY, None),
        (2, "E12000001", "North East", JANUARY, None),
        (3, "E12000009", "South West", JANUARY, None),
    ],
    DIM_GENDER: [(1, "Female"), (2, "Male")],
    FACTS: [
        (1, 1, 1, 4, MARCH),
        (2, 1, 1, 5, MARCH),
        (2, 1, 3, 50, MARCH),
        (1, 1, 1, 10, LATEST),
        (1, 1, 1, 10, LATEST),
        (3, 1, 1, 20, LATEST),
        (4, 9, 2, 40, LATEST),
        (3, 2, 3, 20, LATEST),
    ],
}
EXPECTED_REPORTS = {
    "report_top_sites_by_region": [
        ("London", "Female", 1, "Breast", 20),
        ("London", "Female", 2, "Lungs", 20),
        ("South West", "Male", 1, "Lungs", 20),
    ],
    "report_region_sex_split": [
        ("London", 40, 0, 0, 40, 40),
        ("North East", 0, 0, 40, 0, 0),
        ("South West", 0, 20, 0, 20, 20),
    ],
    "report_site_extremes": [
        ("Breast", 2, "North East", 40, "London", 20, 20),
        ("Lungs", 2, "London", 20, "London", 20, 0),
    ],
    # The proportions differ by 1, with a variance of 2/3 * 1/3 * (1/40 + 1/20) = 1/60.
    "report_gap_significance": [
        ("Breast", 40, 0, 60**0.5, True),
        ("Lungs", 0, 20, -(60**0.5), True),
    ],
    "report_site_concentration": [
        ("London", "Breast", 20, 24.0, 20 / 24),
        ("London", "Lungs", 20, 16.0, 1.25),
        ("North East", "Breast", 40, 24.0, 40 / 24),
        ("South West", "Lungs", 20, 8.0, 2.5),
    ],
    "report_subtotals": [
        (region, chapter, sex, *metrics)
        for chapter in ("C", None)
        for region, sex, *metrics in [
            ("London", "Female", 40, 3),
            ("London", None, 40, 3),
            (None, "Female", 40, 3),
            ("South West", "Male", 20, 1),
            ("South West", None, 20, 1),
            (None, "Male", 20, 1),
            (None, None, 60, 4),
        ]
    ],
    "report_region_trend": [
        ("E12000007", MARCH, "London", 9, None, None),
        ("E12000007", LATEST, "London", 40, MARCH, 31),
        ("E12000001", LATEST, "North East", 40, None, None),
        ("E12000009", MARCH, "South West", 50, None, None),
        ("E12000009", LATEST, "South West", 20, MARCH, -30),
    ],
    "report_top_sites_history": [
        (MARCH, 1, "Lung", 5),
        (MARCH, 2, "Breast", 4),
        (LATEST, 1, "Breast", 20),
        (LATEST, 2, "Lungs", 20),
    ],
    "report_month_end_totals": [
        (date(2024, 3, 1), "C50", MARCH, "Breast", 4, None),
        (date(2024, 3, 1), "C34", MARCH, "Lung", 55, None),
        (day(1), "C50", LATEST, "Breast", 20, 16),
        (day(1), "C34", LATEST, "Lungs", 40, -15),
        (day(1), "D05", LATEST, "Breast", 40, None),
    ],
    "report_totals_carried_forward": [
        ("E12000007", 40, 2, 0, 0, LATEST),
        ("E12000001", 40, 1, 0, 0, LATEST),
        ("E12000009", 70, 2, 1, 50, MARCH),
    ],
    "report_rank_moves": [
        ("E12000007", 40, 1, 9, 2, 1),
        ("E12000001", 40, 1, None, None, None),
        ("E12000009", 20, 3, 50, 1, -2),
    ],
    "report_matrix_export": [
        ("C50", "Breast", "Female", 20, 20, None, None, None),
        ("C34", "Lungs", "Female", 20, 20, None, None, None),
        ("C34", "Lungs", "Male", 20, None, None, 20, None),
    ],
    "fact_integrity_audit": [
        (MARCH, 3, 0, 0, 0, 0, 0, 0),
        (LATEST, 5, 0, 1, 0, 0, 0, 1),
    ],
    "dimension_change_log": [("icd", 3, "C34", day(1), "Lung", "Lungs", 1, "typo")],
}

# The latest loaded date is restated by a redelivered file, and two later dates are pending.
DELIVERY_TABLES = STAR_SCHEMA_TABLES | {
    STAGED: [
        make_staged_row(on=2, total=99, hour=5),
        make_staged_row(on=2, total=20),
        *[make_staged_row("C34", "Lungs", 2, 11)] * 2,
        make_staged_row("C18", "Colon", 2, 1),
        make_staged_row("C50", "BREAST ", 3),
        make_staged_row("C50", "Breast", 3),
        make_staged_row("c34", "Lung", 3),
        make_staged_row("D05", None, 3),
        make_staged_row("C34", "LUNG", 4),
    ]
}
EXPECTED_CHANGES = {
    "restatement_diff": [
        (LATEST, "C34", "Female", "E12000007", 20, 22, "changed"),
        (LATEST, "C18", "Female", "E12000007", None, 1, "added"),
        (LATEST, "C34", "Male", "E12000009", 20, None, "removed"),
    ],
    "dim_change_preview": [
        ("icd", "C50", "replace", "Breast", "BREAST ", 1),
        ("icd", "c34", "insert", None, "Lung", 0),
        ("icd", "C34", "absent", "Lungs", None, 0),
        ("icd", "D05", "absent", "Breast", None, 0),
        ("region", "E12000007", "keep", "London", "London", 0),
        ("region", "E12000001", "absent", "North East", None, 0),
        ("region", "E12000009", "absent", "South West", None, 0),
    ],
    "dim_icd_load_case_blind": [
        (1, "C50", "Breast", JANUARY, None),
        (2, "C34", "Lung", JANUARY, day(1)),
        (3, "C34", "Lungs", day(1), day(3)),
        (4, "D05", "Breast", JANUARY, None),
        (5, "c34", "Lung", day(3), None),
    ],
    "fact_load_case_blind": [
        *[(1, 1, 1, 1, day(3))] * 2,
        (3, 1, 1, 1, day(3)),
        (3, 1, 1, 1, day(4)),
    ],
    "description_conflicts": [("icd", "C50", day(3), ("BREAST ", "Breast"), 2, 1)],
    "unmatched_lookups": [
        ("icd", "C18", "unknown", 1, 1, day(2), day(2)),
        ("icd", "c34", "unknown", 1, 1, day(3), day(3)),
    ],
    "current_totals_upsert": [
        ("C50", "Female", "E12000007", day(3), 2, "staged"),
        ("C34", "Female", "E12000007", day(4), 1, "staged"),
        ("c34", "Female", "E12000007", day(3), 1, "staged"),
        ("C18", "Female", "E12000007", day(2), 1, "staged"),
        ("C34", "Male", "E12000009", day(2), 20, "loaded"),
        ("C34", "Female", "E12000009", MARCH, 50, "loaded"),
    ],
    "stream_region_totals": [("E12000007", "London", day(4), 1, 1)],
}


def unpivot_matrix_row(
    code: str, sex: str, *cells: tuple[str | None, int | None]
) -> list[tuple]:
    return [
        make_staged_row(code, total=total, sex=sex, label=label)
        for label, total in cells
    ]


MATRIX_TABLES = {
    STAGED: [
        *unpivot_matrix_row(
            "C50", "Females", ("ENGLAND ", 10), (LONDON, 5), (NORTH, None), (None, 2)
        ),
        *unpivot_matrix_row(
            "C50", "Males", ("England", 2), (LONDON, 1), (LONDON, 1), (NORTH, 1)
        ),
        *unpivot_matrix_row("C50", "Persons", ("England", 10), (LONDON, 6), (NORTH, 4)),
        *unpivot_matrix_row(
            "C34.1", "Males", ("England", 9), (LONDON, None), (None, None), (NORTH, 7)
        ),
        *unpivot_matrix_row("C34.1", "Persons", (LONDON, 1), (NORTH, 8)),
        *unpivot_matrix_row("C34-C50", "Males", (LONDON, 1), (NORTH, 8)),
        *unpivot_matrix_row("D00-D09", "Males", (NORTH, 3)),
    ]
}
EXPECTED_RECONCILIATIONS = {
    "national_total_check": [
        (*SOURCE_FILE, "C50", "Females", 10, 5, 1, 5),
        (*SOURCE_FILE, "C50", "Males", 2, 3, 0, -1),
        (*SOURCE_FILE, "C34.1", "Males", 9, 7, 1, 2),
    ],
    # Cells with a null label are included, so C34.1 has two unknowns and neither can be derived.
    "withheld_cell_disclosure": [(*SOURCE_FILE, "C50", "Females", NORTH, 3)],
    "persons_total_check": [
        (*SOURCE_FILE, "C50", "E12000007", 6, 5, 2, 0, 1, -1),
        (*SOURCE_FILE, "C50", "E12000001", 4, None, 1, 1, 0, 3),
        (*SOURCE_FILE, "C34.1", "E12000001", 8, None, 7, 0, 0, 1),
    ],
    "grouped_code_check": [
        (*SOURCE_FILE, "C34-C50", "Males", LONDON, 1, 2, 2),
        (*SOURCE_FILE, "D00-D09", "Males", NORTH, 3, 0, 0),
    ],
    "staging_load_audit": [(*SOURCE_FILE, 20, 4, 7, 9, 1, 34)],
    "stream_arrival_windows": [(SOURCE_FILE[1], 20, 4, 20, day(1))],
}

# One feed redelivers its second date; the other has missing dates and arrives out of order.
TIME_SERIES_TABLES = {
    STAGED: [
        *(
            make_staged_row(on=d, total=n)
            for d, n in [(1, 10), (2, 12), (3, 14), (5, 13), (7, 56)]
        ),
        make_staged_row(on=2, total=99, hour=5),
        make_staged_row(on=2, total=11),
        make_staged_row(on=4, total=None),
        make_staged_row(on=6, total=15),
        ("other", datetime(2024, 4, 6), *make_staged_row(on=2)[2:]),
        ("other", datetime(2024, 4, 5), *make_staged_row(on=4)[2:]),
    ]
}
FEED = ("feed", "C50", "Female", "E12000007")
OTHER = ("other", "C50", "Female", "E12000007")
EXPECTED_TRENDS = {
    "series_increments": [
        (*FEED, day(1), 10, None, None),
        (*FEED, day(2), 12, day(1), 2),
        (*FEED, day(3), 14, day(2), 2),
        (*FEED, day(5), 13, day(3), -1),
        (*FEED, day(6), 15, day(5), 2),
        (*FEED, day(7), 56, day(6), 41),
        (*OTHER, day(2), 1, None, None),
        (*OTHER, day(4), 1, day(2), 0),
    ],
    "series_outliers": [
        (*FEED, day(5), -1, 2.0, 0.0, "fall"),
        (*FEED, day(7), 41, 2.0, 0.0, "spike"),
    ],
    # Centred on the means (day 4, total 20), the cross-products sum to 143 and the squares to 28.
    "series_trend_forecast": [(*FEED, 6, day(7), 143 / 28, 20 + 10 * 143 / 28)],
    "delivery_calendar": [
        ("feed", day(1), 1, SOURCE_FILE[1], 30, "out_of_order"),
        ("feed", day(2), 2, datetime(2024, 5, 1, 5), 29, "in_order"),
        *(
            ("feed", day(n), 1, SOURCE_FILE[1], 31 - n, "in_order")
            for n in (3, 4, 5, 6, 7)
        ),
        ("other", day(2), 1, datetime(2024, 4, 6), 4, "out_of_order"),
        ("other", day(3), 0, None, None, "missing"),
        ("other", day(4), 1, datetime(2024, 4, 5), 1, "in_order"),
    ],
}

FIRST = "f/r_2024-04-01.xlsx"
SECOND = "f/r_2024-04-03.xlsx"
ID_HEADERS = ["ICD-10 code", "Site description", "Sex"]
SHEET_TABLES = {
    SHEET_ROWS: [
        (FIRST, "Table 4", 7, [None, None, None, "North\n", "South"]),
        (FIRST, "Table 4", 8, [*ID_HEADERS, " A1", "B2"]),
        (FIRST, "Table 4", 9, ["C50", "Breast", "Males", "<5", " <10"]),
        (FIRST, "Table 4", 10, ["C50", "Breast", "Females", "7"]),
        (FIRST, "Table 4", 12, [None, "Notes: ", "see"]),
        (FIRST, "Table 4", 13, ["1", "rounded"]),
        (SECOND, "Table 4", 6, [*ID_HEADERS, "Southern B2", "North A1", "North A1"]),
        ("f/undated.xlsx", "Table 4", 8, ["West C3"]),
    ]
}
EXPECTED_SHEET_CHECKS = {
    "sheet_header_drift": [
        ("f", day(3), "Southern B2", "added", day(1)),
        ("f", day(3), "South B2", "removed", day(1)),
    ],
    "sheet_count_markers": [("<9", 2, 1, " <10"), ("", 1, 1, None)],
    "sheet_footnotes": [(FIRST, 12, "Notes: see\n1 rounded", 2, 1)],
    "sheet_layout_check": [
        (FIRST, "Table 4", 8, 0, 0, 2, 5),
        (SECOND, "Table 4", 6, 0, -2, 0, 6),
        ("f/undated.xlsx", "Table 4", None, None, None, None, 1),
    ],
}

INVALID_HISTORY_TABLES = {
    DIM_ICD: [(1, "A", "a", day(1), None), (2, "A", "b", day(2), None)],
    DIM_REGION: [(1, "R", "a", day(1), day(2)), (2, "R", "b", day(4), day(3))],
}
EXPECTED_VIOLATIONS = {
    "dimension_integrity_audit": [
        ("icd", 1, "overlap", "A"),
        ("icd", 1, "several_open", "A"),
        ("icd", 2, "several_open", "A"),
        ("region", 1, "gap", "R"),
        ("region", 2, "reversed", "R"),
        ("region", 2, "none_open", "R"),
    ]
}

EXAMPLES = {
    name: (tables, expected)
    for tables, results in [
        (STAR_SCHEMA_TABLES, EXPECTED_REPORTS),
        (DELIVERY_TABLES, EXPECTED_CHANGES),
        (MATRIX_TABLES, EXPECTED_RECONCILIATIONS),
        (TIME_SERIES_TABLES, EXPECTED_TRENDS),
        (SHEET_TABLES, EXPECTED_SHEET_CHECKS),
        (INVALID_HISTORY_TABLES, EXPECTED_VIOLATIONS),
    ]
    for name, expected in results.items()
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, Future]:
    """Run all example queries concurrently, since each one leaves most cores idle."""
    root = tmp_path_factory.mktemp("examples")

    def run_query(name: str) -> Counter:
        return collect_rows(
            QUERIES[name](spark, write_tables(root / name, EXAMPLES[name][0]))
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in EXAMPLES}


def count_rounded_rows(rows) -> Counter:
    return Counter(
        tuple(round(x, 6) if isinstance(x, float) else x for x in row) for row in rows
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert count_rounded_rows(results[name].result().elements()) == count_rounded_rows(
        EXAMPLES[name][1]
    )
