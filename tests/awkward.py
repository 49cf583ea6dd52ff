"""Small, randomly generated tables full of edge cases and invalid values. All data is synthetic."""

import random
from datetime import date, datetime, timedelta

from tallyhouse.model import (
    CSV_FILES,
    DIM_GENDER,
    DIM_ICD,
    DIM_REGION,
    FACTS,
    SHEET_ROWS,
    STAGED,
    WORKBOOK_FILES,
    Table,
)
from tests.builders import day, make_published_sheet, make_staged_row, make_workbook

REGION_MATRIX = Table(
    "region_matrix",
    {
        "file_path": "string",
        "report_date": "date",
        "icd_code": "string",
        "icd_description": "string",
        "sex": "string",
        "england": "bigint",
        "St. Ives": "bigint",
    },
)

LOADED_DATES = [
    date(2023, 12, 30),
    date(2024, 1, 5),
    date(2024, 1, 31),
    date(2024, 3, 29),
]
STAGED_DATES = [date(2024, 1, 20), LOADED_DATES[-1], *map(day, (1, 2, 3, 5, 8, 9))]
ALL_DATES = sorted({*LOADED_DATES, *STAGED_DATES})

CODES = ["C18", "C34", "C34.1", "c34", "C50", "C50 ", "D05", "Ｚ1", "𝒵1", ""]
EDGE_CASE_CODES = [
    "C00-C49",
    "C34-D10",
    "D10-C00",
    "C00–C97",
    "C00-C49\n",
    "x" * 11,
    "x" * 51,
    None,
]
# The last two sort differently by code point and by UTF-16 code unit.
TEXTS = [
    "Lung",
    "lung",
    "Lung ",
    " Lung",
    "Lungs",
    "Breast",
    "Côlon",
    "",
    "Ｚone",
    "𝒵one",
]
EDGE_CASE_TEXTS = ["é" * 100, "e" * 101, 'said "so", twice', None]
SEXES = ["Females", "Females", "Males", "MALES", "Persons"]
EDGE_CASE_SEXES = ["Male", "Males ", "femaless", "", "Indeterminate", None]
REGIONS = {
    "E12000007": ["London", "London", "London", "LONDON"],
    "E12000001": ["North East"],
    "E12000009": ["South West"],
    "E12000006": ["East", "East of England", "Ｚ", "𝒵"],
    "E1200000é": ["East", "Ynys Môn"],
    "E06000001": ["London", ""],
}
EDGE_CASE_LABELS = [
    "England",
    "ENGLAND  ",
    " England",
    "England E92000001",
    "E12000007",
    "",
    None,
]
VALID_COUNTS = ["12.0", "1.0E3", " 7 ", "+5", "-3", ".0", "5.", "120e-1", "007"]
INVALID_COUNTS = [
    "12.6",
    "1,234",
    "*",
    "<5",
    "#N/A",
    "",
    " ",
    "1e400",
    "\t7",
    "7\u00a0",
    "٣",
    "1_0",
]
FILE_STEMS = [
    "f1/r",
    "f1/copy of r",
    "f2/r",
    "f2/deep/_r",
    "r",
    "_f3/a%20b+c:d[1]",
    "../é",
]


def tables(seed: int) -> dict[Table, list[tuple]]:
    rng = random.Random(seed)
    sheets_by_path = _generate_sheets(rng)
    return {
        STAGED: _generate_staged_rows(rng),
        DIM_ICD: _generate_history(rng, dict.fromkeys(CODES[:-3], TEXTS), first_key=1),
        DIM_REGION: _generate_history(
            rng, dict(list(REGIONS.items())[:-1]), first_key=2**32
        ),
        DIM_GENDER: [(1, "Female"), (2, "Male"), (5, "Male")],
        FACTS: _generate_facts(rng),
        SHEET_ROWS: [
            (path, name, row_idx, cells)
            for path, sheets in sheets_by_path.items()
            for name, rows in sheets.items()
            for row_idx, cells in reversed(list(enumerate(rows)))
            if cells or row_idx % 2 == 0
        ],
        WORKBOOK_FILES: _generate_workbooks(rng, sheets_by_path),
        CSV_FILES: _generate_csv_files(rng),
        REGION_MATRIX: [("f", None, None, "", "Males", 5, None)] * 2
        + [("f", *[None] * 6)],
    }


def _sample_value(rng: random.Random, common_values: list, edge_cases: list):
    return rng.choice(edge_cases if rng.random() < 0.12 else common_values)


def _generate_label(rng: random.Random) -> str:
    code = rng.choice([*REGIONS, "E12000007", "E12000007"])
    return f"{rng.choice(REGIONS[code])} {code}{rng.choice(['', '', '  '])}"


def _generate_record(rng: random.Random) -> tuple:
    code = _sample_value(rng, CODES, EDGE_CASE_CODES)
    default_text = TEXTS[len(code or "") + 2 if code in CODES else 0]
    text = _sample_value(rng, [default_text], TEXTS + EDGE_CASE_TEXTS)
    return (
        code,
        text,
        _sample_value(rng, SEXES, EDGE_CASE_SEXES),
        _sample_value(rng, [_generate_label(rng)], EDGE_CASE_LABELS),
    )


def _generate_staged_rows(rng: random.Random) -> list[tuple]:
    rows = []
    recurring_record = ("C50", "Breast", "Males", "X E12000007")
    for feed in ("f1/", "f2/x/", ""):
        for date_idx, report_date in enumerate(STAGED_DATES):
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                day_start = datetime.combine(report_date, datetime.min.time())
                arrival_time = day_start + timedelta(hours=rng.randrange(160) / 2)
                file_metadata = f"{feed}{report_date}.csv", arrival_time
                cumulative_total = 10 * date_idx + rng.choice([0, 0, 1, 2, 900])
                rows.append(
                    (*file_metadata, *recurring_record, cumulative_total, report_date)
                )
                for _ in range(40):
                    total = _sample_value(rng, range(4), [None, -7, 2**33])
                    row = (
                        *file_metadata,
                        *_generate_record(rng),
                        total,
                        _sample_value(rng, [report_date], [None]),
                    )
                    rows += [row] * rng.choice([1, 1, 1, 2])
    rows += [
        make_staged_row(total=None),
        make_staged_row(total=None),
        make_staged_row(label="England", total=3),
    ]
    rng.shuffle(rows)
    return rows


def _generate_history(
    rng: random.Random, texts_by_code: dict[str, list[str]], first_key: int
) -> list[tuple]:
    """Generate one valid version for most codes, plus overlapping, inverted or closed versions."""
    valid = [
        (code, rng.choice(texts[:3]), ALL_DATES[0], None)
        for code, texts in texts_by_code.items()
    ]
    corrupt = [
        (
            code,
            rng.choice(texts),
            rng.choice(ALL_DATES[:6]),
            rng.choice([None, *ALL_DATES[2:6]]),
        )
        for code, texts in texts_by_code.items()
        for _ in range(rng.randrange(5))
    ]
    return [
        (first_key + 2 * i, *version) for i, version in enumerate(valid[:-1] + corrupt)
    ]


def _generate_facts(rng: random.Random) -> list[tuple]:
    rows = [
        (
            1 + _sample_value(rng, range(0, 30, 2), [1]),
            rng.choice([1, 1, 2, 5, 9]),
            2**32 + _sample_value(rng, [0, 0, 0, *range(0, 24, 2)], [1]),
            _sample_value(rng, range(3), [-4, 2**33]),
            rng.choice([*LOADED_DATES, LOADED_DATES[-1]]),
        )
        for _ in range(400)
    ]
    return rows + rows[:40]


def _generate_sheet(rng: random.Random) -> list[list[str | None]]:
    regions = ["England", *(_generate_label(rng).strip() for _ in range(4))]
    regions.append(
        rng.choice(["Sex", "", "Two\nlines E12000002", "\u2003Wide\u00a0 E12000003\t"])
    )
    data_rows = [
        [
            *_generate_record(rng)[:3],
            *(
                _sample_value(rng, ["4", "25"], VALID_COUNTS + INVALID_COUNTS)
                for _ in regions
            ),
        ]
        for _ in range(rng.choice([0, 6, 6, 6]))
    ]
    rows = make_published_sheet(
        regions, [row[: rng.choice([2, 5, 9, 9, 9])] for row in data_rows]
    )
    defect_type = rng.randrange(12)
    if defect_type == 0:
        rows.insert(0, ["Notes: moved down"])
    elif defect_type == 1:
        rows[8][1] = "ICD code"
    elif defect_type == 2:
        rows = [row[1:] for row in rows]
    elif defect_type == 3:
        rows.insert(11, [None, None, "see Notes: 2"])
    elif defect_type == 4:
        rows[5] = ["Margin"]
        rows.insert(9, rng.choice([["", None, ""], ["", "C18"], [" "]]))
    elif defect_type == 5:
        rows[-2:] = [["notes:", "Not", "es:"], [" ", None]]
    elif defect_type == 6:
        rows[7][2], rows[8][2] = "Site\u00a0", "\ndescription"
    return rows


def _generate_sheets(rng: random.Random) -> dict[str, dict[str, list]]:
    suffixes = ["2024-04-01.xlsx", "2024-04-02.xlsx", "2024-04-09.xlsx"]
    paths = [f"{stem}_{suffix}" for stem in FILE_STEMS for suffix in suffixes]
    paths += ["f1/r_2024-02-30.xlsx", "f1/r_2024-04-03.XLSX", "f1/r_2024-4-3.xlsx", "x"]
    sheets_by_path = {
        path: {"Contents": [["Table 4"]], "Table 4": _generate_sheet(rng)}
        for path in paths
    }
    return sheets_by_path | {
        "f1/misnamed_2024-04-04.xlsx": {"table 4": _generate_sheet(rng)},
        "f3/sound_2024-04-09.xlsx": {
            "Table 4": make_published_sheet(
                ["London E09000001"],
                [[f"K0{i}", f"Site {i}", "Females", i // 2] for i in range(5)],
            )
        },
        "f2/blank_2024-04-04.xlsx": {"Table 4": [[]]},
    }


def _generate_workbooks(rng: random.Random, sheets_by_path: dict) -> list[tuple]:
    files = {path: make_workbook(sheets) for path, sheets in sheets_by_path.items()}
    first_workbook = next(iter(files.values()))
    files |= {
        "f4/copy_2024-04-09.xlsx": first_workbook,
        "f4/another copy": first_workbook,
        "f4/cut_2024-04-09.xlsx": first_workbook[:-40],
        "f4/empty_2024-04-09.xlsx": b"",
        "empty_2024-04-09.xlsx": b"",
        "f4/text_2024-04-09.xlsx": b"not a workbook",
    }
    return [
        (path, datetime(2024, 5, rng.randint(1, 2)), data)
        for path, data in files.items()
    ]


def _generate_csv_files(rng: random.Random) -> list[tuple]:
    def format_field(text: str | None) -> str:
        text = (text or "").replace("\n", "")
        if "," in text or '"' in text or rng.random() < 0.1:
            return '"' + text.replace('"', '\\"') + '"'
        return text

    def generate_line() -> str:
        report_date = _sample_value(
            rng, STAGED_DATES, ["11/04/2024", "2024-04-31", "2024-4-1", " 2024-04-01"]
        )
        fields = [
            *_generate_record(rng),
            _sample_value(rng, ["3", "41"], VALID_COUNTS + INVALID_COUNTS),
            str(report_date),
        ]
        line = ",".join(map(format_field, fields))
        return _sample_value(
            rng, [line], ["", " ", f"{line},", f"{line},more", "a;b;c;d;1;2024-04-01"]
        )

    first_lines = ["\ufeffa,b,c,d,e,f", "", "C18,Lung,Males,X E1200000,1,2024-04-01"]
    files = {
        f"{stem}.csv": rng.choice(["\n", "\r\n"]).join(
            [first_lines[i % 3], *(generate_line() for _ in range(40))]
        )
        for i, stem in enumerate(FILE_STEMS)
    }
    files |= {"empty.csv": "", "header.csv": "a,b\n", "cut.csv": 'h\nC18,"Lung, le'}
    return [(path, datetime(2024, 5, 1), content) for path, content in files.items()]
