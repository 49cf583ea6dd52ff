"""End-to-end CLI tests, from workbooks to reports, on two deliveries with hand-computed results."""

from datetime import date
from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.model import (
    DIM_GENDER,
    DIM_ICD,
    DIM_REGION,
    FACTS,
    LOAD_LOG,
    REJECTED_LINES,
    STAR_TABLES,
)
from tallyhouse.operators.snapshots import list_report_dates
from tallyhouse.plans.catalogue import QUERIES
from tallyhouse.sources.store import TableStore
from tests.builders import make_published_sheet, write_test_files, make_workbook
from tests.compare import collect_rows, collect_star_tables

FEBRUARY = date(2025, 2, 24)
MARCH = date(2025, 3, 24)

# All values are synthetic. Columns: England, North East, East, London, South West.
DELIVERIES = {
    (FEBRUARY, "East of England"): [
        ["C50", "Breast", "Males", 30, 10, 5, 12, 8],
        ["C50", "Breast", "Females", 4000, 900, 700, 1100, 1000],
        ["", ""],
        ["C00-C97", "All malignant", "Females", 9999, 1, 1, 1, 1],
        ["C61", "Prostate", "Males", 3000, 800, 500, 700, 900],
        ["C34", "Lung", "Males", 1500, 500, 300, 400, 300],
        ["C34", "Lung", "Females", 1400, 450, 250, 380, None],
        ["C56", "Ovary", "Females", 900, 200, 150, 300, 250],
    ],
    (MARCH, "East"): [
        ["C50", "Breast", "Males", 33, 11, 6, 13, 9],
        ["C50", "Breast", "Females", 4400, 990, 770, 1210, 1100],
        ["C61", "Prostate", "Males", 3300, 880, 550, 770, 990],
        ["C34", "Bronchus and lung", "Males", 1650, 550, 330, 440, 330],
        ["C34", "Bronchus and lung", "Females", 1540, 495, 275, 418, 310],
        ["C56", "Ovary", "Females", 990, 220, 165, 330, 275],
        ["C18", "Colon", "Females", 800, 190, 160, 210, 240],
    ],
}
REGION_TOTALS = [
    ("London", 3391),
    ("North East", 3336),
    ("South West", 3254),
    ("East", 2256),
]
MALE_TOTALS = [
    ("North East", 1441),
    ("South West", 1329),
    ("London", 1223),
    ("East", 886),
]
TOP_SITES = [("Breast", 1210), ("Bronchus and lung", 418), ("Ovary", 330)]
REGION_GAP = [
    ("Bronchus and lung", 1045, 640, 405),
    ("Prostate", 880, 990, 110),
    ("Breast", 1001, 1109, 108),
    ("Ovary", 220, 275, 55),
    ("Colon", 190, 240, 50),
]


def run(command: str, **options) -> None:
    arguments = [command]
    for name, value in options.items():
        values = value if isinstance(value, list) else [value]
        arguments += ["--" + name.replace("_", "-"), *map(str, values)]
    main(arguments)


def parse_output_rows(capsys) -> list[tuple]:
    tables = capsys.readouterr().out.split("\n\n")
    lines = (line for table in tables for line in table.splitlines()[1:])
    rows = ([cell.strip() for cell in line.strip("|").split("|")] for line in lines)
    return [
        tuple(int(cell) if cell.isdigit() else cell for cell in row) for row in rows
    ]


@pytest.fixture(scope="module")
def landing(tmp_path_factory) -> str:
    files = {}
    for (report_date, east_name), data_rows in DELIVERIES.items():
        regions = ["North East E12000001", f"{east_name} E12000006", "London E12000007"]
        sheet = make_published_sheet(
            ["England", *regions, "South West E12000009"], data_rows
        )
        files[f"registrations_{report_date}.xlsx"] = make_workbook({"Table 4": sheet})
    return write_test_files(tmp_path_factory.mktemp("landing"), files)


@pytest.fixture(scope="module")
def loaded(spark, landing, tmp_path_factory) -> TableStore:
    exchange, warehouse = (
        tmp_path_factory.mktemp(name) for name in ("exchange", "warehouse")
    )
    for delivery_count, report_date in enumerate((FEBRUARY, MARCH), 1):
        run(
            "convert", landing=landing, exchange=exchange, files=f"*_{report_date}.xlsx"
        )
        assert len(list(exchange.glob("*.csv"))) == delivery_count
        run("stage", exchange=exchange, warehouse=warehouse)
        run("daily-load", warehouse=warehouse, report_date=report_date)
    return TableStore(spark, str(warehouse))


def test_daily_load_populates_star_schema(loaded):
    assert sorted(collect_rows(loaded.read(DIM_REGION)).elements()) == [
        (1, "E12000001", "North East", FEBRUARY, None),
        (2, "E12000006", "East of England", FEBRUARY, MARCH),
        (3, "E12000007", "London", FEBRUARY, None),
        (4, "E12000009", "South West", FEBRUARY, None),
        (5, "E12000006", "East", MARCH, None),
    ]
    assert sorted(collect_rows(loaded.read(DIM_ICD)).elements()) == [
        (1, "C34", "Lung", FEBRUARY, MARCH),
        (2, "C50", "Breast", FEBRUARY, None),
        (3, "C56", "Ovary", FEBRUARY, None),
        (4, "C61", "Prostate", FEBRUARY, None),
        (5, "C18", "Colon", MARCH, None),
        (6, "C34", "Bronchus and lung", MARCH, None),
    ]
    assert sorted(collect_rows(loaded.read(DIM_GENDER)).elements()) == [
        (1, "Female"),
        (2, "Male"),
    ]
    assert loaded.read(FACTS).count() == 51
    assert collect_rows(loaded.read(REJECTED_LINES).select("reason")) == {
        ("empty_field",): 1
    }


@pytest.mark.parametrize(
    ("command", "options", "expected"),
    [
        ("region-totals", {}, REGION_TOTALS),
        ("region-totals", {"sexes": "Male"}, MALE_TOTALS),
        ("top-sites", {}, TOP_SITES),
        ("top-sites", {"region": "E12000007", "by_code": []}, TOP_SITES),
        ("sql", {"statement": "SELECT count(*) FROM clean_registrations"}, [(51,)]),
        (
            "top-sites",
            {"region": "East", "sex": "Male", "count": 1},
            [("Prostate", 550)],
        ),
        ("region-gap", {}, REGION_GAP),
        (
            "region-gap",
            {"regions": ["South West", "North East"]},
            [(site, b, a, difference) for site, a, b, difference in REGION_GAP],
        ),
    ],
)
def test_reports_print_expected_rows_in_order(
    loaded, capsys, command, options, expected
):
    run(command, warehouse=loaded.root, **options)
    assert parse_output_rows(capsys) == expected


def test_build_from_workbooks_is_idempotent(spark, landing, loaded, tmp_path, capsys):
    folders = {"exchange": tmp_path / "exchange", "warehouse": tmp_path / "warehouse"}
    for _ in range(2):
        run("build-from-workbooks", landing=landing, **folders)
        assert parse_output_rows(capsys) == REGION_TOTALS + TOP_SITES + REGION_GAP
    assert collect_star_tables(
        TableStore(spark, str(folders["warehouse"]))
    ) == collect_star_tables(loaded)


def test_streaming_ingestion_matches_batch_load(spark, landing, loaded, tmp_path):
    exchange = tmp_path / "exchange"
    warehouse = tmp_path / "warehouse"
    run("watch-workbooks", landing=landing, exchange=exchange)
    run("watch-csv", exchange=exchange, output=tmp_path / "staging", files_per_batch=1)
    run("catch-up", warehouse=warehouse, staging=tmp_path / "staging")
    assert collect_star_tables(
        TableStore(spark, str(warehouse))
    ) == collect_star_tables(loaded)


def test_daily_load_bootstraps_from_existing_tables(
    spark, awkward_data, tmp_path, capsys
):
    table_paths = {
        table.name: f"{awkward_data}/{table.name}.parquet" for table in STAR_TABLES
    }
    staging = f"{awkward_data}/staged_registrations.parquet"
    run("daily-load", warehouse=tmp_path, staging=staging, **table_paths)
    assert capsys.readouterr().out == "loaded 2024-04-01\n"


def test_correction_and_export_commands(
    spark, awkward_warehouse, awkward_data, tmp_path, capsys
):
    warehouse = awkward_warehouse.root
    dates = awkward_warehouse.dates(FACTS)
    staging = f"{awkward_data}/staged_registrations.parquet"
    run("repair", warehouse=warehouse, history="icd")
    run("merge-late", warehouse=warehouse, staging=staging, history="icd")
    run("reload-past", warehouse=warehouse, staging=staging)
    assert capsys.readouterr().out == "loaded 2024-01-20, 2024-03-29\n"

    run("roll-back", warehouse=warehouse)
    run("export-flat", warehouse=warehouse, output=tmp_path / "flat")
    exported = spark.read.parquet(capsys.readouterr().out.strip())
    assert list_report_dates(exported) == sorted([date(2024, 1, 20), *dates[:-1]])
    run("export-matrix", warehouse=warehouse, output=tmp_path)
    assert list((tmp_path / "matrix").glob("*.csv"))
    run("unused-folders", warehouse=warehouse)
    assert capsys.readouterr().out.count("/dim_icd/") == 2


def test_stepwise_and_streaming_loads_produce_same_totals(
    spark, awkward_data, tmp_path
):
    staging = f"{awkward_data}/staged_registrations.parquet"
    stepwise = tmp_path / "stepwise"
    streamed = tmp_path / "streamed"
    run("create", warehouse=stepwise)
    for name in ("icd", "gender", "region"):
        run(
            "load-dimension",
            warehouse=stepwise,
            staging=staging,
            dimension=name,
            ignore_case=[],
        )
    run("load-facts", warehouse=stepwise, staging=staging, ignore_case=[])
    run("watch-staging", source=staging, warehouse=streamed)
    stepwise_df, streamed_df = (
        TableStore(spark, str(root)).read(FACTS) for root in (stepwise, streamed)
    )
    columns = "report_date", "cumulative_totals"
    assert collect_rows(stepwise_df.select(*columns)) == collect_rows(
        streamed_df.select(*columns)
    )


def test_readme_documents_every_named_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in readme] == []


def test_named_query_saves_all_rows(spark, awkward_data, tmp_path):
    run("query", name="matrix_unpivot", data=awkward_data, save=tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 6


def test_prints_all_rows_unless_limit_is_set(loaded, capsys):
    run("sql", warehouse=loaded.root, statement="SELECT * FROM range(250)")
    assert parse_output_rows(capsys) == [(n,) for n in range(250)]
    run("region-totals", warehouse=loaded.root, limit=2)
    assert parse_output_rows(capsys) == REGION_TOTALS[:2]


def test_compact_and_publish_commands(spark, loaded, tmp_path):
    run("compact", warehouse=loaded.root, table="load_log")
    assert len(TableStore(spark, loaded.root).folders(LOAD_LOG)) == 1
    run("publish", warehouse=loaded.root, output=tmp_path)
    assert spark.read.parquet(str(tmp_path / FACTS.name)).count() == 51
