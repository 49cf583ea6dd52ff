"""Warehouse table schemas, dimension definitions and the published worksheet layout."""

from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and schema.

    Tables with ``by_date`` set are partitioned by report date. A null in a ``not_null`` column
    fails the write, a constraint that Parquet alone would not enforce.
    """

    name: str
    fields: dict[str, str]
    by_date: bool = False
    not_null: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.fields.items()
        )


@dataclass(frozen=True)
class Dimension:
    """A dimension table and its surrogate key, business key (code) and text attribute columns."""

    name: str
    table: Table
    key: str
    code: str
    text: str

    @property
    def keeps_history(self) -> bool:
        """True for an SCD Type 2 dimension, false for an insert-only one."""
        return "start_date" in self.table.fields


@dataclass(frozen=True)
class SheetLayout:
    """Location of the data matrix in a workbook. The defaults match the published table."""

    sheet_name: str = "Table 4"
    preamble_rows: int = 5
    header_rows: int = 4
    footer_marker: str = "Notes:"
    id_headers: dict[str, str] = field(
        default_factory=lambda: {
            "icd_code": "ICD-10 code",
            "icd_description": "Site description",
            "sex": "Sex",
        }
    )

    @property
    def first_data_row(self) -> int:
        return self.preamble_rows + self.header_rows


STANDARD_LAYOUT = SheetLayout()

# Raw source data from the registries.

WORKBOOK_FILES = Table(
    "workbook_files",
    {"file_path": "string", "modified_at": "timestamp_ntz", "content": "binary"},
)
CSV_FILES = Table(
    "csv_files",
    {"file_path": "string", "modified_at": "timestamp_ntz", "body": "string"},
)
SHEET_ROWS = Table(
    "sheet_rows",
    {
        "file_path": "string",
        "sheet_name": "string",
        "row_idx": "int",
        "cells": "array<string>",
    },
)
LAYOUT_SHEETS = Table("layout_sheets", SHEET_ROWS.fields)
SHEET_KEY_COLUMNS = ["file_path", "sheet_name"]

# Staging. Each record is one matrix cell; CSV fields map to its columns by position.

RECORD_FIELDS = {
    "icd_code": "string",
    "icd_description": "string",
    "sex": "string",
    "region_label": "string",
    "registration_totals": "bigint",
    "report_date": "date",
}
# Length constraints in characters: the staging string columns, then the two dimension codes.
STAGING_MAX_LENGTHS = {
    "icd_code": 50,
    "icd_description": 100,
    "sex": 10,
    "region_label": 100,
}
ICD_CODE_MAX_LENGTH = 10
REGION_CODE_LENGTH = 9

# Identifies one delivery of a file. A resent file has the same name and a later arrival time.
DELIVERY_KEY_COLUMNS = ["source_file", "arrived_at"]

STAGED = Table(
    "staged_registrations",
    {"source_file": "string", "arrived_at": "timestamp_ntz", **RECORD_FIELDS},
    by_date=True,
)
# Physical staging tables for CSV ingestion: the accepted lines, each file's metadata at read time,
# and tombstones for ingestions invalidated because the file was modified or deleted.
STAGED_LINES = Table(
    "staged_lines", {**STAGED.fields, "staged_in_run": "int"}, by_date=True
)
FILE_STATE_FIELDS = {"file_path": "string", "length": "bigint", "modified_ns": "bigint"}
STAGED_FILES = Table("staged_files", {**FILE_STATE_FIELDS, "staged_in_run": "int"})
WITHDRAWN_FILES = Table(
    "withdrawn_files", {"source_file": "string", "staged_in_run": "int"}
)

CLEAN = Table(
    "clean_registrations",
    {
        "source_file": "string",
        "arrived_at": "timestamp_ntz",
        "icd_code": "string",
        "icd_description": "string",
        "sex": "string",
        "region_code": "string",
        "region_name": "string",
        "registration_totals": "bigint",
        "report_date": "date",
    },
)

# The star schema.

_VALIDITY_FIELDS = {"start_date": "date", "end_date": "date"}
DIM_ICD = Table(
    "dim_icd",
    {
        "icd_key": "bigint",
        "icd_code": "string",
        "icd_description": "string",
        **_VALIDITY_FIELDS,
    },
    not_null=("icd_key", "icd_code", "icd_description", "start_date"),
)
DIM_REGION = Table(
    "dim_region",
    {
        "region_key": "bigint",
        "region_code": "string",
        "region_name": "string",
        **_VALIDITY_FIELDS,
    },
    not_null=("region_key", "region_code", "region_name", "start_date"),
)
DIM_GENDER = Table(
    "dim_gender",
    {"gender_key": "bigint", "sex": "string"},
    not_null=("gender_key", "sex"),
)
FACTS = Table(
    "fact_registrations",
    {
        "icd_key": "bigint",
        "gender_key": "bigint",
        "region_key": "bigint",
        "cumulative_totals": "bigint",
        "report_date": "date",
    },
    by_date=True,
    not_null=(
        "icd_key",
        "gender_key",
        "region_key",
        "cumulative_totals",
        "report_date",
    ),
)
STAR_TABLES = (FACTS, DIM_ICD, DIM_GENDER, DIM_REGION)

ICD = Dimension("icd", DIM_ICD, "icd_key", "icd_code", "icd_description")
GENDER = Dimension("gender", DIM_GENDER, "gender_key", "sex", "sex")
REGION = Dimension("region", DIM_REGION, "region_key", "region_code", "region_name")
DIMENSIONS = (ICD, GENDER, REGION)
TYPE_2_DIMENSIONS = (ICD, REGION)

# The business keys that identify a matrix cell, regardless of changes to names or descriptions.
CELL_KEY_COLUMNS = [dimension.code for dimension in DIMENSIONS]

# Reject and audit tables: anything a job does not load is retained with the reason.

REJECTED_WORKBOOKS = Table(
    "rejected_workbooks", {"file_path": "string", "reason": "string"}
)
REJECTED_SHEETS = Table(
    "rejected_sheets", {"file_path": "string", "missing_headers": "array<string>"}
)
TABLELESS_SHEETS = Table(
    "tableless_sheets",
    {"file_path": "string", "sheet_name": "string", "reason": "string"},
)
REJECTED_LINES = Table(
    "rejected_lines",
    {
        "source_file": "string",
        "line": "string",
        "reason": "string",
        "staged_in_run": "int",
    },
)
QUARANTINE = Table("quarantine", {**STAGED.fields, "reason": "string"}, by_date=True)
LATE_ROWS = Table("late_rows", CLEAN.fields, by_date=True)
UNMATCHED_ROWS = Table(
    "unmatched_rows", {**CLEAN.fields, "missing_in": "array<string>"}, by_date=True
)
TEXT_CONFLICTS = Table(
    "text_conflicts",
    {
        "dimension": "string",
        "code": "string",
        "report_date": "date",
        "kept_text": "string",
        "text_count": "bigint",
    },
)
# The arrival-time high-water mark for each loaded report date. Rows arriving after it are late.
LOAD_LOG = Table("load_log", {"report_date": "date", "last_arrival": "timestamp_ntz"})
# Member texts observed by a stream. Versions alone cannot give the end date of a late row's text.
SIGHTINGS = Table(
    "member_sightings",
    {
        "dimension": "string",
        "code": "string",
        "member_text": "string",
        "report_date": "date",
    },
    by_date=True,
)
