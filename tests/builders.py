"""Builders for small test tables, sheets and workbooks. All data is synthetic."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

SheetRows = Sequence[Sequence[str | None]]


def day(number: int) -> date:
    return date(2024, 4, number)


def make_staged_row(
    code: str | None = "C50",
    description: str | None = "Breast",
    on: int | None = 1,
    total: int | None = 1,
    sex: str | None = "Females",
    label: str | None = "London E12000007",
    hour: int = 6,
) -> tuple:
    """Build a staged row whose source file and report date are for day ``on`` of April 2024."""
    arrival_time = datetime(2024, 5, 1, hour)
    return (
        f"feed/{on}.csv",
        arrival_time,
        code,
        description,
        sex,
        label,
        total,
        on and day(on),
    )


def make_arrow_table(table: Table, rows: Sequence[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.fields.items()}
    )
    return pa.Table.from_pylist([dict(zip(table.columns, row)) for row in rows], schema)


def make_df(spark: SparkSession, table: Table, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_tables(output_dir: Path, tables: Mapping[Table, Sequence[tuple]]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            make_arrow_table(table, rows), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


def read_rows(data_dir: str, table: Table) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir) / f"{table.name}.parquet", columns=table.columns
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def write_test_files(output_dir: Path, files: Mapping[str, bytes | str]) -> str:
    for name, content in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(output_dir)


def make_published_sheet(
    regions: Sequence[str], data_rows: SheetRows
) -> list[list[str | None]]:
    """Build a sheet in the published layout: margin, preamble, multi-row headers, data, footer."""
    names, _, codes = zip(*(region.rpartition(" ") for region in regions))
    padding = [None] * 4
    return [
        ["Registrations by site, sex and region"],
        *([] for _ in range(5)),
        [*padding, *names],
        [*padding, *(f" {code} " for code in codes)],
        [None, "ICD-10 code", "Site description", "Sex"],
        *(
            [None, *(cell if cell is None else str(cell) for cell in row)]
            for row in data_rows
        ),
        ["Notes: figures are provisional"],
        [None, "C99", "Below the notes", "Males", *["1"] * len(regions)],
    ]


def make_workbook(sheets: Mapping[str, SheetRows]) -> bytes:
    """Build an .xlsx file, storing digits as numbers and text as shared strings, omitting None."""
    shared_strings: dict[str, int] = {}

    def render_cell(row_idx: int, col_idx: int, text: str) -> str:
        col_letters = ("" if col_idx < 26 else chr(64 + col_idx // 26)) + chr(
            65 + col_idx % 26
        )
        if text.isascii() and text.isdigit():
            return f'<c r="{col_letters}{row_idx + 1}"><v>{text}</v></c>'
        string_idx = shared_strings.setdefault(text, len(shared_strings))
        return f'<c r="{col_letters}{row_idx + 1}" t="s"><v>{string_idx}</v></c>'

    xml_by_sheet = {
        name: "".join(
            f'<row r="{r + 1}">'
            + "".join(
                render_cell(r, c, text)
                for c, text in enumerate(row)
                if text is not None
            )
            + "</row>"
            for r, row in enumerate(rows)
            if row
        )
        for name, rows in sheets.items()
    }
    escaped = (escape(text, {"\r": "&#13;"}) for text in shared_strings)
    return make_raw_workbook(
        xml_by_sheet, "".join(f"<si><t>{text}</t></si>" for text in escaped)
    )


def make_raw_workbook(sheets: Mapping[str, str], shared_strings: str = "") -> bytes:
    """Build an .xlsx file from raw XML for each sheet's rows and for the shared string items."""

    def render_rels(targets: Mapping[str, tuple[str, str]]) -> str:
        items = (
            f'<Relationship Id="{rel_id}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(items)}</Relationships>'

    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="s{i}"/>' for i, name in enumerate(sheets)
    )
    sheet_rels = {
        f"s{i}": ("worksheet", f"/xl/tabs/{i}.xml") for i in range(len(sheets))
    }
    parts = {
        "_rels/.rels": render_rels({"b": ("officeDocument", "xl/workbook.xml")}),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": render_rels(
            sheet_rels | {"t": ("sharedStrings", "texts.xml")}
        ),
        "xl/texts.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    for i, rows_xml in enumerate(sheets.values()):
        parts[f"xl/tabs/{i}.xml"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()
