"""Unpack .xlsx workbooks into rows of cell text in parallel.

Spark has no built-in unzip function, so this step runs in Python on the executors. Cell values
are interpreted in ``operators.sheets``.
"""

import functools
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from string import ascii_uppercase, digits
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tallyhouse.model import SHEET_ROWS
from tallyhouse.sources.files import read_files

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNREADABLE = "unreadable"
NO_SHEET = "no_sheet"

_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "sheet_name": pa.string(),
        "row_idx": pa.int32(),
        "cells": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)
_ROWS_PER_BATCH = 10_000
_CHUNK_BYTES = 2**18
_MAX_ROW_INDEX = 2**31 - 1
# Rows are buffered until the whole file parses successfully. One delimited string per row uses far
# less memory than an object per cell. NUL is a safe delimiter because XML cannot contain it.
_CELL_SEPARATOR = "\0"


def unpack_workbooks(
    files_df: DataFrame, sheet_name: str | None = None, folder: str | None = None
) -> DataFrame:
    """Parse ``file_path, content`` rows into ``file_path, sheet_name, row_idx, cells, problem``.

    Reads all sheets, or only ``sheet_name``. Formulas yield their cached value, empty cells are
    null and empty rows are skipped. Each file also yields one status row with no cells, whose
    ``problem`` is null, ``unreadable`` or ``no_sheet``. See ``get_sheet_grid`` and
    ``get_file_statuses``.

    If ``folder`` is set, ``content`` is not required: each file is read just before it is parsed.
    """
    unpack = functools.partial(_unpack_partition, sheet_name=sheet_name)
    schema = f"{SHEET_ROWS.ddl}, problem string"
    if folder is not None:
        return read_files(files_df, folder, unpack, schema)
    return files_df.select("file_path", "content").mapInArrow(unpack, schema)


def get_sheet_grid(unpacked_df: DataFrame) -> DataFrame:
    """Return the sheet rows of unpacked workbooks, excluding status rows."""
    return unpacked_df.filter("row_idx IS NOT NULL").drop("problem")


def get_file_statuses(unpacked_df: DataFrame) -> DataFrame:
    """Return one ``file_path, problem`` status row per unpacked file."""
    return unpacked_df.filter("row_idx IS NULL").select("file_path", "problem")


def _unpack_partition(
    batches: Iterator[pa.RecordBatch], sheet_name: str | None
) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in batches:
        for path, content in zip(batch["file_path"], batch["content"]):
            for row in _unpack_file(path.as_py(), content.as_py(), sheet_name):
                rows.append(row)
                if len(rows) == _ROWS_PER_BATCH:
                    yield pa.record_batch(list(zip(*rows)), schema=_ARROW_SCHEMA)
                    rows = []
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_ARROW_SCHEMA)


def _unpack_file(path: str, content: bytes, sheet_name: str | None) -> Iterator[tuple]:
    try:
        sheets = _read_sheets(content, sheet_name)
    except MemoryError:
        raise
    except Exception:
        # Decompressors and parsers raise many exception types, all of which indicate a bad file.
        yield path, None, None, None, UNREADABLE
        return
    yield path, None, None, None, None if sheets else NO_SHEET
    for name, rows in sheets.items():
        for row_idx, packed_row in rows.items():
            yield path, name, row_idx, [
                text or None for text in packed_row.split(_CELL_SEPARATOR)
            ], None


def _read_sheets(content: bytes, sheet_name: str | None) -> dict[str, dict[int, str]]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = dict(_read_relationships(archive, "").values()).get(
            "officeDocument", "xl/workbook.xml"
        )
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        if not workbook.tag.endswith("workbook"):
            raise ValueError("an Office file, but not a workbook")
        relationships = _read_relationships(archive, workbook_part)
        strings_part = dict(relationships.values()).get("sharedStrings")
        string_items = (
            _iter_children(archive, strings_part, "{*}sst") if strings_part else ()
        )
        shared_strings = [_extract_text(item) for item in string_items]
        sheets = {}
        for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
            attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
            if sheet_name in (None, attributes["name"]):
                _, part = relationships[attributes["id"]]
                sheets[attributes["name"]] = _read_cells(archive, part, shared_strings)
        return sheets


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return a part's relationships as a mapping of ID to (type, path in the archive)."""
    folder, name = posixpath.split(part)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    if rels_path not in archive.namelist():
        return {}
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in ElementTree.fromstring(archive.read(rels_path))
    }


def _iter_children(
    archive: zipfile.ZipFile, part: str, parent_xpath: str
) -> Iterator[ElementTree.Element]:
    """Parse a part incrementally, yielding and then releasing the children of ``parent_xpath``."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            for partial_parent in document.findall(parent_xpath):
                yield from partial_parent[:-1]
                del partial_parent[:-1]
            parser.feed(chunk)
    parser.close()
    for complete_parent in document.findall(parent_xpath):
        yield from complete_parent


def _extract_text(element: ElementTree.Element) -> str:
    """Concatenate plain text and rich-text runs, excluding phonetic guides."""
    text = ""
    for child in element:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith(("}r", "}is")):
            text += _extract_text(child)
    return text


def _read_cells(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> dict[int, str]:
    """Return packed non-empty rows by index. Unaddressed rows and cells follow the previous one."""
    rows: dict[int, str] = {}
    get_column_index = functools.cache(_parse_column_index)
    row_number = 0
    for row in _iter_children(archive, part, "*/{*}sheetData"):
        value_tag = row.tag.removesuffix("row") + "v"
        cells, column, address = {}, -1, ""
        for cell in row:
            address = cell.get("r", "")
            cell_type = cell.get("t")
            column = get_column_index(address.rstrip(digits)) if address else column + 1
            text = (
                _extract_text(cell)
                if cell_type == "inlineStr"
                else cell.findtext(value_tag)
            )
            if text := shared_strings[int(text)] if text and cell_type == "s" else text:
                cells[column] = text
        row_number = int(
            address.lstrip(ascii_uppercase) or row.get("r", row_number + 1)
        )
        if not 0 < row_number <= _MAX_ROW_INDEX:
            raise ValueError("row number out of range")
        if cells:
            rows[row_number - 1] = _pack_row(cells, rows.get(row_number - 1, ""))
    return rows


def _pack_row(cells: dict[int, str], existing_row: str) -> str:
    """Merge ``cells`` over ``existing_row`` by column index and return one delimited string."""
    cells = dict(enumerate(existing_row.split(_CELL_SEPARATOR))) | cells
    return _CELL_SEPARATOR.join(
        [cells.get(column, "") for column in range(max(cells) + 1)]
    )


def _parse_column_index(letters: str) -> int:
    """Convert column letters to a zero-based index: ``A`` is 0 and ``AB`` is 27."""
    if not re.fullmatch("[A-Z]{1,3}", letters):
        raise ValueError(f"not a column: {letters}")
    column_number = 0
    for letter in letters:
        column_number = column_number * 26 + ascii_uppercase.index(letter) + 1
    return column_number - 1
