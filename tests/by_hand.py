"""Naive pure-Python reference implementations of the jobs, used to compute expected results."""

import io
import re
import zipfile
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from string import ascii_uppercase
from xml.dom import minidom

ID_HEADERS = ["ICD-10 code", "Site description", "Sex"]
COLUMN_LETTERS = [
    first + second for first in ["", *ascii_uppercase] for second in ascii_uppercase
]


def whole_number(text: str | None) -> int | None:
    if not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text or "", re.ASCII
    ):
        return None
    value = Decimal(text)
    return (
        int(value)
        if -(2**63) <= value < 2**63 and value == value.to_integral_value()
        else None
    )


def parse_filename_date(path: str) -> date | None:
    match = re.search(r"(\d{4})-(\d\d)-(\d\d)\.xlsx\Z", path)
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def parse_sheets(content: bytes) -> dict[str, dict[tuple[int, int], str]] | None:
    """Return each sheet's non-empty cells keyed by (row, column), or None for a non-zip file."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(part: str, tag: str) -> list:
        part = part[1:] if part.startswith("/") else f"xl/{part}"
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def get_text(node, tag: str) -> str:
        return "".join(
            c.data for elem in node.getElementsByTagName(tag) for c in elem.childNodes
        )

    relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        get_text(item, "t")
        for rel in relationships
        if rel.getAttribute("Type").endswith("sharedStrings")
        for item in read_elements(rel.getAttribute("Target"), "si")
    ]
    sheets = {}
    for sheet in read_elements("workbook.xml", "sheet"):
        cells = sheets[sheet.getAttribute("name")] = {}
        for cell in read_elements(targets[sheet.getAttribute("r:id")], "c"):
            value = get_text(cell, "v") + get_text(cell, "t")
            if value := (
                shared_strings[int(value)] if cell.getAttribute("t") == "s" else value
            ):
                column, row = re.findall(r"\D+|\d+", cell.getAttribute("r"))
                cells[int(row) - 1, COLUMN_LETTERS.index(column)] = value
    return sheets


def convert_workbook(path: str, content: bytes) -> tuple[str, list[tuple]]:
    """Return a workbook's status and its (code, description, sex, label, raw count, date) rows."""
    sheets = parse_sheets(content)
    report_date = parse_filename_date(path)
    if sheets is None:
        return "unreadable", []
    if "Table 4" not in sheets:
        return "no_sheet", []
    if not report_date:
        return "bad_date", []
    cells = sheets["Table 4"]
    num_rows, num_cols = (max(indices) + 1 for indices in zip((0, 0), *cells))
    rows = [[cells.get((r, c)) for c in range(num_cols)] for r in range(num_rows)]
    headers = [
        " ".join(filter(None, ((c or "").strip() for c in col)))
        for col in zip(*rows[5:9])
    ]
    if not set(ID_HEADERS) <= set(headers):
        return "missing_header", []
    data_rows = []
    for row in rows[9:]:
        if any("Notes:" in cell for cell in row if cell):
            break
        data_rows += [row] if any(row) else []
    id_indices = [headers.index(header) for header in ID_HEADERS]
    records = [
        (*(row[i] for i in id_indices), header, row[col_idx], report_date)
        for col_idx, header in enumerate(headers)
        if header
        and col_idx not in id_indices
        and (col_idx or any(row[0] for row in data_rows))
        for row in data_rows
    ]
    return "ok" if records else "no_data", records


def clean_records(records: list[tuple]) -> list[tuple]:
    """Clean staged records into (code, description, sex, region code, region name, count, date)."""
    cleaned = []
    for code, text, sex, label, count, day in (
        row for row in records if None not in row
    ):
        has_valid_lengths = (
            len(code) <= 10
            and len(sex) <= 10
            and len(text) <= 100
            and len(label) <= 100
        )
        label = label.rstrip(" ")
        if has_valid_lengths and "-" not in code and len(label) >= 10:
            sex = sex.lower().replace("females", "Female").replace("males", "Male")
            cleaned.append(
                (
                    code,
                    text,
                    sex,
                    label[-9:].strip(" "),
                    label[:-9].strip(" "),
                    count,
                    day,
                )
            )
    return cleaned


@dataclass
class Warehouse:
    """Reference warehouse loaded date by date: close old versions, insert new, look up keys."""

    icd: list[tuple] = field(default_factory=list)
    gender: list[tuple] = field(default_factory=list)
    region: list[tuple] = field(default_factory=list)
    facts: list[tuple] = field(default_factory=list)

    def load(self, rows: list[tuple]) -> "Warehouse":
        latest_date = max((fact[-1] for fact in self.facts), default=date.min)
        for day in sorted({row[-1] for row in rows if row[-1] > latest_date}):
            batch = [row for row in rows if row[-1] == day]
            icd_keys = _merge_scd2(self.icd, [row[0:2] for row in batch], day)
            region_keys = _merge_scd2(self.region, [row[3:5] for row in batch], day)
            for sex in sorted(
                {row[2] for row in batch} - {sex for _, sex in self.gender}
            ):
                self.gender.append((max(self.gender, default=[0])[0] + 1, sex))
            gender_keys = {sex: key for key, sex in sorted(self.gender)}
            self.facts += [
                (icd_keys[r[0]], gender_keys[r[2]], region_keys[r[3]], r[5], day)
                for r in batch
            ]
        return self

    def reports(self) -> list[tuple]:
        latest_date = max((fact[-1] for fact in self.facts), default=None)
        site_names, region_names = (
            {row[0]: row[2] for row in table} for table in (self.icd, self.region)
        )
        region_totals = Counter()
        london_totals = Counter()
        gaps = Counter()
        for icd, gender, region, count, _ in (
            fact for fact in self.facts if fact[-1] == latest_date
        ):
            region_totals[region_names[region]] += count
            if (region_names[region], dict(self.gender)[gender]) == (
                "London",
                "Female",
            ):
                london_totals[site_names[icd]] += count
            if region_names[region] in ("North East", "South West"):
                gaps[site_names[icd]] += (
                    count if region_names[region] == "North East" else -count
                )
        top_sites = sorted(london_totals.items(), key=lambda item: (-item[1], item[0]))[
            :3
        ]
        return [
            *(("region_totals", *item) for item in region_totals.items()),
            *(("top_sites", *item) for item in top_sites),
            *(
                ("region_gap", site, abs(difference))
                for site, difference in gaps.items()
            ),
        ]


def _merge_scd2(
    versions: list[tuple], members: list[tuple], day: date
) -> dict[str, int]:
    incoming = dict(sorted(members, reverse=True))
    for i, (key, code, text, start, end) in enumerate(versions):
        if end is None and incoming.get(code, text) != text:
            versions[i] = key, code, text, start, day
    for code in sorted(set(incoming) - {row[1] for row in versions if row[4] is None}):
        versions.append(
            (max(versions, default=[0])[0] + 1, code, incoming[code], day, None)
        )
    return {row[1]: row[0] for row in sorted(versions) if row[4] is None}


def build_case_insensitive_reports(
    tables: list[list[tuple]], rows: list[tuple]
) -> list[tuple]:
    """Load cleaned rows by date into the site, sex, region and fact tables; return the reports."""

    def normalise(text: str) -> str:
        return text.rstrip(" ").lower()

    def merge_dimension(
        versions: list[list], incoming: list[tuple], day: date
    ) -> dict[str, int]:
        deduplicated = {
            normalise(code): (code, text)
            for text, code in sorted(incoming, reverse=True)
        }
        for code, text in sorted(deduplicated.values()):
            open_versions = [
                v
                for v in versions
                if v[4] is None and normalise(v[1]) == normalise(code)
            ]
            for version in open_versions:
                version[4] = None if normalise(version[2]) == normalise(text) else day
            if all(version[4] for version in open_versions):
                key = max((version[0] for version in versions), default=0) + 1
                versions.append([key, code, text, day, None])
        exact_keys = {v[1]: v[0] for v in sorted(versions) if v[4] is None}
        fallback_keys = {
            normalise(code): key
            for code, key in sorted(exact_keys.items(), key=lambda x: -x[1])
        }
        return {
            code: exact_keys.get(code, fallback_keys[normalise(code)])
            for _, code in incoming
        }

    sites, regions = ([list(row) for row in tables[i]] for i in (0, 2))
    sexes, facts = [[key, sex, sex, date.min, None] for key, sex in tables[1]], list(
        tables[3]
    )
    latest_date = max(fact[4] for fact in facts)
    for latest_date in sorted({row[6] for row in rows if row[6] > latest_date}):
        group = [row for row in rows if row[6] == latest_date]
        site_lookup = merge_dimension(
            sites, [(row[1], row[0]) for row in group], latest_date
        )
        sex_lookup = merge_dimension(
            sexes, [(row[2], row[2]) for row in group], latest_date
        )
        region_lookup = merge_dimension(
            regions, [(row[4], row[3]) for row in group], latest_date
        )
        facts += [
            (
                site_lookup[row[0]],
                sex_lookup[row[2]],
                region_lookup[row[3]],
                row[5],
                latest_date,
            )
            for row in group
        ]

    site_lookup, sex_lookup, region_lookup = (
        {v[0]: v[2] for v in versions if v[4] is None and v[3] <= latest_date}
        for versions in (sites, sexes, regions)
    )
    groups = defaultdict(list)
    for site_key, sex_key, region_key, total, _ in (
        fact for fact in facts if fact[4] == latest_date
    ):
        if (region_name := region_lookup.get(region_key)) is None:
            continue
        groups["region_totals", normalise(region_name)].append((region_name, total))
        if (site_name := site_lookup.get(site_key)) is None:
            continue
        if (normalise(region_name), normalise(sex_lookup.get(sex_key, ""))) == (
            "london",
            "female",
        ):
            groups["top_sites", normalise(site_name)].append((site_name, total))
        if sign := {"north east": 1, "south west": -1}.get(normalise(region_name)):
            groups["region_gap", normalise(site_name)].append((site_name, sign * total))
    totals = [
        (key[0], min(group)[0], sum(n for _, n in group))
        for key, group in groups.items()
    ]
    ranked_sites = sorted(
        (row for row in totals if row[0] == "top_sites"), key=lambda r: (-r[2], r[1])
    )
    gaps = [(*row[:2], abs(row[2])) for row in totals if row[0] == "region_gap"]
    return (
        [row for row in totals if row[0] == "region_totals"] + ranked_sites[:3] + gaps
    )
