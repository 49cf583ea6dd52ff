"""Tests for reading hand-built WARC archives, filter pushdown and page round trips."""

import gzip
import hashlib
import io
from collections import Counter

import pytest
from pyspark.errors import PythonException

from tallyhouse.llm.archiving import archive_pages, index_archive
from tallyhouse.llm.warc import read_warc, write_warc
from tallyhouse.llm.warc_records import format_record, read_records
from tests.builders import write_test_files
from tests.compare import collect_rows
from tests.llm.builders import table


def build_warc_record(
    record_type: str, record_id: str, content: bytes, *extra_headers: str
) -> bytes:
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"warc-record-id: {record_id}",
        *extra_headers,
    ]
    lines += [
        "WARC-Date: 2024-04-01T00:00:00Z",
        f"Content-Length: {len(content)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + content + b"\r\n\r\n"


HTTP_CONTENT_TYPE_HEADER = "Content-Type: application/http; msgtype=response"
NESTED_RECORD = build_warc_record("resource", "inner", b"not a record of the file")
PLAIN_RESPONSE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: Text/HTML ; charset=utf-8\r\n\r\n"
    + NESTED_RECORD
)
CHUNKED_RESPONSE = b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
RECORDS = [
    build_warc_record(
        "warcinfo", "a", b"software: none", "X-Note: one", "\ttwo", "X-Note: three"
    ),
    build_warc_record(
        "response",
        "b",
        PLAIN_RESPONSE,
        HTTP_CONTENT_TYPE_HEADER,
        "WARC-Target-URI: http://é/1",
    ),
    build_warc_record(
        "response",
        "c",
        CHUNKED_RESPONSE,
        HTTP_CONTENT_TYPE_HEADER,
        "WARC-Target-URI: http://x/2",
    ),
    build_warc_record("resource", "d", b""),
]


@pytest.fixture(scope="module")
def archives(tmp_path_factory) -> str:
    files = {
        "plain.warc": b"".join(RECORDS[:2]),
        "deep er/packed.warc.gz": b"".join(map(gzip.compress, RECORDS[2:])),
        "empty.warc": b"",
        "notes.txt": b"not an archive",
        ".draft.warc": RECORDS[0],
    }
    return write_test_files(tmp_path_factory.mktemp("archives"), files)


def test_reads_headers_and_payloads(spark, archives):
    rows = {row.record_id: row for row in read_warc(spark, archives).collect()}
    assert {
        record_id: (row.http_status, row.payload) for record_id, row in rows.items()
    } == {
        "a": (None, b"software: none"),
        "b": (200, NESTED_RECORD),
        "c": (404, b"abc"),
        "d": (None, b""),
    }
    assert rows["a"].headers == {"x-note": "one two, three"}
    assert rows["b"].target_uri == "http://é/1"
    assert read_warc(spark, f"{archives}/plain.warc", ["record_id"]).count() == 2


def test_pushed_filters_preserve_semantics_and_do_not_leak_across_queries(
    spark, archives
):
    columns = ["record_id", "record_type", "target_uri", "content_length"]
    records = read_warc(spark, archives, [*columns, "http_status", "http_content_type"])
    for condition, expected in {
        "record_type = 'response' AND target_uri LIKE '%/2'": "c",
        "record_type IN ('warcinfo', 'resource') AND content_length > 0": "a",
        "target_uri NOT LIKE 'http://x%'": "b",
        "NOT target_uri <=> 'http://x/2'": "abd",
        "target_uri IS NULL AND length(record_type) = 8 AND record_id >= 'b'": "d",
        "http_status = 200 AND http_content_type = 'text/html'": "b",
        "http_status != 200": "c",
        "http_content_type IS NULL": "acd",
        "true": "abcd",
    }.items():
        matched_rows = records.filter(condition).collect()
        assert (
            "".join(sorted(row.record_id for row in matched_rows)) == expected
        ), condition


@pytest.mark.parametrize(
    ("column", "is_pushed"),
    [("record_type", True), ("http_status", True), ("payload", False)],
)
def test_only_header_filters_are_pushed_down(
    spark, archives, capsys, column, is_pushed
):
    read_warc(spark, archives).filter(f"{column} = '200'").explain()
    assert (" Filter " not in capsys.readouterr().out) == is_pushed


@pytest.mark.parametrize(
    ("column", "value"), [("record_id", "c"), ("http_status", 404)]
)
def test_filtered_and_pruned_payloads_are_not_read(column, value):
    read_sizes = []

    class ReadTrackingStream(io.BytesIO):
        def read(self, size: int) -> bytes:
            read_sizes.append(size)
            return super().read(size)

    def read(*columns: str) -> list[dict]:
        stream = ReadTrackingStream(b"".join(RECORDS))
        return list(
            read_records(stream, lambda row: row.get(column, value) == value, columns)
        )

    assert len(read(column)) == 1 and read_sizes == []
    assert len(read("payload")) == 1 and read_sizes == [
        len(CHUNKED_RESPONSE.partition(b"\r\n\r\n")[2])
    ]


@pytest.mark.parametrize(
    ("content", "status", "payload"),
    [
        (
            b"GET / HTTP/1.1\r\nHost: x\r\n\r\n",
            None,
            b"GET / HTTP/1.1\r\nHost: x\r\n\r\n",
        ),
        (b"HTTP/1.1 204 No Content\r\nServer: cut of", 204, b""),
        (b"", None, b""),
    ],
)
def test_http_header_parsing_stops_at_record_boundary(content, status, payload):
    stream = io.BytesIO(
        build_warc_record("response", "a", content, HTTP_CONTENT_TYPE_HEADER) * 2
    )
    rows = read_records(stream, bool, ["payload"])
    assert [(row["http_status"], row["payload"]) for row in rows] == [
        (status, payload)
    ] * 2


def test_file_path_filter_prunes_files(spark, tmp_path):
    archive_dir = write_test_files(
        tmp_path, {"may/a.warc": RECORDS[0], "june/b.warc": b"not an archive"}
    )
    records = read_warc(spark, archive_dir, ["record_id", "file_path"])
    assert [row[0] for row in records.filter("file_path LIKE '%/may/%'").collect()] == [
        "a"
    ]
    assert records.filter("file_path LIKE '%/july/%'").collect() == []


# Synthetic archives, deliberately corrupted for these tests.
INVALID_LENGTH_RECORDS = [
    RECORDS[0].replace(b": 14", b": %d" % length) for length in (3, 10**12, 10**30)
]
MALFORMED_RECORDS = [
    RECORDS[1][:-9],
    RECORDS[0][:30],
    b"junk\r\n",
    *INVALID_LENGTH_RECORDS,
]


@pytest.mark.parametrize("data", MALFORMED_RECORDS)
@pytest.mark.parametrize("column", ["record_id", "http_status", "payload"])
def test_detects_corruption_even_when_content_is_skipped(data, column):
    with pytest.raises(ValueError):
        list(read_records(io.BufferedReader(io.BytesIO(data)), bool, [column]))


def test_corruption_error_includes_file_name(spark, tmp_path):
    archive_dir = write_test_files(
        tmp_path, {"cut.warc.gz": gzip.compress(RECORDS[1])[:-12]}
    )
    with pytest.raises(PythonException, match="cut.warc.gz is damaged"):
        read_warc(spark, archive_dir).collect()


def test_report_damage_returns_error_rows_alongside_valid_records(spark, tmp_path):
    files = {
        f"broken{n}.warc": RECORDS[3] + data for n, data in enumerate(MALFORMED_RECORDS)
    }
    files["cut.warc.gz"] = gzip.compress(RECORDS[3]) + gzip.compress(RECORDS[1])[:-30]
    archive_dir = write_test_files(tmp_path, files | {"sound.warc": RECORDS[2]})
    records = read_warc(spark, archive_dir, report_damage=True)

    file_record_types = records.selectExpr(
        "substring_index(file_path, '/', -1)", "record_type"
    )
    expected = [
        (name, record_type) for name in files for record_type in ("resource", "damaged")
    ]
    assert collect_rows(file_record_types) == Counter(
        [*expected, ("sound.warc", "response")]
    )
    error_rows = records.filter("record_type = 'damaged'").collect()
    assert len(error_rows) == len(files) and all(
        row.headers["error"] for row in error_rows
    )
    assert [row.record_id for row in records.filter("http_status > 0").collect()] == [
        "c"
    ]


def test_record_serialisation():
    row = {
        "record_type": "resource",
        "record_id": "<urn:x>",
        "date": "2024-04-01T00:00:00Z",
    }
    assert format_record(row | {"target_uri": "a\r\nB: c", "payload": b"abc"}) == (
        b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\n"
        b"WARC-Date: 2024-04-01T00:00:00Z\r\nWARC-Target-URI: a%0D%0AB: c\r\n"
        b"WARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\n"
        b"Content-Length: 3\r\n\r\nabc\r\n\r\n"
    )
    with pytest.raises(ValueError, match="needs a date"):
        format_record(row | {"date": None})


def test_records_round_trip_with_file_size_limit(spark, archives, tmp_path):
    write_warc(read_warc(spark, archives), str(tmp_path), gzip_level=0, file_bytes=1)
    assert len(list(tmp_path.iterdir())) == len(RECORDS)
    columns = ["record_id", "record_type", "target_uri", "http_status", "payload"]
    copied, original = (
        read_warc(spark, archive_dir, columns)
        for archive_dir in (str(tmp_path), archives)
    )
    assert collect_rows(copied) == collect_rows(original)


def test_failed_write_commits_no_records(spark, tmp_path):
    date_expr = "if(id < 99, '2024-04-01T00:00:00Z', NULL) AS date"
    records = spark.range(100, numPartitions=4).selectExpr(
        "'a' record_type", "'b' record_id", date_expr
    )
    with pytest.raises(PythonException, match="needs a date"):
        write_warc(records, str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []


PAGES_SCHEMA = (
    "page_id bigint, url string, html string, payload string, identity string"
)


def test_duplicate_payloads_are_stored_as_revisit_records(spark, tmp_path):
    shared_html = "é" * 500
    small_html = "x" * 999
    large_html = NESTED_RECORD.decode() * 30_000
    pages = [
        (1, shared_html),
        (9, shared_html),
        (2, shared_html),
        (2, shared_html),
        (3, small_html),
        (4, small_html),
        (5, None),
    ]
    pages += [(6, ""), (7, large_html), (None, shared_html), (9, shared_html)]
    rows = [
        (page_id, page_id and f"http://x/{page_id}\n", html, "clash", None)
        for page_id, html in pages
    ]
    archive_pages(table(spark, PAGES_SCHEMA, rows), str(tmp_path))

    expected = Counter()
    for page_id, html in pages:
        payload = (html or "").encode()
        type_and_reference = ("revisit", 9) if page_id in (1, 2) else ("response", None)
        expected[
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        ] += 1
    assert collect_rows(index_archive(spark, str(tmp_path))) == expected
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert archive_bytes.count(shared_html.encode()) == 3


def test_empty_input(spark, tmp_path):
    archive_pages(table(spark, PAGES_SCHEMA, []), str(tmp_path / "none"))
    assert index_archive(spark, str(tmp_path / "none")).collect() == []
