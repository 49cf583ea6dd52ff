"""Test that payloads decode to the original text across content encodings and charsets."""

import gzip
import zlib
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import payloads
from tallyhouse.llm.payloads import payload_text
from tallyhouse.llm.warc import read_warc, write_warc
from tallyhouse.llm.warc_records import HTTP_RESPONSE
from tests.llm.builders import table

PAGE = "<p>Grüße für 5 €</p>" * 20_000
COMPRESSORS = {
    "identity": bytes,
    "GZIP": gzip.compress,
    "deflate": zlib.compress,
    "br": lambda data: pa.compress(data, "brotli", asbytes=True),
    "zstd": lambda data: pa.compress(data, "zstd", asbytes=True),
    "gzip, zstd": lambda data: pa.compress(gzip.compress(data), "zstd", asbytes=True),
}


@pytest.mark.parametrize("coding", COMPRESSORS)
def test_decodes_compressed_and_crawler_decompressed_payloads(coding):
    assert (
        payload_text(COMPRESSORS[coding](PAGE.encode()), content_encoding=coding)
        == PAGE
    )
    assert payload_text(PAGE.encode(), content_encoding=coding) == PAGE
    assert payload_text(b"", content_encoding=coding) == ""


def test_corrupt_payloads_and_decompression_bombs_return_none():
    compressed = gzip.compress(PAGE.encode())
    # Synthetic payload, deliberately truncated for this test.
    assert payload_text(compressed[:-20], content_encoding="gzip") is None
    with patch.object(payloads, "LONGEST_INFLATED", 1000):
        assert payload_text(compressed, content_encoding="gzip") is None


@pytest.mark.parametrize(
    ("text", "charset", "content_type"),
    [
        ("Grüße €", "utf-8", ""),
        ("Grüße €", "cp1252", ""),
        ("Grüße €", "cp1252", 'text/html; Charset="ISO-8859-1"'),
        ("Grüße €", "utf-8-sig", "text/html; charset=latin1"),
        ("Grüße €", "utf-16", "text/html; charset=utf-8"),
        ("Grüße €", "utf-8", "text/html; charset=nonsense"),
        ("\\ud800", "utf-8", "text/html; charset=unicode_escape"),
        ("<META charset='Shift_JIS'>東京①", "cp932", "text/html"),
        ('<meta content="text/html; charset=koi8-r">да', "koi8-r", ""),
        ("<meta charset=koi8-r>да", "cp1251", "text/html; charset=windows-1251"),
        ("<meta charset=utf-16>да", "utf-8", ""),
        ("<p>charset=koi8-r да</p>", "utf-8", ""),
    ],
)
def test_charset_detection_precedence(text, charset, content_type):
    assert payload_text(text.encode(charset), content_type) == text


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.binary(),
    st.sampled_from(["", "utf-16", "utf-7", "hex", "idna", "gbk", "iso-2022-jp"]),
    st.sampled_from(list(COMPRESSORS)),
)
def test_arbitrary_bytes_decode_to_valid_text_or_none(payload, charset, coding):
    text = payload_text(payload, f"text/html; charset={charset}", coding)
    assert text is None or text.encode().decode() == text


def test_read_warc_decodes_text_and_preserves_raw_payload(spark, tmp_path):
    raw_payload = gzip.compress("да".encode("koi8-r"))
    headers = {"Content-Type": "text/html; charset=koi8-r", "Content-Encoding": "gzip"}
    schema = """record_type string, record_id string, content_type string, http_status int,
        http_headers map<string, string>, payload binary"""
    rows = [
        ("response", "a", HTTP_RESPONSE, 200, headers, raw_payload),
        ("response", "b", HTTP_RESPONSE, 200, headers, raw_payload[:12]),
        (
            "resource",
            "c",
            "text/plain; charset=cp1251",
            None,
            None,
            "да".encode("cp1251"),
        ),
        ("revisit", "d", HTTP_RESPONSE, 200, headers, raw_payload),
    ]
    records = table(spark, schema, rows).selectExpr(
        "*", "'2024-05-01T00:00:00Z' AS date"
    )
    write_warc(records, str(tmp_path))

    texts = read_warc(spark, str(tmp_path), ["record_id", "payload_text"])
    assert dict(texts.collect()) == {"a": "да", "b": None, "c": "да", "d": ""}
    texts_with_payloads = read_warc(
        spark, str(tmp_path), ["record_id", "payload", "payload_text"]
    )
    assert texts_with_payloads.filter("record_id = 'a'").collect() == [
        ("a", raw_payload, "да")
    ]
