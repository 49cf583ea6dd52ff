"""Parse and serialise WARC records (ISO 28500)."""

import base64
import hashlib
import io
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from http.client import responses
from typing import BinaryIO

from tallyhouse.llm.payloads import payload_text

# Maps column names to the WARC headers they hold.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
# Columns parsed from the HTTP status line and headers at the start of a record's content.
HTTP_COLUMNS = ("http_status", "http_content_type", "http_headers")
HTTP_RESPONSE = "application/http; msgtype=response"

_HEADER_TO_COLUMN = {
    header.lower(): column for column, header in HEADER_COLUMNS.items()
}
_MAX_READ_BYTES = 2**24
# A larger Content-Length is treated as corrupt, since seeking that far could fail unpredictably.
_MAX_CONTENT_BYTES = 2**42
_END_OF_RECORD = b"\r\n\r\n"


@dataclass
class _ContentReader:
    """A stream reader limited to the ``left`` bytes remaining in the current record."""

    stream: BinaryIO
    left: int

    def readline(self, size: int) -> bytes:
        line = self.stream.readline(min(size, self.left))
        self.left -= len(line)
        return line

    def read(self) -> bytes:
        """Read in chunks, so that a corrupt length cannot allocate more than the file's size."""
        chunks = []
        while self.left and (
            chunk := self.stream.read(min(self.left, _MAX_READ_BYTES))
        ):
            chunks.append(chunk)
            self.left -= len(chunk)
        return b"".join(chunks)

    def skip(self) -> None:
        if self.left:
            self.stream.seek(self.left, io.SEEK_CUR)


def read_records(
    stream: BinaryIO, predicate: Callable[[dict], bool], columns: Collection[str]
) -> Iterator[dict]:
    """Yield matching records, reading HTTP headers and payloads only if ``columns`` require them.

    ``predicate`` is evaluated after the WARC headers and again after the HTTP headers. The rest of
    a rejected record is skipped unread. Raises ValueError on a malformed or truncated record.
    """
    needs_text = "payload_text" in columns
    needs_payload = needs_text or "payload" in columns
    needs_http = needs_payload or any(column in columns for column in HTTP_COLUMNS)
    while line := stream.readline(_MAX_READ_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts before byte {stream.tell()}")
        record = _parse_header_columns(_read_headers(stream))
        content = _ContentReader(stream, record["content_length"])
        is_match = predicate(record)
        if is_match and needs_http:
            opening = content.readline(_MAX_READ_BYTES) if _is_http(record) else b""
            record |= _read_http_columns(opening, content)
            is_match = predicate(record)
            if is_match and needs_payload:
                record["payload"] = _read_payload(
                    record["http_headers"], opening, content
                )
        content.skip()
        if stream.readline(2) not in (b"\r\n", b"\n"):
            raise ValueError(f"record {record['record_id']} does not end where it says")
        if is_match:
            yield record | {"payload_text": _text(record)} if needs_text else record


def format_record(record: dict) -> bytes:
    """Serialise a row as a WARC record. With ``http_status``, wrap the payload in an HTTP response.

    The payload digest is computed unless provided. Revisit records store no payload.
    """
    for column in ("record_type", "record_id", "date"):
        if not record.get(column):
            raise ValueError(f"a WARC record needs a {column}")
    payload = record.get("payload") or b""
    content = b"" if record["record_type"] == "revisit" else payload
    if status := record.get("http_status"):
        # Drop Transfer-Encoding because the payload is stored unchunked.
        fields = _drop_headers(record.get("http_headers"), {"transfer-encoding"})
        content = (
            _format_head(f"HTTP/1.1 {status} {responses.get(status, '')}", fields)
            + content
        )
    digest = record.get("payload_digest") or _compute_digest(payload)
    values = record | {"payload_digest": digest, "content_length": len(content)}
    fields = [(header, values.get(column)) for column, header in HEADER_COLUMNS.items()]
    fields += _drop_headers(
        record.get("headers"), {*_HEADER_TO_COLUMN, "warc-block-digest"}
    )
    return _format_head("WARC/1.1", fields) + content + _END_OF_RECORD


def _compute_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _drop_headers(
    fields: Iterable[tuple] | dict | None, names: set[str]
) -> list[tuple]:
    return [
        field for field in dict(fields or ()).items() if field[0].lower() not in names
    ]


def _format_head(first_line: str, fields: list[tuple]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields if value is not None)
    # Escape line breaks in values, such as malformed URLs, to prevent header injection.
    escaped_lines = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    return "\r\n".join([first_line, *escaped_lines, "", ""]).encode()


def _read_headers(stream: BinaryIO | _ContentReader) -> dict[str, str]:
    """Read headers up to a blank line, keyed by lower-case name. Repeats are joined by commas."""
    fields, name = {}, None
    while (
        line := stream.readline(_MAX_READ_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if name is not None and line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _parse_header_columns(headers: dict[str, str]) -> dict:
    record = {
        column: headers.pop(name, None) for name, column in _HEADER_TO_COLUMN.items()
    }
    length = record["content_length"] or ""
    if not length.isdecimal() or int(length) > _MAX_CONTENT_BYTES:
        raise ValueError(f"record {record['record_id']} has no valid Content-Length")
    return record | {"content_length": int(length), "headers": headers}


def _is_http(record: dict) -> bool:
    return (record["content_type"] or "").lower().startswith("application/http")


def _read_http_columns(opening: bytes, content: _ContentReader) -> dict:
    """Parse HTTP status and headers. All columns are null unless ``opening`` is a status line."""
    if not opening.startswith(b"HTTP/"):
        return dict.fromkeys(HTTP_COLUMNS)
    status = b"".join(opening.split()[1:2])
    headers = _read_headers(content)
    media_type = headers.get("content-type", "").partition(";")[0].strip().lower()
    return {
        "http_status": int(status) if status.isdigit() and len(status) == 3 else None,
        "http_content_type": media_type or None,
        "http_headers": headers,
    }


def _read_payload(
    http_headers: dict[str, str] | None, opening: bytes, content: _ContentReader
) -> bytes:
    if http_headers is None:
        return opening + content.read()
    is_chunked = "chunked" in http_headers.get("transfer-encoding", "").lower()
    return _decode_chunked_body(content.read()) if is_chunked else content.read()


def _text(record: dict) -> str | None:
    headers = record["http_headers"] or {"content-type": record["content_type"] or ""}
    content_type = headers.get("content-type", "")
    content_encoding = headers.get("content-encoding", "")
    return payload_text(record["payload"], content_type, content_encoding)


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, or return the body unchanged if it cannot be parsed.

    Some crawlers store the decoded body but keep the Transfer-Encoding header.
    """
    stream, chunks = io.BytesIO(body), []
    try:
        while size := int(stream.readline().partition(b";")[0], 16):
            chunks.append(stream.read(min(size, len(body))))
            stream.readline()
    except ValueError:
        return body
    return b"".join(chunks)
