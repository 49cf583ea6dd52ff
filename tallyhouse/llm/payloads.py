"""Decompression, charset detection and decoding for archived HTTP payloads."""

import codecs
import re
from collections.abc import Iterator

import pyarrow as pa

# Maximum decompressed size in bytes. Larger payloads are treated as decompression bombs.
LONGEST_INFLATED = 2**27

# Maps HTTP content encodings to Arrow codecs. The gzip codec also reads zlib streams.
_CODECS = {
    "gzip": "gzip",
    "x-gzip": "gzip",
    "deflate": "gzip",
    "br": "brotli",
    "zstd": "zstd",
}
# Python codec names for web charsets. Other codecs are not guaranteed to produce valid text.
_WEB_CHARSET_PATTERN = re.compile(
    r"ascii|utf-8|utf-16|cp\d|iso8859|iso2022|koi8|mac-|tis-620|gb|big5|euc_|shift_jis"
)
# Browsers decode these charsets as a superset, and pages rely on that behaviour.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}
_CHARSET_LABEL_PATTERN = re.compile(
    r"""charset\s*=[\s"']*([\w.:-]+)""", re.IGNORECASE | re.ASCII
)
_META_TAG_PATTERN = re.compile(r"<meta\b[^>]*>", re.IGNORECASE)
_BINARY_BYTE_PATTERN = re.compile(rb"[\x00-\x08\x0e-\x1a\x1c-\x1f]")
# HTML must declare its charset within this many bytes.
_CHARSET_PRESCAN_BYTES = 1024


def payload_text(
    payload: bytes, content_type: str = "", content_encoding: str = ""
) -> str | None:
    """Decompress and decode a payload. Return None for a corrupt stream or a decompression bomb.

    The charset comes from the byte-order mark, then ``content_type``, then a meta tag. If none is
    declared, try UTF-8 and fall back to Windows-1252. Unknown charsets and content encodings are
    ignored, and undecodable bytes are replaced with U+FFFD.
    """
    for encoding in reversed(re.findall(r"[\w-]+", content_encoding.lower())):
        if (
            encoding in _CODECS
            and (payload := _decompress(payload, _CODECS[encoding])) is None
        ):
            return None
    if charset := next(_iter_declared_charsets(payload, content_type), None):
        return payload.decode(charset, errors="replace")
    try:
        return payload.decode()
    except UnicodeDecodeError:
        return payload.decode("cp1252", errors="replace")


def _decompress(payload: bytes, codec: str) -> bytes | None:
    decompressed = bytearray()
    with pa.CompressedInputStream(pa.BufferReader(payload), codec) as stream:
        try:
            while len(decompressed) <= LONGEST_INFLATED and (
                chunk := stream.read(2**18)
            ):
                decompressed += chunk
        except OSError:
            # Some crawlers store the decompressed body but keep the Content-Encoding header.
            return None if _BINARY_BYTE_PATTERN.search(payload) else payload
    return bytes(decompressed) if len(decompressed) <= LONGEST_INFLATED else None


def _iter_declared_charsets(payload: bytes, content_type: str) -> Iterator[str]:
    if payload.startswith(codecs.BOM_UTF8):
        yield "utf-8-sig"
    if payload.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        yield "utf-16"
    yield from _parse_charsets(content_type)
    for tag in _META_TAG_PATTERN.findall(
        payload[:_CHARSET_PRESCAN_BYTES].decode("latin-1")
    ):
        # A tag readable as single-byte text cannot be UTF-16, so ignore that declaration.
        yield from (
            name for name in _parse_charsets(tag) if not name.startswith("utf-16")
        )


def _parse_charsets(declaration: str) -> Iterator[str]:
    for label in _CHARSET_LABEL_PATTERN.findall(declaration):
        try:
            name = codecs.lookup(label).name
        except LookupError:
            continue
        if _WEB_CHARSET_PATTERN.match(name):
            yield _CHARSET_SUPERSETS.get(name, name)
