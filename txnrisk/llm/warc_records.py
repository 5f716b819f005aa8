"""Serialize and parse WARC records (ISO 28500), compressed individually to allow random access."""

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from io import BufferedReader

from txnrisk.llm.zip_directory import GZIP_WBITS

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BREAK, _BLANK_LINE = b"\r\n", b"\r\n\r\n"
_GZIP_SIGNATURE = b"\x1f\x8b"
_GZIP_LEVEL = 3
_MAX_HEADER_BYTES = 1 << 20


def compute_warc_digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Return a gzipped record with the given headers plus the block's digest and content length."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": compute_warc_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in all_headers.items())]
    )
    return gzip.compress(
        header_text.encode() + _BLANK_LINE + block + _BLANK_LINE, _GZIP_LEVEL, mtime=0
    )


def build_http_header(content_length: int) -> bytes:
    """Build the status line and headers of an HTTP 200 response for an HTML page."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % content_length
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's headers, keyed by lowercase name, and its payload. Raise an error if it is corrupt.

    For an HTTP message, the payload is the body with any chunked transfer encoding decoded. Any other block
    is returned as is.
    """
    raw_header, _, remainder = (
        gzip.decompress(record) if record.startswith(_GZIP_SIGNATURE) else record
    ).partition(_BLANK_LINE)
    headers, content_length = _parse_record_header(raw_header)
    if content_length > len(remainder):
        raise ValueError("The range holds no complete WARC record.")
    if not headers.get("content-type", "").startswith("application/http"):
        return headers, remainder[:content_length]
    http_header, _, body = remainder[:content_length].partition(_BLANK_LINE)
    is_chunked = (
        body
        and "chunked"
        in _parse_header_fields(http_header).get("transfer-encoding", "").lower()
    )
    return headers, _decode_chunked_body(body) if is_chunked else body


def iter_record_headers(
    archive: BufferedReader,
) -> Iterator[tuple[int, dict[str, str]]]:
    """Yield each record's stored length and headers, using bounded memory. Raise an error on a corrupt record."""
    while prefix := archive.peek():
        yield (
            _scan_compressed_record(archive)
            if prefix[0] == _GZIP_SIGNATURE[0]
            else _scan_uncompressed_record(archive)
        )


def _scan_compressed_record(archive: BufferedReader) -> tuple[int, dict[str, str]]:
    decompressor = zlib.decompressobj(GZIP_WBITS)
    prefix = b""
    compressed_size = 0
    uncompressed_size = 0
    while not decompressor.eof:
        if not (pending := archive.peek()):
            raise ValueError("The last record is cut off.")
        block = decompressor.decompress(pending)
        compressed_size += len(
            archive.read(len(pending) - len(decompressor.unused_data))
        )
        prefix += block[: _MAX_HEADER_BYTES - len(prefix)]
        uncompressed_size += len(block)
    raw_header = prefix.partition(_BLANK_LINE)[0]
    headers, content_length = _parse_record_header(raw_header)
    if uncompressed_size > len(raw_header) + content_length + 2 * len(_BLANK_LINE):
        raise ValueError(
            "Several records are compressed together, so they have no range."
        )
    return compressed_size, headers


def _scan_uncompressed_record(archive: BufferedReader) -> tuple[int, dict[str, str]]:
    raw_header = b""
    while not raw_header.endswith(_BLANK_LINE) and (
        line := archive.readline(_MAX_HEADER_BYTES - len(raw_header))
    ):
        raw_header += line
    headers, content_length = _parse_record_header(raw_header.removesuffix(_BLANK_LINE))
    bytes_read = len(raw_header)
    record_size = len(raw_header) + content_length + len(_BLANK_LINE)
    while block := archive.read(min(record_size - bytes_read, _MAX_HEADER_BYTES)):
        bytes_read += len(block)
    return bytes_read, headers


def _parse_record_header(raw_header: bytes) -> tuple[dict[str, str], int]:
    """Return a record's headers and the content length of its block."""
    headers = _parse_header_fields(raw_header)
    content_length = int(headers.get("content-length", -1))
    if not raw_header.startswith(b"WARC/") or content_length < 0:
        raise ValueError("No WARC record begins here.")
    return headers, content_length


def _parse_header_fields(raw_header: bytes) -> dict[str, str]:
    unfolded = (
        raw_header.replace(b"\r\n ", b" ")
        .replace(b"\r\n\t", b" ")
        .decode(errors="replace")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, offset = [], 0
    while True:
        line_end = body.index(_BREAK, offset)
        chunk_size = int(body[offset:line_end].partition(b";")[0], 16)
        start = line_end + len(_BREAK)
        if chunk_size <= 0:
            return b"".join(chunks)
        chunks.append(body[start : start + chunk_size])
        offset = start + chunk_size + len(_BREAK)
