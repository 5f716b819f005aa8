"""Locate the records in a ZIP-packaged web archive using its indexes, falling back to scanning the WARC files."""

import io
import json
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import NamedTuple

import pyarrow as pa

from txnrisk.llm.warc_records import iter_record_headers
from txnrisk.llm.zip_directory import (
    GZIP_WBITS,
    STORED,
    ZipMember,
    iter_member_blocks,
    read_data_offset,
    iter_decompressed_blocks,
    members,
)

_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_ARCHIVE_SUFFIXES = (".warc", ".warc.gz")
# The header line of a classic CDX index identifies its columns with single-letter field codes.
_CDX_HEADER_PREFIX = b" CDX "
_CDX_FIELD_NAMES = {
    "a": "url",
    "m": "mime",
    "S": "length",
    "V": "offset",
    "g": "filename",
}
_READ_CHUNK_BYTES = 1 << 20


class _ArchiveLocation(NamedTuple):
    member: ZipMember
    start: int


def locate_records(file: pa.NativeFile) -> Iterator[dict]:
    """Yield each record's ``offset``, ``length``, ``url`` and ``mime``, or an ``error`` for each corrupt part."""
    try:
        zip_members = list(members(file))
        archives = {
            member.name.removeprefix("archive/"): _ArchiveLocation(
                member, read_data_offset(file, member)
            )
            for member in zip_members
            if member.name.startswith("archive/")
            or member.name.endswith(_ARCHIVE_SUFFIXES)
        }
    except ValueError as exc:
        yield {"error": repr(exc)}
        return
    indexed_filenames = set()
    for index in (
        member for member in zip_members if member.name.endswith(_INDEX_SUFFIXES)
    ):
        for entry in _capture_read_errors(
            _read_index_entries(file, index, archives), index
        ):
            indexed_filenames.add(entry.get("filename"))
            yield entry
    for name, archive in archives.items():
        if name not in indexed_filenames and name.endswith(_ARCHIVE_SUFFIXES):
            yield from _capture_read_errors(
                _scan_archive_entries(file, archive), archive.member
            )


def _capture_read_errors(entries: Iterator[dict], member: ZipMember) -> Iterator[dict]:
    try:
        yield from entries
    except (ValueError, zlib.error) as exc:
        yield {"error": f"{member.name}: {exc!r}"}


def _read_index_entries(
    file: pa.NativeFile, index: ZipMember, archives: Mapping[str, _ArchiveLocation]
) -> Iterator[dict]:
    blocks = iter_member_blocks(file, index)
    columns = None
    for line in _iter_index_lines(
        iter_decompressed_blocks(blocks, GZIP_WBITS)
        if index.name.endswith(".gz")
        else blocks
    ):
        if line.startswith(_CDX_HEADER_PREFIX):
            columns = [
                _CDX_FIELD_NAMES.get(code)
                for code in line.removeprefix(_CDX_HEADER_PREFIX).decode().split()
            ]
            continue
        try:
            yield _resolve_index_entry(_parse_index_line(line, columns), archives)
        except (ValueError, LookupError, TypeError, OverflowError) as exc:
            yield {"error": f"{index.name}: {exc!r}"}


def _iter_index_lines(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield the lines of an index, skipping blank lines and comments."""
    partial_line = b""
    for block in chain(blocks, [b"\n"]):
        *lines, partial_line = (partial_line + block).split(b"\n")
        yield from (
            line for line in lines if line.strip() and not line.startswith(b"!")
        )


def _parse_index_line(line: bytes, columns: list[str | None] | None) -> dict:
    """Parse a line as classic CDX if ``columns`` is given, otherwise as CDXJ (key, timestamp and JSON object)."""
    if columns is None:
        return json.loads(line.split(b" ", 2)[2])
    return dict(
        zip(
            columns,
            (field.decode(errors="replace") for field in line.split()),
            strict=True,
        )
    )


def _resolve_index_entry(
    fields: dict, archives: Mapping[str, _ArchiveLocation]
) -> dict:
    name = fields["filename"]
    offset = int(fields["offset"])
    length = int(fields["length"])
    member, start = archives[name]
    entry = {
        "filename": name,
        "url": _sanitize_string(fields.get("url")),
        "mime": _sanitize_string(fields.get("mime")),
    }
    if member.method != STORED:
        return entry | {
            "error": f"{name} is compressed as a whole, so its records have no range."
        }
    if not 0 <= offset <= offset + length <= member.size:
        return entry | {"error": f"The range lies outside {name}."}
    return entry | {"offset": start + offset, "length": length}


def _sanitize_string(value: object) -> str | None:
    """Coerce a JSON value to valid UTF-8, since string columns cannot hold other types or unpaired surrogates."""
    return None if value is None else str(value).encode(errors="replace").decode()


def _scan_archive_entries(
    file: pa.NativeFile, archive: _ArchiveLocation
) -> Iterator[dict]:
    member, offset = archive
    if member.method != STORED:
        raise ValueError(
            "The archive is compressed as a whole, so its records have no range."
        )
    stream = io.BufferedReader(
        pa.BufferedInputStream(file.get_stream(offset, member.size), _READ_CHUNK_BYTES)
    )
    for length, headers in iter_record_headers(stream):
        yield {
            "offset": offset,
            "length": length,
            "url": headers.get("warc-target-uri"),
        }
        offset += length
