"""List the members of a ZIP or ZIP64 file with a few range reads, and read them in place."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
GZIP_WBITS = 16 + zlib.MAX_WBITS


class _RecordLayout(NamedTuple):
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if len(data) < offset + self.size or not data.startswith(
            self.signature, offset
        ):
            raise ValueError("The ZIP structure is damaged.")
        return struct.unpack_from(self.fields, data, offset)[1:]


# Record signatures and layouts from the ZIP specification, with unused fields skipped.
_EOCD = _RecordLayout(b"PK\x05\x06", "<4s8xIIH")
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4s4xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<4s36xQQ")
_CENTRAL_DIRECTORY_HEADER = _RecordLayout(b"PK\x01\x02", "<4s4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<4s22xHH")
_ZIP64_EXTRA = 1
_IN_ZIP64 = 0xFFFFFFFF
_ENCRYPTED = 0x1
_UTF8_NAME = 0x800
_MAX_COMMENT = 0xFFFF

_READ_BLOCK_BYTES = 1 << 20


class ZipMember(NamedTuple):
    """A central directory entry. ``size`` is the member's compressed size."""

    name: str
    method: int
    header_offset: int
    size: int


def members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Parse the central directory. Raise ``ValueError`` if the file is corrupt or encrypted."""
    directory_size, directory_offset = _locate_central_directory(file)
    directory = file.read_at(directory_size, directory_offset)
    position = 0
    while position < directory_size:
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _CENTRAL_DIRECTORY_HEADER.unpack(directory, position)
        name_end = position + _CENTRAL_DIRECTORY_HEADER.size + name_size
        name = directory[name_end - name_size : name_end].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        _, compressed_size, header_offset = _resolve_zip64_fields(
            [uncompressed_size, compressed_size, header_offset],
            directory[name_end : name_end + extra_size],
        )
        if flags & _ENCRYPTED or header_offset + compressed_size > directory_offset:
            raise ValueError(f"{name} is encrypted or lies outside the file.")
        yield ZipMember(name, method, header_offset, compressed_size)
        position = name_end + extra_size + comment_size


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return the offset of a member's data. Its local header may differ in length from its directory entry."""
    header = file.read_at(_LOCAL_HEADER.size, member.header_offset)
    return member.header_offset + len(header) + sum(_LOCAL_HEADER.unpack(header))


def iter_member_blocks(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the uncompressed content of a stored or deflated member in blocks of bounded size."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} has the unknown compression method {member.method}."
        )
    start = read_data_offset(file, member)
    raw_blocks = (
        file.read_at(min(_READ_BLOCK_BYTES, member.size - offset), start + offset)
        for offset in range(0, member.size, _READ_BLOCK_BYTES)
    )
    return (
        iter_decompressed_blocks(raw_blocks, -zlib.MAX_WBITS)
        if member.method == DEFLATED
        else raw_blocks
    )


def iter_decompressed_blocks(
    compressed_blocks: Iterator[bytes], window_bits: int
) -> Iterator[bytes]:
    """Decompress one or more concatenated streams into blocks of bounded size."""
    decompressor = None
    for pending in compressed_blocks:
        block = b""
        while pending or (len(block) == _READ_BLOCK_BYTES and not decompressor.eof):
            decompressor = (
                zlib.decompressobj(window_bits)
                if decompressor is None or decompressor.eof
                else decompressor
            )
            yield (block := decompressor.decompress(pending, _READ_BLOCK_BYTES))
            pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if decompressor and not decompressor.eof:
        raise ValueError("A compressed member is cut off.")


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    tail_size = min(file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT)
    tail = file.read_at(tail_size, file.size() - tail_size)
    position = len(tail) - _EOCD.size + 1
    # The signature may also appear inside the comment, so accept only the EOCD record whose comment ends at EOF.
    while (
        position > 0
        and (
            position := tail.rfind(
                _EOCD.signature, 0, position + len(_EOCD.signature) - 1
            )
        )
        >= 0
    ):
        directory_size, directory_offset, comment_size = _EOCD.unpack(tail, position)
        if position + _EOCD.size + comment_size == len(tail):
            locator_position = position - _ZIP64_EOCD_LOCATOR.size
            if locator_position >= 0 and tail.startswith(
                _ZIP64_EOCD_LOCATOR.signature, locator_position
            ):
                (zip64_eocd_offset,) = _ZIP64_EOCD_LOCATOR.unpack(
                    tail, locator_position
                )
                directory_size, directory_offset = _ZIP64_EOCD.unpack(
                    file.read_at(_ZIP64_EOCD.size, min(zip64_eocd_offset, file.size()))
                )
            if directory_offset + directory_size <= file.size():
                return directory_size, directory_offset
    raise ValueError("The file has no ZIP directory.")


def _resolve_zip64_fields(fields: list[int], extra: bytes) -> list[int]:
    """Replace saturated 32-bit fields with the values from the ZIP64 extra field, which are stored in the same order."""
    offset, num_saturated = 0, fields.count(_IN_ZIP64)
    layout = f"<HH{num_saturated}Q"
    while num_saturated and offset + struct.calcsize(layout) <= len(extra):
        tag, size, *zip64_values = struct.unpack_from(layout, extra, offset)
        if tag == _ZIP64_EXTRA:
            return [
                zip64_values.pop(0) if field == _IN_ZIP64 else field for field in fields
            ]
        offset += struct.calcsize("<HH") + size
    return fields
