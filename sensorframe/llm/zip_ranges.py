"""Locate the members of a ZIP or ZIP64 file using range reads, without downloading or extracting the whole archive."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Record signatures and layouts from the ZIP specification (APPNOTE). Fields not needed for reading are skipped.
_END_MARK = b"PK\x05\x06"
_END = struct.Struct("<4s6xHIIH")
_LOCATOR_MARK = b"PK\x06\x07"
_LOCATOR = struct.Struct("<4s4xQ4x")
_END64_MARK = b"PK\x06\x06"
_END64 = struct.Struct("<4s28xQQQ")
_CENTRAL_MARK = b"PK\x01\x02"
_CENTRAL = struct.Struct("<4s4xHH4xIIIHHH8xI")
_LOCAL_MARK = b"PK\x03\x04"
_LOCAL = struct.Struct("<4s22xHH")
_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_FIELD = 0x0001
_SEE_ZIP64_FIELD = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800

_READ_BYTES = 256 * 1024


class CorruptArchiveError(ValueError):
    """Raised when a file's contents are inconsistent with its directory, index or headers."""


class ZipMember(NamedTuple):
    """A central directory entry."""

    name: str
    method: int
    crc32: int
    stored_size: int
    header_offset: int


def list_members(file: pa.NativeFile) -> list[ZipMember]:
    """Read the central directory, using the ZIP64 end record if present."""
    end_offset, (n_members, size, offset) = _find_end_record(file)
    locator = (
        read_range(file, end_offset - _LOCATOR.size, _LOCATOR.size)
        if end_offset >= _LOCATOR.size
        else b""
    )
    if locator.startswith(_LOCATOR_MARK):
        (end64_offset,) = _unpack_record(_LOCATOR, _LOCATOR_MARK, locator)
        n_members, size, offset = _unpack_record(
            _END64, _END64_MARK, read_range(file, end64_offset, _END64.size)
        )

    directory = read_range(file, offset, size)
    pos = 0
    members = []
    for _ in range(n_members):
        fields = _unpack_record(
            _CENTRAL, _CENTRAL_MARK, directory[pos : pos + _CENTRAL.size]
        )
        (
            flags,
            method,
            crc32,
            stored_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = fields
        extra_start = pos + _CENTRAL.size + name_size
        name = directory[pos + _CENTRAL.size : extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        extra = directory[extra_start : extra_start + extra_size]
        _, stored_size, header_offset = _apply_zip64_extra(
            (uncompressed_size, stored_size, header_offset), extra
        )
        members.append(ZipMember(name, method, crc32, stored_size, header_offset))
        pos = extra_start + extra_size + comment_size
    return members


def data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset from its local header, whose extra fields may differ from the central directory's."""
    name_size, extra_size = _unpack_record(
        _LOCAL, _LOCAL_MARK, read_range(file, member.header_offset, _LOCAL.size)
    )
    return member.header_offset + _LOCAL.size + name_size + extra_size


def stream_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield the content of a stored or deflated member in chunks, verifying its CRC-32 at the end."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} uses compression method {member.method}"
        )
    start = data_offset(file, member)
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    crc32 = 0
    for bytes_read in range(0, member.stored_size, _READ_BYTES):
        chunk = read_range(
            file, start + bytes_read, min(_READ_BYTES, member.stored_size - bytes_read)
        )
        chunk = decompressor.decompress(chunk) if member.method == DEFLATED else chunk
        crc32 = zlib.crc32(chunk, crc32)
        yield chunk
    if crc32 != member.crc32:
        raise CorruptArchiveError(f"{member.name} fails its checksum")


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read exactly ``length`` bytes starting at ``offset``."""
    if offset < 0 or offset + length > file.size():
        raise CorruptArchiveError(
            f"bytes {offset} to {offset + length} lie outside the file"
        )
    return file.read_at(length, offset)


def _find_end_record(file: pa.NativeFile) -> tuple[int, list[int]]:
    """Find the end of central directory record. Only its comment follows it, and that may also contain the signature."""
    tail_start = max(0, file.size() - _END.size - _MAX_COMMENT_BYTES)
    tail = read_range(file, tail_start, file.size() - tail_start)
    pos = max(0, len(tail) - _END.size + len(_END_MARK))
    while (pos := tail.rfind(_END_MARK, 0, pos)) >= 0:
        _, *fields, comment_size = _END.unpack_from(tail, pos)
        if pos + _END.size + comment_size == len(tail):
            return tail_start + pos, fields
    raise CorruptArchiveError("the file has no ZIP directory at its end")


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with values from the ZIP64 extra field, which lists only overflowed values."""
    pos, zip64_values = 0, []
    while pos + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_FIELD:
            zip64_values = list(struct.unpack_from(f"<{size // 8}Q", extra, pos + 4))
        pos += 4 + size
    if len(zip64_values) < values.count(_SEE_ZIP64_FIELD):
        raise CorruptArchiveError("a ZIP64 field is missing")
    return [
        zip64_values.pop(0) if value == _SEE_ZIP64_FIELD else value for value in values
    ]


def _unpack_record(layout: struct.Struct, signature: bytes, content: bytes) -> tuple:
    if len(content) != layout.size or not content.startswith(signature):
        raise CorruptArchiveError(
            f"expected a ZIP record that starts with {signature!r}"
        )
    return layout.unpack(content)[1:]
