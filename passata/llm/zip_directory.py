"""Locate the members of a ZIP file through its central directory, using only range reads.

Record layouts follow PKWARE's APPNOTE, including the ZIP64 extensions used by large archives.
"""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or its layout does not support range reads."""


class _RecordLayout(NamedTuple):
    """A record's signature and the ``struct`` format of the fields used here; ``x`` skips a byte."""

    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.fields)

    def read(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ArchiveError(
                f"expected a ZIP record with signature {self.signature!r}"
            )
        return struct.unpack_from(self.fields, data, offset + len(self.signature))


# Directory size, directory offset, comment length.
_END_RECORD = _RecordLayout(b"PK\x05\x06", "<8xLLH")
# Offset of the ZIP64 end record.
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4xQ4x")
# Directory size, directory offset.
_ZIP64_END_RECORD = _RecordLayout(b"PK\x06\x06", "<36xQQ")
# Flags, method, CRC-32, compressed size, uncompressed size, name/extra/comment lengths, local header offset.
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<4xHH4xLLLHHH8xL")
# Name length, extra field length.
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<22xHH")

_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_ZIP64_EXTRA, _SEE_ZIP64 = 0x0001, 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_READ_BYTES = 1 << 16


class Member(NamedTuple):
    """A ZIP member whose raw, possibly compressed data occupies ``size`` bytes at archive offset ``start``."""

    name: str
    method: int
    crc32: int
    start: int
    size: int


def read_range(file: pa.NativeFile, start: int, size: int) -> bytes:
    if start < 0 or start + size > file.size():
        raise ArchiveError(f"bytes {start} to {start + size} lie outside the archive")
    return file.read_at(size, start)


def iter_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the archive's members in central directory order."""
    directory_size, directory_offset = _locate_central_directory(file)
    directory = read_range(file, directory_offset, directory_size)
    offset = 0
    while offset < directory_size:
        (
            flags,
            method,
            crc32,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _DIRECTORY_ENTRY.read(directory, offset)
        name_end = offset + _DIRECTORY_ENTRY.size + name_size
        name = directory[offset + _DIRECTORY_ENTRY.size : name_end].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        _, compressed_size, header_offset = _resolve_zip64_values(
            (uncompressed_size, compressed_size, header_offset),
            directory[name_end : name_end + extra_size],
        )
        # The local header repeats the name, but its extra field can differ from the directory's.
        local_sizes = _LOCAL_HEADER.read(
            read_range(file, header_offset, _LOCAL_HEADER.size)
        )
        yield Member(
            name,
            method,
            crc32,
            header_offset + _LOCAL_HEADER.size + sum(local_sizes),
            compressed_size,
        )
        offset = name_end + extra_size + comment_size


def iter_member_blocks(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield a member's decompressed content in blocks. The checksum is verified after the last block."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(f"{member.name} uses compression method {member.method}")
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    crc32 = 0
    for offset in range(0, member.size, _READ_BYTES):
        block = read_range(
            file, member.start + offset, min(_READ_BYTES, member.size - offset)
        )
        block = decompressor.decompress(block) if member.method == DEFLATED else block
        crc32 = zlib.crc32(block, crc32)
        yield block
    if crc32 != member.crc32:
        raise ArchiveError(f"{member.name} does not match its checksum")


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the size and offset of the central directory."""
    tail_size = min(
        file.size(), _ZIP64_LOCATOR.size + _END_RECORD.size + _MAX_COMMENT_BYTES
    )
    tail = read_range(file, file.size() - tail_size, tail_size)
    # The archive comment may also contain the signature. The real end record is the one whose comment ends at EOF.
    offset = tail.rfind(
        _END_RECORD.signature,
        0,
        max(0, tail_size - _END_RECORD.size + len(_END_RECORD.signature)),
    )
    while (
        offset >= 0
        and offset + _END_RECORD.size + _END_RECORD.read(tail, offset)[2] != tail_size
    ):
        offset = tail.rfind(_END_RECORD.signature, 0, offset)
    if offset < 0:
        raise ArchiveError("there is no ZIP end record; the file is cut off or no ZIP")
    locator_offset = offset - _ZIP64_LOCATOR.size
    if locator_offset >= 0 and tail.startswith(
        _ZIP64_LOCATOR.signature, locator_offset
    ):
        return _ZIP64_END_RECORD.read(
            read_range(
                file, *_ZIP64_LOCATOR.read(tail, locator_offset), _ZIP64_END_RECORD.size
            )
        )
    return _END_RECORD.read(tail, offset)[:2]


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace values that overflowed 32 bits with their 64-bit values, read in order from the ZIP64 extra field."""
    offset = 0
    while offset + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, offset)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, offset + 4)
            )
            return tuple(
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            )
        offset += 4 + size
    return values
