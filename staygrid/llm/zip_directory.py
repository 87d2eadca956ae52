"""Locate ZIP members using range reads of the central directory, following PKWARE's APPNOTE."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8
CHUNK_BYTES = 1 << 20

# (signature, struct format) for each ZIP structure. The formats skip unused fields.
_END_RECORD = b"PK\x05\x06", "<12xIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<8xQ4x"
_ZIP64_END_RECORD = b"PK\x06\x06", "<40xQQ"
_DIRECTORY_ENTRY = b"PK\x01\x02", "<8xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<26xHH"

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_EXTRA_FIELD_ID = 0x0001
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800


class CorruptArchiveError(ValueError):
    """Raised when a package, index or record is malformed."""


@dataclass(frozen=True)
class ZipMember:
    name: str
    method: int
    stored_size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the data offset. Reads the local header, whose length is not stored elsewhere."""
        header_size = _struct_size(_LOCAL_HEADER)
        name_size, extra_size = _unpack(
            _LOCAL_HEADER, file.read_at(header_size, self.header_offset)
        )
        return self.header_offset + header_size + name_size + extra_size

    def chunks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Stream the member's decompressed content in chunks."""
        if self.method not in (STORED, DEFLATED):
            raise CorruptArchiveError(
                f"{self.name} has the unknown compression {self.method}"
            )
        start = self.data_offset(file)
        stop = start + self.stored_size
        offsets = range(start, stop, CHUNK_BYTES)
        raw_chunks = (
            file.read_at(min(CHUNK_BYTES, stop - offset), offset) for offset in offsets
        )
        return (
            raw_chunks
            if self.method == STORED
            else inflate(raw_chunks, -zlib.MAX_WBITS)
        )


def read_directory(file: pa.NativeFile) -> list[ZipMember]:
    """Return the members listed in the central directory."""
    directory = file.read_at(*_find_directory(file))
    members, pos = [], 0
    while pos < len(directory):
        entry = _unpack(_DIRECTORY_ENTRY, directory, pos)
        (
            flags,
            method,
            stored_size,
            file_size,
            name_size,
            extra_size,
            comment_size,
            offset,
        ) = entry
        pos += _struct_size(_DIRECTORY_ENTRY)
        name = directory[pos : pos + name_size].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        pos += name_size
        _, stored_size, offset = _apply_zip64_extra(
            [file_size, stored_size, offset], directory[pos : pos + extra_size]
        )
        members.append(ZipMember(name, method, stored_size, offset))
        pos += extra_size + comment_size
    return members


def inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams; `wbits` selects the zlib format."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if decompressor and not decompressor.eof:
        raise CorruptArchiveError("Compressed data ends too early")


def _find_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset, using the ZIP64 end record if present."""
    tail_size = min(
        file.size(),
        _struct_size(_ZIP64_LOCATOR) + _struct_size(_END_RECORD) + _MAX_COMMENT_BYTES,
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature can also appear inside the comment, so require the comment to end at EOF.
    for pos in range(len(tail) - _struct_size(_END_RECORD), -1, -1):
        if tail.startswith(_END_RECORD[0], pos):
            size, offset, comment_size = _unpack(_END_RECORD, tail, pos)
            if pos + _struct_size(_END_RECORD) + comment_size == len(tail):
                break
    else:
        raise CorruptArchiveError(
            "No ZIP directory: the file is cut short or is no ZIP file"
        )

    locator_pos = pos - _struct_size(_ZIP64_LOCATOR)
    if locator_pos < 0 or not tail.startswith(_ZIP64_LOCATOR[0], locator_pos):
        return size, offset
    (end_record_offset,) = _unpack(_ZIP64_LOCATOR, tail, locator_pos)
    return _unpack(
        _ZIP64_END_RECORD,
        file.read_at(_struct_size(_ZIP64_END_RECORD), end_record_offset),
    )


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the values from the ZIP64 extra field, in order."""
    if _ZIP64_SENTINEL not in values:
        return values
    pos = 0
    while pos + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += 4 + size
    raise CorruptArchiveError("A directory entry lacks its ZIP64 field")


def _struct_size(structure: tuple[bytes, str]) -> int:
    return struct.calcsize(structure[1])


def _unpack(structure: tuple[bytes, str], data: bytes, offset: int = 0) -> tuple:
    signature, fmt = structure
    if not data.startswith(signature, offset) or len(data) < offset + _struct_size(
        structure
    ):
        raise CorruptArchiveError(f"Expected the ZIP structure {signature!r}")
    return struct.unpack_from(fmt, data, offset)
