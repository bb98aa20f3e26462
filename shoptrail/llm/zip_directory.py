"""List the members of a ZIP file from its central directory, using only random-access reads.

Record layouts follow PKWARE's .ZIP File Format Specification, sections 4.3 and 4.5.3.
"""

import io
from collections.abc import Iterator
from struct import Struct
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# (signature, layout) for each record type. The layouts unpack only the fields needed here.
END = b"PK\x05\x06", Struct("<4x H 4x H I I H")
ZIP64_EOCD_LOCATOR = b"PK\x06\x07", Struct("<8x Q 4x")
ZIP64_EOCD = b"PK\x06\x06", Struct("<16x I 12x Q Q Q")
CENTRAL_HEADER = b"PK\x01\x02", Struct("<8x H H 8x I I H H H 8x I")
LOCAL_HEADER = b"PK\x03\x04", Struct("<26x H H")

EXTRA_HEADER = Struct("<H H")
ZIP64_EXTRA_ID = 0x0001
ZIP64_SENTINEL = 0xFFFFFFFF
MAX_COMMENT_BYTES = 0xFFFF
IS_ENCRYPTED, HAS_UTF8_NAME = 1 << 0, 1 << 11


class CorruptArchiveError(ValueError):
    """An archive or one of its records is corrupt, or uses a format that cannot be read in place."""


class ZipMember(NamedTuple):
    """A ZIP member whose data is ``size`` bytes at offset ``start``, compressed with ``method``."""

    name: str
    method: int
    start: int
    size: int


def read_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members in the central directory. Local headers are read too, since only they give the data offset."""
    num_members, directory_size, directory_offset = _locate_directory(file)
    directory = io.BufferedReader(file.get_stream(directory_offset, directory_size))
    for _ in range(num_members):
        fields = _unpack(CENTRAL_HEADER, directory.read(CENTRAL_HEADER[1].size))
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = fields
        name, extra, _ = (
            directory.read(length) for length in (name_size, extra_size, comment_size)
        )
        if flags & IS_ENCRYPTED:
            raise CorruptArchiveError(f"member {name!r} is encrypted")
        _, compressed_size, header_offset = _resolve_zip64_values(
            extra, uncompressed_size, compressed_size, header_offset
        )
        local_sizes = _unpack(
            LOCAL_HEADER, file.read_at(LOCAL_HEADER[1].size, header_offset)
        )
        data_offset = header_offset + LOCAL_HEADER[1].size + sum(local_sizes)
        yield ZipMember(
            name.decode("utf-8" if flags & HAS_UTF8_NAME else "cp437"),
            method,
            data_offset,
            compressed_size,
        )


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's member count, size and offset."""
    (signature, layout), locator_size = END, ZIP64_EOCD_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + layout.size + MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)

    # The archive comment may also contain the signature. The real EOCD record is the one whose comment ends at EOF.
    position = max(len(tail) - layout.size + 1, 0)
    while (position := tail.rfind(signature, 0, position + len(signature) - 1)) >= 0:
        disk_number, *directory_info, comment_size = layout.unpack_from(tail, position)
        if position + layout.size + comment_size == len(tail):
            break
    else:
        raise CorruptArchiveError("there is no end of a central directory")

    locator = tail[max(position - locator_size, 0) : position]
    if locator.startswith(ZIP64_EOCD_LOCATOR[0]):
        (eocd_offset,) = _unpack(ZIP64_EOCD_LOCATOR, locator)
        disk_number, *directory_info = _unpack(
            ZIP64_EOCD, file.read_at(ZIP64_EOCD[1].size, eocd_offset)
        )
    if disk_number:
        raise CorruptArchiveError("the package spans several files")
    return tuple(directory_info)


def _resolve_zip64_values(extra: bytes, *values: int) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, which stores only those values."""
    zip64_data = b""
    while len(extra) >= EXTRA_HEADER.size:
        header_id, size = EXTRA_HEADER.unpack_from(extra)
        field = extra[EXTRA_HEADER.size :][:size]
        extra = extra[EXTRA_HEADER.size + size :]
        zip64_data = field if header_id == ZIP64_EXTRA_ID else zip64_data
    if len(zip64_data) < 8 * values.count(ZIP64_SENTINEL):
        raise CorruptArchiveError("a ZIP64 extra field is missing")
    reader = io.BytesIO(zip64_data)
    return [
        int.from_bytes(reader.read(8), "little") if value == ZIP64_SENTINEL else value
        for value in values
    ]


def _unpack(record_type: tuple[bytes, Struct], data: bytes) -> tuple[int, ...]:
    signature, layout = record_type
    if len(data) != layout.size or not data.startswith(signature):
        raise CorruptArchiveError(f"expected a record that starts with {signature!r}")
    return layout.unpack(data)
