"""Locate ZIP members by parsing the central directory with a few small reads (PKWARE APPNOTE 6.3)."""

import zlib
from collections.abc import Iterable, Iterator
from struct import Struct, unpack_from
from typing import NamedTuple

import pyarrow as pa

STORED = 0
DEFLATED = 8

# Record types as (signature, layout) pairs. The layouts skip unused fields.
_EOCD = (b"PK\x05\x06", Struct("<4xH4xHIIH"))
_ZIP64_LOCATOR = (b"PK\x06\x07", Struct("<8xQ4x"))
_ZIP64_EOCD = (b"PK\x06\x06", Struct("<16xI12xQQQ"))
_CENTRAL_DIRECTORY_ENTRY = (b"PK\x01\x02", Struct("<8xHH8xIIHHH8xI"))
_LOCAL_HEADER = (b"PK\x03\x04", Struct("<26xHH"))

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_FIELD_ID = 1
_ENCRYPTED_FLAG = 0x1
_UTF8_FLAG = 0x800
_CHUNK_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive's contents do not match its format or its own directory."""


class ZipMember(NamedTuple):
    name: str
    method: int
    # Byte offset and compressed size of the member's data in the ZIP file.
    start: int
    size: int


def read_directory(source: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield all members in directory order, using the ZIP64 records beyond 4 GiB or 65,535 members."""
    n_entries, directory_size, directory_offset = _locate_directory(source)
    directory = read_range(source, directory_offset, directory_size)
    offset = 0
    for _ in range(n_entries):
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _unpack_record(_CENTRAL_DIRECTORY_ENTRY, directory, offset)
        name_end = offset + _CENTRAL_DIRECTORY_ENTRY[1].size + name_size
        name = directory[name_end - name_size : name_end].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise CorruptArchiveError(f"The member {name} is encrypted.")
        _, compressed_size, header_offset = _resolve_zip64_values(
            (uncompressed_size, compressed_size, header_offset),
            directory[name_end : name_end + extra_size],
        )
        # Read the local header, since its extra field may differ in length from the central directory's.
        local_field_sizes = _unpack_record(
            _LOCAL_HEADER, read_range(source, header_offset, _LOCAL_HEADER[1].size)
        )
        yield ZipMember(
            name,
            method,
            header_offset + _LOCAL_HEADER[1].size + sum(local_field_sizes),
            compressed_size,
        )
        offset = name_end + extra_size + comment_size


def read_range(source: pa.NativeFile, start: int, size: int) -> bytes:
    if start < 0 or start + size > source.size():
        raise CorruptArchiveError(
            f"{size} bytes from byte {start} on do not lie within the file."
        )
    return source.read_at(size, start)


def stream_member(source: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the uncompressed content of a stored or deflated member in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"The member {member.name} is neither stored nor deflated."
        )
    end = member.start + member.size
    chunks = (
        read_range(source, offset, min(_CHUNK_BYTES, end - offset))
        for offset in range(member.start, end, _CHUNK_BYTES)
    )
    return inflate(chunks, -zlib.MAX_WBITS) if member.method == DEFLATED else chunks


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress any number of concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = zlib.decompressobj(window_bits)
            else:
                chunk = decompressor.unconsumed_tail
    yield decompressor.flush()


def _locate_directory(source: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    signature, layout = _EOCD
    tail_start = max(
        0, source.size() - _ZIP64_LOCATOR[1].size - layout.size - _MAX_COMMENT_BYTES
    )
    tail = read_range(source, tail_start, source.size() - tail_start)
    # The archive comment may also contain the signature, so find the record whose comment ends at EOF.
    eocd_offset = tail.rfind(
        signature, 0, max(0, len(tail) - layout.size + len(signature))
    )
    while eocd_offset >= 0 and eocd_offset + layout.size + layout.unpack_from(
        tail, eocd_offset
    )[-1] != len(tail):
        eocd_offset = tail.rfind(signature, 0, eocd_offset)
    if eocd_offset < 0:
        raise CorruptArchiveError("There is no end of a central directory.")

    disk_number, n_entries, directory_size, directory_offset, _ = layout.unpack_from(
        tail, eocd_offset
    )
    locator_offset = eocd_offset - _ZIP64_LOCATOR[1].size
    if locator_offset >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_offset):
        (zip64_eocd_offset,) = _unpack_record(_ZIP64_LOCATOR, tail, locator_offset)
        disk_number, n_entries, directory_size, directory_offset = _unpack_record(
            _ZIP64_EOCD, read_range(source, zip64_eocd_offset, _ZIP64_EOCD[1].size)
        )
    if disk_number:
        raise CorruptArchiveError("The archive is split over several files.")
    return n_entries, directory_size, directory_offset


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace values that overflowed 32 bits with the 64-bit values from the ZIP64 extra field, in order."""
    n_overflowed = values.count(_ZIP64_SENTINEL)
    offset = 0
    while n_overflowed and offset + 4 <= len(extra):
        field_id, field_size = unpack_from("<HH", extra, offset)
        if field_id == _ZIP64_FIELD_ID:
            zip64_values = iter(unpack_from(f"<{n_overflowed}Q", extra, offset + 4))
            return tuple(
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            )
        offset += 4 + field_size
    return values


def _unpack_record(
    record_type: tuple[bytes, Struct], data: bytes, offset: int = 0
) -> tuple:
    signature, layout = record_type
    if not data.startswith(signature, offset) or offset + layout.size > len(data):
        raise CorruptArchiveError(
            f"A record with the signature {signature!r} is missing or cut off."
        )
    return layout.unpack_from(data, offset)
