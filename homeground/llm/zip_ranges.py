"""Locate the members of a ZIP or ZIP64 file using byte-range reads, without reading or extracting the rest."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

# ZIP record signatures and layouts (PKWARE APPNOTE, section 4.3); x skips an unused byte.
_EOCD = (b"PK\x05\x06", struct.Struct("<4x6xHIIH"))
_ZIP64_LOCATOR = (b"PK\x06\x07", struct.Struct("<4x4xQ4x"))
_ZIP64_EOCD = (b"PK\x06\x06", struct.Struct("<4x28xQQQ"))
_CENTRAL_HEADER = (b"PK\x01\x02", struct.Struct("<4x4xHH8xIIHHH8xI"))
_LOCAL_HEADER = (b"PK\x03\x04", struct.Struct("<4x22xHH"))
_ZIP64_FIELD = 0x0001
_IN_ZIP64_FIELD = 0xFFFFFFFF
_LONGEST_COMMENT = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 0x001, 0x800
STORED, DEFLATED = 0, 8

BYTES_PER_READ = 1 << 20


class ZipMember(NamedTuple):
    name: str
    method: int
    stored_size: int
    header_offset: int


def _unpack_record(
    record_format: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, layout = record_format
    if not data.startswith(signature, offset) or len(data) < offset + layout.size:
        raise ValueError("The ZIP directory is damaged")
    return layout.unpack_from(data, offset)


def _read_central_directory(file: pa.NativeFile) -> bytes:
    start = max(
        0, file.size() - _LONGEST_COMMENT - _EOCD[1].size - _ZIP64_LOCATOR[1].size
    )
    tail = file.read_at(file.size() - start, start)
    eocd_pos = tail.rfind(_EOCD[0], 0, max(0, len(tail) - _EOCD[1].size + 4))
    while eocd_pos >= 0 and eocd_pos + _EOCD[1].size + _unpack_record(
        _EOCD, tail, eocd_pos
    )[-1] != len(
        tail
    ):  # Skip false matches in the ZIP comment.
        eocd_pos = tail.rfind(_EOCD[0], 0, eocd_pos)
    if eocd_pos < 0:
        raise ValueError("There is no ZIP directory; the file may be cut off")
    _, size, offset, _ = _unpack_record(_EOCD, tail, eocd_pos)
    if (locator_pos := eocd_pos - _ZIP64_LOCATOR[1].size) >= 0 and tail.startswith(
        _ZIP64_LOCATOR[0], locator_pos
    ):
        _, size, offset = _unpack_record(
            _ZIP64_EOCD,
            file.read_at(
                _ZIP64_EOCD[1].size, *_unpack_record(_ZIP64_LOCATOR, tail, locator_pos)
            ),
        )
    return file.read_at(size, offset)


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those in the ZIP64 extra field, which stores only those values."""
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
            return [
                next(zip64_values, value) if value == _IN_ZIP64_FIELD else value
                for value in values
            ]
        extra = extra[4 + length :]
    return list(values)


def members(file: pa.NativeFile) -> Iterator[ZipMember]:
    directory = _read_central_directory(file)
    offset = 0
    while offset < len(directory):
        flags, method, stored_size, size, *lengths, header_offset = _unpack_record(
            _CENTRAL_HEADER, directory, offset
        )
        name_offset = offset + _CENTRAL_HEADER[1].size
        extra_offset = name_offset + lengths[0]
        offset = name_offset + sum(lengths)
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"The member {name} is encrypted")
        extra = directory[extra_offset : extra_offset + lengths[1]]
        yield ZipMember(
            name,
            method,
            *_apply_zip64_extra((size, stored_size, header_offset), extra)[1:],
        )


def read_content_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return the offset of the member's data. Its local header may differ in length from its central header."""
    size = _LOCAL_HEADER[1].size
    return (
        member.header_offset
        + size
        + sum(_unpack_record(_LOCAL_HEADER, file.read_at(size, member.header_offset)))
    )


def lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield the lines of a stored or deflated member, reading in chunks and gunzipping if its name ends in `.gz`."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"The member {member.name} uses compression method {member.method}"
        )
    start = read_content_offset(file, member)
    size = member.stored_size
    chunks = (
        file.read_at(min(BYTES_PER_READ, size - pos), start + pos)
        for pos in range(0, size, BYTES_PER_READ)
    )
    if member.method == DEFLATED:
        chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _decompress_chunks(chunks, 16 + zlib.MAX_WBITS)
    partial_line = b""
    for chunk in chunks:
        *complete_lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from complete_lines
    yield partial_line


def _decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
