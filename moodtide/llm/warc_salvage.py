"""Fault-tolerant reader for a single WARC file.

Each gzip member or uncompressed record is validated. On failure, the reader resynchronizes at the next gzip header or
version line that starts a valid member or record, and reports the skipped bytes as a single gap.
"""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_GZIP_HEADER = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/[01]\.[0-9]{1,2}\r\n")
_UNIT_START = re.compile(re.escape(_GZIP_HEADER) + b"|" + _VERSION_LINE.pattern)
_CONTENT_LENGTH = re.compile(rb"(?im)^Content-Length:[ \t]*([0-9]{1,18})[ \t]*\r$")
_BLOCK_DIGEST = re.compile(rb"(?im)^WARC-Block-Digest:[ \t]*(sha1|sha256):(\w+)")

_MAX_MARKER_BYTES = 16
_MAX_HEADER_BYTES = 1024**2
_LARGE_BLOCK_BYTES = 4 * 1024**2
_READ_BYTES = 8 * 1024


class Entry(NamedTuple):
    """A byte range: either a record with ``header`` and ``block``, or a gap with its first error in ``damage``."""

    offset: int
    length: int
    damage: str | None = None
    header: str | None = None
    block: bytes | None = None


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def recover_records(
    archive: BinaryIO, max_record_bytes: int, inside_member: bool = False
) -> Iterator[Entry]:
    """Yield intact records and gaps in file order. At most one record or member is held in memory at a time."""
    size = archive.seek(0, io.SEEK_END)
    position = 0
    gap = None
    while position < size:
        try:
            archive.seek(position)
            is_member = (
                archive.read(len(_GZIP_HEADER)) == _GZIP_HEADER and not inside_member
            )
            entries = (_read_member if is_member else _read_record)(
                archive, position, max_record_bytes
            )
        except _CorruptRecordError as error:
            gap = gap or Entry(position, 0, str(error))
            position = _find_next_start(archive, position + 1, size)
            continue
        if gap:
            yield gap._replace(length=position - gap.offset)
        position, gap = archive.tell(), None
        yield from entries
    if gap:
        yield gap._replace(length=size - gap.offset)


def _read_member(archive: BinaryIO, start: int, max_record_bytes: int) -> list[Entry]:
    """Read the entries in a gzip member. All get the member's byte range, since they cannot be read independently."""
    archive.seek(start)
    decompressor = zlib.decompressobj(wbits=31)
    decompressed = io.BytesIO()
    while not decompressor.eof:
        if not (chunk := archive.read(_READ_BYTES)):
            raise _CorruptRecordError("gzip member is cut off")
        try:
            decompressed.write(decompressor.decompress(chunk))
        except zlib.error as error:
            raise _CorruptRecordError("gzip member is corrupt") from error
        if decompressed.tell() > max_record_bytes:
            raise _CorruptRecordError("gzip member is too large")
    end = archive.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    entries = list(recover_records(decompressed, max_record_bytes, inside_member=True))
    if entries and all(entry.damage for entry in entries):
        raise _CorruptRecordError(entries[0].damage)
    return [entry._replace(offset=start, length=end - start) for entry in entries]


def _read_record(archive: BinaryIO, start: int, max_record_bytes: int) -> list[Entry]:
    header = _read_header(archive, start)
    if not (length_match := _CONTENT_LENGTH.search(header)):
        raise _CorruptRecordError("no content length")
    if (length := int(length_match[1])) > max_record_bytes:
        raise _CorruptRecordError("record is too large")
    block_start = start + len(header)
    if (
        length > _LARGE_BLOCK_BYTES
    ):  # Check the terminator first, so a wrong length costs a seek, not a large read.
        archive.seek(min(block_start + length, archive.seek(0, io.SEEK_END)))
        _read_record_end(archive)
    archive.seek(block_start)
    block = archive.read(length)
    _read_record_end(archive)
    if digest_match := _BLOCK_DIGEST.search(header):
        digest = hashlib.new(digest_match[1].decode().lower(), block).digest()
        if digest_match[2].upper() not in (
            base64.b32encode(digest).rstrip(b"="),
            base64.b16encode(digest),
        ):
            raise _CorruptRecordError("block digest differs")
    return [
        Entry(
            start, archive.tell() - start, None, header.decode(errors="replace"), block
        )
    ]


def _read_record_end(archive: BinaryIO) -> None:
    if archive.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("record does not end at its content length")


def _read_header(archive: BinaryIO, start: int) -> bytes:
    """Read from the version line through the blank line. A second version line indicates a truncated header."""
    archive.seek(start)
    buffer = archive.read(_READ_BYTES)
    if not _VERSION_LINE.match(buffer):
        raise _CorruptRecordError("no version line")
    while (
        _BLANK_LINE not in buffer
        and len(buffer) < _MAX_HEADER_BYTES
        and (chunk := archive.read(len(buffer)))
    ):
        buffer += chunk
    end = buffer.find(_BLANK_LINE)
    if end < 0 or _VERSION_LINE.search(buffer, 1, end):
        raise _CorruptRecordError("header is cut off")
    return buffer[: end + len(_BLANK_LINE)]


def _find_next_start(archive: BinaryIO, position: int, size: int) -> int:
    """Return the offset of the next gzip header or version line, or the file size if there is none."""
    for start in range(position, size, _READ_BYTES):
        archive.seek(start)
        if match := _UNIT_START.search(archive.read(_READ_BYTES + _MAX_MARKER_BYTES)):
            return start + match.start()
    return size
