"""Read the records that start within a byte range of an archive, recovering from corrupt data.

An archive is a sequence of *units*: records if it is uncompressed, or gzip members if compressed.
A member usually holds one record, but may hold several or end mid-record. Each unit belongs to the
range that contains its start offset.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

from oddsmith.llm.warc_format import (
    HEADER_TERMINATOR,
    Fields,
    FormatError,
    parse_fields,
    parse_long,
)

# Magic bytes at the start of a gzip member and of a WARC record.
MEMBER_MARK = b"\x1f\x8b\x08"
RECORD_MARK = b"WARC/"

# A header that exceeds this size is reported as corrupt rather than read to the end.
_MAX_HEADER_BYTES = 2**26

_BUFFER_BYTES = 2**20
_READ_STEP_BYTES = 2**13
_BLANK_LINES = re.compile(rb"[\r\n]*")

Record = tuple[Fields, bytes]


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a path listed by Spark to an Arrow file system and a path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def open_archive(path: str) -> BinaryIO:
    """Open a file for buffered random-access reads."""
    file_system, fs_path = resolve_filesystem(path)
    return io.BufferedReader(file_system.open_input_file(fs_path), _BUFFER_BYTES)


def can_open(path: str) -> bool:
    """Return whether Arrow supports the path's file system and can open the file."""
    try:
        open_archive(path).close()
    except (OSError, ImportError, pa.ArrowException):
        return False
    return True


class RangeReader:
    """A cursor over one archive. Between units, ``position`` is the offset of the next unit."""

    def __init__(self, file: BinaryIO, name: str) -> None:
        prefix = file.read(len(RECORD_MARK))
        is_gzip_by_name = name.endswith(".gz") and prefix != RECORD_MARK
        self._is_compressed = prefix.startswith(MEMBER_MARK) or is_gzip_by_name
        self._file = file
        self._size = file.seek(0, io.SEEK_END)
        self.position = 0

    def find_unit(self, start: int, stop: int) -> int:
        """Return the first offset in the range where a valid record can be read, else ``stop``."""
        magic = MEMBER_MARK if self._is_compressed else RECORD_MARK
        while start < stop:
            self._file.seek(start)
            index = self._file.read(_READ_STEP_BYTES + len(magic)).find(magic)
            if index >= 0 and start + index < stop and self._is_sound(start + index):
                return start + index
            start += _READ_STEP_BYTES if index < 0 else index + 1
        return stop

    def read(self, start: int, stop: int) -> Iterator[Record | FormatError]:
        """Yield the records of all units that begin in ``[start, stop)``.

        Corrupt data yields a single error covering all bytes up to the next valid unit.
        """
        self.position = start
        while (unit_start := self.position) < stop:
            try:
                yield from self._unit(unit_start)
            except FormatError as error:
                self.position = self.find_unit(unit_start + 1, self._size)
                yield FormatError(f"{error} in bytes {unit_start} to {self.position}")

    def _is_sound(self, position: int) -> bool:
        try:
            return next(self._unit(position), None) is not None
        except FormatError:
            return False

    def _unit(self, position: int) -> Iterator[Record]:
        """Yield each record only after validating the bytes after it or its member's checksum."""
        buffer = _ContentBuffer(self._file, position, self._is_compressed)
        has_more = buffer.skip_blank_lines()
        while has_more:
            record = self._record(buffer)
            has_more = buffer.skip_blank_lines() and self._is_compressed
            if has_more and not buffer.starts_with(RECORD_MARK):
                raise FormatError("wrong length")
            yield record
        self.position = buffer.position

    def _record(self, buffer: _ContentBuffer) -> Record:
        if not buffer.starts_with(RECORD_MARK):
            raise FormatError("no record")
        n_scanned = 0
        while not (
            blank_line := HEADER_TERMINATOR.search(buffer.data, max(0, n_scanned - 3))
        ):
            if (n_scanned := len(buffer.data)) > _MAX_HEADER_BYTES:
                raise FormatError("no end of the header")
            buffer.need(n_scanned + 1)
        header_end, block_start = blank_line.span()
        fields = parse_fields(bytes(buffer.data[:header_end]).splitlines()[1:])
        length = parse_long(fields.get("content-length"))
        if length is None or length < 0:
            raise FormatError("no length")
        if (
            not self._is_compressed
            and buffer.position + block_start + length > self._size
        ):
            raise FormatError("truncated record")
        buffer.need(block_start + length)
        block = bytes(buffer.data[block_start : block_start + length])
        del buffer.data[: block_start + length]
        if (buffer.data or buffer.read_on()) and buffer.data[0] not in b"\r\n":
            raise FormatError("wrong length")
        return fields, block


class _ContentBuffer:
    """Buffers a file's decompressed content from an offset. ``data`` holds the unconsumed bytes."""

    def __init__(self, file: BinaryIO, position: int, is_compressed: bool) -> None:
        self._file = file
        self._read_to = position
        self.data = bytearray()
        self._member = zlib.decompressobj(wbits=31) if is_compressed else None

    @property
    def position(self) -> int:
        """File offset of the first unconsumed byte. For gzip, only valid at member boundaries."""
        return self._read_to - (0 if self._member else len(self.data))

    def read_on(self) -> bool:
        """Read more bytes into ``data``. Return ``False`` at the end of the file or gzip member."""
        size_before = len(self.data)
        while len(self.data) == size_before and not (self._member and self._member.eof):
            self._file.seek(self._read_to)
            chunk = self._file.read(_READ_STEP_BYTES)
            self._read_to += len(chunk)
            if not self._member:
                self.data += chunk
                break
            if not chunk:
                raise FormatError("truncated record")
            try:
                self.data += self._member.decompress(chunk)
            except zlib.error as error:
                raise FormatError("broken compression") from error
            self._read_to -= len(self._member.unused_data)
        return len(self.data) > size_before

    def need(self, n_bytes: int) -> None:
        """Buffer at least ``n_bytes``, reading later members unless they start a new record."""
        while (size := len(self.data)) < n_bytes:
            if self.read_on():
                continue
            if self._member:
                self._member = zlib.decompressobj(wbits=31)
                self.read_on()
            if not self._member or self.data.startswith(RECORD_MARK, size):
                raise FormatError("truncated record")

    def starts_with(self, prefix: bytes) -> bool:
        """Return whether the unconsumed content starts with ``prefix``."""
        self.need(len(prefix))
        return self.data.startswith(prefix)

    def skip_blank_lines(self) -> bool:
        """Skip blank lines and return whether any data remains in the file or gzip member."""
        while True:
            del self.data[: _BLANK_LINES.match(self.data).end()]
            if self.data or not self.read_on():
                return bool(self.data)
