"""Parse and encode WARC records (ISO 28500). Reads plain or gzip-compressed files, loading content blocks lazily."""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# A gzip header whose "sl" extra field stores the member and record lengths, so readers can skip the member.
_SKIPPABLE_HEADER = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + b"\x0c\0sl\x08\0"
_TWO_NUMBERS = struct.Struct("<II")
_GZIP_LEVEL = 3
_HEAD_BYTES, _CHUNK_BYTES = 1024, 64 * 1024
_MAX_LINE_BYTES = 16 * 1024 * 1024


class DamagedArchiveError(ValueError):
    """Raised when the input is not a sequence of complete WARC records."""


class ContentBlock:
    """The content of a record, readable only until the next record is requested."""

    def __init__(self, stream: io.BufferedReader, length: int):
        self._stream, self.unread = stream, length

    def readline(self, limit: int) -> bytes:
        line = self._stream.readline(min(limit, self.unread))
        self.unread -= len(line)
        return line

    def read_rest(self) -> bytes:
        """Read the remaining content. Peeks past the end of the record to verify the gzip checksum before returning."""
        content = self._read(self.unread)
        while self._stream.peek(1)[:1] in (b"\r", b"\n"):
            self._stream.read(1)
        return content

    def _read(self, limit: int) -> bytes:
        num_bytes = min(limit, self.unread)
        content = self._stream.read(num_bytes)
        if len(content) < num_bytes:
            raise DamagedArchiveError("a record is cut off")
        self.unread -= num_bytes
        return content

    def skip(self) -> None:
        if self.unread > 1 and self._stream.seekable():
            self._stream.seek(self.unread - 1, io.SEEK_CUR)
            self.unread = 1
        while self.unread:
            self._read(_CHUNK_BYTES)


class Record(NamedTuple):
    """A WARC record with lowercase header names. ``offset`` is the file offset of the record or its gzip member."""

    offset: int
    headers: dict[str, str]
    block: ContentBlock


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record as a standalone gzip member."""
    record = b"%b%b\r\n\r\n" % (
        encode_head("WARC/1.1", {**headers, "Content-Length": str(len(block))}),
        block,
    )
    deflated = zlib.compress(record, _GZIP_LEVEL, -zlib.MAX_WBITS)
    lengths = _TWO_NUMBERS.pack(
        len(_SKIPPABLE_HEADER) + len(deflated) + 2 * _TWO_NUMBERS.size, len(record)
    )
    return b"".join(
        (
            _SKIPPABLE_HEADER,
            lengths,
            deflated,
            _TWO_NUMBERS.pack(zlib.crc32(record), len(record)),
        )
    )


def encode_head(start_line: str, headers: Mapping[str, str]) -> bytes:
    """Encode a start line and headers, percent-encoding CR and LF within headers to prevent header injection."""
    lines = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in headers.items()
    )
    return "\r\n".join((start_line, *lines, "\r\n")).encode()


def read_headers(stream: BinaryIO | ContentBlock) -> dict[str, str]:
    """Parse headers up to the next blank line, unfolding continuation lines and joining repeated fields with commas."""
    headers, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if name and line[0] in " \t":
            headers[name] += f" {line.strip()}"
            continue
        name, _, value = line.partition(":")
        name = name.lower()
        headers[name] = (
            f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
        )
    return headers


def read_records(file: io.BufferedReader, start: int, end: int) -> Iterator[Record]:
    """Yield the records between two record boundaries. Compression is detected from the content."""
    file.seek(start)
    if not file.peek(1).startswith(_SKIPPABLE_HEADER[:1]):
        while (record := _next_record(file)) and record.offset < end:
            yield record
            record.block.skip()
        return

    while start < end:
        file.seek(start)
        prefix = file.read(len(_SKIPPABLE_HEADER) + _TWO_NUMBERS.size)
        member = _GzipMember(file, prefix)
        length = _parse_declared_length(prefix)
        stream = io.BufferedReader(member, _HEAD_BYTES)
        while record := _next_record(stream):
            yield record._replace(offset=start)
            if length and record.block.unread:
                break
            record.block.skip()
        start = start + length if length else member.end()
    if start > end:
        raise DamagedArchiveError("a record is cut off")


def find_next_start(file: io.BufferedReader, offset: int, end: int) -> int:
    """Return the position of the first WARC or gzip magic bytes after ``offset``, or ``end`` if there are none."""
    file.seek(0)
    magic = b"WARC/1." if file.read(5) == b"WARC/" else _SKIPPABLE_HEADER[:3]
    for start in range(offset + 1, end, _CHUNK_BYTES):
        file.seek(start)
        if (match_idx := file.read(_CHUNK_BYTES + len(magic)).find(magic)) >= 0:
            return min(start + match_idx, end)
    return end


def _next_record(stream: BinaryIO) -> Record | None:
    line = b"\n"
    while line in (b"\r\n", b"\n"):
        line = stream.readline(_HEAD_BYTES)
    if not line:
        return None
    offset = stream.tell() - len(line) if stream.seekable() else 0
    headers = read_headers(stream) if line.startswith(b"WARC/") else {}
    if not headers.get("content-length", "").isdecimal():
        raise DamagedArchiveError(f"no record with a length starts at {line[:40]!r}")
    return Record(offset, headers, ContentBlock(stream, int(headers["content-length"])))


def _parse_declared_length(prefix: bytes) -> int | None:
    header = prefix[: -_TWO_NUMBERS.size]
    lengths = prefix[-_TWO_NUMBERS.size :]
    # Ignore bytes 4 to 9, which hold a timestamp and writer-specific settings.
    has_length = (header[:4], header[10:]) == (
        _SKIPPABLE_HEADER[:4],
        _SKIPPABLE_HEADER[10:],
    )
    return _TWO_NUMBERS.unpack(lengths)[0] if has_length else None


class _GzipMember(io.RawIOBase):
    """A single gzip member, decompressed on demand."""

    def __init__(self, file: BinaryIO, prefix: bytes):
        self._file = file
        self._pending = prefix
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._pending or self._file.read(
                min(_CHUNK_BYTES, len(buffer))
            )
            try:
                content = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise DamagedArchiveError(str(error)) from error
            self._pending = self._inflater.unconsumed_tail
            if content:
                buffer[: len(content)] = content
                return len(content)
            if not compressed:
                raise DamagedArchiveError("a gzip member is cut off")
        return 0

    def end(self) -> int:
        """Return the offset of the next member. Only valid once this member has been fully read."""
        return self._file.tell() - len(self._inflater.unused_data)
