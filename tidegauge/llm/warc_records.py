"""Read and write web archive records (WARC, ISO 28500), uncompressed or gzip-compressed.

A record consists of a version line, header fields, a blank line, a block of ``Content-Length`` bytes and two CRLFs.
Each record is written as a separate gzip member with the ``sl`` extra field, which holds the member's compressed and
uncompressed sizes. This lets a reader skip a block without decompressing it.
"""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
MAX_HEADER_BYTES = 1 << 24
# Gzip header up to the two sizes: deflate, FEXTRA flag, no mtime, unknown OS, 12 extra bytes (8 for the "sl" data).
_MEMBER_START = GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_MEMBER_HEADER_BYTES = len(_MEMBER_START) + 8
_HEADER_READ_BYTES = 1024
_INPUT_READ_BYTES = 8192
_SKIP_READ_BYTES = 1 << 20
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(rb"(?im)\r?\ntransfer-encoding:[ \t]*chunked[ \t]*(?=\r?$)")
_CHUNK_SIZE = re.compile(rb"(?:\A|\r?\n)([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")


def encode_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Encode one record as a gzip member. Line breaks in field values are replaced with spaces."""
    lines = [
        f"{name}: {value}".replace("\r", " ").replace("\n", " ")
        for name, value in fields.items()
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([header, BLANK_LINE, block, BLANK_LINE])
    compressed = zlib.compress(record, 4, -zlib.MAX_WBITS)
    sizes = struct.pack("<II", _MEMBER_HEADER_BYTES + len(compressed) + 8, len(record))
    return b"".join(
        [
            _MEMBER_START,
            sizes,
            compressed,
            struct.pack("<II", zlib.crc32(record), len(record)),
        ]
    )


def split_http_message(block: bytes) -> tuple[bytes, bytes]:
    """Split a raw HTTP message into headers and payload. Bare LF line endings are accepted.

    A chunked body is dechunked and its Transfer-Encoding header is removed. If the chunks cannot be parsed, because the
    body was truncated or already dechunked before archiving, the headers and body are returned unchanged.
    """
    headers, body = (*_HTTP_HEAD_END.split(block, maxsplit=1), b"")[:2]
    dechunked_headers, is_chunked = _CHUNKED.subn(b"", headers)
    chunks, position = [], 0
    while is_chunked and (size_match := _CHUNK_SIZE.match(body, position)):
        size = int(size_match[1], 16)
        if not size:
            return dechunked_headers, b"".join(chunks)
        position = size_match.end() + size
        chunks.append(body[size_match.end() : position])
    return headers, body


class RecordReader:
    """Iterates over an archive's record headers. A record's block is read only if ``block`` is called before advancing.

    Raises ``ValueError`` if the archive is truncated or is not a WARC file.
    """

    def __init__(self, file: io.BufferedReader) -> None:
        self._source = (
            _GzipMemberStream(file)
            if file.peek(2)[:2] == GZIP_MAGIC
            else _UncompressedStream(file)
        )
        self._buffer = b""
        self._unread = 0

    def __iter__(self) -> Iterator[dict[str, str]]:
        """Yield each record's header fields, keyed by lowercase name. A repeated field keeps its last value."""
        while header := self._next_header():
            version, *lines = re.sub(
                r"\r\n[ \t]+", " ", header.decode(errors="replace")
            ).split("\r\n")
            fields = {
                name.lower(): value.strip()
                for name, _, value in (line.partition(":") for line in lines)
            }
            if (
                not version.startswith("WARC/")
                or not fields.get("content-length", "").isdecimal()
            ):
                raise ValueError(
                    f"Expected a record with a length, but found {header[:60]!r}"
                )
            self._unread = int(fields["content-length"])
            yield fields
            if self._unread > len(self._buffer):
                self._source.skip(self._unread - len(self._buffer))
            self._buffer = self._buffer[self._unread :]

    def block(self) -> bytes:
        """Read the current record's content block."""
        parts, self._buffer = [self._buffer[: self._unread]], self._buffer[
            self._unread :
        ]
        while remaining := self._unread - len(parts[-1]):
            self._unread = remaining
            parts.append(_require_data(self._source.read(remaining)))
        self._unread = 0
        return b"".join(parts)

    def _next_header(self) -> bytes:
        while True:
            header, separator, self._buffer = self._buffer.lstrip(b"\r\n").partition(
                BLANK_LINE
            )
            if separator:
                return header
            if len(header) > MAX_HEADER_BYTES:
                raise ValueError("A record's header does not end")
            chunk = self._source.read(max(_HEADER_READ_BYTES, len(header)))
            if not chunk and not header:
                return b""
            self._buffer = header + _require_data(chunk)


def _require_data(data: bytes) -> bytes:
    if not data:
        raise ValueError("The archive ends within a record")
    return data


class _UncompressedStream:
    def __init__(self, file: BinaryIO) -> None:
        self._file = file

    def read(self, max_bytes: int) -> bytes:
        return self._file.read(min(max_bytes, _SKIP_READ_BYTES))

    def skip(self, n_bytes: int) -> None:
        self._file.seek(n_bytes - 1, io.SEEK_CUR)
        _require_data(self._file.read(1))


class _GzipMemberStream:
    """A stream of concatenated gzip members, decompressed lazily."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = None
        self._end = self._left = 0

    def read(self, max_bytes: int) -> bytes:
        while self._inflater or self._begin_member():
            compressed = self._inflater.unconsumed_tail or self._file.read(
                _INPUT_READ_BYTES
            )
            decompressed = self._inflater.decompress(compressed, max_bytes)
            self._left -= len(decompressed)
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
                self._inflater = None
            if decompressed:
                return decompressed
            _require_data(compressed)
        return b""

    def skip(self, n_bytes: int) -> None:
        if self._left == n_bytes + len(BLANK_LINE):
            self._inflater = None
            self._file.seek(self._end - 1)
            _require_data(self._file.read(1))
            return
        while n_bytes:
            n_bytes -= len(_require_data(self.read(min(n_bytes, _SKIP_READ_BYTES))))

    def _begin_member(self) -> bool:
        start = self._file.tell()
        header = self._file.read(_MEMBER_HEADER_BYTES)
        self._file.seek(start)
        has_sizes = (
            len(header) == _MEMBER_HEADER_BYTES
            and header[3] & 4
            and header[12:16] == _MEMBER_START[12:]
        )
        compressed_size, self._left = (
            struct.unpack("<II", header[16:]) if has_sizes else (0, 0)
        )
        self._end = start + compressed_size
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS) if header else None
        return bool(header)
