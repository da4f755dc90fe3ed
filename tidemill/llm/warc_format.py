"""Serialize and parse WARC 1.1 records and the chunked HTTP responses they contain."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_CRLF = b"\r\n"
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9a-fA-F]+)[ \t]*(;[^\r\n]*)?\r\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"(?im)^transfer-encoding:[^\r\n]*chunked[ \t]*\r?$"
)
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")


class CorruptRecordError(ValueError):
    """Raised for malformed WARC or HTTP data. The message gives the reason."""


class Record(NamedTuple):
    """A WARC record. Header names are lowercase in parsed records."""

    headers: Mapping[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        fields = {**self.headers, "Content-Length": len(self.block)}
        header_text = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"".join(
            [b"WARC/1.1\r\n", header_text.encode(), _CRLF, self.block, _CRLF, _CRLF]
        )


def parse_records(archive: bytes) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive, raising at the first corrupt record."""
    stream: BinaryIO = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while version_line := stream.readline():
            if version_line.strip():
                yield _read_record(version_line, stream)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptRecordError("broken compression") from error


def _read_record(version_line: bytes, stream: BinaryIO) -> Record:
    if not version_line.startswith(b"WARC/"):
        raise CorruptRecordError("not a record")
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip()
    length = number(headers.get("content-length"))
    if length is None:
        raise CorruptRecordError("no content length")
    block = stream.read(min(length, 1 << 31))
    if len(block) < length:
        raise CorruptRecordError("cut off")
    return Record(headers, block)


def number(value: str | None) -> int | None:
    """Parse a header value as a non-negative integer, or return None if missing or invalid."""
    return (
        int(value)
        if value and value.isascii() and value.isdigit() and len(value) < 19
        else None
    )


def build_http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build a chunked HTTP response. If ``payload`` is None, omit the body."""
    parts = [
        b"HTTP/1.1 200 OK\r\n",
        b"Content-Type: text/html; charset=utf-8\r\n",
        b"Transfer-Encoding: chunked\r\n\r\n",
    ]
    if payload is not None:
        chunks = [
            payload[offset : offset + chunk_bytes]
            for offset in range(0, len(payload), chunk_bytes)
        ]
        parts += (b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))
    return b"".join(parts)


def extract_http_payload(response: bytes) -> bytes:
    """Return the HTTP message body without chunk framing. Content encoding is not decoded."""
    header_end = _HEADER_END_PATTERN.search(response)
    if not header_end:
        raise CorruptRecordError("no end of the HTTP head")
    offset = header_end.end()
    if not _CHUNKED_ENCODING_PATTERN.search(response, 0, offset):
        return response[offset:]
    chunks = []
    while size_line := _CHUNK_SIZE_PATTERN.match(response, offset):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if response[end : end + 2] != _CRLF:
            break
        chunks.append(response[size_line.end() : end])
        offset = end + 2
    raise CorruptRecordError("broken chunks")
