"""Streaming WARC 1.1 reader and writer that process records in chunks to keep memory use bounded."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator, Mapping
from itertools import count
from typing import Any, BinaryIO

_END_OF_RECORD = b"\r\n\r\n"
_MAX_HEADER_BYTES = 2**24
_GZIP_WINDOW = 16 + zlib.MAX_WBITS


class DamagedArchiveError(ValueError):
    """Raised when a stream contains a malformed or truncated WARC record."""


def write_record(
    stream: BinaryIO,
    headers: Mapping[str, Any],
    http_head: bytes,
    payload: memoryview,
    chunk_bytes: int,
    level: int,
) -> None:
    """Write one record as a separate gzip member so that other tools can seek to it."""
    fields = {**headers, "Content-Length": len(http_head) + len(payload)}
    header_block = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
    stream.write(
        compressor.compress(f"WARC/1.1\r\n{header_block}\r\n".encode() + http_head)
    )
    for start in range(0, len(payload), chunk_bytes):
        stream.write(compressor.compress(payload[start : start + chunk_bytes]))
    stream.write(compressor.compress(_END_OF_RECORD) + compressor.flush())


def stream_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    """Yield each record's payload in chunks, with the payload's cumulative length and running SHA-256."""
    while version_line := stream.readline(_MAX_HEADER_BYTES):
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise DamagedArchiveError(
                f"Expected the start of a record, found {version_line[:40]!r}"
            )
        headers = _read_fields(stream, _MAX_HEADER_BYTES)[0]
        if not headers.get("content-length", "").isdecimal():
            raise DamagedArchiveError(
                f"Record {headers.get('warc-record-id')} has no length"
            )
        size = int(headers["content-length"])
        if headers.get("content-type", "").startswith("application/http"):
            size -= _read_fields(stream, min(size, _MAX_HEADER_BYTES))[1]
        yield from _payload_chunks(stream, headers, size, chunk_bytes)


def _payload_chunks(
    stream: BinaryIO, headers: dict[str, str], size: int, chunk_bytes: int
) -> Iterator[dict[str, Any]]:
    digest, bytes_read = hashlib.sha256(), 0
    for chunk_number in count():
        read_size = min(chunk_bytes, size - bytes_read)
        data = stream.read(read_size)
        if len(data) < read_size:
            raise DamagedArchiveError(
                f"Record {headers.get('warc-record-id')} is cut off"
            )
        digest.update(data)
        bytes_read += read_size
        yield {
            "record_id": headers.get("warc-record-id"),
            "chunk_number": chunk_number,
            "data": data,
            "bytes_so_far": bytes_read,
            "digest_so_far": digest.hexdigest(),
            "is_last": bytes_read == size,
            "headers": headers if bytes_read == size else None,
        }
        if bytes_read == size:
            return


def _read_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse headers up to a blank line or ``max_bytes``; return them keyed by lowercase name, and the byte count."""
    fields, name, bytes_read = {}, "", 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace")
        if not text.strip("\r\n"):
            break
        if text[0] in " \t" and name in fields:
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    return fields, bytes_read
