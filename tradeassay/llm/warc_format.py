"""Encode and parse WARC 1.1 records, each compressed separately for random access by offset."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4
_READ_BYTES = 2**15
_HEADER_TERMINATOR = b"\r\n\r\n"


class DamagedArchiveError(ValueError):
    """Raised when an archive is truncated or its content does not match its headers."""


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, as used by archives and their indexes."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_message(start_line: str, headers: Mapping[str, object], body: bytes) -> bytes:
    """Build a WARC or HTTP message, omitting headers whose value is ``None``."""
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR + body


def parse_message(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    header, _, body = data.partition(_HEADER_TERMINATOR)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def build_compressed_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Build a WARC record and compress it as a single gzip member."""
    record = build_message(
        "WARC/1.1",
        {**headers, "Content-Length": len(block)},
        block + _HEADER_TERMINATOR,
    )
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Stream records, yielding the offset, compressed length, headers and content block of each."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise DamagedArchiveError(f"The record at byte {offset} is cut off.")
            try:
                chunks.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise DamagedArchiveError(
                    f"The record at byte {offset} is corrupt."
                ) from error
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        headers, body = parse_message(b"".join(chunks))
        content_length = int(headers.get("content-length", -1))
        if body[content_length:] != _HEADER_TERMINATOR:
            raise DamagedArchiveError(
                f"The record at byte {offset} does not have its stated size."
            )
        yield offset, length, headers, body[:content_length]
        offset += length
