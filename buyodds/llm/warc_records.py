"""Stream framing for WARC records (ISO 28500): a header, a block of ``Content-Length`` bytes, and two CRLFs."""

import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"
_COPY_CHUNK_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


class CorruptRecordError(ValueError):
    """Raised when the next WARC record in a stream is malformed or truncated."""


def read_header(stream: BinaryIO) -> bytes | None:
    """Read the next record's header, including its terminating blank line. Return None at the end of the stream."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptRecordError(f"A record starts with {line[:20]!r}")
    header = bytearray(line)
    while line not in (b"\r\n", b"\n"):
        header += (line := stream.readline(_MAX_HEADER_BYTES))
        if not line or len(header) > _MAX_HEADER_BYTES:
            raise CorruptRecordError("A header does not end")
    return bytes(header)


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line into a dict keyed by lower-cased name."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    fields = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip() for name, colon, value in fields if colon
    }


def iter_record_chunks(header: bytes, stream: BinaryIO) -> Iterator[bytes]:
    """Yield the full record whose header was just read, in chunks of bounded size."""
    content_length = parse_header_fields(header).get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,18}", content_length):
        raise CorruptRecordError("A header has no Content-Length")
    yield header
    remaining = int(content_length)
    while remaining:
        if not (chunk := stream.read(min(remaining, _COPY_CHUNK_BYTES))):
            raise CorruptRecordError("The stream ends within a record")
        remaining -= len(chunk)
        yield chunk
    yield RECORD_END


def compress_gzip_member(chunks: Iterable[bytes], level: int) -> Iterator[bytes]:
    """Compress ``chunks`` into a single gzip member. The output is deterministic."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    yield from map(compressor.compress, chunks)
    yield compressor.flush()


def parse_member(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Parse a single-record gzip member into its WARC fields, HTTP fields and payload."""
    header, rest = _split_at_blank_line(zlib.decompress(member, _GZIP_WBITS))
    fields = parse_header_fields(header)
    block = rest[: int(fields["content-length"])]
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return fields, {}, block
    http_header, payload = _split_at_blank_line(block)
    return fields, parse_header_fields(http_header), payload


def _split_at_blank_line(data: bytes) -> tuple[bytes, bytes]:
    match = _BLANK_LINE_PATTERN.search(data)
    return (data[: match.start()], data[match.end() :]) if match else (data, b"")
