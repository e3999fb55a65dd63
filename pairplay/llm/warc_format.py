"""Stream WARC (ISO 28500) records in chunks, without loading a whole record into memory."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count, groupby
from typing import BinaryIO, NamedTuple

_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 31
_GZIP_LEVEL = 3
_MAX_HEADER_BYTES = 1 << 20


class Chunk(NamedTuple):
    """A slice of a record's payload. Both headers include the trailing blank line; ``http_head`` may be empty."""

    record_id: str
    chunk_no: int
    warc_head: str
    http_head: bytes
    chunk: bytes


def field_pattern(name: str) -> str:
    """Return a regex, valid in both Python and Java, that captures the value of a header field."""
    return rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"


def write_records(stream: BinaryIO, chunks: Iterable[Chunk]) -> int:
    """Write ordered chunks as WARC records, one gzip member per record, and return the record count.

    Raises ``ValueError`` unless a record's chunks are numbered consecutively from 0 and add up to its Content-Length.
    """
    n_records = 0
    for record_id, record_chunks in groupby(chunks, lambda chunk: chunk.record_id):
        first_chunk = next(record_chunks)
        compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WBITS)
        stream.write(
            compressor.compress(first_chunk.warc_head.encode() + first_chunk.http_head)
        )
        remaining_bytes = _content_length(first_chunk.warc_head) - len(
            first_chunk.http_head
        )
        for expected_no, chunk in enumerate(chain([first_chunk], record_chunks)):
            if chunk.chunk_no != expected_no:
                raise ValueError(
                    f"record {record_id} has chunk {chunk.chunk_no} in place of chunk {expected_no}"
                )
            stream.write(compressor.compress(chunk.chunk))
            remaining_bytes -= len(chunk.chunk)
        if remaining_bytes:
            raise ValueError(
                f"the chunks of record {record_id} do not add up to its Content-Length"
            )
        stream.write(compressor.compress(_RECORD_END) + compressor.flush())
        n_records += 1
    return n_records


def read_records(
    stream: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[Chunk, bool, int, str]]:
    """Yield each chunk of an uncompressed stream with a last-chunk flag and the payload's running size and SHA-1.

    A record with no payload yields one empty chunk. Raises ``ValueError`` if the stream is truncated or not WARC.
    """
    while version_line := stream.readline(_MAX_HEADER_BYTES):
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot start with {version_line[:40]!r}")
        warc_head = (version_line + _read_header(stream, _MAX_HEADER_BYTES)).decode(
            errors="replace"
        )
        record_id = _header_field(warc_head, "WARC-Record-ID")
        content_length = _content_length(warc_head)
        is_http = (
            _header_field(warc_head, "Content-Type")
            .lower()
            .startswith("application/http")
        )
        http_head = (
            _read_header(stream, min(content_length, _MAX_HEADER_BYTES))
            if is_http
            else b""
        )

        payload_size = content_length - len(http_head)
        bytes_read = 0
        hasher = hashlib.sha1()
        for chunk_no in count():
            read_size = min(chunk_bytes, payload_size - bytes_read)
            chunk = stream.read(read_size)
            if len(chunk) < read_size:
                raise ValueError(f"record {record_id} is cut short")
            hasher.update(chunk)
            bytes_read += read_size
            digest = base64.b32encode(hasher.digest()).decode()
            yield Chunk(
                record_id, chunk_no, warc_head, http_head, chunk
            ), bytes_read == payload_size, bytes_read, digest
            if bytes_read == payload_size:
                break


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _header_field(header: str, name: str) -> str:
    match = re.search(field_pattern(name), header)
    return match[1].strip() if match else ""


def _content_length(warc_head: str) -> int:
    length = _header_field(warc_head, "Content-Length")
    if not length.isdecimal():
        raise ValueError("a WARC record has no valid Content-Length")
    return int(length)
