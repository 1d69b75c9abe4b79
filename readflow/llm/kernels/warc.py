"""Compress WARC records into archives, and split archives into records."""

from __future__ import annotations

import base64
import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa

RECORD_END = b"\r\n\r\n"
CHUNK_BYTES = 1 << 20
_GZIP = 16 + zlib.MAX_WBITS
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*([0-9]{1,10})\s*$", re.IGNORECASE | re.MULTILINE
)
_BASE32_DIGEST = re.compile(rb"(?im)(?<=-digest: sha1:)[A-Z2-7]{32}(?=\r?$)")
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("archive", "header", "http_header"), pa.string()),
        "payload": pa.binary(),
    }
)


def compress(
    batches: Iterator[pa.RecordBatch], info: str, chunks_per_file: int, level: int
) -> Iterator[pa.RecordBatch]:
    """Compress each record as a gzip member, and concatenate the members into chunks of about 1 MB.

    The ``info`` record is prepended with a new id once every ``chunks_per_file`` chunks. Each chunk's last byte,
    which is always zero, is dropped because Spark's text writer appends a zero byte after each row.
    """
    members, buffered_bytes, n_chunks = [], 0, 0
    for record in (
        record.as_buffer() for batch in batches for record in batch["record"]
    ):
        if not members and n_chunks % chunks_per_file == 0:
            members.append(
                zlib.compress(
                    info.replace("{id}", str(uuid.uuid4())).encode(), level, _GZIP
                )
            )
        members.append(zlib.compress(record, level, _GZIP))
        buffered_bytes += len(members[-1])
        if buffered_bytes >= CHUNK_BYTES:
            yield _build_chunk(members)
            members = []
            buffered_bytes = 0
            n_chunks = n_chunks + 1
    if members:
        yield _build_chunk(members)


def _build_chunk(members: list[bytes]) -> pa.RecordBatch:
    # A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MB.
    # Otherwise, append an empty member so that the chunk still ends in a zero byte.
    padding = [zlib.compress(b"", wbits=_GZIP)] if members[-1][-1] else []
    return pa.record_batch(
        {"chunk": pa.array([b"".join(members + padding)[:-1]], pa.binary())}
    )


def split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse (path, content) rows into one row per record, with its WARC header, HTTP header and payload.

    A corrupt archive yields the records before the error, then one row with all three fields null.
    """
    rows, buffered_bytes = [], 0
    for path, content in (
        file for batch in batches for file in zip(batch["path"], batch["content"])
    ):
        for record in _read_records_until_error(content.as_py()):
            rows.append(dict(zip(_RECORD_SCHEMA.names, (path.as_py(), *record))))
            buffered_bytes += sum(len(field or "") for field in record)
            if buffered_bytes >= 4 * CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_records_until_error(content: bytes) -> Iterator[tuple]:
    stream = io.BytesIO(content)
    try:
        yield from _parse_records(
            gzip.GzipFile(fileobj=stream) if content.startswith(b"\x1f\x8b") else stream
        )
    except (EOFError, ValueError, gzip.BadGzipFile, zlib.error):
        yield None, None, None


def _parse_records(stream: BinaryIO) -> Iterator[tuple[str, str | None, bytes]]:
    while version := stream.readline():
        header = version + b"".join(iter(lambda: stream.readline() or b"\r\n", b"\r\n"))
        length_match = _CONTENT_LENGTH.search(header)
        if not (version.startswith(b"WARC/") and length_match):
            raise ValueError("not a WARC header")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError("the record is cut short")
        header = _BASE32_DIGEST.sub(
            lambda digest: base64.b32decode(digest[0], True).hex().encode(), header
        )
        if block.startswith(b"HTTP/") and b"application/http" in header:
            http_header, _, payload = block.partition(RECORD_END)
            yield header.decode(errors="replace"), http_header.decode(
                "latin-1"
            ), payload
        else:
            yield header.decode(errors="replace"), None, block
