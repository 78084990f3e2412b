"""Serialize and parse WARC (ISO 28500) records, each compressed as one gzip member."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

OK = "ok"
CORRUPT_GZIP = "corrupt_gzip"
TRUNCATED = "truncated"
TOO_LARGE = "too_large"
BAD_HEADER = "bad_header"
BAD_LENGTH = "bad_length"
BAD_BLOCK_DIGEST = "bad_block_digest"
BAD_PAYLOAD_DIGEST = "bad_payload_digest"

# Deflate's maximum compression ratio is about 1000:1, so a chunk decompresses to at most 16 MB.
CHUNK_BYTES = 16 * 1024

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_LEVEL = 4
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_DIGEST_ALGORITHMS = ("sha1", "sha256", "sha512", "md5")


class _GzipMemberError(Exception):
    """Raised when a gzip member cannot be read. The argument is the status to report."""


def format_sha1_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def compress_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as one gzip member, adding content length and block digest headers."""
    digest = format_sha1_digest(hashlib.sha1(block).digest())
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    head = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return gzip.compress(
        head.encode() + _BLANK_LINE + block + _BLANK_LINE, _GZIP_LEVEL, mtime=0
    )


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[dict]:
    """Yield an archive's records in order, holding one in memory at a time.

    No bytes are silently skipped: an unreadable byte range is reported with an error ``status``,
    and reading resumes at the next gzip member.
    """
    offset, buffer = 0, stream.read(CHUNK_BYTES)
    while buffer:
        try:
            content, length, buffer = _inflate_member(stream, buffer, max_record_bytes)
            record = {"status": TOO_LARGE} if content is None else parse_record(content)
        except _GzipMemberError as error:
            length, buffer = _seek_member(stream, offset + 1) - offset, b""
            record = {"status": str(error)}
        yield record | {"offset": offset, "length": length}
        offset = offset + length
        buffer = buffer or stream.read(CHUNK_BYTES)


def parse_record(content: bytes) -> dict:
    """Parse a record framed by its ``Content-Length`` and verify its declared digests."""
    head, _, body = content.partition(_BLANK_LINE)
    headers = _parse_fields(head)
    length = headers.get("content-length", "")
    if not head.startswith(b"WARC/") or not re.fullmatch("[0-9]{1,18}", length):
        return {"status": BAD_HEADER}
    record = {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
        "headers": headers,
    }
    block = body[: int(length)]
    trailer = body[int(length) :]
    if trailer != _BLANK_LINE:
        return record | {"status": BAD_LENGTH}

    payload = block
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, payload = (*_HTTP_HEAD_END.split(block, maxsplit=1), b"")[:2]
        record["http_headers"] = _parse_fields(http_head)
    # Truncated, segmented and revisit records lack the full payload needed to verify its digest.
    partial_markers = {"warc-truncated", "warc-segment-number"} & headers.keys()
    has_full_payload = record["record_type"] != "revisit" and not partial_markers
    status = OK
    if not _digest_matches(headers.get("warc-block-digest"), block):
        status = BAD_BLOCK_DIGEST
    elif has_full_payload and not _digest_matches(
        headers.get("warc-payload-digest"), payload
    ):
        status = BAD_PAYLOAD_DIGEST
    return record | {"payload": payload, "status": status}


def _inflate_member(
    stream: BinaryIO, buffer: bytes, max_bytes: int
) -> tuple[bytes | None, int, bytes]:
    """Decompress the next member and return its content, compressed size and leftover bytes.

    The content is None if it exceeds ``max_bytes``.
    """
    decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
    parts = []
    decompressed_size = 0
    compressed_size = 0
    while not decompressor.eof:
        chunk = buffer or stream.read(CHUNK_BYTES)
        if not chunk:
            raise _GzipMemberError(TRUNCATED)
        try:
            part = decompressor.decompress(chunk)
        except zlib.error as error:
            raise _GzipMemberError(CORRUPT_GZIP) from error
        buffer = decompressor.unused_data
        compressed_size += len(chunk) - len(buffer)
        decompressed_size += len(part)
        if decompressed_size <= max_bytes:
            parts.append(part)
    return (
        b"".join(parts) if decompressed_size <= max_bytes else None,
        compressed_size,
        buffer,
    )


def _seek_member(stream: BinaryIO, position: int) -> int:
    """Seek to the first gzip magic bytes at or after ``position``, or to EOF if there are none."""
    while True:
        stream.seek(position)
        chunk = stream.read(CHUNK_BYTES)
        magic_index = chunk.find(_GZIP_MAGIC)
        if magic_index >= 0 or len(chunk) < CHUNK_BYTES:
            return stream.seek(
                position + (magic_index if magic_index >= 0 else len(chunk))
            )
        position += len(chunk) - len(_GZIP_MAGIC) + 1


def _parse_fields(head: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, lowercasing names and comma-joining repeats."""
    fields: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\n")[
        1:
    ]:
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _digest_matches(digest_header: str | None, content: bytes) -> bool:
    """Check content against a base32 or hex digest. Missing digests and unknown algorithms pass."""
    algorithm, _, expected = (digest_header or "").lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    encoded_digests = digest.hex(), base64.b32encode(digest).decode().lower().rstrip(
        "="
    )
    return expected.rstrip("=") in encoded_digests
