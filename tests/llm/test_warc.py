"""Test WARC round trips and the handling of deliberately corrupted records."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from tillhouse.llm import queries
from tillhouse.llm.equivalent_sql import ARCHIVED_PAGES_SQL
from tillhouse.llm.warc_format import compress_record, read_records

PAGES_SCHEMA = "page_id long, url string, html string"
VALID_RECORD = compress_record({"WARC-Type": "resource"}, b"sound")


def build_raw_record(block, *headers, length=None):
    lines = [
        "WARC/1.0",
        *headers,
        f"content-length: {len(block) if length is None else length}",
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    )


def read(archive, max_record_bytes=10**6):
    records = list(read_records(io.BytesIO(archive), max_record_bytes))
    end_offsets = [record["offset"] + record["length"] for record in records]
    assert [0, *end_offsets] == [
        *(record["offset"] for record in records),
        len(archive),
    ]
    return records


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_records_are_framed_by_content_length():
    body = b"\r\n\r\nWARC/1.0\r\n" + random.Random(0).randbytes(100_000) + b"\r\n\r\n"
    headers = (
        "Content-Type: application/http",
        f"WARC-Payload-Digest: sha1:{digest(body)}",
    )
    response = build_raw_record(
        b"HTTP/1.1 200 OK\r\nA: 1\r\nA: 2\r\n\r\n" + body, *headers, "X: a\r\n b"
    )
    first, second = read(response + VALID_RECORD)
    assert (first["status"], first["payload"], second["payload"]) == (
        "ok",
        body,
        b"sound",
    )
    assert first["http_headers"] == {"a": "1, 2"} and first["headers"]["x"] == "a b"
    assert read(b"") == []


@pytest.mark.parametrize(
    ("member", "status"),
    [
        (
            build_raw_record(
                b"x", f"WARC-Block-Digest: sha256:{hashlib.sha256(b'x').hexdigest()}"
            ),
            "ok",
        ),
        (
            build_raw_record(b"x", f"WARC-Block-Digest: sha1:{digest(b'y')}"),
            "bad_block_digest",
        ),
        (
            build_raw_record(b"x", f"WARC-Payload-Digest: sha1:{digest(b'y')}"),
            "bad_payload_digest",
        ),
        (build_raw_record(b"xyz", length=2), "bad_length"),
        (build_raw_record(b"xyz", length=99), "bad_length"),
        (build_raw_record(b"xyz", length="many"), "bad_header"),
        (gzip.compress(b"no record"), "bad_header"),
        (build_raw_record(bytes(2 * 10**6)), "too_large"),
        (VALID_RECORD[:-6] + bytes(6), "corrupt_gzip"),
        (b"stray bytes" * 5000, "corrupt_gzip"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_reports_corrupt_records_and_continues(member, status):
    assert [
        record["status"] for record in read(VALID_RECORD + member + VALID_RECORD)
    ] == ["ok", status, "ok"]


def test_incomplete_last_record_is_marked_truncated():
    assert [record["status"] for record in read(VALID_RECORD + VALID_RECORD[:-20])] == [
        "ok",
        "truncated",
    ]
