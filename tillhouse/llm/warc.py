"""Read and write WARC files. Each archive is streamed by one task, record by record.

Tasks open files through Arrow's filesystem API, which supports mounted paths, S3, GCS and HDFS.
"""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    length,
    lit,
    raise_error,
    regexp_extract,
    sha1,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.tasks import BLOCK_SIZE, iter_block_slices, distribute_library
from tillhouse.llm.warc_format import (
    OK,
    compress_record,
    read_records,
    format_sha1_digest,
)
from tillhouse.operators.skew import skew_aware_join
from tillhouse.runtime import files
from tillhouse.runtime.workspace import working_tables

RECORD_COLUMNS = """
    archive string, offset long, length long, status string, record_type string, record_id string,
    target_uri string, headers map<string, string>, http_headers map<string, string>, payload binary
"""

MAX_RECORD_BYTES = 1 << 30

_FILE_BUFFER_BYTES = 4 << 20

# The WARC standard's profile URI for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def read_warc(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the ``*.warc.gz`` files at or under ``path`` into one ``RECORD_COLUMNS`` row per record.

    ``offset`` and ``length`` locate the record's gzip member, and header names are lowercased.
    ``status`` is ``ok`` or identifies a compression, framing or digest error; corrupt records never
    fail the job. A record that decompresses to more than ``max_record_bytes`` is ``too_large``.
    """
    distribute_library(spark)
    schema = StructType.fromDDL(RECORD_COLUMNS)
    arrow_schema = to_arrow_schema(schema)

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive_path in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            for records in _iter_record_batches(archive_path, max_record_bytes):
                yield pa.RecordBatch.from_pylist(records, arrow_schema)

    # With only the path selected, Spark lists and partitions files by size without reading them.
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.warc.gz"
    )
    return reader.load(path).select("path").mapInArrow(read_archives, schema)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write a WARC record per row of ``page_id``, ``url`` and ``html`` to an empty or new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ID gets a
    response record and the rest get revisit records. Null html becomes an empty payload, a null url
    becomes an empty target URI, and null IDs sort last. Duplicate rows produce duplicate records.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(spark, folder)
    distribute_library(spark)
    folder_uri = files.resolve_arrow_uri(spark, folder)
    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[rows]
            for batch in batches
            for rows in iter_block_slices(batch["payload"])
        )
        members = (
            _build_page_record(page, warc_date)
            for block in blocks
            for page in block.to_pylist()
        )
        _write_archive(
            folder_uri, f"pages-{TaskContext.get().partitionId():06d}.warc.gz", members
        )
        return iter(())

    payload = coalesce("html", lit("")).cast("binary")
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("sha1")
    )
    with working_tables(spark) as store:
        dedup_candidates = hashed.where(length("payload") >= min_revisit_bytes)
        revisits = store(
            _find_revisits(store(dedup_candidates.select("page_id", "sha1")))
        )
        # Including page_id in the join key avoids skew when many pages share a payload.
        join_condition = expr("page_id <=> revisit_id AND sha1 = revisit_sha1")
        records = hashed.join(revisits, join_condition, "left").drop(
            "revisit_id", "revisit_sha1"
        )
        records.mapInArrow(write_partition, "done int").write.format("noop").mode(
            "append"
        ).save()


def extract_archived_pages(records: DataFrame) -> DataFrame:
    """Extract page metadata from records written by :func:`write_warc`, failing on invalid ones."""

    def parse_page_id(record_id: Column) -> Column:
        return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")

    error_message = format_string("%s at byte %d of %s", "status", "offset", "archive")
    valid_records = records.where(
        when(col("status") == OK, True).otherwise(raise_error(error_message))
    )
    content_length = col("http_headers")["content-length"].cast("long")
    is_revisit = col("record_type") == "revisit"
    return valid_records.select(
        parse_page_id(col("record_id")).alias("page_id"),
        when(is_revisit, content_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        substring_index(col("headers")["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        "record_type",
        parse_page_id(col("headers")["warc-refers-to"]).alias("refers_to"),
    )


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Map each duplicate page to its ``original``, the smallest page ID with the same payload."""
    originals = digests.groupBy("sha1").agg(F.min("page_id").alias("original"))
    return (
        skew_aware_join(digests, originals, ["sha1"])
        .where("NOT page_id <=> original")
        .selectExpr("page_id AS revisit_id", "sha1 AS revisit_sha1", "original")
        .distinct()
    )


def _build_page_record(page: dict, warc_date: str) -> bytes:
    def format_record_id(page_id: int | None) -> str:
        return f"<urn:page:{'unknown' if page_id is None else page_id}:{page['sha1']}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": format_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20]", lambda match: quote(match[0]), page["url"] or ""
        ),
        "WARC-Payload-Digest": format_sha1_digest(bytes.fromhex(page["sha1"])),
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    ).encode()
    if page["original"] is None:
        return compress_record(headers, http_head + page["payload"])
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": format_record_id(page["original"]),
    }
    return compress_record(headers | revisit_headers, http_head)


def _write_archive(folder_uri: str, filename: str, members: Iterator[bytes]) -> None:
    """Write to a temporary file and rename it when complete, so task retries leave one copy."""
    first_member = next(members, None)
    if first_member is None:
        return
    file_system, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, None, _FILE_BUFFER_BYTES) as stream:
        stream.writelines(chain([first_member], members))
    file_system.move(temp_path, f"{folder}/{filename}")


def _iter_record_batches(
    archive_path: str, max_record_bytes: int
) -> Iterator[list[dict]]:
    file_system, path = FileSystem.from_uri(files.to_arrow_uri(archive_path))
    batch, batch_bytes = [], 0
    with io.BufferedReader(
        file_system.open_input_file(path), _FILE_BUFFER_BYTES
    ) as stream:
        for record in read_records(stream, max_record_bytes):
            batch.append(record | {"archive": archive_path})
            batch_bytes += record["length"] + len(record.get("payload", b""))
            if batch_bytes >= BLOCK_SIZE:
                yield batch
                batch, batch_bytes = [], 0
    if batch:
        yield batch
