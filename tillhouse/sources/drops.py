"""Read and write drop folders of small CSV files with varying column orders and line endings.

Spark's CSV reader would need a separate scan for each column order. Instead, files are read whole
and split into records and fields with built-in functions in a single scan.
Use :func:`tillhouse.sources.csv.read_csv` for large exports.

Drop folders use the layout ``source=NAME/FILE_ID.csv``.
"""

import uuid
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    get,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillhouse.functions.times import parse_timestamp
from tillhouse.runtime import files
from tillhouse.schemas import MONEY_TYPE, TIMESTAMP_TYPE
from tillhouse.sources.csv import (
    BYTE_ORDER_MARK,
    QUOTED_CONTENT_PATTERN,
    split_fields,
    null_if_missing,
    extra_fields_error,
)

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

_RECORD_PATTERN = rf'(?:(?<![^,\n])"{QUOTED_CONTENT_PATTERN}"|[^"\r\n]++|"|\r(?!\n))++'

# A plain cast would also accept surrounding whitespace and exponents, and lose decimal places.
_NUMBER_PATTERNS = {"int": r"\A-?\d+\z", MONEY_TYPE: r"\A-?\d+(?:\.\d\d?)?\z"}


def land_files(drops_df: DataFrame, folder: str) -> None:
    """Write each row of ``source_name``, ``file_id`` and ``file_text`` to a file from the executors.

    Files are renamed into place only when complete, and task retries are idempotent.
    """
    files.make_folder(drops_df.sparkSession, folder)
    folder_uri = files.resolve_arrow_uri(drops_df.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder_uri)
        for batch in batches:
            for row in batch.to_pylist():
                parent = f"{root}/source={quote(row['source_name'], safe='')}"
                temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
                fs.create_dir(parent)
                with fs.open_output_stream(temp_path) as stream:
                    # Spark skips zero-byte files, so write a newline to keep empty files tracked.
                    stream.write(row["file_text"].encode() or b"\n")
                fs.move(temp_path, f"{parent}/{row['file_id']}.csv")
            yield batch.select(["file_id"])

    payloads = drops_df.select("source_name", "file_id", "file_text")
    payloads.mapInArrow(write_files, "file_id long").write.format("noop").mode(
        "append"
    ).save()


def read_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Recursively load a drop folder's CSV files as binary, using a batch or streaming reader."""
    return (
        reader.format("binaryFile")
        .schema(FILE_SCHEMA)
        .options(recursiveFileLookup=True, pathGlobFilter="*.csv")
        .load(folder)
    )


def split_records(csv_files: DataFrame) -> DataFrame:
    """Split files into one row per record, skipping empty lines.

    Every file has a header row with ``record_no`` 0. Each row contains the raw ``record``, its
    ``fields``, and the file's ``path``, ``source_name``, ``file_id`` and ``header``. The
    ``overlong`` flag marks records with more fields than the header.
    """
    text = ltrim(col("content").cast("string"), lit(BYTE_ORDER_MARK))
    return (
        csv_files.select(
            "path",
            url_decode(regexp_extract("path", "source=([^/]*)/[^/]*$", 1)).alias(
                "source_name"
            ),
            regexp_extract("path", r"(-?\d+)\.csv$", 1)
            .try_cast("bigint")
            .alias("file_id"),
            regexp_extract_all(text, lit(_RECORD_PATTERN), 0).alias("records"),
        )
        .withColumn(
            "header", transform(split_fields(get("records", 0)), _unescape_quotes)
        )
        .selectExpr(
            "* EXCEPT (records)", "posexplode_outer(records) AS (record_no, record)"
        )
        .fillna({"record_no": 0})
        # Spread large files across tasks and coalesce small ones into well-sized partitions.
        .hint("rebalance", "file_id", "record_no")
        .withColumn("fields", split_fields(col("record")))
        .withColumn("overlong", expr("size(fields) > size(header)"))
    )


def parse_records(csv_files: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse records into the declared columns, flagging parse errors as :func:`scan_csv` does."""
    columns = (
        try_cast_strict(get_field_by_name(name), data_type).alias(name)
        for name, data_type in types.items()
    )
    parse_error = extra_fields_error(col("overlong"), col("path"), col("record"))
    return split_records(csv_files).where("record_no > 0").select(*columns, parse_error)


def decode_field(field: Column) -> Column:
    """Unescape the quotes in a raw field, returning null for missing-value tokens."""
    return _unescape_quotes(null_if_missing(field))


def get_field_by_name(name: str) -> Column:
    """Return a decoded field by column name, or null if it is missing from the header or record."""
    return decode_field(get("fields", array_position("header", name).cast("int") - 1))


def try_cast_strict(text: Column, data_type: str) -> Column:
    """Cast a string to ``data_type``, returning null unless it matches the expected format."""
    if data_type == "string":
        return text
    if data_type == TIMESTAMP_TYPE:
        return parse_timestamp(text)
    return when(text.rlike(_NUMBER_PATTERNS[data_type]), text.try_cast(data_type))


def _unescape_quotes(field: Column) -> Column:
    return replace(field, lit('""'), lit('"'))
