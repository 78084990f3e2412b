"""Read and write CSV files with headers, doubled-quote escaping and multiline quoted fields."""

import csv
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    every,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    size,
    struct,
    to_json,
    when,
)

from tillhouse.functions.columns import quoted
from tillhouse.functions.times import parse_timestamp
from tillhouse.runtime import files
from tillhouse.runtime.session import map_concurrently
from tillhouse.schemas import TIMESTAMP_TYPE
from tillhouse.sources.published import publish

# Null for valid records; otherwise a struct of the ``file``, ``reason`` and raw ``record``.
PARSE_ERROR_COLUMN = "_refusal"

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# RFC 4180. Possessive quantifiers keep matching time linear in the field length.
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'\G"?((?<="){QUOTED_CONTENT_PATTERN}(?=",)|(?<!")[^,]*+)"?,'

# Null markers written by spreadsheets and DataFrame libraries, matched against the whole field.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Type inference patterns, narrowest first. Every non-null value in a column must match.
_TYPE_PATTERNS = {
    "bigint": r"\A[-+]?\d{1,18}\z",
    "double": r"\A[-+]?(?:\d{1,18}(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?\z",
    "boolean": r"\A(?i:true|false)\z",
}

_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}


def null_if_missing(field: Column) -> Column:
    """Replace common missing-value tokens with null."""
    return when(~field.isin(*MISSING_TOKENS), field)


def split_fields(record: Column) -> Column:
    """Split a record into fields, stripping outer quotes but leaving inner quotes escaped."""
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)


def extra_fields_error(
    has_extra_fields: Column, file: Column, record: Column
) -> Column:
    """Build ``PARSE_ERROR_COLUMN`` for misaligned records with more fields than their header."""
    details = (
        file.alias("file"),
        lit("overlong").alias("reason"),
        record.alias("record"),
    )
    return when(has_extra_fields, struct(*details)).alias(PARSE_ERROR_COLUMN)


def fail_on_parse_errors(records: DataFrame) -> DataFrame:
    """Drop ``PARSE_ERROR_COLUMN``. Evaluating the result fails if any record has a parse error."""
    if PARSE_ERROR_COLUMN not in records.columns:
        return records
    error_expr = raise_error(
        concat(lit("Refused a CSV record: "), to_json(PARSE_ERROR_COLUMN))
    )
    return records.where(
        when(isnull(PARSE_ERROR_COLUMN), True).otherwise(error_expr)
    ).drop(PARSE_ERROR_COLUMN)


def read_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None, **options
) -> DataFrame:
    """Read CSV data with :func:`scan_csv`, failing on any record with extra fields."""
    return fail_on_parse_errors(scan_csv(spark, path, types, **options))


def scan_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    *,
    timestamps: Sequence[str] = (),
    keep_empty: bool = False,
    multi_line: bool = True,
    ordinal: str | None = None,
) -> DataFrame:
    """Read a CSV file or folder, flagging records with extra fields in ``PARSE_ERROR_COLUMN``.

    Columns are resolved by name against each file's header. Values that cannot be cast become
    null, as do fields missing from a record or file.

    :param types: types of required columns. Other columns are inferred as the narrowest type that
        fits all their values, which takes an extra pass and strips leading zeros from codes.
    :param timestamps: columns to parse with :func:`parse_timestamp`.
    :param keep_empty: treat only unquoted empty fields as null, matching :func:`write_csv`.
        Otherwise all ``MISSING_TOKENS`` are null, quoted or not.
    :param multi_line: allow line breaks in quoted fields, which limits each file to one task. If
        disabled, every non-blank line is a record and large files are split across tasks.
    :param ordinal: name of a column that sorts rows in file order, added if not already present.
    """
    paths_by_header = _group_files_by_header(spark, path) or {tuple(types or ()): []}
    scans = (
        _scan_as_strings(spark, *group, multi_line) for group in paths_by_header.items()
    )
    raw_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), scans
    )
    names = dict.fromkeys(name for header in paths_by_header for name in header)
    fields = {name: col(quoted(name)) for name in names}
    if not keep_empty:
        fields = {name: null_if_missing(field) for name, field in fields.items()}

    schema = {**(types or {}), **dict.fromkeys(timestamps, TIMESTAMP_TYPE)}
    if missing_columns := [
        name for name in schema if name not in fields and name != ordinal
    ]:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    untyped_fields = {
        name: field for name, field in fields.items() if name not in schema
    }
    schema |= _infer_types(raw_df.where(isnull(PARSE_ERROR_COLUMN)), untyped_fields)

    typed_fields = {
        name: (
            parse_timestamp(field) if name in timestamps else _cast(field, schema[name])
        )
        for name, field in fields.items()
    }
    if ordinal is not None and ordinal not in typed_fields:
        row_id = monotonically_increasing_id().alias("row")
        typed_fields[ordinal] = struct(
            "_origin.file_path", "_origin.file_block_start", row_id
        )
    return raw_df.select(
        *(value.alias(name) for name, value in typed_fields.items()), PARSE_ERROR_COLUMN
    )


def write_csv(frame: DataFrame, path: str, compression: str | None = None) -> None:
    """Export CSV to the folder ``path``, replacing any previous export once the write completes."""
    publish(
        frame.sparkSession,
        {path: partial(write_new_csv, frame, compression=compression)},
    )


def write_new_csv(frame: DataFrame, path: str, compression: str | None = None) -> None:
    """Write CSV to a new folder losslessly: nulls as empty fields, empty strings as ``""``."""
    timestamp_columns = [
        name for name, data_type in frame.dtypes if data_type == TIMESTAMP_TYPE
    ]
    output_df = frame.withColumns(
        {name: col(quoted(name)).cast("string") for name in timestamp_columns}
    )
    output_df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(path, compression=compression)


def _group_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """Group files by their column names, reading only the first record of each."""

    def read_header(file: str) -> tuple[str, ...]:
        with files.open_lines(spark, file) as lines:
            records = csv.reader(line.removeprefix(BYTE_ORDER_MARK) for line in lines)
            names = next(filter(None, records), [])
        valid_flags = (name and name not in names[:i] for i, name in enumerate(names))
        return tuple(
            names[i] if is_valid else f"_c{i}" for i, is_valid in enumerate(valid_flags)
        )

    paths = files.list_files(spark, path)
    groups = defaultdict(list)
    for file, header in zip(
        paths, map_concurrently(spark, read_header, paths), strict=True
    ):
        if header:
            groups[header].append(file)
    return groups if len(groups) > 1 else dict.fromkeys(groups, [path])


def _scan_as_strings(
    spark: SparkSession, header: Sequence[str], paths: list[str], multi_line: bool
) -> DataFrame:
    """Read files that share a header as strings, adding ``_origin`` and ``PARSE_ERROR_COLUMN``."""
    names = [quoted(name) for name in header]
    reader = spark.read.schema(
        ", ".join(f"{name} string" for name in [*names, "_uneven"])
    )
    raw_df = reader.options(
        **_CSV_OPTIONS,
        multiLine=multi_line,
        recursiveFileLookup=True,
        # Spark applies nullValue even to quoted fields, so use a sentinel that cannot occur.
        nullValue=uuid.uuid4().hex,
        # Spark only flags records with too few or too many fields when it parses every column.
        columnNameOfCorruptRecord="_uneven",
        columnPruning=False,
    ).csv(paths)
    corrupt_record = btrim("_uneven", lit("\r\n"))
    has_extra_fields = size(split_fields(corrupt_record)) > len(header)
    if names:
        has_extra_fields |= corrupt_record.isNotNull() & isnotnull(names[-1])
    parse_error = extra_fields_error(
        has_extra_fields, col("_metadata.file_path"), corrupt_record
    )
    origin = struct("_metadata.file_path", "_metadata.file_block_start").alias(
        "_origin"
    )
    return raw_df.select(*names, origin, parse_error)


def _cast(field: Column, data_type: str) -> Column:
    if data_type in ("int", "bigint"):
        # DataFrame libraries write integer columns that contain nulls as floats, e.g. 5.0.
        field = when(field.endswith(".0"), left(field, length(field) - 2)).otherwise(
            field
        )
    return field.try_cast(data_type)


def _infer_types(raw_df: DataFrame, fields: Mapping[str, Column]) -> dict[str, str]:
    def infer_type(field: Column) -> Column:
        candidates = (
            when(every(field.rlike(pattern)), t)
            for t, pattern in _TYPE_PATTERNS.items()
        )
        return coalesce(*candidates, lit("string"))

    if not fields:
        return {}
    return dict(
        zip(fields, raw_df.agg(*map(infer_type, fields.values())).first(), strict=True)
    )
