"""Test helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillhouse.equivalent_sql import equivalent_sql
from tillhouse.schemas import TABLE_SCHEMAS, MONEY_TYPE, TIMESTAMP_TYPE

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    MONEY_TYPE: pa.decimal128(18, 2),
    TIMESTAMP_TYPE: pa.timestamp("us"),
}

# Force large-data query plans on small inputs by disabling auto-broadcast and partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def write_rows(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write rows of a raw table to a single Parquet file."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table].items()}
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all raw tables to a directory. Omitted tables are written with no rows."""
    for name in TABLE_SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def run_sql(data_dir: str, query: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the Parquet tables in a directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.execute(query)


def fetch_sql_rows(data_dir: str, query_name: str) -> list[dict]:
    """Run the named reference query and return its rows as dicts."""
    result = run_sql(data_dir, equivalent_sql(query_name))
    column_names = [column[0] for column in result.description]
    return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    expected = run_sql(data_dir, query)
    assert df.columns == [column[0] for column in expected.description]
    assert_rows(df, expected.fetchall())


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order. Doubles use a relative tolerance of 1e-9."""
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def collect_column(df: DataFrame, expression) -> list:
    """Collect the values of a column expression, preserving row order."""
    return [row[0] for row in df.select(expression).collect()]


def inject_failure(df: DataFrame) -> DataFrame:
    """Add a filter that raises an error partway through evaluating the DataFrame."""
    return df.where("if(pmod(hash(*), 10) = 0, raise_error('planted'), true)")


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-10)
    return ours == theirs
