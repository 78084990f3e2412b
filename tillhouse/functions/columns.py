"""Helpers for column arguments and null handling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a Column given either a Column or its name, as Spark's built-in functions accept."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def encode_row_key(columns: Sequence[str]) -> Column:
    """Encode the columns as a null-safe, collision-free string key that is never null."""
    cast_exprs = (f"string({quoted(name)})" for name in columns)
    parts = (
        f"coalesce(concat({expr}, ':', octet_length({expr}), ';'), '-')"
        for expr in cast_exprs
    )
    return F.expr(f"concat({', '.join(parts)})")


def get_float_columns(df: DataFrame) -> list[str]:
    """Return the names of the float and double columns, which can hold NaN."""
    return [name for name, data_type in df.dtypes if data_type in ("float", "double")]


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, because Spark treats NaN as greater than every other number."""
    columns = get_float_columns(df)
    if not columns:
        return df
    return df.withColumns(
        {name: F.expr(f"nanvl({quoted(name)}, NULL)") for name in columns}
    )
