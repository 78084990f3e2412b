"""Filter out invalid rows and flag missing values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, isnotnull, isnull

from tillhouse.functions.predicates import all_of, any_null, is_true


def within_ranges(ranges: Mapping[str, tuple[float, float]]) -> Column:
    """Return whether every column is within its inclusive bounds."""
    return all_of(col(name).between(low, high) for name, (low, high) in ranges.items())


def all_positive(columns: Sequence[str]) -> Column:
    """Return whether every column is greater than zero and not NaN."""
    return all_of((col(name) > 0) & ~isnan(name) for name in columns)


def filter_ranges(
    frame: DataFrame, ranges: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Keep rows that satisfy :func:`within_ranges`; nulls fail the check."""
    return frame.where(within_ranges(ranges))


def filter_positive(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows whose ``columns`` satisfy :func:`all_positive`; nulls fail the check."""
    return frame.where(all_positive(columns))


def flag_missing(
    frame: DataFrame, column: str, flag: str, present: bool = False
) -> DataFrame:
    """Flag rows where ``column`` is null (non-null if ``present``). Apply before filling nulls."""
    return frame.withColumn(flag, isnotnull(column) if present else isnull(column))


def flag_incomplete(
    frame: DataFrame, condition: Column, required_columns: Sequence[str], flag: str
) -> DataFrame:
    """Flag rows that match ``condition`` and have a null in any of ``required_columns``."""
    return frame.withColumn(flag, is_true(condition) & any_null(required_columns))
