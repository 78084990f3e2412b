"""Deterministic aggregates that do not depend on row order or partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_set,
    count_if,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.schemas import MONEY_TOTAL_TYPE


def total(column: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return coalesce(F.sum(column), lit(0))


def sum_money(column: ColumnOrName) -> Column:
    """Return an exact monetary :func:`total` whose type stays the same when re-aggregated."""
    return total(column).cast(MONEY_TOTAL_TYPE)


def first_non_null(column: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Return the non-null value with the lowest ``order_by``, or null if there is none."""
    value = as_column(column)
    return min_by(value, when(value.isNotNull(), as_column(order_by)))


def most_frequent(column: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the value with the highest ``count``, breaking ties by the smallest value."""
    return min_by(column, struct(-as_column(count), column))


def concat_distinct(column: ColumnOrName, separator: str = ", ") -> Column:
    """Concatenate the sorted distinct non-null values. Intended for low-cardinality columns."""
    return array_join(sort_array(collect_set(column)).cast("array<string>"), separator)


def holds_for_all(condition: Column) -> Column:
    """Return true unless the condition is false for a row. Unlike ``bool_and``, true if empty."""
    return count_if(~condition) == 0


def holds_for_any(condition: Column) -> Column:
    """Return whether any row satisfies the condition. Unlike ``bool_or``, false if empty."""
    return count_if(condition) > 0
