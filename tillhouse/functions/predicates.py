"""Predicates for flags and checks, which must evaluate to true or false even on null input."""

import operator
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, isnull, lit

from tillhouse.functions.columns import ColumnOrName, as_column, quoted


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return condition.eqNullSafe(True)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_null(columns: Iterable[str]) -> Column:
    """Return whether any of the given columns is null."""
    return expr(" OR ".join(f"{quoted(name)} IS NULL" for name in columns) or "false")


def isin_null_safe(column: ColumnOrName, values: Collection[object]) -> Column:
    """Test membership. Unlike ``isin``, null gives true if ``values`` has None, otherwise false."""
    is_member = as_column(column).isin([value for value in values if value is not None])
    return coalesce(is_member, lit(False)) | (isnull(column) & lit(None in values))


def precedes(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return whether ``first`` is strictly before ``second``, or false if either is null."""
    return is_true(as_column(first) < as_column(second))
