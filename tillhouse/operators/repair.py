"""Impute missing values and correct invalid ones."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.functions.predicates import is_true
from tillhouse.operators.quantiles import compute_exact_medians, number_or_null


def fill_constant(frame: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls with a constant per column. Unlike ``fillna``, a float widens an integer column."""
    return frame.withColumns(
        {name: coalesce(name, lit(value)) for name, value in values.items()}
    )


def fill_from(frame: DataFrame, column: str, fallback: str) -> DataFrame:
    """Fill nulls in ``column`` from the ``fallback`` column."""
    return frame.withColumn(column, coalesce(column, fallback))


def impute_median(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill null and NaN with the column's exact median. A column with no values stays null.

    The medians are computed eagerly and added to the query plan as literals.
    """
    numeric_df = frame.withColumns({name: number_or_null(name) for name in columns})
    return fill_constant(numeric_df, compute_exact_medians(frame, columns))


def map_values(frame: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace exact matches without chaining replacements. Unmapped values are unchanged."""
    return frame.replace(dict(mapping), subset=[column])


def correct_where(
    frame: DataFrame, when: Column, column: str, value: object, flag: str | None = None
) -> DataFrame:
    """Set ``column`` to ``value`` where ``when`` is true; ``flag`` marks the updated rows."""
    needs_correction = is_true(when)
    updates = {column: F.when(needs_correction, value).otherwise(col(column))}
    if flag is not None:
        updates[flag] = needs_correction
    return frame.withColumns(updates)
