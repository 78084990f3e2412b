"""Column expressions and DataFrame helpers shared by the text operators."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    expr,
    from_json,
    inline,
    lit,
    regexp_replace,
    sequence,
    split,
    transform,
    when,
)

from tillhouse.functions.columns import quoted

# Composite row key. Unlike ``doc_id`` alone, it distinguishes texts with duplicate or null ids.
ROW_KEY = ["doc_id", "text_hash"]


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace; null gives an empty array."""
    normalized = regexp_replace(coalesce(text, lit("")), r"[\t-\r]", " ")
    return array_remove(split(normalized, " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``; empty if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def constant_array(values: Iterable[float], digits: int) -> Column:
    """Build a constant array from a single JSON literal that is parsed once.

    Thousands of separate literals would overload the query planner.
    """
    as_json = json.dumps(
        [round(value, digits) for value in values], separators=(",", ":")
    )
    return from_json(lit(as_json), "array<double>")


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, replacing any with the same names.

    The generator prevents Spark from duplicating the expression in every downstream filter.
    """
    fields = inline(array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    other_columns = (
        quoted(name) for name in df.columns if name.lower() not in field_names
    )
    return df.select(*other_columns, fields)


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select the ``ROW_KEY`` columns and ``text`` for every row."""
    return docs_df.select("doc_id", F.hash("text").alias("text_hash"), "text")


def join_on_row_key(
    docs_df: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results_df``, which has one row per ``ROW_KEY``, back to its source documents."""
    result_columns = [name for name in results_df.columns if name not in ROW_KEY]
    left_df = docs_df.drop(*result_columns).alias("document")
    right_df = results_df.alias("finding")
    join_condition = expr(
        "document.doc_id <=> finding.doc_id AND hash(document.text) = finding.text_hash"
    )
    return left_df.join(right_df, join_condition, how).select(
        left_df["*"], *(f"finding.{name}" for name in result_columns)
    )


def filter_singleton_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the non-key columns of the rows whose key occurs exactly once.

    Partial aggregation reduces even a hot key to one row per task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(
            F.count("*").alias("occurrences"),
            *(F.max(name).alias(name) for name in value_columns),
        )
        .where("occurrences = 1")
        .select(*value_columns)
    )
