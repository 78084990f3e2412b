"""Single-pass estimates for tables too large to profile exactly. Raw values are never shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from tillhouse.functions.columns import nan_as_null, quoted
from tillhouse.operators.quantiles import number_or_null

# 2**14 registers take at most 16 kB and give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# Quantile estimates have a relative rank error of at most 1/2500.
QUANTILE_ACCURACY = 2_500

# Frequency estimates have an error of at most 3.5/8192 of the total row count.
MAX_TRACKED_VALUES = 6_000


def distinct_sketch(name: str) -> Column:
    """Aggregate a column into a mergeable HyperLogLog sketch."""
    # Hash the values first, because the sketch supports few types and ignores empty strings.
    hashed = expr(f"nvl2({quoted(name)}, xxhash64({quoted(name)}), NULL)")
    return hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Return each ``column_name`` with its exact ``value_count`` and a ``distinct_estimate``."""
    summaries = (
        struct(
            lit(name).alias("column_name"),
            expr(f"count({quoted(name)}) AS value_count"),
            hll_sketch_estimate(distinct_sketch(name)).alias("distinct_estimate"),
        )
        for name in df.columns
    )
    return (
        nan_as_null(df)
        .agg(array(*summaries).alias("columns"))
        .select(inline("columns"))
    )


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return ``value_count`` and ``estimate`` for each ``column_name`` and ``percentile``."""
    fractions = lit([percentile / 100 for percentile in percentiles])
    summaries = (
        struct(
            lit(name).alias("column_name"),
            count(number_or_null(name)).alias("value_count"),
            percentile_approx(number_or_null(name), fractions, QUANTILE_ACCURACY).alias(
                "cuts"
            ),
        )
        for name in columns
    )
    return (
        df.agg(array(*summaries).alias("columns"))
        .select(inline("columns"))
        .select("*", posexplode(lit(list(percentiles))).alias("position", "percentile"))
        .selectExpr(
            "column_name", "percentile", "value_count", "cuts[position] AS estimate"
        )
    )


def estimate_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find the values estimated to make up at least ``min_share`` of a column's non-null values.

    Returns ``key_value``, its ``row_estimate`` and the column's exact ``value_count``.
    """
    k = min(int(2 / min_share), MAX_TRACKED_VALUES)
    return (
        df.where(f"{quoted(column)} IS NOT NULL")
        .selectExpr(
            "count(*) AS value_count",
            f"approx_top_k({quoted(column)}, {k}, {MAX_TRACKED_VALUES}) AS heaviest",
        )
        .selectExpr("inline(heaviest) AS (key_value, row_estimate)", "value_count")
        .where(col("row_estimate") >= min_share * col("value_count"))
    )
