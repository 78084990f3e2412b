"""Duplicate detection and deduplication by row or key.

These operators use aggregations rather than window functions: map-side partial aggregation means
that a key with billions of rows is never shuffled in full to a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_list, desc, expr, lit

from tillhouse.functions.columns import encode_row_key, quoted
from tillhouse.operators.skew import MAX_HOT_KEYS
from tillhouse.runtime.sizes import is_broadcastable

HOT_DUPLICATE_THRESHOLD = 2_000


def drop_exact_duplicates(frame: DataFrame, ordinal: str | None = None) -> DataFrame:
    """Drop duplicate rows. ``ordinal`` is excluded from the comparison and its minimum is kept."""
    if ordinal is None:
        return frame.distinct()
    data_columns = [quoted(name) for name in frame.columns if name != ordinal]
    deduplicated = frame.groupBy(*data_columns).agg(F.min(ordinal).alias(ordinal))
    return deduplicated.selectExpr(*map(quoted, frame.columns))


def flag_repeated(frame: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """Flag every row with a duplicate key, including the first occurrence. Nulls compare equal.

    If the flag column is unused, Spark prunes its computation from the query plan.
    """
    keyed = frame.withColumn("_key", encode_row_key(keys))
    duplicate_keys = (
        keyed.groupBy("_key").agg(expr("count(*) AS _copies")).where("_copies > 1")
    )
    is_hot_key = lit(False)
    if not is_broadcastable(frame):
        hot_keys = duplicate_keys.where(f"_copies >= {HOT_DUPLICATE_THRESHOLD}")
        top_hot_keys = hot_keys.orderBy(desc("_copies"), "_key").limit(MAX_HOT_KEYS)
        is_hot_key = array_contains(
            top_hot_keys.agg(collect_list("_key")).scalar(), col("_key")
        )
    # Hot keys are known duplicates and need no lookup, so replace their join key to avoid skew.
    return (
        keyed.withColumn("_hot", is_hot_key)
        .withColumn("_key", expr("if(_hot, string(spark_partition_id()), _key)"))
        .join(duplicate_keys, "_key", "left")
        .withColumn(flag, expr("_hot <=> true OR _copies IS NOT NULL"))
        .drop("_key", "_hot", "_copies")
    )


def latest_row(order_by: Sequence[str], columns: Sequence[str]) -> Column:
    """Aggregate to a struct of the row with the greatest ``order_by`` values; nulls rank highest.

    The struct contains ``order_by`` and ``columns``. The latter break any remaining ties, making
    the result deterministic.
    """
    sort_keys = [f"{quoted(name)} IS NULL, {quoted(name)}" for name in order_by]
    payload = [quoted(name) for name in columns if name not in order_by]
    return expr(f"max(struct({', '.join(sort_keys + payload)}))")


def keep_latest(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the :func:`latest_row` for each key. In a streaming query, that row is the key's state."""
    value_columns = [name for name in frame.columns if name not in keys]
    latest = frame.groupBy(*keys).agg(
        latest_row(order_by, value_columns).alias("_latest")
    )
    return latest.selectExpr(
        *(
            quoted(name) if name in keys else f"_latest.{quoted(name)}"
            for name in frame.columns
        )
    )
