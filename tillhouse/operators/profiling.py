"""Data profiling: missing values, duplicates, cardinality and anomalies."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count_if, desc, expr, lit, xxhash64

from tillhouse.functions.columns import ColumnOrName, as_column, nan_as_null, quoted
from tillhouse.operators.stacking import union_all
from tillhouse.runtime.literals import literal_frame
from tillhouse.runtime.sizes import is_broadcastable
from tillhouse.runtime.workspace import materialize


def count_table_rows(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of every table, computed in a single job."""
    zeros = literal_frame(
        spark, [(name, 0) for name in tables], "table_name string, ones bigint"
    )
    ones = (
        df.select(lit(name), lit(1)).toDF(*zeros.columns) for name, df in tables.items()
    )
    return (
        union_all([zeros, *ones])
        .groupBy("table_name")
        .agg(expr("sum(ones) AS row_count"))
    )


def profile(frame: DataFrame) -> DataFrame:
    """Return one row per column with its data type and null and non-null counts, in one pass.

    NaN counts as null. An empty table yields zero counts.
    """
    counts = ", ".join(f"count({quoted(name)})" for name in frame.columns)
    names, types = (lit(list(values)) for values in zip(*frame.dtypes, strict=True))
    return (
        nan_as_null(frame)
        .selectExpr("count(*) AS row_count", f"array({counts}) AS non_null_count")
        .withColumns({"column_name": names, "data_type": types})
        .selectExpr(
            "row_count", "inline(arrays_zip(column_name, data_type, non_null_count))"
        )
        .selectExpr(
            "column_name",
            "data_type",
            "row_count",
            "non_null_count",
            "row_count - non_null_count AS null_count",
        )
    )


def profile_table(frame: DataFrame, rare_repeats: bool = False) -> DataFrame:
    """Return one row of counts: ``rows``, a struct of ``nulls`` per column, and ``repeated_rows``.

    Requires one scan and a full shuffle. For ``rare_repeats``, see :func:`duplicate_count`.
    """
    names = map(quoted, frame.columns)
    if rare_repeats and not is_broadcastable(frame):
        null_exprs = ", ".join(f"count_if({name} IS NULL) AS {name}" for name in names)
        counts = nan_as_null(frame).selectExpr(
            "count(*) AS rows", f"struct({null_exprs}) AS nulls"
        )
        return counts.crossJoin(
            duplicate_count(frame, rare_repeats=True).toDF("repeated_rows")
        )
    null_exprs = ", ".join(
        f"coalesce(sum(nvl2({name}, 0, _copies)), 0) AS {name}" for name in names
    )
    return _copies(frame, frame.columns).selectExpr(
        "coalesce(sum(_copies), 0) AS rows",
        f"struct({null_exprs}) AS nulls",
        "coalesce(sum(_copies - 1), 0) AS repeated_rows",
    )


def duplicate_count(
    frame: DataFrame, keys: Sequence[str] | None = None, rare_repeats: bool = False
) -> DataFrame:
    """Return one row with ``surplus_rows``: total rows minus distinct rows or distinct ``keys``.

    Missing values (null and NaN) compare as equal.

    :param rare_repeats: shuffle row hashes first, then only the rows with a duplicate hash. This
        needs a second scan but far less disk. The count is exact either way.
    """
    candidates = nan_as_null(
        frame.select(*map(quoted, dict.fromkeys(keys or frame.columns)))
    )
    if rare_repeats and not is_broadcastable(frame):
        candidates = _find_duplicate_candidates(candidates)
    counts = _copies(candidates, candidates.columns)
    return counts.selectExpr("coalesce(sum(_copies - 1), 0) AS surplus_rows")


def summarize_duplicates(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary that separates exact duplicates from key conflicts.

    It contains ``row_count``, the :func:`duplicate_count` of full rows (``surplus_rows``) and of
    keys (``surplus_keys``), and the number of keys whose rows differ (``conflicting_keys``).
    """
    key_counts = (
        _copies(frame, frame.columns)
        .groupBy(*keys)
        .agg(expr("sum(_copies) AS _copies"), expr("count(*) AS _versions"))
    )
    return key_counts.selectExpr(
        "coalesce(sum(_copies), 0) AS row_count",
        "coalesce(sum(_copies - _versions), 0) AS surplus_rows",
        "coalesce(sum(_copies - 1), 0) AS surplus_keys",
        "count_if(_versions > 1) AS conflicting_keys",
    )


def cardinality(frame: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row with the exact distinct count of each column, excluding null and NaN."""
    names = map(quoted, columns or frame.columns)
    return nan_as_null(frame).selectExpr(
        *(f"count(DISTINCT {name}) AS {name}" for name in names)
    )


def distinct_values(frame: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return nan_as_null(frame.select(column)).distinct()


def frequencies(frame: DataFrame, column: ColumnOrName) -> DataFrame:
    """Return each ``value`` of a column, including null, with its ``row_count``."""
    return frame.groupBy(as_column(column).alias("value")).agg(
        expr("count(*) AS row_count")
    )


def value_counts(frame: DataFrame, column: ColumnOrName) -> DataFrame:
    """Return the :func:`frequencies` of the non-null values, most frequent first."""
    return frequencies(frame, column).dropna().orderBy(desc("row_count"), "value")


def count_where(frame: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return one row with the number of rows matching each condition, in one pass."""
    return frame.agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )


def _find_duplicate_candidates(frame: DataFrame) -> DataFrame:
    """Return rows with a duplicate hash, or all rows if those hashes are too many to broadcast."""
    row_hash = xxhash64(*map(quoted, frame.columns))
    hash_counts = frame.groupBy(row_hash.alias("_shared_hash")).count()
    duplicate_hashes = materialize(hash_counts.where("count > 1").drop("count"))
    if not is_broadcastable(duplicate_hashes):
        return frame
    return frame.join(
        broadcast(duplicate_hashes), row_hash == col("_shared_hash"), "left_semi"
    )


def _copies(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        nan_as_null(frame)
        .groupBy(*map(quoted, columns))
        .agg(expr("count(*) AS _copies"))
    )
