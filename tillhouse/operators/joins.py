"""Joins for dimensional models. Null join keys never match."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, size, xxhash64

from tillhouse.functions.aggregates import total
from tillhouse.functions.columns import quoted
from tillhouse.functions.ids import pack_ids
from tillhouse.functions.predicates import all_of
from tillhouse.operators.skew import (
    PARQUET_COMPRESSION_RATIO,
    HotKeySampler,
    skew_aware_join,
    find_hot_keys,
)
from tillhouse.runtime.sizes import is_broadcastable


def enrich(
    rows: DataFrame,
    dimension: DataFrame,
    on: str,
    columns: Sequence[str] | None = None,
    *,
    right_on: str | None = None,
    how: str = "left",
    keys_like: DataFrame | HotKeySampler | None = None,
) -> DataFrame:
    """Append ``columns`` (default: all) from a dimension with one row per key.

    :param right_on: the dimension's join key, if named differently. Both keys are then kept.
    :param how: ``left`` keeps unmatched rows with nulls, ``inner`` drops them.
    :param keys_like: see :func:`skew_aware_join`.
    """
    if columns is None:
        columns = [name for name in dimension.columns if name != on]
    join_key = f"{quoted(right_on or on)} AS {quoted(on)}"
    lookup = dimension.selectExpr(join_key, *map(quoted, columns))
    joined = skew_aware_join(rows, lookup, [on], how, keys_like)
    return joined.selectExpr(*map(quoted, [*rows.columns, *columns]))


class DistinctCount(NamedTuple):
    """A distinct count of a column, for use as an aggregate in :func:`attach_rollup`."""

    column: str


def attach_rollup(
    parent: DataFrame,
    child: DataFrame,
    on: str,
    aggregates: Mapping[str, Column | DistinctCount],
) -> DataFrame:
    """Append aggregates over each parent's child rows; all are null if it has no children.

    Child rows are aggregated to the parent's grain before the join, which avoids fan-out and
    spreads a large parent's aggregation across tasks. Distinct values are collected as sets in the
    same shuffle. Only hot keys need a second shuffle to distribute their distinct counts.
    """

    def build_rollup(
        df: DataFrame, count_distinct: Callable[[str], Column]
    ) -> DataFrame:
        return df.groupBy(on).agg(
            *(
                (count_distinct(*agg) if isinstance(agg, DistinctCount) else agg).alias(
                    name
                )
                for name, agg in aggregates.items()
            )
        )

    has_distinct_count = any(
        isinstance(agg, DistinctCount) for agg in aggregates.values()
    )
    needs_skew_check = has_distinct_count and not is_broadcastable(
        child, PARQUET_COMPRESSION_RATIO
    )
    hot_keys = find_hot_keys(child, [on]) if needs_skew_check else []
    is_hot = xxhash64(on).isin(hot_keys)
    rollup = build_rollup(
        child.where(~is_hot), lambda c: size(collect_set(c)).cast("long")
    )
    if hot_keys:
        rollup = rollup.union(build_rollup(child.where(is_hot), F.count_distinct))
    return parent.join(rollup, on, "left").selectExpr(
        *map(quoted, [*parent.columns, *aggregates])
    )


def find_orphans(
    child: DataFrame, parent: DataFrame, on: str, right_on: str | None = None
) -> DataFrame:
    """Return the child rows whose foreign key is null or missing from the parent."""
    parent_keys = parent.select(col(right_on or on).alias(on)).distinct()
    return skew_aware_join(child, parent_keys, [on], "left_anti").selectExpr(
        *map(quoted, child.columns)
    )


def count_orphans_by_key(
    child: DataFrame, parent: DataFrame, on: str, right_on: str | None = None
) -> DataFrame:
    """Return each child ``key_value`` missing from the parent, with its count of ``child_rows``."""
    key_counts = child.groupBy(col(on).alias("key_value")).agg(
        expr("count(*) AS child_rows")
    )
    parent_keys = parent.select(col(right_on or on).alias("key_value"))
    return key_counts.join(parent_keys, "key_value", "left_anti")


def count_orphans_by_reference(
    child: DataFrame, references: Sequence[tuple[str, DataFrame]]
) -> DataFrame:
    """Return one row with the orphan count of each reference, scanning the child once.

    A reference pairs a foreign key column of the child with a single-column DataFrame of parent
    keys. Orphans are defined as in :func:`find_orphans`.
    """
    keys = [f"key_{index}" for index in range(len(references))]
    columns, parents = zip(*references, strict=True)
    key_counts = (
        child.select(*map(quoted, columns))
        .toDF(*keys)
        .transform(pack_ids, keys)
        .groupingSets([[key] for key in keys], *keys)
        .agg(
            *(
                expr(f"if(grouping({key}) = 0, count(*), 0) AS rows_of_{key}")
                for key in keys
            )
        )
    )
    # Rows on both sides populate only one key column, so they match only within their reference.
    parent_keys = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (
            parent.toDF(f"known_{key}").dropna()
            for key, parent in zip(keys, parents, strict=True)
        ),
    )
    parent_keys = pack_ids(parent_keys, parent_keys.columns)
    keys_match = all_of(expr(f"{key} <=> known_{key}") for key in keys)
    return key_counts.join(parent_keys, keys_match, "left_anti").agg(
        *(total(f"rows_of_{key}") for key in keys)
    )


def join_audit(
    left: DataFrame, right: DataFrame, on: str, right_on: str | None = None
) -> DataFrame:
    """Return one row with a left join's ``rows_before``, ``rows_after`` and ``unmatched_rows``.

    Only per-key counts are joined, so this is cheap even when the actual join would fan out.
    """
    left_counts = left.groupBy(col(on).alias("key")).agg(expr("count(*) AS own_rows"))
    right_counts = right.groupBy(col(right_on or on).alias("key")).agg(
        expr("count(*) AS partners")
    )
    return left_counts.join(right_counts, "key", "left").selectExpr(
        "coalesce(sum(own_rows), 0) AS rows_before",
        "coalesce(sum(own_rows * coalesce(partners, 1)), 0) AS rows_after",
        "coalesce(sum(own_rows) FILTER (WHERE partners IS NULL), 0) AS unmatched_rows",
    )
