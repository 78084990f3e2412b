"""Ranks, running totals and other order-dependent operations.

A window sorts each of its partitions in a single task. Groups of unbounded size are instead
range-partitioned into blocks, which are processed in parallel and then combined.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    spark_partition_id,
    zeroifnull,
)

from tillhouse.functions.columns import ColumnOrName
from tillhouse.functions.predicates import all_of
from tillhouse.operators.joins import enrich
from tillhouse.runtime.workspace import materialize

BLOCK_COLUMN = "_block"


def top_k(
    df: DataFrame, by: str, k: int, tiebreak: str, rank: str = "rank"
) -> DataFrame:
    """Return the ``k`` rows with the largest ``by``, ranked from 1, without a full sort."""
    order = [desc_nulls_last(by), asc_nulls_last(tiebreak)]
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int, rank: str
) -> DataFrame:
    """Return the first ``k`` rows per group. Spark applies a per-task limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, row_number).where(col(rank) <= k)


def trim_edges(
    series: DataFrame, order_by: str, head: int = 1, tail: int = 2
) -> DataFrame:
    """Drop the first ``head`` and last ``tail`` rows of a series, by position.

    The series is sorted in one task, so it should be an aggregate such as one row per month.
    """
    window = Window.orderBy(order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(window)
    is_interior = (row_number > head) & (
        row_number <= count("*").over(full_window) - tail
    )
    return series.withColumn("_inner", is_interior).where("_inner").drop("_inner")


def assign_range_blocks(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition by ``order`` into blocks of similar size, numbered in ``BLOCK_COLUMN``.

    The result is materialized because the range boundaries are sampled and must stay the same
    across uses.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(BLOCK_COLUMN, spark_partition_id())
    )


def join_block_carryover(
    blocks: DataFrame, carryover: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join the state carried across block boundaries, on ``BLOCK_COLUMN`` and ``keys``.

    At most two groups cross a block's boundaries, so ``carryover`` is small enough to broadcast.
    """
    aliases = {name: f"_carried_{name}" for name in (BLOCK_COLUMN, *keys)}
    keys_match = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    )
    joined = blocks.join(
        broadcast(carryover.withColumnsRenamed(aliases)), keys_match, "left"
    )
    return joined.drop(*aliases.values())


def add_running_totals(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    amounts: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add running totals of ``amounts``, either globally or per ``keys``.

    ``amounts`` must be non-null and ``order`` must have no ties. The running total of the
    constant 1 is the row number.
    """
    blocks = assign_range_blocks(df.withColumns(dict(amounts)), [*keys, *order])
    return _compute_block_running_totals(blocks, order, list(amounts), keys)


def rank_descending(df: DataFrame, by: str, tiebreak: str, rank: str) -> DataFrame:
    """Rank rows as 1 plus the number of rows with a greater ``by``, which must be non-null.

    ``tiebreak`` uniquely identifies rows. It is only used to spread a skewed value across tasks.
    """
    order = [desc(by), tiebreak]
    blocks = assign_range_blocks(df.withColumn(rank, lit(1)), order)
    numbered = _compute_block_running_totals(blocks, order, [rank], keys=())
    min_ranks = numbered.groupBy(by).agg(F.min(rank).alias(rank))
    return enrich(blocks.drop(BLOCK_COLUMN, rank), min_ranks, by)


def _compute_block_running_totals(
    blocks: DataFrame,
    order: Sequence[ColumnOrName],
    amounts: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    offsets = {name: f"_before_{name}" for name in amounts}
    prior_blocks = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        blocks.groupBy(BLOCK_COLUMN, *keys)
        .agg(
            *(
                F.sum(F.sum(name)).over(prior_blocks).alias(offsets[name])
                for name in amounts
            )
        )
        .dropna(subset=list(offsets.values()))
    )
    window = (
        Window.partitionBy(BLOCK_COLUMN, *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.sum(name).over(window) + zeroifnull(offsets[name]) for name in amounts
    }
    with_totals = join_block_carryover(blocks, carryover, keys).withColumns(totals)
    return with_totals.drop(BLOCK_COLUMN, *offsets.values())
