"""Collapse a log of observations into validity periods of constant value (gaps and islands)."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    zeroifnull,
)

from tillhouse.operators.ordering import (
    BLOCK_COLUMN,
    join_block_carryover,
    assign_range_blocks,
)


def build_validity_periods(
    df: DataFrame, key: str, value: str, time: str, tiebreak: str
) -> DataFrame:
    """Merge each key's consecutive observations with the same ``value``, using null-safe equality.

    Returns ``key``, ``period_no`` (from 1), ``value``, ``valid_from``, ``valid_to`` (null for the
    last period) and ``observations``. The input is range-partitioned into blocks, so a key with a
    very long history is spread across tasks.
    """
    blocks = assign_range_blocks(
        df.select(key, value, time, tiebreak), [key, time, tiebreak]
    )
    block_periods = join_block_carryover(
        _build_periods_within_blocks(blocks, key, value, time, tiebreak),
        _compute_block_carryover(blocks, key, value, time, tiebreak),
        [key],
    )
    period_no = (col("piece_no") + zeroifnull("periods_before")).cast("int")
    return block_periods.groupBy(key, period_no.alias("period_no"), value).agg(
        expr("min(starts) AS valid_from"),
        expr(f"max_by(coalesce(ends, next_block_starts), {BLOCK_COLUMN}) AS valid_to"),
        expr("sum(observations) AS observations"),
    )


def _build_periods_within_blocks(
    blocks: DataFrame, key: str, value: str, time: str, tiebreak: str
) -> DataFrame:
    segment_window = Window.partitionBy(BLOCK_COLUMN, key)
    time_window = segment_window.orderBy(time, tiebreak)
    is_new_period = ~_continues_previous_period(value, value, time_window)
    return (
        blocks.withColumn("changed", is_new_period.cast("int"))
        .withColumn("piece_no", F.sum("changed").over(time_window))
        .groupBy(BLOCK_COLUMN, key, "piece_no", value)
        .agg(F.min(time).alias("starts"), expr("count(*) AS observations"))
        .withColumn("ends", lead("starts").over(segment_window.orderBy("piece_no")))
    )


def _compute_block_carryover(
    blocks: DataFrame, key: str, value: str, time: str, tiebreak: str
) -> DataFrame:
    """Compute the period offset and next-block start time for each block's first and last key."""
    key_struct = struct(key)
    boundary_keys = blocks.groupBy(BLOCK_COLUMN).agg(
        array(F.min(key_struct), F.max(key_struct)).alias("borders")
    )
    boundary_rows = join_block_carryover(blocks, boundary_keys, []).where(
        array_contains("borders", key_struct)
    )
    segments = (
        _build_periods_within_blocks(boundary_rows, key, value, time, tiebreak)
        .groupBy(BLOCK_COLUMN, key)
        .agg(
            min_by(value, "piece_no").alias("first_value"),
            max_by(value, "piece_no").alias("last_value"),
            expr("min(starts) AS starts"),
            expr("count(*) AS pieces"),
        )
    )
    window = Window.partitionBy(key).orderBy(BLOCK_COLUMN)
    is_continuation = _continues_previous_period(
        "last_value", "first_value", window
    ).cast("int")
    return segments.withColumn("new_periods", col("pieces") - is_continuation).select(
        BLOCK_COLUMN,
        key,
        (F.sum("new_periods").over(window) - col("pieces")).alias("periods_before"),
        lead("starts").over(window).alias("next_block_starts"),
    )


def _continues_previous_period(
    previous: str, current: str, window: WindowSpec
) -> Column:
    return (row_number().over(window) > 1) & lag(previous).over(window).eqNullSafe(
        col(current)
    )
