"""Allocate integer amounts proportionally so that the shares sum exactly to the total."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, row_number, when

_INTEGRAL_TYPE = "decimal(28,0)"


def apportion(
    frame: DataFrame, group_key: str, amount: Column, weight: Column, tiebreak: str
) -> DataFrame:
    """Add each row's ``share`` of its group's ``amount`` using the largest remainder method.

    Amounts and weights must be non-negative integers; all-zero weights are treated as equal. Ties
    on the remainder are broken by ascending ``tiebreak``, nulls last. Each group is sorted in a
    single task, so aggregate the input to one row per recipient first.
    """
    group_window = Window.partitionBy(group_key)
    weight = (
        when(F.max(weight).over(group_window) > 0, weight)
        .otherwise(1)
        .cast(_INTEGRAL_TYPE)
    )
    remainder_window = group_window.orderBy(
        desc("_remainder"), asc_nulls_last(tiebreak)
    )
    round_up = row_number().over(remainder_window) <= amount - F.sum("share").over(
        group_window
    )
    return (
        frame.withColumns({"_amount": amount.cast(_INTEGRAL_TYPE), "_weight": weight})
        .withColumn("_weights", F.sum("_weight").over(group_window))
        .withColumn("share", expr("(_amount * _weight) div _weights"))
        .withColumn("_remainder", expr("(_amount * _weight) % _weights"))
        .select(*frame.columns, (col("share") + round_up.cast("long")).alias("share"))
    )
