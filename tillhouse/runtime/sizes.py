"""DataFrame size estimates and the session's broadcast and partition size limits."""

from pyspark.sql import DataFrame, SparkSession


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's size from plan statistics. Join sizes are greatly overestimated."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame, safety_factor: int = 1) -> bool:
    """Return whether the estimated size times ``safety_factor`` fits the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return safety_factor * estimate_size_bytes(df) <= threshold


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum input partition size in bytes for splittable files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
