"""Deterministic, exact-size samples that depend only on the seed and the input rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright, struct, xxhash64

from tillhouse.runtime.workspace import materialize

# Each stratum's hash range is split into 2**14 buckets, and at most one of them needs sorting.
SLICE_BITS = 14


def stratified_sample(
    df: DataFrame,
    stratum: str,
    key: str,
    one_in: int,
    seed: int = 0,
    slice_bits: int = SLICE_BITS,
) -> DataFrame:
    """Sample ``ceil(n / one_in)`` rows from each stratum of size ``n``. Null is its own stratum.

    The rows with the lowest seeded hash of their unique ``key`` are selected. The result adds
    ``stratum_size`` and the sampling ``weight``, the number of rows each sampled row represents.
    """
    hashed = df.withColumn("_ticket", xxhash64(lit(seed), key)).withColumns(
        {"_stratum": struct(stratum), "_slice": shiftright("_ticket", 64 - slice_bits)}
    )
    bucket_key = ["_slice", "_stratum"]
    window = Window.partitionBy("_stratum")
    selected_buckets = materialize(
        hashed.groupBy(*bucket_key)
        .agg(expr("count(*) AS _rows"))
        .withColumn("stratum_size", F.sum("_rows").over(window))
        .withColumn("_quota", expr(f"(stratum_size + {one_in - 1}) DIV {one_in}"))
        .withColumn(
            "_before", F.sum("_rows").over(window.orderBy("_slice")) - col("_rows")
        )
        .where("_before < _quota")
    )
    full_bucket_rows = hashed.join(
        selected_buckets.where("_before + _rows <= _quota"), bucket_key
    )
    row_number = F.row_number().over(
        Window.partitionBy(*bucket_key).orderBy("_ticket", key)
    )
    partial_bucket_rows = (
        hashed.join(selected_buckets.where("_before + _rows > _quota"), bucket_key)
        .withColumn("_place", row_number)
        .where("_before + _place <= _quota")
        .drop("_place")
    )
    return full_bucket_rows.unionByName(partial_bucket_rows).select(
        *df.columns, "stratum_size", expr("stratum_size / _quota AS weight")
    )
