"""Readers for the tables in a corpus directory: ``documents``, ``labels`` and ``pages``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.ratings import labels_to_ratings
from tillhouse.operators.skew import repartition_across_cores
from tillhouse.runtime.sizes import get_max_partition_bytes, estimate_size_bytes


def read_texts(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table with one text per row; repartition across cores if it fits in one partition."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    return (
        repartition_across_cores(df)
        if estimate_size_bytes(df) <= get_max_partition_bytes(spark)
        else df
    )


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating of each labelled document."""
    return labels_to_ratings(spark.read.parquet(f"{data_dir}/labels.parquet"))
