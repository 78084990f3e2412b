"""CSV ingestion: write valid records to a typed table and quarantine the rest.

Each entry point first writes the files in the ``csv_drops`` table to a landing directory, then
reads from there.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    when,
)

from tillhouse.functions.aggregates import sum_money
from tillhouse.functions.predicates import all_of
from tillhouse.plans.lake import Lake
from tillhouse.runtime.session import run_concurrently
from tillhouse.runtime.workspace import materialize, make_scratch_folder
from tillhouse.schemas import TABLE_SCHEMAS, REVIEW_TIMESTAMP_COLUMNS, TIMESTAMP_TYPE
from tillhouse.sources import drops
from tillhouse.sources.raw import RawSource

REVIEW_TYPES = TABLE_SCHEMAS["raw_reviews"] | dict.fromkeys(
    REVIEW_TIMESTAMP_COLUMNS, TIMESTAMP_TYPE
)
LINE_TYPES = TABLE_SCHEMAS["raw_order_items"] | {"shipping_limit_date": TIMESTAMP_TYPE}

_INTEGER_PATTERN = r"-?\d{1,18}"


def classify_records(
    files_df: DataFrame, schema: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Cast CSV records to ``schema`` and classify each one in a ``verdict`` column.

    The verdict is ``header``, ``overlong``, ``mistyped`` or ``accepted``. A value that cannot be
    cast marks the record as ``mistyped`` if ``strict``, and otherwise becomes null.
    """
    raw_columns = {name: f"_text_{name}" for name in schema}
    records_df = (
        drops.split_records(files_df)
        .withColumns(
            {raw: drops.get_field_by_name(name) for name, raw in raw_columns.items()}
        )
        .withColumns(
            {
                name: drops.try_cast_strict(col(raw_columns[name]), schema[name])
                for name in schema
            }
        )
    )
    verdict = when(col("record_no") == 0, "header").when(col("overlong"), "overlong")
    if strict:
        types_valid = all_of(
            isnull(raw) | isnotnull(name) for name, raw in raw_columns.items()
        )
        verdict = verdict.when(~types_valid, "mistyped")
    return (
        records_df.withColumn("verdict", verdict.otherwise("accepted"))
        .withColumn("record", expr("if(verdict = 'accepted', NULL, record)"))
        .select("file_id", "record_no", "verdict", "record", *schema)
    )


def accepted_records(classified_df: DataFrame) -> DataFrame:
    """Return the accepted records with ``file_id`` and their typed columns."""
    return classified_df.where("verdict = 'accepted'").drop(
        "record_no", "verdict", "record"
    )


def rejected_records(classified_df: DataFrame) -> DataFrame:
    """Return the raw rejected records with their file ID, record number and ``reason``."""
    rejected_df = classified_df.where("verdict IN ('overlong', 'mistyped')")
    return rejected_df.selectExpr("file_id", "record_no", "verdict AS reason", "record")


def ingest_folder(
    lake: Lake,
    landing_dir: str,
    name: str,
    schema: Mapping[str, str],
    strict: bool = False,
) -> DataFrame:
    """Ingest a directory into tables NAME and NAME_quarantine; return all classified records."""
    classified_df = materialize(
        classify_records(drops.read_files(lake.spark.read, landing_dir), schema, strict)
    )
    run_concurrently(
        lake.spark,
        lambda: lake.table(name).replace(accepted_records(classified_df)),
        lambda: lake.table(f"{name}_quarantine").replace(
            rejected_records(classified_df)
        ),
    )
    return classified_df


def ingest_reviews(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest review files and return the stored table. Invalid scores and timestamps are null."""
    lake = Lake(spark, lake_dir)
    ingest_folder(
        lake,
        _get_landing_dir(spark, data_dir, "reviews"),
        "dropped_reviews",
        REVIEW_TYPES,
    )
    return lake.read("dropped_reviews")


def ingest_order_items(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest order item files and return an ingestion summary for each file.

    Order items hold monetary amounts, so a type mismatch quarantines the record instead of
    setting the value to null.
    """
    landing_dir = _get_landing_dir(spark, data_dir, "order_items")
    lake = Lake(spark, lake_dir)
    classified_df = ingest_folder(
        lake, landing_dir, "dropped_order_items", LINE_TYPES, strict=True
    )
    return classified_df.groupBy("file_id").agg(
        expr("count_if(verdict != 'header') AS record_count"),
        expr("count_if(verdict = 'overlong') AS overlong"),
        expr("count_if(verdict = 'mistyped') AS mistyped"),
        expr("count_if(verdict = 'accepted') AS accepted"),
        sum_money(expr("if(verdict = 'accepted', price, NULL)")).alias(
            "accepted_price"
        ),
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every CSV source from all its values, without sampling.

    ``leading_zero_values`` counts codes that look like integers but would lose zeros if cast.
    """
    records_df = drops.split_records(
        drops.read_files(spark.read, _get_landing_dir(spark, data_dir))
    )
    # Keep headers and rejected records with null values, so every column appears in the output.
    is_data_row = expr("record_no > 0 AND NOT overlong")
    fields_df = records_df.select(
        "*", inline(arrays_zip("header", "fields")).alias("name", "field")
    )
    value = col("value")
    return (
        fields_df.where("name IS NOT NULL")
        .withColumn("value", when(is_data_row, drops.decode_field(col("field"))))
        .groupBy("source_name", col("name").alias("column_name"))
        .agg(
            expr("count(value) AS value_count"),
            count_if(~value.rlike(rf"\A{_INTEGER_PATTERN}\z")).alias("non_integers"),
            count_if(~value.rlike(rf"\A{_INTEGER_PATTERN}(?:\.\d+)?\z")).alias(
                "non_numbers"
            ),
            count_if(value.rlike(rf"\A(?=0\d){_INTEGER_PATTERN}\z")).alias(
                "leading_zero_values"
            ),
        )
        .selectExpr(
            "source_name",
            "column_name",
            """CASE WHEN value_count = 0 OR non_numbers > 0 THEN 'string'
                    WHEN non_integers > 0 THEN 'double'
                    ELSE 'bigint' END AS inferred_type""",
            "value_count",
            "non_numbers",
            "leading_zero_values",
        )
    )


def _get_landing_dir(
    spark: SparkSession, data_dir: str, source_name: str | None = None
) -> str:
    files_df = RawSource(spark, data_dir).read("csv_drops")
    if source_name is not None:
        files_df = files_df.where(col("source_name") == source_name)
    landing_dir = make_scratch_folder(spark)
    drops.land_files(files_df, landing_dir)
    return landing_dir
