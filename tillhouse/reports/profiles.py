"""Data profiling for raw tables: row counts, missing values, duplicates, domains and formats."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, desc, expr, length, row_number

from tillhouse.functions.aggregates import holds_for_all, holds_for_any
from tillhouse.functions.text import ZIP_WIDTH, is_lower
from tillhouse.operators import sketches
from tillhouse.operators.profiling import (
    cardinality,
    summarize_duplicates,
    frequencies,
    profile,
)
from tillhouse.operators.stacking import union_with_label, union_all
from tillhouse.schemas import BUSINESS_KEYS, LINE_NO_COLUMN, PRODUCT_MEASURE_COLUMNS
from tillhouse.sources.raw import RawSource

# Raw tables with address columns, mapped to their column name prefix.
ADDRESS_COLUMN_PREFIXES = {
    "raw_customers": "customer",
    "raw_sellers": "seller",
    "raw_geolocation": "geolocation",
}

# Categorical columns expected to have low cardinality, mapped to their raw table.
CODE_COLUMNS = {
    "customer_state": "raw_customers",
    "seller_state": "raw_sellers",
    "geolocation_state": "raw_geolocation",
    "order_status": "raw_orders",
    "payment_type": "raw_payments",
    "product_category_name": "raw_products",
}

NUMERIC_COLUMNS = {
    "raw_products": PRODUCT_MEASURE_COLUMNS,
    "raw_order_items": ("price", "freight_value"),
    "raw_payments": ("payment_value",),
    "raw_geolocation": ("geolocation_lat", "geolocation_lng"),
}
PERCENTILES = (1, 25, 50, 75, 99)

# Join and grouping keys that may be heavily skewed.
SKEW_PRONE_COLUMNS = {
    "geolocation_zip_code_prefix": "raw_geolocation",
    "seller_id": "raw_order_items",
    "product_id": "raw_order_items",
    "customer_unique_id": "raw_customers",
}
HOT_KEY_MIN_SHARE = 0.0035


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, row count and missing value count of every raw table column."""
    tables = RawSource(spark, data_dir).contents()
    return union_with_label(
        {name: profile(df) for name, df in tables.items()}, "table_name"
    )


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, duplicate business keys and keys with conflicting rows per raw table."""
    tables = RawSource(spark, data_dir).contents()
    summaries = {
        name: summarize_duplicates(df, BUSINESS_KEYS[name])
        for name, df in tables.items()
    }
    return union_with_label(summaries, "table_name")


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's exact distinct count and whether it is a unique key."""

    def count_distinct_values(df: DataFrame) -> DataFrame:
        row_count = df.selectExpr("count(*)").scalar()
        counts = cardinality(df).unpivot(
            [], df.columns, "column_name", "distinct_count"
        )
        return counts.withColumn("is_key", col("distinct_count") == row_count)

    tables = RawSource(spark, data_dir).contents()
    return union_with_label(
        {name: count_distinct_values(df) for name, df in tables.items()}, "table_name"
    )


def profile_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each raw value in the categorical columns, including nulls."""
    source = RawSource(spark, data_dir)
    counts = {
        column: frequencies(source.read(table), column)
        for column, table in CODE_COLUMNS.items()
    }
    return union_with_label(counts, "column_name").withColumnRenamed(
        "value", "column_value"
    )


def zip_length_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zip codes by length before and after padding, ranked by descending frequency."""
    source = RawSource(spark, data_dir)
    length_counts = {
        table: frequencies(
            source.read(table), length(f"{prefix}_zip_code_prefix")
        ).dropna()
        for table, prefix in ADDRESS_COLUMN_PREFIXES.items()
    }
    stages_expr = f"stack(2, 'raw', value, 'padded', greatest(value, {ZIP_WIDTH}))"
    rank_window = Window.partitionBy("table_name", "stage").orderBy(
        desc("row_count"), "zip_length"
    )
    return (
        union_with_label(length_counts, "table_name")
        .selectExpr("table_name", f"{stages_expr} AS (stage, zip_length)", "row_count")
        .groupBy("table_name", "stage", "zip_length")
        .agg(expr("sum(row_count) AS row_count"))
        .withColumn("frequency_rank", row_number().over(rank_window))
    )


def city_case_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each raw table's city names are lowercase and need no case normalization."""
    source = RawSource(spark, data_dir)

    def audit_case(table: str, city_column: str) -> DataFrame:
        is_lowercase = is_lower(city_column)
        return source.read(table).agg(
            count(city_column).alias("city_rows"),
            count_if(is_lowercase).alias("lower_rows"),
            holds_for_all(is_lowercase).alias("all_lower"),
            holds_for_any(is_lowercase).alias("any_lower"),
        )

    audits = {
        table: audit_case(table, f"{prefix}_city")
        for table, prefix in ADDRESS_COLUMN_PREFIXES.items()
    }
    return union_with_label(audits, "table_name")


def preview_first_rows(
    spark: SparkSession, data_dir: str, num_rows: int = 5
) -> DataFrame:
    """Return the first geolocation rows in source file order, regardless of partitioning."""
    return (
        RawSource(spark, data_dir)
        .read("raw_geolocation")
        .orderBy(LINE_NO_COLUMN)
        .limit(num_rows)
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count to within a few percent."""
    tables = RawSource(spark, data_dir).contents()
    estimates = {name: sketches.estimate_cardinality(df) for name, df in tables.items()}
    return union_with_label(estimates, "table_name")


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of product measures, amounts and coordinates to help set thresholds."""
    source = RawSource(spark, data_dir)
    return union_all(
        sketches.estimate_quantiles(source.read(table), columns, PERCENTILES)
        for table, columns in NUMERIC_COLUMNS.items()
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hot keys among zip codes, sellers, products and customers using approximate counts.

    Values in at least 0.4% of a table's rows are always reported; those below 0.3% never are.
    """
    source = RawSource(spark, data_dir)
    hot_keys = {
        column: sketches.estimate_frequent_values(
            source.read(table), column, HOT_KEY_MIN_SHARE
        )
        for column, table in SKEW_PRONE_COLUMNS.items()
    }
    return union_with_label(hot_keys, "column_name")
