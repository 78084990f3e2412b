"""Validation jobs: run the data quality suite on stored tables.

Each entry point first builds the tables it validates from the exports in ``data_dir``. To validate
an existing lake without rebuilding it, use :func:`check_lake`.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.gold import build_lake
from tillhouse.plans.lake import Lake
from tillhouse.quality.runner import run_checks, summarize
from tillhouse.quality.suite import (
    MASTER_RULES,
    ORDER_RULES,
    RULES,
    STAR_RULES,
    get_checks_for_tables,
)

CHECK_REPORT = "check_report"


def check_lake(lake: Lake, table_names: Collection[str] = RULES) -> DataFrame:
    """Validate stored tables, then write and return a report with one row per check.

    A report on a subset of the tables uses a separate name, so it does not overwrite the full one.
    """
    report_name = (
        CHECK_REPORT if set(RULES) <= set(table_names) else f"partial_{CHECK_REPORT}"
    )
    return lake.store_report(
        report_name,
        run_checks(lake.spark, lake.read, get_checks_for_tables(table_names)),
    )


def validate_master_tables(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate silver customers, geolocation, sellers, category translation and products."""
    return check_lake(build_lake(spark, data_dir, lake_dir, MASTER_RULES), MASTER_RULES)


def validate_order_tables(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate silver order items, orders, payments and reviews."""
    return check_lake(build_lake(spark, data_dir, lake_dir, ORDER_RULES), ORDER_RULES)


def validate_star_schema(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate the keys, row counts, foreign keys and amounts of the gold tables."""
    return check_lake(build_lake(spark, data_dir, lake_dir, STAR_RULES), STAR_RULES)


def validation_report(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the full suite and return every check with its violations and PASS or FAIL status."""
    return check_lake(build_lake(spark, data_dir, lake_dir, RULES))


def validate_layers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the full suite, write its report and return the number of passed checks per table."""
    return summarize(validation_report(spark, data_dir, lake_dir))
