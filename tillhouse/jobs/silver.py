"""Cleaning jobs: profile a raw export, clean it and overwrite its silver table.

Each entry point reads the exports in ``data_dir``, writes to the lake in ``lake_dir`` and returns
the stored table. The profile is logged and persisted; see :meth:`Lake.figures`. Rejected CSV
records are written to the NAME_quarantine table instead.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from tillhouse.functions.ids import pack_ids
from tillhouse.operators.profiling import cardinality, duplicate_count, profile_table
from tillhouse.plans.lake import Lake
from tillhouse.plans.layers import SILVER
from tillhouse.quality.anomalies import (
    line_anomalies,
    order_anomalies,
    payment_anomalies,
)
from tillhouse.runtime.session import map_concurrently, run_concurrently
from tillhouse.runtime.workspace import staged
from tillhouse.schemas import BUSINESS_KEYS, CUSTOMER_ID_COLUMNS, LINE_NO_COLUMN
from tillhouse.sources.csv import PARSE_ERROR_COLUMN
from tillhouse.sources.raw import RawSource

# Metric name -> function returning a single-row DataFrame for a raw export or stored silver table.
Measurements = dict[str, Callable[[DataFrame], DataFrame]]

# Many geolocation rows are duplicates, so prefiltering for candidates would only add a pass.
_HIGH_DUPLICATE_TABLES = ("clean_geolocation",)

_count_duplicate_keys = partial(duplicate_count, rare_repeats=True)

_PRE_CLEANING_METRICS: dict[str, Measurements] = {
    "clean_customers": {
        "distinct": lambda df: cardinality(
            pack_ids(df, CUSTOMER_ID_COLUMNS), CUSTOMER_ID_COLUMNS
        ),
    },
    "clean_category_translation": {"distinct": cardinality},
    "clean_order_items": {"anomalies": line_anomalies},
    "clean_payments": {
        "anomalies": payment_anomalies,
        "repeated_keys": lambda df: _count_duplicate_keys(
            df, BUSINESS_KEYS["raw_payments"]
        ),
    },
}

_POST_CLEANING_METRICS: dict[str, Measurements] = {
    "clean_orders": {"anomalies": order_anomalies},
    "clean_reviews": {
        "repeated_keys_left": lambda df: _count_duplicate_keys(df, ["review_id"])
    },
}


def store_silver(source: RawSource, lake: Lake, table_names: Iterable[str]) -> None:
    """Overwrite silver tables concurrently, without profiling their raw exports."""

    def write_table(name: str) -> None:
        with _read_accepted_records(source, lake, name) as raw_df:
            lake.table(name).replace(SILVER[name].build(raw_df))

    map_concurrently(lake.spark, write_table, table_names)


def run_cleaning(source: RawSource, lake: Lake, name: str) -> DataFrame:
    """Overwrite one silver table and record the profile of its raw export."""
    with _read_accepted_records(source, lake, name) as raw_df:
        content_df = raw_df.drop(LINE_NO_COLUMN)

        def clean_and_compute_metrics() -> dict:
            silver_df = lake.store(name, SILVER[name].build(raw_df))
            metrics = _compute_metrics(silver_df, _POST_CLEANING_METRICS.get(name, {}))
            return {"rows_written": silver_df.count(), **metrics}

        post_metrics, profile_metrics, pre_metrics = run_concurrently(
            lake.spark,
            clean_and_compute_metrics,
            lambda: profile_table(content_df, name not in _HIGH_DUPLICATE_TABLES)
            .first()
            .asDict(recursive=True),
            lambda: _compute_metrics(content_df, _PRE_CLEANING_METRICS.get(name, {})),
        )
    lake.record_figures(name, profile_metrics | pre_metrics | post_metrics)
    return lake.read(name)


def clean_customers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write customers with padded zip codes and a repeat-customer flag."""
    return run_cleaning(
        RawSource(spark, data_dir), Lake(spark, lake_dir), "clean_customers"
    )


def clean_geolocation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write one location, city and state per zip code, from duplicate and misspelled records."""
    return run_cleaning(
        RawSource(spark, data_dir), Lake(spark, lake_dir), "clean_geolocation"
    )


def clean_sellers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write sellers with padded zip codes and normalized city names."""
    return run_cleaning(
        RawSource(spark, data_dir), Lake(spark, lake_dir), "clean_sellers"
    )


def clean_category_translation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the category translation table and record whether the mapping is one-to-one."""
    lake = Lake(spark, lake_dir)
    return run_cleaning(RawSource(spark, data_dir), lake, "clean_category_translation")


def clean_products(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write products with missing values filled, dropping those with invalid dimensions."""
    return run_cleaning(
        RawSource(spark, data_dir), Lake(spark, lake_dir), "clean_products"
    )


def clean_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write orders with parsed timestamps, a normalized status and a missing-delivery-date flag."""
    return run_cleaning(
        RawSource(spark, data_dir), Lake(spark, lake_dir), "clean_orders"
    )


def clean_order_items(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write order items with a parsed shipping deadline and record metrics on invalid amounts."""
    return run_cleaning(
        RawSource(spark, data_dir), Lake(spark, lake_dir), "clean_order_items"
    )


def clean_payments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write payments with the placeholder type relabelled and zero instalment counts corrected."""
    return run_cleaning(
        RawSource(spark, data_dir), Lake(spark, lake_dir), "clean_payments"
    )


def clean_reviews(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each review, with flags for comments and repeat reviews."""
    return run_cleaning(
        RawSource(spark, data_dir), Lake(spark, lake_dir), "clean_reviews"
    )


@contextmanager
def _read_accepted_records(
    source: RawSource, lake: Lake, name: str
) -> Iterator[DataFrame]:
    """Yield the raw records for a silver table, quarantining malformed CSV records.

    CSV input is staged so that it is parsed once, however often the ``with`` block reads it.
    """
    raw_df = source.scan(*SILVER[name].inputs)
    if PARSE_ERROR_COLUMN not in raw_df.columns:
        yield raw_df
        return
    with staged(lake.spark, raw_df) as parsed_df:
        rejected_df = parsed_df.where(isnotnull(PARSE_ERROR_COLUMN)).select(
            f"{PARSE_ERROR_COLUMN}.*"
        )
        lake.table(f"{name}_quarantine").replace(rejected_df)
        yield parsed_df.where(isnull(PARSE_ERROR_COLUMN)).drop(PARSE_ERROR_COLUMN)


def _compute_metrics(df: DataFrame, metric_fns: Measurements) -> dict[str, dict]:
    return {
        name: metric_fn(df).first().asDict() for name, metric_fn in metric_fns.items()
    }
