"""The silver layer: each raw export is cleaned independently.

Rows that represent real transactions are flagged rather than dropped, so an invalid attribute
never removes revenue. Unrecognized columns pass through unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.aggregates import first_non_null
from tillhouse.functions.text import normalize_label, normalize_name, zero_pad
from tillhouse.functions.times import parse_timestamp
from tillhouse.operators.duplicates import flag_repeated, keep_latest
from tillhouse.operators.filters import filter_positive, flag_incomplete, flag_missing
from tillhouse.operators.repair import (
    correct_where,
    fill_constant,
    impute_median,
    map_values,
)
from tillhouse.plans import pings
from tillhouse.schemas import (
    LINE_NO_COLUMN,
    ORDER_TIMESTAMP_COLUMNS,
    PRODUCT_MEASURE_COLUMNS,
    REVIEW_TEXT_COLUMNS,
    REVIEW_TIMESTAMP_COLUMNS,
)

UNKNOWN = "unknown"
PLACEHOLDER_PAYMENT_TYPE = "not_defined"

# Canonical city names for the abbreviations that sellers use.
SELLER_CITY_ALIASES = {"sp": "sao paulo", "sbc": "sao bernardo do campo"}

# Corrections for misspelled column names in the product export.
PRODUCT_RENAMES = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}

# Timestamps that must be populated for a delivered order.
DELIVERY_TIMES = (
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)

# Sort columns that determine the latest version of a review.
REVIEW_VERSION_ORDER = (*REVIEW_TIMESTAMP_COLUMNS, "order_id")


def clean_customers(raw: DataFrame) -> DataFrame:
    """Zero-pad zip codes and flag repeat customers.

    Each order gets a new ``customer_id``, so a repeat customer's rows are history, not duplicates.
    """
    padded = raw.withColumn(
        "customer_zip_code_prefix", zero_pad("customer_zip_code_prefix")
    )
    return flag_repeated(padded, ["customer_unique_id"], "is_repeat_customer")


def clean_geolocation(raw: DataFrame, ordinal: str = LINE_NO_COLUMN) -> DataFrame:
    """Return each zip code's centroid and first non-null city and state from valid unique pings."""
    return (
        pings.aggregate_pings_by_place(raw, ordinal)
        .groupBy(pings.ZIP)
        .agg(
            expr(f"sum(lat_sum) / sum(ping_count) AS {pings.LAT}"),
            expr(f"sum(lng_sum) / sum(ping_count) AS {pings.LNG}"),
            first_non_null(pings.CITY, ordinal).alias(pings.CITY),
            first_non_null(pings.STATE, ordinal).alias(pings.STATE),
        )
    )


def clean_sellers(raw: DataFrame) -> DataFrame:
    """Zero-pad zip codes and standardize city names."""
    normalized = raw.withColumns(
        {
            "seller_zip_code_prefix": zero_pad("seller_zip_code_prefix"),
            "seller_city": normalize_name("seller_city"),
        }
    )
    return map_values(normalized, "seller_city", SELLER_CITY_ALIASES)


def clean_category_translation(raw: DataFrame) -> DataFrame:
    """Return the input unchanged; the product dimension handles missing translations."""
    return raw


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Parse the shipping deadline. Invalid amounts are kept and counted by the quality checks."""
    return raw.withColumn("shipping_limit_date", parse_timestamp("shipping_limit_date"))


def impute_products(raw: DataFrame) -> DataFrame:
    """Flag missing categories and impute missing values, keeping products with invalid sizes."""
    return (
        raw.withColumnsRenamed(PRODUCT_RENAMES)
        .transform(flag_missing, "product_category_name", "missing_listing_info")
        .transform(fill_constant, {"product_category_name": UNKNOWN})
        .transform(impute_median, PRODUCT_MEASURE_COLUMNS)
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Apply :func:`impute_products` and keep products with positive weight and dimensions."""
    return filter_positive(impute_products(raw), PRODUCT_MEASURE_COLUMNS)


def clean_orders(raw: DataFrame) -> DataFrame:
    """Parse timestamps, standardize the status and flag delivered orders with a missing date."""
    parsed = raw.withColumns(
        {
            "order_status": normalize_label("order_status"),
            **{name: parse_timestamp(name) for name in ORDER_TIMESTAMP_COLUMNS},
        }
    )
    is_delivered = expr("order_status = 'delivered'")
    return flag_incomplete(
        parsed, is_delivered, DELIVERY_TIMES, "status_date_inconsistent"
    )


def clean_payments(raw: DataFrame) -> DataFrame:
    """Relabel the placeholder payment type, and set zero installments to one with an audit flag."""
    return correct_where(
        map_values(raw, "payment_type", {PLACEHOLDER_PAYMENT_TYPE: UNKNOWN}),
        when=expr("payment_installments = 0"),
        column="payment_installments",
        value=1,
        flag="installments_corrected",
    )


def parse_review_versions(raw: DataFrame) -> DataFrame:
    """Parse timestamps and add ``has_comment``, keeping every row of the review export."""
    parsed = raw.withColumns(
        {name: parse_timestamp(name) for name in REVIEW_TIMESTAMP_COLUMNS}
    )
    return flag_missing(parsed, "review_comment_message", "has_comment", present=True)


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Keep the latest version of each review, then flag orders that still have multiple reviews.

    A ``review_id`` linked to multiple orders is kept only for the order in its latest version.
    """
    return (
        parse_review_versions(raw)
        .transform(keep_latest, ["review_id"], REVIEW_VERSION_ORDER)
        .transform(fill_constant, dict.fromkeys(REVIEW_TEXT_COLUMNS, ""))
        .transform(flag_repeated, ["order_id"], "order_has_multiple_reviews")
        .select(*raw.columns, "order_has_multiple_reviews", "has_comment")
    )
