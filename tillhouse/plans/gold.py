"""The gold layer: a star schema with three dimension tables and two fact tables.

Every gold table preserves the rows of its first input exactly and only adds columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.aggregates import concat_distinct, sum_money
from tillhouse.operators.duplicates import latest_row
from tillhouse.operators.joins import DistinctCount, attach_rollup, enrich
from tillhouse.operators.repair import fill_from
from tillhouse.operators.skew import HotKeySampler
from tillhouse.plans import pings
from tillhouse.schemas import REVIEW_TIMESTAMP_COLUMNS

ENGLISH_CATEGORY = "product_category_name_english"

# Sort columns that determine an order's latest review.
REVIEW_ORDER = (*REVIEW_TIMESTAMP_COLUMNS, "review_id")


def dim_customers(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Enrich customers with the coordinates, city and state of their zip code, where available."""
    return enrich(
        customers, geolocation, "customer_zip_code_prefix", right_on=pings.ZIP
    )


def dim_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add each product's English category, falling back to the original name if untranslated."""
    translated = enrich(products, translation, "product_category_name")
    return fill_from(translated, ENGLISH_CATEGORY, "product_category_name")


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Return the silver sellers table unchanged."""
    return sellers


def fact_orders(
    orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Enrich orders with their item totals, payment totals and latest review.

    Aggregates are null, not 0, for an order with no matching rows. All four inputs are
    partitioned by ``order_id`` once, and the joins reuse that partitioning.
    """
    item_totals = {
        "nums_items": expr("count(*)"),
        "total_price": sum_money("price"),
        "total_freight": sum_money("freight_value"),
        "nums_unique_products": DistinctCount("product_id"),
        "nums_unique_sellers": DistinctCount("seller_id"),
    }
    payment_totals = {
        "total_payment_value": sum_money("payment_value"),
        "payment_types": concat_distinct("payment_type"),
        "nums_payments": expr("count(*)"),
    }
    review_columns = ("review_score", "has_comment")
    latest_review = latest_row(REVIEW_ORDER, review_columns)
    return (
        orders.transform(attach_rollup, items, "order_id", item_totals)
        .transform(attach_rollup, payments, "order_id", payment_totals)
        .transform(
            attach_rollup,
            reviews,
            "order_id",
            {c: latest_review[c] for c in review_columns},
        )
    )


def fact_order_items(
    items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Enrich order items with their customer, product category and seller location.

    Items with no matching order, product or seller are still sales, so they are kept with nulls.
    """
    sampler = HotKeySampler(items, ["order_id"], ["product_id"], ["seller_id"])
    return (
        items.transform(enrich, orders, "order_id", ["customer_id"], keys_like=sampler)
        .transform(
            enrich, products, "product_id", ["product_category_name"], keys_like=sampler
        )
        .transform(
            enrich,
            sellers,
            "seller_id",
            ["seller_city", "seller_state"],
            keys_like=sampler,
        )
    )
