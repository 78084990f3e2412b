"""Schemas and business keys for the marketplace exports.

Timestamps in the exports are strings because some values are invalid. ZIP code prefixes are
strings to preserve leading zeros.
"""

from collections.abc import Mapping

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"
TIMESTAMP_TYPE = "timestamp_ntz"

# Position of a geolocation record in its source file. Ordering metadata, not part of the data.
LINE_NO_COLUMN = "line_no"

# Join keys shared by the sales tables.
SALE_ID_COLUMNS = ("order_id", "customer_id", "product_id", "seller_id")
CUSTOMER_ID_COLUMNS = ("customer_id", "customer_unique_id")

ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
REVIEW_TIMESTAMP_COLUMNS = ("review_creation_date", "review_answer_timestamp")
REVIEW_TEXT_COLUMNS = ("review_comment_title", "review_comment_message")
PRODUCT_MEASURE_COLUMNS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

_ORDER_COLUMNS = dict.fromkeys(
    ("order_id", "customer_id", "order_status", *ORDER_TIMESTAMP_COLUMNS), "string"
)

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "raw_customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    "raw_geolocation": {
        LINE_NO_COLUMN: "bigint",
        "geolocation_zip_code_prefix": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    "raw_sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    "raw_category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
    "raw_products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_lenght": "int",
        "product_description_lenght": "int",
        **dict.fromkeys(PRODUCT_MEASURE_COLUMNS, "double"),
    },
    "raw_orders": _ORDER_COLUMNS,
    "raw_order_items": {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "string",
        "price": MONEY_TYPE,
        "freight_value": MONEY_TYPE,
    },
    "raw_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": MONEY_TYPE,
    },
    "raw_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        **dict.fromkeys((*REVIEW_TEXT_COLUMNS, *REVIEW_TIMESTAMP_COLUMNS), "string"),
    },
    "order_updates": {
        "update_id": "bigint",
        "changed_at": TIMESTAMP_TYPE,
        "logged_at": TIMESTAMP_TYPE,
        **_ORDER_COLUMNS,
    },
    "csv_drops": {"file_id": "bigint", "source_name": "string", "file_text": "string"},
}

# Expected unique key for each of the nine exports. The source data may violate these constraints.
BUSINESS_KEYS: dict[str, tuple[str, ...]] = {
    "raw_customers": ("customer_id",),
    "raw_geolocation": ("geolocation_zip_code_prefix",),
    "raw_sellers": ("seller_id",),
    "raw_category_translation": ("product_category_name",),
    "raw_products": ("product_id",),
    "raw_orders": ("order_id",),
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_payments": ("order_id", "payment_sequential"),
    "raw_reviews": ("review_id",),
}

RAW_TABLES = tuple(BUSINESS_KEYS)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
