"""The 60 checks on the silver and gold tables. Check numbers are stable IDs; never renumber."""

from collections.abc import Iterable

from tillhouse.plans import pings
from tillhouse.plans.gold import ENGLISH_CATEGORY
from tillhouse.plans.silver import PLACEHOLDER_PAYMENT_TYPE, SELLER_CITY_ALIASES
from tillhouse.quality.rules import (
    Rule,
    excludes,
    has_column,
    has_length,
    has_type,
    in_range,
    is_normalized,
    forbids,
    no_column_like,
    no_duplicate_rows,
    not_before,
    not_null,
    references,
    same_row_count,
    unique,
)
from tillhouse.quality.runner import Check
from tillhouse.schemas import (
    PRODUCT_MEASURE_COLUMNS,
    REVIEW_TEXT_COLUMNS,
    TIMESTAMP_TYPE,
)

_SOUTH, _NORTH = pings.COUNTRY_BOUNDS[pings.LAT]
_WEST, _EAST = pings.COUNTRY_BOUNDS[pings.LNG]

MASTER_RULES: dict[str, dict[int, Rule]] = {
    "clean_customers": {
        1: not_null(),
        2: no_duplicate_rows(),
        3: has_column("is_repeat_customer"),
        4: has_length("customer_zip_code_prefix", 5),
        5: unique("customer_id"),
    },
    "clean_geolocation": {
        6: not_null(),
        7: unique(pings.ZIP),
        8: in_range(pings.LAT, low=_SOUTH, high=_NORTH),
        9: in_range(pings.LNG, low=_WEST, high=_EAST),
        10: excludes(pings.CITY, ["sp", "rj", "bh", "saopaulo"]),
        11: forbids(
            f"{pings.MISFILED_CITY} is never in {pings.WRONG_STATE}",
            pings.is_misfiled,
            [pings.CITY, pings.STATE],
        ),
    },
    "clean_sellers": {
        12: not_null(),
        13: no_duplicate_rows(),
        14: has_length("seller_zip_code_prefix", 5),
        15: unique("seller_id"),
        16: excludes("seller_city", list(SELLER_CITY_ALIASES)),
    },
    "clean_category_translation": {
        17: not_null(),
        18: unique("product_category_name"),
    },
    "clean_products": {
        19: no_column_like("lenght"),
        20: has_column("missing_listing_info"),
        21: not_null("product_category_name"),
        22: in_range(*PRODUCT_MEASURE_COLUMNS, low=0, strict=True),
        23: unique("product_id"),
    },
}

ORDER_RULES: dict[str, dict[int, Rule]] = {
    "clean_order_items": {
        24: not_null(),
        25: has_type("shipping_limit_date", TIMESTAMP_TYPE, "timestamp"),
        26: in_range("price", low=0, strict=True),
        27: in_range("freight_value", low=0),
        28: unique("order_id", "order_item_id"),
    },
    "clean_orders": {
        29: unique("order_id"),
        30: is_normalized("order_status"),
        31: has_column("status_date_inconsistent"),
        32: not_before("order_delivered_customer_date", "order_purchase_timestamp"),
        33: not_before("order_approved_at", "order_purchase_timestamp"),
    },
    "clean_payments": {
        34: not_null(),
        35: excludes("payment_type", [PLACEHOLDER_PAYMENT_TYPE]),
        36: in_range("payment_value", low=0),
        37: excludes("payment_installments", [0]),
        38: has_column("installments_corrected"),
        39: unique("order_id", "payment_sequential"),
    },
    "clean_reviews": {
        40: unique("review_id"),
        41: has_column("has_comment"),
        42: not_null(*REVIEW_TEXT_COLUMNS),
        43: in_range("review_score", low=1, high=5),
        44: not_before("review_answer_timestamp", "review_creation_date"),
        45: has_column("order_has_multiple_reviews"),
    },
}

# Order items need not match a product: sales of products dropped in cleaning are kept on purpose.
STAR_RULES: dict[str, dict[int, Rule]] = {
    "dim_customers": {
        46: unique("customer_id"),
    },
    "fact_orders": {
        47: unique("order_id"),
        48: same_row_count("clean_orders"),
        49: references("customer_id", "dim_customers"),
        50: in_range("total_price", low=0, allow_null=True),
        51: in_range("total_freight", low=0, allow_null=True),
        52: in_range("total_payment_value", low=0, allow_null=True),
    },
    "dim_products": {
        53: unique("product_id"),
        54: not_null(ENGLISH_CATEGORY),
    },
    "dim_sellers": {
        55: unique("seller_id"),
    },
    "fact_order_items": {
        56: same_row_count("clean_order_items"),
        57: references("customer_id", "dim_customers"),
        58: references("seller_id", "dim_sellers"),
        59: in_range("price", low=0, strict=True),
        60: in_range("freight_value", low=0),
    },
}

RULES = MASTER_RULES | ORDER_RULES | STAR_RULES


def get_checks_for_tables(tables: Iterable[str]) -> list[Check]:
    """Return all checks in the suite for the given tables."""
    return [
        Check(number, name, rule)
        for name in tables
        for number, rule in RULES[name].items()
    ]
