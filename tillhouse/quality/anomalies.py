"""Counts of invalid values that the cleaning jobs report rather than drop, one row per table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tillhouse.functions.predicates import precedes
from tillhouse.operators.profiling import count_where
from tillhouse.plans.silver import PLACEHOLDER_PAYMENT_TYPE
from tillhouse.plans.views import DELIVERY_TIME, PURCHASE_TIME


def line_anomalies(raw_order_items: DataFrame) -> DataFrame:
    """Count total ``rows`` and those with a non-positive price or negative freight."""
    return count_where(
        raw_order_items,
        {
            "rows": lit(True),
            "price_not_positive": expr("price <= 0"),
            "negative_freight": expr("freight_value < 0"),
        },
    )


def payment_anomalies(raw_payments: DataFrame) -> DataFrame:
    """Count total ``rows`` and those with a placeholder type, negative value or 0 installments."""
    return count_where(
        raw_payments,
        {
            "rows": lit(True),
            "placeholder_type": col("payment_type") == PLACEHOLDER_PAYMENT_TYPE,
            "negative_payment": expr("payment_value < 0"),
            "zero_installments": expr("payment_installments = 0"),
        },
    )


def order_anomalies(clean_orders: DataFrame) -> DataFrame:
    """Count total ``rows`` and those with dates inconsistent with their status or each other."""
    return count_where(
        clean_orders,
        {
            "rows": lit(True),
            "delivered_without_dates": col("status_date_inconsistent"),
            "delivered_before_purchase": precedes(DELIVERY_TIME, PURCHASE_TIME),
            "approved_before_purchase": precedes("order_approved_at", PURCHASE_TIME),
        },
    )
