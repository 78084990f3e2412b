"""Quarantine invalid order items along with their rejection reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, isnull, when

from tillhouse.functions.predicates import any_null
from tillhouse.operators.duplicates import flag_repeated
from tillhouse.operators.joins import enrich
from tillhouse.plans.lake import Catalog, Lake
from tillhouse.runtime.session import run_concurrently
from tillhouse.runtime.workspace import materialize
from tillhouse.schemas import BUSINESS_KEYS


def add_rejection_reasons(
    items_df: DataFrame, orders_df: DataFrame, sellers_df: DataFrame
) -> DataFrame:
    """Add a ``reasons`` column listing the rules each order item violates; empty if it is valid.

    Unknown products are not rejected, because cleaning drops some products that had real sales.
    """
    order_keys_df = orders_df.selectExpr("order_id", "true AS _order_known")
    seller_keys_df = sellers_df.selectExpr("seller_id", "true AS _seller_known")
    flagged_df = (
        items_df.transform(flag_repeated, BUSINESS_KEYS["raw_order_items"], "_repeated")
        .transform(enrich, order_keys_df, "order_id", keys_like=items_df)
        .transform(enrich, seller_keys_df, "seller_id", keys_like=items_df)
    )
    rules = {
        "missing_value": any_null(items_df.columns),
        "bad_price": expr("price IS NULL OR price <= 0"),
        "bad_freight": expr("freight_value IS NULL OR freight_value < 0"),
        "repeated_key": col("_repeated"),
        "unknown_order": isnull("_order_known"),
        "unknown_seller": isnull("_seller_known"),
    }
    reasons = concat_ws(
        ", ", *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return flagged_df.select(*items_df.columns, reasons.alias("reasons"))


def quarantine_order_items(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Split silver order items into valid and quarantine tables; return the quarantined rows."""
    catalog = Catalog(spark, data_dir)
    lake = Lake(spark, lake_dir)
    inputs = map(catalog.read, ("clean_order_items", "clean_orders", "clean_sellers"))
    checked_df = materialize(add_rejection_reasons(*inputs))
    _, quarantined_df = run_concurrently(
        spark,
        lambda: lake.store(
            "sound_order_items", checked_df.where("reasons = ''").drop("reasons")
        ),
        lambda: lake.store(
            "quarantined_order_items", checked_df.where("reasons != ''")
        ),
    )
    return quarantined_df
