"""Data quality audits and reports on the impact of cleaning rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, isnotnull, isnull, when

from tillhouse.functions.aggregates import sum_money, total
from tillhouse.functions.columns import nan_as_null
from tillhouse.functions.predicates import all_of, is_true
from tillhouse.functions.text import normalize_name, zero_pad
from tillhouse.operators.duplicates import keep_latest
from tillhouse.operators.filters import all_positive, within_ranges
from tillhouse.operators.joins import enrich, count_orphans_by_key, find_orphans
from tillhouse.operators.profiling import count_where, duplicate_count
from tillhouse.operators.repair import map_values
from tillhouse.operators.sampling import stratified_sample
from tillhouse.operators.stacking import union_with_label, union_all
from tillhouse.plans import pings, silver
from tillhouse.plans.gold import ENGLISH_CATEGORY
from tillhouse.plans.lake import Catalog
from tillhouse.quality.anomalies import (
    line_anomalies,
    order_anomalies,
    payment_anomalies,
)
from tillhouse.runtime.workspace import materialize
from tillhouse.schemas import ORDER_TIMESTAMP_COLUMNS, PRODUCT_MEASURE_COLUMNS

# Foreign key relationships as (child table, child column, parent table, parent column).
RELATIONS = {
    "order_customer": ("clean_orders", "customer_id", "clean_customers", "customer_id"),
    "item_order": ("clean_order_items", "order_id", "clean_orders", "order_id"),
    "item_product": ("clean_order_items", "product_id", "clean_products", "product_id"),
    "item_seller": ("clean_order_items", "seller_id", "clean_sellers", "seller_id"),
    "payment_order": ("clean_payments", "order_id", "clean_orders", "order_id"),
    "review_order": ("clean_reviews", "order_id", "clean_orders", "order_id"),
    "customer_zip": (
        "clean_customers",
        "customer_zip_code_prefix",
        "clean_geolocation",
        pings.ZIP,
    ),
    "seller_zip": (
        "clean_sellers",
        "seller_zip_code_prefix",
        "clean_geolocation",
        pings.ZIP,
    ),
    "product_category": (
        "clean_products",
        "product_category_name",
        "clean_category_translation",
        "product_category_name",
    ),
}

_MISSING_DATE_LABELS = (
    "no_purchase",
    "no_approval",
    "no_carrier_date",
    "no_delivery",
    "no_estimate",
)


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the affected row count and total table row count for each anomaly check."""
    catalog = Catalog(spark, data_dir)
    counts = (
        line_anomalies(catalog.read("raw_order_items")),
        payment_anomalies(catalog.read("raw_payments")),
        order_anomalies(catalog.read("clean_orders")),
    )
    unpivoted = union_all(
        wide_df.unpivot("rows", None, "anomaly", "row_count") for wide_df in counts
    )
    return unpivoted.selectExpr("anomaly", "row_count", "rows AS table_rows")


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver-layer foreign key values with no parent row, including nulls."""
    read = Catalog(spark, data_dir).read
    orphan_counts = {
        relation: count_orphans_by_key(
            read(child), read(parent), child_column, parent_column
        )
        for relation, (child, child_column, parent, parent_column) in RELATIONS.items()
    }
    return union_with_label(orphan_counts, "relation")


def cleaning_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of its input rows each cleaning rule modifies or drops."""
    read = Catalog(spark, data_dir).read
    superseded_count = duplicate_count(read("raw_reviews"), ["review_id"])
    impacts = {
        "clean_geolocation": _measure_ping_cleaning_impact(read("raw_geolocation")),
        "clean_customers": count_where(
            read("raw_customers"),
            {"zip_padded": _needs_padding("customer_zip_code_prefix")},
        ),
        "clean_sellers": _measure_seller_cleaning_impact(read("raw_sellers")),
        "clean_products": _measure_product_cleaning_impact(read("raw_products")),
        "clean_reviews": superseded_count.toDF("superseded_dropped"),
    }
    rule_counts = {
        table: df.unpivot([], None, "rule_name", "rows_affected")
        for table, df in impacts.items()
    }
    return union_with_label(rule_counts, "table_name")


def product_gap_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product state: missing, dropped, unlisted, untranslated or complete."""
    read = Catalog(spark, data_dir).read
    products = enrich(
        silver.impute_products(read("raw_products")),
        read("raw_category_translation"),
        "product_category_name",
    )
    listing_status = (
        when(~is_true(all_positive(PRODUCT_MEASURE_COLUMNS)), "dropped")
        .when(col("missing_listing_info"), "unlisted")
        .when(isnull(ENGLISH_CATEGORY), "untranslated")
        .otherwise("complete")
    )
    listings = products.select("product_id", listing_status.alias("listing"))
    state_expr = "coalesce(listing, nvl2(product_id, 'not_in_catalogue', 'no_id')) AS product_state"
    return (
        enrich(read("raw_order_items"), listings, "product_id")
        .groupBy(expr(state_expr))
        .agg(
            expr("count(*) AS line_count"),
            expr("count(DISTINCT product_id) AS product_count"),
            expr("count(DISTINCT order_id) AS order_count"),
            sum_money("price").alias("revenue"),
        )
    )


def orphaned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items that category reports omit because their product is not in the dimension."""
    catalog = Catalog(spark, data_dir)
    return find_orphans(
        catalog.read("clean_order_items"), catalog.read("clean_products"), "product_id"
    )


def missing_dates_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing order dates by status; they are expected if canceled but suspect if delivered."""
    raw_df = Catalog(spark, data_dir).read("raw_orders")
    orders = silver.clean_orders(
        raw_df.withColumns({f"blank_{c}": isnull(c) for c in ORDER_TIMESTAMP_COLUMNS})
    )
    is_parseable = all_of(
        expr(f"blank_{c} OR {c} IS NOT NULL") for c in ORDER_TIMESTAMP_COLUMNS
    )
    column_labels = zip(ORDER_TIMESTAMP_COLUMNS, _MISSING_DATE_LABELS, strict=True)
    return orders.groupBy("order_status").agg(
        expr("count(*) AS order_count"),
        *(expr(f"count_if({c} IS NULL) AS {label}") for c, label in column_labels),
        count_if(~is_parseable).alias("unparseable_orders"),
    )


def orders_losing_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that lose a review because its latest version references another order."""
    raw_df = Catalog(spark, data_dir).read("raw_reviews")
    versions = silver.parse_review_versions(raw_df).select(
        "review_id", *silver.REVIEW_VERSION_ORDER
    )
    latest = keep_latest(versions, ["review_id"], silver.REVIEW_VERSION_ORDER)
    retained = materialize(latest.selectExpr("review_id", "order_id AS kept_order_id"))
    order_reviews = enrich(
        raw_df.select("order_id", "review_id"), retained, "review_id", how="inner"
    )
    reassigned = order_reviews.where("order_id != kept_order_id").distinct()
    reviewed_orders = retained.selectExpr(
        "kept_order_id AS order_id", "false AS left_unreviewed"
    ).distinct()
    return enrich(reassigned, reviewed_orders, "order_id", keys_like=raw_df).fillna(
        {"left_unreviewed": True}
    )


def stratified_order_sample(
    spark: SparkSession, data_dir: str, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible order sample for manual review, covering every status however rare."""
    orders = Catalog(spark, data_dir).select("clean_orders", "order_id", "order_status")
    return stratified_sample(orders, "order_status", "order_id", one_in, seed)


def _needs_padding(zip_column: str) -> Column:
    return col(zip_column) != zero_pad(zip_column)


def _measure_ping_cleaning_impact(raw_df: DataFrame) -> DataFrame:
    distinct_pings = (
        nan_as_null(raw_df)
        .groupBy(
            zero_pad(pings.ZIP).alias("zip"),
            pings.LAT,
            pings.LNG,
            pings.CITY,
            pings.STATE,
        )
        .agg(
            expr("count(*) AS copies"),
            count_if(_needs_padding(pings.ZIP)).alias("padded"),
        )
    )
    is_out_of_bounds = isnotnull("zip") & ~is_true(within_ranges(pings.COUNTRY_BOUNDS))
    counts_by_spelling = distinct_pings.groupBy(
        col(pings.CITY).alias("spelling"), pings.STATE
    ).agg(
        expr("sum(padded) AS padded"),
        expr("sum(nvl2(zip, 0, copies)) AS without_zip"),
        expr("sum(nvl2(zip, copies - 1, 0)) AS surplus"),
        expr("count(zip) AS pings"),
        count_if(is_out_of_bounds).alias("outside"),
    )
    standardized = (
        counts_by_spelling.withColumn("normalized", normalize_name("spelling"))
        .withColumn(pings.CITY, col("normalized"))
        .transform(map_values, pings.CITY, pings.CITY_ALIASES)
    )

    def count_pings_where(condition: Column) -> Column:
        return total(when(condition, col("pings")))

    return standardized.agg(
        total("padded").alias("zip_padded"),
        total("without_zip").alias("null_zip_dropped"),
        total("surplus").alias("duplicate_dropped"),
        count_pings_where(expr("normalized != spelling")).alias("city_normalized"),
        count_pings_where(expr(f"{pings.CITY} != normalized")).alias("city_replaced"),
        count_pings_where(pings.is_misfiled()).alias("state_corrected"),
        total("outside").alias("outside_dropped"),
    )


def _measure_seller_cleaning_impact(raw_df: DataFrame) -> DataFrame:
    return count_where(
        raw_df.withColumn("normalized", normalize_name("seller_city")),
        {
            "zip_padded": _needs_padding("seller_zip_code_prefix"),
            "city_normalized": expr("normalized != seller_city"),
            "city_replaced": col("normalized").isin(*silver.SELLER_CITY_ALIASES),
        },
    )


def _measure_product_cleaning_impact(raw_df: DataFrame) -> DataFrame:
    with_null_flags = nan_as_null(raw_df).withColumns(
        {f"lacked_{c}": isnull(c) for c in PRODUCT_MEASURE_COLUMNS}
    )
    none_imputed = all_of(
        expr(f"NOT lacked_{c} OR {c} IS NULL") for c in PRODUCT_MEASURE_COLUMNS
    )
    return count_where(
        silver.impute_products(with_null_flags),
        {
            "category_filled": col("missing_listing_info"),
            "measure_filled": ~none_imputed,
            "impossible_dropped": ~is_true(all_positive(PRODUCT_MEASURE_COLUMNS)),
        },
    )
