"""Customer value and retention reports.

Customers are identified by ``customer_unique_id``, which can map to many ``customer_id`` values.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, struct

from tillhouse.functions.aggregates import sum_money
from tillhouse.functions.times import elapsed_days, truncate_to_month
from tillhouse.operators.sketches import distinct_sketch
from tillhouse.plans.lake import Catalog, Lake
from tillhouse.plans.views import PURCHASE_TIME, get_dated_orders, with_customer
from tillhouse.runtime.workspace import materialize

PERSON_ID = "customer_unique_id"


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, revenue, latest state and days since last purchase.

    Recency is relative to the latest purchase in the dataset, not the current date.
    """
    catalog = Catalog(spark, data_dir)
    orders = get_dated_orders(catalog, "order_id", "customer_id", "total_price")
    customer_metrics = materialize(
        with_customer(catalog, orders, PERSON_ID, "customer_state")
        .groupBy(PERSON_ID)
        .agg(
            expr("count(*) AS order_count"),
            F.min(PURCHASE_TIME).alias("first_purchase"),
            F.max(PURCHASE_TIME).alias("last_purchase"),
            sum_money("total_price").alias("revenue"),
            max_by("customer_state", struct(PURCHASE_TIME, "order_id")).alias(
                "latest_state"
            ),
        )
    )
    return (
        customer_metrics.withColumn(
            "newest", customer_metrics.selectExpr("max(last_purchase)").scalar()
        )
        .withColumn("recency_days", elapsed_days("last_purchase", "newest"))
        .selectExpr("* EXCEPT (newest, latest_state)", "latest_state")
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly active customers and retention for cohorts based on first purchase month."""
    catalog = Catalog(spark, data_dir)
    orders = with_customer(catalog, get_dated_orders(catalog, "customer_id"), PERSON_ID)
    # Deduplicate to one row per customer and calendar month, regardless of order count.
    active_months = orders.select(
        PERSON_ID, truncate_to_month(PURCHASE_TIME).alias("month")
    ).distinct()
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(PERSON_ID))
        )
        .groupBy(
            "cohort_month",
            expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(expr("count(*) AS active_people"))
        .withColumn(
            "cohort_size",
            F.max("active_people").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", expr("active_people / cohort_size"))
    )


def roll_up_buyer_sketches(summaries: DataFrame) -> DataFrame:
    """Merge stored buyer HLL sketches into totals by (month, state), month, state and overall."""
    return summaries.cube("purchase_month", "customer_state").agg(
        expr("sum(order_count) AS order_count"),
        expr("hll_sketch_estimate(hll_union_agg(buyers)) AS buyer_estimate"),
    )


def approx_buyers_rollup(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store a buyer HLL sketch per month and state, then estimate totals at every rollup level.

    Distinct counts are not additive, but their sketches can be merged.
    """
    catalog = Catalog(spark, data_dir)
    summaries = (
        with_customer(
            catalog,
            get_dated_orders(catalog, "customer_id"),
            PERSON_ID,
            "customer_state",
        )
        .dropna(subset=["customer_state"])
        .groupBy(
            truncate_to_month(PURCHASE_TIME).alias("purchase_month"), "customer_state"
        )
        .agg(
            expr("count(*) AS order_count"), distinct_sketch(PERSON_ID).alias("buyers")
        )
    )
    return roll_up_buyer_sketches(
        Lake(spark, lake_dir).store("buyer_sketches", summaries)
    )
