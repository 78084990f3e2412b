"""Order fulfillment reports: delivery times, backlog and status history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.functions.predicates import isin_null_safe
from tillhouse.functions.text import normalize_label
from tillhouse.functions.times import day_of, elapsed_days
from tillhouse.operators.joins import enrich
from tillhouse.operators.periods import build_validity_periods
from tillhouse.operators.quantiles import compute_histogram_quantiles
from tillhouse.plans.lake import Catalog
from tillhouse.plans.views import (
    DELIVERY_TIME,
    ESTIMATED_DELIVERY_DATE,
    PURCHASE_TIME,
    get_dated_orders,
    is_delivered_late,
    with_customer,
)
from tillhouse.runtime.workspace import materialize

# Orders in these statuses will never be delivered, so they are excluded from the backlog.
ABANDONED_STATUSES = ("canceled", "unavailable")


def delivery_by_review_score(orders: DataFrame) -> DataFrame:
    """Average the whole days from purchase to delivery for each review score.

    Includes orders of any status that have both a score and a delivery duration.
    """
    return (
        orders.select(
            "review_score", elapsed_days(PURCHASE_TIME, DELIVERY_TIME).alias("days")
        )
        .dropna(subset=["review_score"])
        .groupBy("review_score")
        .agg(
            expr("count(days) AS order_count"), expr("avg(days) AS mean_delivery_days")
        )
        .where("order_count > 0")
        .orderBy("review_score")
    )


def delivery_days_by_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean delivery days per review score from the order fact table."""
    orders = Catalog(spark, data_dir).select(
        "fact_orders", "review_score", PURCHASE_TIME, DELIVERY_TIME
    )
    return delivery_by_review_score(orders)


def delivery_performance_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median and p90 delivery days and late orders by seller and customer state.

    An order counts once for each state that it was shipped from.
    """
    catalog = Catalog(spark, data_dir)
    order_items = catalog.select("fact_order_items", "order_id", "seller_id")
    sellers = catalog.select("dim_sellers", "seller_id", "seller_state").dropna()
    origins = (
        enrich(order_items, sellers, "seller_id", how="inner")
        .drop("seller_id")
        .distinct()
    )
    id_columns = ["order_id", "customer_id"]
    deliveries = catalog.select(
        "fact_orders",
        *id_columns,
        PURCHASE_TIME,
        DELIVERY_TIME,
        ESTIMATED_DELIVERY_DATE
    ).select(
        *id_columns,
        elapsed_days(PURCHASE_TIME, DELIVERY_TIME).alias("days"),
        is_delivered_late().alias("late")
    )
    route_columns = ["seller_state", "customer_state"]
    histogram = (
        with_customer(catalog, deliveries, "customer_state")
        .dropna(subset=["customer_state"])
        .join(origins, "order_id")
        .groupBy(*route_columns, "days")
        .agg(expr("count(days) AS orders"), expr("count_if(late) AS late_orders"))
        .where("orders > 0")
    )
    return compute_histogram_quantiles(
        histogram,
        route_columns,
        "days",
        "orders",
        {"median_days": 0.5, "p90_days": 0.9},
        expr("sum(orders) AS order_count"),
        expr("sum(days * orders) / sum(orders) AS mean_days"),
        expr("sum(late_orders) AS late_orders"),
    ).select(
        *route_columns,
        "order_count",
        "mean_days",
        "median_days",
        "p90_days",
        "late_orders"
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open (purchased but undelivered) orders per day, and how many of them are overdue.

    Both counts are running totals of daily deltas, which avoids exploding each order into one row
    per day it stays open.
    """
    orders = get_dated_orders(
        Catalog(spark, data_dir), "order_status", DELIVERY_TIME, ESTIMATED_DELIVERY_DATE
    )
    order_intervals = (
        orders.where(~isin_null_safe("order_status", ABANDONED_STATUSES))
        .select(*map(day_of, (PURCHASE_TIME, DELIVERY_TIME, ESTIMATED_DELIVERY_DATE)))
        .toDF("bought", "arrived", "promised")
        .withColumn(
            "due", expr("nvl2(promised, greatest(bought, date_add(promised, 1)), NULL)")
        )
        .withColumns(
            {
                "opens": expr("int(arrived IS NULL OR arrived > bought)"),
                "lapses": expr(
                    "int(due IS NOT NULL AND (arrived IS NULL OR arrived > due))"
                ),
            }
        )
    )
    events = order_intervals.selectExpr(
        """stack(3, bought, true, opens, 0,
                    due, false, 0, lapses,
                    arrived, false, -opens, -lapses) AS (calendar_day, purchase, opened, lapsed)"""
    )
    daily_deltas = materialize(
        events.groupBy("calendar_day").agg(
            expr("any(purchase) AS purchase"),
            expr("sum(opened) AS opened"),
            expr("sum(lapsed) AS lapsed"),
        )
    )
    date_spine = daily_deltas.where("purchase").selectExpr(
        "explode(sequence(min(calendar_day), max(calendar_day))) AS calendar_day"
    )
    cumulative_window = Window.orderBy("calendar_day")
    return date_spine.join(daily_deltas, "calendar_day", "left").select(
        "calendar_day",
        F.sum("opened").over(cumulative_window).alias("open_orders"),
        F.sum("lapsed").over(cumulative_window).alias("overdue_orders"),
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build order status validity periods (SCD Type 2) from the update feed."""
    updates = (
        Catalog(spark, data_dir)
        .select("order_updates", "order_id", "order_status", "changed_at", "update_id")
        .distinct()
        .withColumn("order_status", normalize_label("order_status"))
    )
    periods = build_validity_periods(
        updates, "order_id", "order_status", "changed_at", "update_id"
    )
    return periods.withColumnRenamed("observations", "update_count")
