"""Revenue reports. Revenue is the sum of item prices, excluding freight, for all order statuses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, try_divide

from tillhouse.functions.aggregates import sum_money
from tillhouse.functions.times import day_of, truncate_to_month
from tillhouse.operators.joins import enrich
from tillhouse.operators.ordering import (
    rank_descending,
    add_running_totals,
    top_k,
    top_per_group,
    trim_edges,
)
from tillhouse.plans.gold import ENGLISH_CATEGORY
from tillhouse.plans.lake import Catalog, Lake
from tillhouse.plans.views import (
    PURCHASE_TIME,
    get_dated_orders,
    get_product_categories,
    with_customer,
)
from tillhouse.runtime.workspace import materialize
from tillhouse.schemas import MONEY_TOTAL_TYPE
from tillhouse.sources.published import publish_as_view


def get_top_categories(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` categories (English names) by revenue, excluding unknown products."""
    revenue = (
        _aggregate_sales_by_product(items)
        .join(products, "product_id")
        .groupBy(ENGLISH_CATEGORY)
        .agg(sum_money("revenue").alias("revenue"))
    )
    return top_k(revenue, "revenue", k, tiebreak=ENGLISH_CATEGORY, rank="revenue_rank")


def top_categories_by_revenue(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top categories by revenue from the order item fact and product dimension."""
    catalog = Catalog(spark, data_dir)
    items = catalog.select("fact_order_items", "product_id", "price")
    return get_top_categories(items, catalog.read("dim_products"), k)


def compute_monthly_revenue(
    orders: DataFrame, head: int = 1, tail: int = 2
) -> DataFrame:
    """Sum revenue by purchase month, excluding the first ``head`` and last ``tail`` months present."""
    monthly_revenue = (
        orders.groupBy(truncate_to_month(PURCHASE_TIME).alias("purchase_month"))
        .agg(sum_money("total_price").alias("revenue"))
        .dropna(subset=["purchase_month"])
    )
    return trim_edges(monthly_revenue, "purchase_month", head, tail).orderBy(
        "purchase_month"
    )


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue from the order fact, excluding sparse leading and trailing months."""
    return compute_monthly_revenue(
        Catalog(spark, data_dir).select("fact_orders", PURCHASE_TIME, "total_price")
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the totals of revenue by month and revenue by category.

    Each order item is counted in exactly one row, based on whether its order is ``dated``,
    ``undated`` or ``unknown`` and whether it has a category. Only dated items have a month.
    """
    catalog = Catalog(spark, data_dir)
    items = catalog.select("fact_order_items", "order_id", "product_id", "price")
    orders = catalog.select("fact_orders", "order_id", PURCHASE_TIME).selectExpr(
        "order_id", f"nvl2({PURCHASE_TIME}, 'dated', 'undated') AS dating"
    )
    products = catalog.select("dim_products", "product_id").withColumn(
        "listed", lit(True)
    )
    return (
        enrich(items, products, "product_id")
        .transform(enrich, orders, "order_id", keys_like=items)
        .groupBy(
            expr("coalesce(dating, 'unknown') AS order_dating"),
            expr("listed IS NOT NULL AS has_category"),
        )
        .agg(expr("count(*) AS line_count"), sum_money("price").alias("revenue"))
    )


def best_products_per_category(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Return the top ``k`` products by revenue in each category, with the category total."""
    catalog = Catalog(spark, data_dir)
    items = catalog.select("fact_order_items", "product_id", "price")
    sales = materialize(
        _aggregate_sales_by_product(items).join(
            get_product_categories(catalog), "product_id"
        )
    )
    top_products = top_per_group(
        sales, ["category"], [desc("revenue"), "product_id"], k, "product_rank"
    )
    totals = sales.groupBy("category").agg(
        sum_money("revenue").alias("category_revenue")
    )
    return top_products.join(totals, "category").select(
        "category",
        "product_rank",
        "product_id",
        "line_count",
        "revenue",
        "category_revenue",
    )


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sold products by revenue and compute their cumulative revenue share."""
    items = Catalog(spark, data_dir).select("fact_order_items", "product_id", "price")
    total_revenue = (
        items.dropna(subset=["product_id"]).selectExpr("double(sum(price))").scalar()
    )
    ranked = add_running_totals(
        _aggregate_sales_by_product(items).drop("line_count"),
        order=[desc("revenue"), "product_id"],
        amounts={"revenue_rank": lit(1), "cumulative_revenue": col("revenue")},
    )
    cumulative_revenue = col("cumulative_revenue")
    return ranked.withColumns(
        {
            "cumulative_revenue": cumulative_revenue.cast(MONEY_TOTAL_TYPE),
            "cumulative_share": try_divide(
                cumulative_revenue.cast("double"), total_revenue
            ),
        }
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by revenue, with their sales volume, late shipments and mean review score.

    An order's review score counts once per seller, regardless of that seller's item count.
    """
    select = Catalog(spark, data_dir).select
    items = select(
        "fact_order_items", "order_id", "seller_id", "shipping_limit_date", "price"
    )
    orders = select(
        "fact_orders", "order_id", "order_delivered_carrier_date", "review_score"
    )
    scorecard = (
        enrich(items.dropna(subset=["seller_id"]), orders, "order_id")
        .groupBy("order_id", "seller_id")
        .agg(
            expr("count(*) AS lines"),
            expr("sum(price) AS revenue"),
            expr(
                "count_if(order_delivered_carrier_date > shipping_limit_date) AS late_lines"
            ),
            expr("max(review_score) AS review_score"),
        )
        .groupBy("seller_id")
        .agg(
            expr("sum(lines) AS line_count"),
            expr("count(*) AS order_count"),
            sum_money("revenue").alias("revenue"),
            expr("sum(late_lines) AS late_lines"),
            expr("avg(review_score) AS mean_review_score"),
        )
        .join(select("dim_sellers", "seller_id", "seller_state"), "seller_id", "left")
    )
    return rank_descending(scorecard, "revenue", "seller_id", "revenue_rank").select(
        "seller_id",
        "seller_state",
        "line_count",
        "order_count",
        "revenue",
        "revenue_rank",
        "late_lines",
        "mean_review_score",
    )


def revenue_cube(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build and store a revenue cube over month, customer state and category for dashboards.

    The cube is published to ``open/revenue_cube.parquet`` in the lake for external tools, and as
    the ``revenue_cube`` view for sessions that share the Spark catalog. The ``rolled_up`` bitmask
    distinguishes rolled-up dimensions from unknown values: 4 for month, 2 for state, 1 for category.
    """
    catalog = Catalog(spark, data_dir)
    items = catalog.select(
        "fact_order_items", "order_id", "product_id", "price", "freight_value"
    )
    orders = catalog.select(
        "fact_orders", "order_id", "customer_id", PURCHASE_TIME
    ).select(
        "order_id",
        "customer_id",
        truncate_to_month(PURCHASE_TIME).alias("purchase_month"),
    )
    order_attributes = with_customer(catalog, orders, "customer_state", how="left")
    # An order has one month and one state but can span categories. Counting orders both with and
    # without category makes the counts additive, so only a small aggregate has to be cubed.
    per_order = (
        enrich(items, get_product_categories(catalog), "product_id")
        .transform(enrich, order_attributes, "order_id", keys_like=items)
        .selectExpr(
            "* EXCEPT (category)",
            "stack(2, 0, category, 1, NULL) AS (any_category, category)",
        )
        .groupBy(
            "order_id", "purchase_month", "customer_state", "any_category", "category"
        )
        .agg(
            expr("count(*) AS line_count"),
            expr("1 AS order_count"),
            expr("sum(price) AS revenue"),
            expr("sum(freight_value) AS freight"),
        )
    )
    agg_exprs = [
        expr("sum(line_count) AS line_count"),
        expr("sum(order_count) AS order_count"),
        sum_money("revenue").alias("revenue"),
        sum_money("freight").alias("freight"),
    ]
    cube = (
        per_order.groupBy(
            "purchase_month", "customer_state", "any_category", "category"
        )
        .agg(*agg_exprs)
        .withColumn("rolled_up", expr("explode(sequence(any_category, 7, 2))"))
        .groupBy(
            "rolled_up",
            expr("if(rolled_up & 4 = 0, purchase_month, NULL) AS purchase_month"),
            expr("if(rolled_up & 2 = 0, customer_state, NULL) AS customer_state"),
            "category",
        )
        .agg(*agg_exprs)
    )
    lake = Lake(spark, lake_dir)
    stored_cube = lake.store("revenue_cube", cube)
    publish_as_view(
        stored_cube, f"{lake.folder}/open/revenue_cube.parquet", "revenue_cube"
    )
    return stored_cube


def daily_revenue_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per state, with rolling seven-day and cumulative totals."""
    catalog = Catalog(spark, data_dir)
    orders = get_dated_orders(catalog, "customer_id", "total_price")
    daily = materialize(
        with_customer(catalog, orders, "customer_state")
        .dropna(subset=["customer_state"])
        .groupBy("customer_state", day_of(PURCHASE_TIME).alias("calendar_day"))
        .agg(expr("count(*) AS order_count"), sum_money("total_price").alias("revenue"))
    )
    date_range = daily.selectExpr(
        "sequence(min(calendar_day), max(calendar_day))"
    ).scalar()
    calendar = daily.select("customer_state").distinct().withColumn("days", date_range)
    state_window = Window.partitionBy("customer_state").orderBy("calendar_day")
    return (
        calendar.selectExpr("customer_state", "explode(days) AS calendar_day")
        .join(daily, ["customer_state", "calendar_day"], "left")
        .fillna(0)
        .withColumns(
            {
                "revenue_7d": F.sum("revenue")
                .over(state_window.rowsBetween(-6, 0))
                .cast(MONEY_TOTAL_TYPE),
                "revenue_to_date": F.sum("revenue")
                .over(state_window)
                .cast(MONEY_TOTAL_TYPE),
            }
        )
    )


def _aggregate_sales_by_product(items: DataFrame) -> DataFrame:
    """Aggregate order items to one row per product so that best sellers do not skew later joins."""
    return (
        items.where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(expr("count(*) AS line_count"), sum_money("price").alias("revenue"))
    )
