"""Recommend products that a customer has not purchased yet.

Purchase probability is modelled as the category probability, which blends the customer's history
with the global distribution, times the product's share of that category.

Products are ranked by popularity, both per category and globally (the ``shelf`` column identifies
the ranking). A customer's top recommendations are always among the highest-ranked unpurchased
products globally or in the categories they have bought from, so only those candidates are scored
and the result is still exact.
"""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit, try_divide

from tillhouse.models.training import TEST_FROM, is_in_test_period
from tillhouse.operators.joins import enrich
from tillhouse.operators.ordering import add_running_totals, top_per_group
from tillhouse.operators.skew import skew_aware_join
from tillhouse.plans.lake import Catalog
from tillhouse.plans.views import PURCHASE_TIME, with_customer
from tillhouse.runtime.session import settings
from tillhouse.runtime.workspace import materialize

# Weight of the global prior, as an equivalent number of the customer's own purchases.
MARKET_WEIGHT = 4

# Rankings are joined by page to distribute a long purchase history across many tasks.
_PAGE_SIZE = 16

# Spark sizes tasks by their input, but each page expands into many candidates the task must hold.
CANDIDATES_PER_TASK = 250_000

_GLOBAL_RANKING_KEY = "''"
_RANKING_KEYS_EXPR = (
    f"explode(array({_GLOBAL_RANKING_KEY}, concat('category ', category))) AS shelf"
)


def get_top_recommendations(purchases: DataFrame, offers: int = 10) -> DataFrame:
    """Rank each customer's top unpurchased products from distinct (person, product, category) rows.

    Returns ``person``, ``offer_rank`` and ``product``.
    """
    purchases = materialize(purchases.toDF("person", "product", "category"))
    pages = materialize(
        purchases.selectExpr("person", _RANKING_KEYS_EXPR)
        .groupBy("person", "shelf")
        .agg(expr("count(*) AS owned"))
        .withColumn(
            "page", expr(f"explode(sequence(0, (owned + {offers}) DIV {_PAGE_SIZE}))")
        )
    )
    last_page = pages.selectExpr("max(page)").scalar()
    rankings = materialize(
        _build_popularity_rankings(purchases).where(col("page") <= last_page)
    )
    spark = purchases.sparkSession
    min_partitions = math.ceil(pages.count() * _PAGE_SIZE / CANDIDATES_PER_TASK)
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        repartitioned = pages.repartition(num_partitions, "person", "shelf", "page")
        page_products = skew_aware_join(
            repartitioned, rankings, ["shelf", "page"], keys_like=pages
        )
        return materialize(_rank_unpurchased_products(page_products, purchases, offers))


def recommend_products(
    spark: SparkSession, data_dir: str, offers: int = 10, test_from: date = TEST_FROM
) -> DataFrame:
    """Recommend up to ``offers`` new products per customer from purchases before ``test_from``."""
    catalog = Catalog(spark, data_dir)
    orders = catalog.select("fact_orders", "order_id", "customer_id", PURCHASE_TIME)
    train_orders = orders.where(~is_in_test_period(PURCHASE_TIME, test_from)).drop(
        PURCHASE_TIME
    )
    buyers = with_customer(catalog, train_orders, "customer_unique_id")
    order_items = catalog.select("fact_order_items", "order_id", "product_id")
    products = catalog.select("dim_products", "product_id", "product_category_name")
    purchases = (
        enrich(order_items, products, "product_id", how="inner")
        .transform(enrich, buyers, "order_id", how="inner", keys_like=order_items)
        .select("customer_unique_id", "product_id", "product_category_name")
        .distinct()
    )
    return get_top_recommendations(purchases, offers).toDF(
        "customer_unique_id", "offer_rank", "product_id"
    )


def _rank_unpurchased_products(
    page_products: DataFrame, purchases: DataFrame, offers: int
) -> DataFrame:
    """Score and rank each customer's unpurchased candidates in ``page_products``."""
    personal_score = f"if(shelf = {_GLOBAL_RANKING_KEY}, 0, owned) * category_share"
    candidates = page_products.where(f"place <= owned + {offers}").selectExpr(
        "person",
        "product",
        f"{personal_score} + {MARKET_WEIGHT} * market_share AS score",
    )
    # A single shuffle deduplicates candidates across both rankings and excludes past purchases.
    unpurchased = (
        candidates.unionByName(purchases.drop("category"), allowMissingColumns=True)
        .groupBy("person", "product")
        .agg(expr("max(score) AS score"), expr("any(score IS NULL) AS bought"))
        .where("NOT bought")
    )
    ranked = top_per_group(
        unpurchased, ["person"], [desc("score"), "product"], offers, "offer_rank"
    )
    return ranked.select("person", "offer_rank", "product")


def _build_popularity_rankings(purchases: DataFrame) -> DataFrame:
    """Return each product's rank (``place``), ``page`` and buyer share, globally and by category."""
    buyer_counts = purchases.groupBy("product", "category").agg(
        expr("count(*) AS buyers")
    )
    ranked = add_running_totals(
        buyer_counts.selectExpr("*", _RANKING_KEYS_EXPR),
        order=[desc("buyers"), "product"],
        amounts={"place": lit(1)},
        keys=["shelf"],
    )
    category_counts = purchases.groupBy("category").agg(
        expr("count(*) AS category_buyers")
    )
    total_buyers = purchases.selectExpr("count(*)").scalar()
    return enrich(ranked, category_counts, "category", keys_like=purchases).select(
        "shelf",
        "place",
        expr(f"place DIV {_PAGE_SIZE} AS page"),
        "product",
        expr("buyers / category_buyers AS category_share"),
        try_divide("buyers", total_buyers).alias("market_share"),
    )
