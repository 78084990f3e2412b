"""Market basket analysis of co-purchased products and categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillhouse.operators.baskets import (
    find_frequent_itemsets,
    build_basket_memberships,
    find_repeat_cooccurrence_edges,
)
from tillhouse.operators.centrality import compute_item_centrality
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import enrich
from tillhouse.plans.lake import Catalog
from tillhouse.plans.silver import UNKNOWN
from tillhouse.plans.views import get_product_categories


def copurchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of products, linking those co-purchased in two or more orders.

    ``family_id`` is the component's smallest product ID. An isolated product is its own component.
    """
    order_items = _get_order_products(Catalog(spark, data_dir))
    edges = find_repeat_cooccurrence_edges(build_basket_memberships(order_items))
    non_root_nodes = connected_components(edges).toDF("product_id", "family_id")
    component_sizes = non_root_nodes.groupBy("family_id").agg(
        expr("count(*) + 1 AS family_size")
    )
    root_nodes = component_sizes.withColumn("product_id", col("family_id"))
    connected_products = enrich(
        non_root_nodes, component_sizes, "family_id"
    ).unionByName(root_nodes)
    products = order_items.select("product_id").dropna().distinct()
    return products.join(connected_products, "product_id", "left").selectExpr(
        "product_id",
        "coalesce(family_id, product_id) AS family_id",
        "coalesce(family_size, 1) AS family_size",
    )


def copurchase_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank of each product in the co-purchase graph."""
    memberships = build_basket_memberships(
        _get_order_products(Catalog(spark, data_dir))
    )
    return compute_item_centrality(memberships, iterations, damping).withColumnRenamed(
        "item", "product_id"
    )


def frequent_category_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 3, one_in: int = 2_000
) -> DataFrame:
    """Find frequent itemsets of known product categories.

    An itemset must appear in at least ``min_baskets`` orders, with minimum support ``1 / one_in``.
    """
    catalog = Catalog(spark, data_dir)
    known_categories = get_product_categories(catalog).where(col("category") != UNKNOWN)
    order_items = enrich(
        _get_order_products(catalog), known_categories, "product_id", how="inner"
    )
    return find_frequent_itemsets(
        order_items.select("order_id", "category"), min_baskets, one_in
    ).selectExpr(
        "array_join(labels, ', ') AS categories",
        "size(labels) AS set_size",
        "basket_count",
        "support",
    )


def _get_order_products(catalog: Catalog) -> DataFrame:
    return catalog.select("fact_order_items", "order_id", "product_id")
