"""Views of the star schema shared by multiple reports and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, substring

from tillhouse.functions.geo import great_circle_km
from tillhouse.functions.times import day_of
from tillhouse.operators.joins import enrich
from tillhouse.operators.repair import fill_from
from tillhouse.plans import pings
from tillhouse.plans.gold import ENGLISH_CATEGORY
from tillhouse.plans.lake import Catalog
from tillhouse.runtime.workspace import materialize

PURCHASE_TIME = "order_purchase_timestamp"
DELIVERY_TIME = "order_delivered_customer_date"
ESTIMATED_DELIVERY_DATE = "order_estimated_delivery_date"

# The first two digits of a zip code identify its postal region.
REGION_DIGITS = 2


def is_delivered_late() -> Column:
    """Return whether the delivery day is after the estimated day, or null if either is missing."""
    return day_of(DELIVERY_TIME) > day_of(ESTIMATED_DELIVERY_DATE)


def is_low_score() -> Column:
    """Return true for 1-2 stars, false for 3-5, and null for a missing or invalid score."""
    return expr("CASE WHEN review_score BETWEEN 1 AND 5 THEN review_score <= 2 END")


def get_product_categories(catalog: Catalog) -> DataFrame:
    """Return each ``product_id`` in the product dimension with its English ``category``."""
    products = catalog.select("dim_products", "product_id", ENGLISH_CATEGORY)
    return products.toDF("product_id", "category")


def get_dated_orders(catalog: Catalog, *columns: str) -> DataFrame:
    """Return the purchase timestamp and the given columns for orders that have that timestamp."""
    return catalog.select("fact_orders", PURCHASE_TIME, *columns).where(
        f"{PURCHASE_TIME} IS NOT NULL"
    )


def with_customer(
    catalog: Catalog, orders: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join the given customer columns onto orders and drop the ``customer_id`` join key."""
    customers = catalog.select("dim_customers", "customer_id", *columns)
    all_orders = catalog.select("fact_orders", "customer_id")
    joined = enrich(orders, customers, "customer_id", how=how, keys_like=all_orders)
    return joined.drop("customer_id")


def get_zip_coordinates(catalog: Catalog) -> DataFrame:
    """Return ``zip_code_prefix``, ``lat`` and ``lng``, materialized for reuse across lookups."""
    zip_coordinates = catalog.select(
        "clean_geolocation", pings.ZIP, pings.LAT, pings.LNG
    )
    return materialize(zip_coordinates.toDF("zip_code_prefix", "lat", "lng"))


def geocode_by_zip(
    catalog: Catalog, role: str, zip_coordinates: DataFrame, roughly: bool = False
) -> DataFrame:
    """Geocode each ``customer`` or ``seller``, returning ROLE_id, ROLE_lat and ROLE_lng.

    If ``roughly`` is set, zip codes without coordinates fall back to their postal region's centroid.
    """
    entities = catalog.select(f"dim_{role}s", f"{role}_id", f"{role}_zip_code_prefix")
    region = substring("zip_code_prefix", 1, REGION_DIGITS).alias("region")
    addresses = entities.toDF("id", "zip_code_prefix").select("*", region)
    geocoded = enrich(addresses, zip_coordinates, "zip_code_prefix")
    if roughly:
        region_centroids = (
            zip_coordinates.groupBy(region).avg().toDF("region", "mean_lat", "mean_lng")
        )
        geocoded = enrich(geocoded, region_centroids, "region", keys_like=addresses)
        geocoded = fill_from(fill_from(geocoded, "lat", "mean_lat"), "lng", "mean_lng")
    return geocoded.select("id", "lat", "lng").toDF(
        f"{role}_id", f"{role}_lat", f"{role}_lng"
    )


def shipping_km() -> Column:
    """Return the seller-customer distance; null if either has no :func:`geocode_by_zip` match."""
    return great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")


def get_customer_zips(catalog: Catalog, zip_coordinates: DataFrame) -> DataFrame:
    """Return the rows of ``zip_coordinates`` that have customers, with their ``customer_count``."""
    zips = catalog.select("dim_customers", "customer_zip_code_prefix").toDF(
        "zip_code_prefix"
    )
    counts = zips.groupBy("zip_code_prefix").agg(expr("count(*) AS customer_count"))
    return counts.join(zip_coordinates, "zip_code_prefix")
