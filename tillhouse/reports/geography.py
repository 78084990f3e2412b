"""Geospatial reports on distances between customers, sellers and geolocation pings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.operators.geometric_median import compute_geometric_medians
from tillhouse.operators.joins import enrich
from tillhouse.operators.proximity import find_nearby_sites
from tillhouse.plans import pings
from tillhouse.plans.lake import Catalog
from tillhouse.plans.views import (
    get_customer_zips,
    geocode_by_zip,
    shipping_km,
    get_zip_coordinates,
)

BAND_KM = 100
NEARBY_KM = 50


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean freight per 100 km band of seller-to-customer distance.

    Order items that cannot be geocoded have a null band.
    """
    catalog = Catalog(spark, data_dir)
    zip_coordinates = get_zip_coordinates(catalog)
    orders = catalog.select("fact_orders", "order_id", "customer_id")
    destinations = enrich(
        orders, geocode_by_zip(catalog, "customer", zip_coordinates), "customer_id"
    )
    order_items = catalog.select(
        "fact_order_items", "order_id", "seller_id", "freight_value"
    )
    return (
        enrich(
            order_items, geocode_by_zip(catalog, "seller", zip_coordinates), "seller_id"
        )
        .transform(enrich, destinations, "order_id", keys_like=order_items)
        .withColumn("km", shipping_km())
        .groupBy(expr(f"int(floor(km / {BAND_KM})) * {BAND_KM} AS band_start_km"))
        .agg(
            expr("count(*) AS line_count"),
            expr("avg(km) AS mean_km"),
            expr(
                "try_divide(double(sum(freight_value)), count(freight_value)) AS mean_freight"
            ),
        )
    )


def sellers_near_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sellers within 50 km of each customer zip code and find the nearest at any distance."""
    catalog = Catalog(spark, data_dir)
    zip_coordinates = get_zip_coordinates(catalog)
    customer_zips = get_customer_zips(catalog, zip_coordinates)
    sellers = geocode_by_zip(catalog, "seller", zip_coordinates).dropna()
    nearby_sellers = find_nearby_sites(
        customer_zips.select("zip_code_prefix", "lat", "lng"), sellers, NEARBY_KM
    )
    return customer_zips.join(
        nearby_sellers, expr("zip_code_prefix = point"), "left"
    ).selectExpr(
        "zip_code_prefix",
        "customer_count",
        f"zeroifnull(sites_within) AS sellers_within_{NEARBY_KM}km",
        "nearest_site AS nearest_seller_id",
        "nearest_km",
    )


def zip_geometric_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zip code's geometric median, which unlike the mean is robust to outliers.

    Its mean distance to the zip code's pings, in degrees, is within 0.1% of the minimum.
    """
    valid_pings = pings.kept_pings(Catalog(spark, data_dir).read("raw_geolocation"))
    return compute_geometric_medians(
        valid_pings.select(pings.ZIP, pings.LAT, pings.LNG)
    ).toDF("zip_code_prefix", "ping_count", "centre_lat", "centre_lng", "mean_distance")
