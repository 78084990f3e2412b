"""Choose delivery hub locations by weighted k-means clustering of customer coordinates."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.clustering import nearest_centre, weighted_kmeans
from tillhouse.plans.lake import Catalog
from tillhouse.plans.views import get_customer_zips, get_zip_coordinates
from tillhouse.runtime.workspace import materialize

# Maximum distance between a hub and the centroid of its customers: about 4 km.
TOLERANCE_DEGREES = 0.04


def place_delivery_hubs(
    spark: SparkSession, data_dir: str, n_hubs: int = 12
) -> DataFrame:
    """Cluster customers and assign each zip prefix its nearest hub, numbered south to north."""
    catalog = Catalog(spark, data_dir)
    customer_zips = materialize(
        get_customer_zips(catalog, get_zip_coordinates(catalog))
    )
    centroids = weighted_kmeans(
        customer_zips.select("lat", "lng", "customer_count"), n_hubs, TOLERANCE_DEGREES
    )
    return customer_zips.withColumn(
        "hub", nearest_centre("lat", "lng", centroids)
    ).selectExpr(
        "zip_code_prefix",
        "customer_count",
        "hub.number AS hub_id",
        "hub.x AS hub_lat",
        "hub.y AS hub_lng",
    )
