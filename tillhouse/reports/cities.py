"""Reports that support city name cleaning: spelling variants, conflicts and proposed aliases."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by

from tillhouse.functions.aggregates import most_frequent
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import enrich
from tillhouse.operators.spelling import find_edit_distance_edges
from tillhouse.plans.pings import (
    CITY,
    STATE,
    ZIP,
    aggregate_pings_by_place,
    standardize_city,
)
from tillhouse.runtime.workspace import materialize
from tillhouse.schemas import LINE_NO_COLUMN
from tillhouse.sources.raw import RawSource


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return geolocation cities with multiple spellings, each with its most frequent spelling."""
    return (
        _read_non_null_pings(spark, data_dir, CITY)
        .groupBy(CITY)
        .agg(expr("count(*) AS pings"))
        .withColumn("spelling", col(CITY))
        .transform(standardize_city)
        .groupBy(col(CITY).alias("city"))
        .agg(
            expr("count(*) AS spelling_count"),
            expr("sum(pings) AS ping_count"),
            most_frequent("spelling", "pings").alias("top_spelling"),
        )
        .where("spelling_count > 1")
    )


def city_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely incorrect city/state pairs, where the state is not the city's most frequent."""
    city_window = Window.partitionBy("city")
    return (
        _read_non_null_pings(spark, data_dir, CITY, STATE)
        .groupBy(CITY, STATE)
        .agg(expr("count(*) AS pings"))
        .transform(standardize_city)
        .groupBy(col(CITY).alias("city"), col(STATE).alias("state"))
        .agg(expr("sum(pings) AS ping_count"))
        .withColumns(
            {
                "usual_state": most_frequent("state", "ping_count").over(city_window),
                "usual_pings": F.max("ping_count").over(city_window),
            }
        )
        .where("state != usual_state")
    )


def zips_with_several_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zip codes with multiple city names, to check if cleaning can safely keep the first."""
    return (
        aggregate_pings_by_place(_read_non_null_pings(spark, data_dir, CITY))
        .groupBy(col(ZIP).alias("zip_code_prefix"), CITY)
        .agg(
            expr("sum(ping_count) AS pings"), F.min(LINE_NO_COLUMN).alias("first_line")
        )
        .groupBy("zip_code_prefix")
        .agg(
            expr("count(*) AS city_count"),
            min_by(CITY, "first_line").alias("first_city"),
            most_frequent(CITY, "pings").alias("commonest_city"),
            expr("min_by(pings, first_line) / sum(pings) AS first_city_share"),
        )
        .where("city_count > 1")
    )


def city_name_clusters(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Propose a canonical name for every city name, as an alternative to a manual alias list.

    Names in the same state and zip code are linked if their edit distance is at most
    ``max_edits``. The name with the most pings in each connected component is canonical.
    """
    place_counts = aggregate_pings_by_place(
        _read_non_null_pings(spark, data_dir, CITY, STATE)
    )
    places = materialize(
        place_counts.select(ZIP, STATE, CITY, "ping_count").toDF(
            "zip", "state", "city", "pings"
        )
    )
    edges = find_edit_distance_edges(
        places, "city", ["zip", "state"], max_edits
    ).selectExpr("struct(state, one AS city)", "struct(state, other AS city)")
    city_names = materialize(
        places.groupBy(expr("struct(state, city) AS node"))
        .agg(expr("sum(pings) AS ping_count"))
        .join(connected_components(edges), "node", "left")
        .selectExpr(
            "node.state",
            "node.city",
            "ping_count",
            "coalesce(component, node) AS cluster",
        )
    )
    clusters = city_names.groupBy("cluster").agg(
        most_frequent("city", "ping_count").alias("standard_city"),
        expr("count(*) AS group_size"),
    )
    return enrich(city_names, clusters, "cluster").drop("cluster")


def _read_non_null_pings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return RawSource(spark, data_dir).read("raw_geolocation").dropna(subset=columns)
