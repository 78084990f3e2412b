"""Streaming aggregation of geolocation pings into coordinates per zip code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnotnull, struct, when

from tillhouse.functions.aggregates import first_non_null
from tillhouse.plans.lake import Lake
from tillhouse.plans.pings import (
    CITY,
    LAT,
    LNG,
    STATE,
    ZIP,
    standardize_city,
    standardize_place,
    filter_valid_pings,
)
from tillhouse.schemas import LINE_NO_COLUMN
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.replay import replay


class ZipPositions(StreamJob):
    """Maintain the silver geolocation rows and ``ping_count``, upserting only affected zip codes."""

    name = "live_geolocation"
    inputs = ("raw_geolocation",)
    output_mode = "update"

    def __init__(self, inbox: str, lake: Lake):
        super().__init__(inbox, lake)
        self._zips = lake.keyed_table(self.name, [ZIP])

    def changes(self) -> DataFrame:
        # The state store compares keys bitwise, so add zero to normalize latitude -0.0 to 0.0.
        pings_df = filter_valid_pings(self.watch("raw_geolocation")).withColumn(
            LAT, col(LAT) + 0.0
        )
        # Deduplicate for coordinates only: a duplicate with a lower line number can affect names.
        coordinates_df = (
            pings_df.drop(LINE_NO_COLUMN).dropDuplicates().select(ZIP, LAT, LNG)
        )
        place_names_df = pings_df.select(ZIP, CITY, STATE, LINE_NO_COLUMN)
        city_state = when(isnotnull(STATE), struct(CITY, STATE))
        return (
            coordinates_df.unionByName(place_names_df, allowMissingColumns=True)
            .groupBy(ZIP)
            .agg(
                avg(LAT).alias(LAT),
                avg(LNG).alias(LNG),
                count(LAT).alias("ping_count"),
                first_non_null(CITY, LINE_NO_COLUMN).alias("first_city"),
                first_non_null(city_state, LINE_NO_COLUMN).alias("first_filing"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Correct the first state using the city from the same ping, which may not be first_city.
        with_state_df = standardize_place(batch_df.select("*", "first_filing.*"))
        upserts_df = standardize_city(with_state_df.withColumn(CITY, col("first_city")))
        self._zips.merge(
            upserts_df.select(ZIP, LAT, LNG, CITY, STATE, "ping_count"),
            batch_id=batch_id,
        )


def stream_geolocation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replay the geolocation pings as a stream and return one row per zip code."""
    return replay(spark, data_dir, lake_dir, ZipPositions)
