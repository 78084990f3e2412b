"""Transformations from raw geolocation pings to locations, used by cleaning, audits and streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.functions.text import normalize_name, zero_pad
from tillhouse.operators.duplicates import drop_exact_duplicates
from tillhouse.operators.filters import filter_ranges
from tillhouse.operators.repair import correct_where, map_values
from tillhouse.schemas import LINE_NO_COLUMN

ZIP = "geolocation_zip_code_prefix"
LAT = "geolocation_lat"
LNG = "geolocation_lng"
CITY = "geolocation_city"
STATE = "geolocation_state"

# Bounding box for Brazil, in degrees. Coordinates outside it are invalid and cannot be corrected.
COUNTRY_BOUNDS = {LAT: (-34, 5), LNG: (-74, -35)}

# Canonical city names for typos, abbreviations and encoding errors that remain after normalization.
CITY_ALIASES = {
    "saopaulo": "sao paulo",
    "sp": "sao paulo",
    "sa£o paulo": "sao paulo",
    "rj": "rio de janeiro",
    "bh": "belo horizonte",
}

# A city known to be recorded with the wrong state, and its correct state.
MISFILED_CITY = "rio de janeiro"
WRONG_STATE = "AC"
RIGHT_STATE = "RJ"


def is_misfiled() -> Column:
    """Return whether a row has the known city/state mismatch. Expects a standardized city name."""
    return (col(CITY) == MISFILED_CITY) & (col(STATE) == WRONG_STATE)


def standardize_city(frame: DataFrame) -> DataFrame:
    """Normalize the city name and resolve its aliases."""
    return map_values(frame.withColumn(CITY, normalize_name(CITY)), CITY, CITY_ALIASES)


def standardize_place(frame: DataFrame) -> DataFrame:
    """Standardize the city name, then correct the known city/state mismatch."""
    return correct_where(standardize_city(frame), is_misfiled(), STATE, RIGHT_STATE)


def filter_valid_pings(raw: DataFrame) -> DataFrame:
    """Keep in-country pings that have a zip code, and zero-pad it. Does not deduplicate."""
    valid_pings = filter_ranges(raw, COUNTRY_BOUNDS).where(f"{ZIP} IS NOT NULL")
    return valid_pings.withColumn(ZIP, zero_pad(ZIP))


def kept_pings(raw: DataFrame, ordinal: str = LINE_NO_COLUMN) -> DataFrame:
    """Deduplicate valid pings, keeping the first. Different city spellings count as distinct."""
    return drop_exact_duplicates(filter_valid_pings(raw), ordinal)


def aggregate_pings_by_place(
    raw: DataFrame, ordinal: str = LINE_NO_COLUMN
) -> DataFrame:
    """Aggregate valid, deduplicated pings by zip code, raw city and state, then standardize them.

    Each row has ``ping_count``, ``lat_sum``, ``lng_sum`` and the minimum ``ordinal``. Aggregating
    first means that strings are cleaned once per spelling rather than once per ping.
    """
    aggregated = (
        kept_pings(raw, ordinal)
        .groupBy(ZIP, CITY, STATE)
        .agg(
            expr("count(*) AS ping_count"),
            expr(f"sum({LAT}) AS lat_sum"),
            expr(f"sum({LNG}) AS lng_sum"),
            F.min(ordinal).alias(ordinal),
        )
    )
    return standardize_place(aggregated)
