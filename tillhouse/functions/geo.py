"""Distance calculations for latitude and longitude in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

from tillhouse.functions.columns import ColumnOrName

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat1: ColumnOrName, lng1: ColumnOrName, lat2: ColumnOrName, lng2: ColumnOrName
) -> Column:
    """Return the haversine distance: exactly 0 for identical points, null if any input is null."""
    lat1, lng1, lat2, lng2 = map(radians, (lat1, lng1, lat2, lng2))
    lng_term = cos(lat1) * cos(lat2) * sin((lng2 - lng1) / 2) ** 2
    haversine = sin((lat2 - lat1) / 2) ** 2 + lng_term
    return atan2(sqrt(haversine), sqrt(F.abs(1 - haversine))) * (2 * EARTH_RADIUS_KM)


def unit_vector(lat: ColumnOrName, lng: ColumnOrName) -> dict[str, Column]:
    """Convert to unit-sphere ``x``, ``y`` and ``z``, avoiding antimeridian and pole edge cases."""
    lat, lng = radians(lat), radians(lng)
    return {"x": cos(lat) * cos(lng), "y": cos(lat) * sin(lng), "z": sin(lat)}
