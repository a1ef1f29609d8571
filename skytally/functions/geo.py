"""Geospatial expressions for coordinate validation and great-circle distance."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_MILES = 3958.8


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Return true where both coordinates are non-null and in range."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def great_circle_miles(start: Column, end: Column) -> Column:
    """Return the haversine distance between two structs with ``lat`` and ``lon`` in degrees."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(start["lat"])) * cos(radians(end["lat"]))
    hav_angle = haversine(end["lat"] - start["lat"]) + cos_lat_product * haversine(
        end["lon"] - start["lon"]
    )
    # Floating-point error can push the value slightly above 1 for antipodal points.
    return (
        2
        * EARTH_RADIUS_MILES
        * asin(sqrt(when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )
