"""Geospatial distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def great_circle_miles(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Return the haversine distance in miles between two points given in degrees, or null if any input is null."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat))
    squared_half_chord = haversine(to_lat - from_lat) + cos_lat_product * haversine(
        to_lon - from_lon
    )
    # Clamp to 1: for antipodal points, floating-point error can push the value outside the domain of asin.
    half_chord = F.when(squared_half_chord > 1, 1.0).otherwise(
        F.sqrt(squared_half_chord)
    )
    return 2 * EARTH_RADIUS_MILES * F.asin(half_chord)
