"""Column expressions for cadastral codes, coordinates and map tiles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
MAX_LATITUDE = 85
COMMUNE_CODE_LENGTH = 5
SECTION_CODE_LENGTH = 10
PARCEL_ID_LENGTH = 14


def section_code(parcel_id: Column) -> Column:
    """Extract the cadastral section prefix of a parcel ID. Shorter IDs are returned unchanged."""
    return F.substring(parcel_id, 1, SECTION_CODE_LENGTH)


def is_valid_position(longitude: Column, latitude: Column) -> Column:
    """Check that coordinates are within Web Mercator bounds and not (0, 0), which means unknown."""
    return (
        (longitude >= -180)
        & (longitude < 180)
        & latitude.between(-MAX_LATITUDE, MAX_LATITUDE)
        & ((longitude != 0) | (latitude != 0))
    )


def unit_vector(longitude: Column, latitude: Column) -> dict[str, Column]:
    """Convert coordinates in degrees to Cartesian x, y and z on the unit sphere."""
    lon = F.radians(longitude)
    lat = F.radians(latitude)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def great_circle_m(squared_chord: Column) -> Column:
    """Convert a squared chord length on the unit sphere to great-circle distance in metres."""
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(squared_chord) / 2)


def tile_x(longitude: Column, zoom: Column) -> Column:
    """Return the Web Mercator tile x index for a longitude."""
    return F.floor(2**zoom * (longitude + 180) / 360).cast("int")


def tile_y(latitude: Column, zoom: Column) -> Column:
    """Return the Web Mercator tile y index for a latitude, counted from the north."""
    mercator = F.asinh(F.tan(F.radians(latitude)))
    return F.floor(2**zoom * (1 - mercator / math.pi) / 2).cast("int")
