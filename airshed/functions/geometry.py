"""Expressions for points, distances and map projections. Coordinates are WGS84 degrees, longitude first."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    lit,
    log,
    radians,
    sin,
    sqrt,
    struct,
    tan,
    when,
)

from airshed.domain import CITY_BBOX, BoundingBox
from airshed.functions.values import ColumnOrName, as_column

WGS84 = 4326
EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = 111.195
TILE_PIXELS = 256


def make_point(lon: ColumnOrName, lat: ColumnOrName, srid: int = WGS84) -> Column:
    """Build a ``struct<x, y, srid>`` point, or null if either coordinate is null."""
    lon, lat = as_column(lon), as_column(lat)
    point = struct(lon.alias("x"), lat.alias("y"), lit(srid).alias("srid"))
    return when(lon.isNotNull() & lat.isNotNull(), point)


def point_x(point: ColumnOrName) -> Column:
    """Return the longitude of a point."""
    return as_column(point)["x"]


def point_y(point: ColumnOrName) -> Column:
    """Return the latitude of a point."""
    return as_column(point)["y"]


def in_bbox(
    lon: ColumnOrName, lat: ColumnOrName, bbox: BoundingBox = CITY_BBOX
) -> Column:
    """Check whether a point is within the bounding box, edges included. False if either coordinate is null."""
    lon, lat = as_column(lon), as_column(lat)
    return (
        lon.isNotNull()
        & lat.isNotNull()
        & lon.between(bbox.west, bbox.east)
        & lat.between(bbox.south, bbox.north)
    )


def haversine_km(
    lon_a: ColumnOrName, lat_a: ColumnOrName, lon_b: ColumnOrName, lat_b: ColumnOrName
) -> Column:
    """Compute the haversine distance between two points in kilometres."""
    sin_half_dlat = sin(radians(as_column(lat_b) - as_column(lat_a)) / 2)
    sin_half_dlon = sin(radians(as_column(lon_b) - as_column(lon_a)) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon**2
    )
    return asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine))) * (
        2 * EARTH_RADIUS_KM
    )


def unit_vector(lon: ColumnOrName, lat: ColumnOrName) -> list[Column]:
    """Convert coordinates to a 3D unit vector, so Euclidean distance preserves great-circle distance ordering."""
    lon, lat = radians(lon), radians(lat)
    return [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)]


def mercator_pixel(
    lon: ColumnOrName, lat: ColumnOrName, zoom: int
) -> tuple[Column, Column]:
    """Project a point to Web Mercator pixel coordinates, with the origin at the map's north-west corner."""
    map_size = float(TILE_PIXELS * 2**zoom)
    lat = radians(lat)
    northing = log(tan(lat) + 1 / cos(lat))
    return (
        map_size * (as_column(lon) + 180) / 360,
        map_size * (1 - northing / math.pi) / 2,
    )
