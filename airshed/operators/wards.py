"""Ward geometry operators: edges, areas, adjacency and shared borders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, cos, expr, radians

from airshed.functions.geometry import KM_PER_DEGREE, haversine_km
from airshed.functions.polygons import bbox_centre, planar_area
from airshed.operators.readings import filter_not_null

_VERTICES_SQL = "flatten(array_compact(flatten(array_compact(polygons))))"
_IS_FINITE_VERTEX_SQL = "v -> abs(get(v, 0) + get(v, 1)) < double('inf')"


def with_coordinates(wards_df: DataFrame) -> DataFrame:
    """Add the arrays ``lons`` and ``lats`` of all vertices that have finite coordinates."""
    coordinates_sql = "named_struct('lons', transform(vertices, v -> v[0]), 'lats', transform(vertices, v -> v[1]))"
    return wards_df.selectExpr(
        "*",
        f"inline(transform(array(filter({_VERTICES_SQL}, {_IS_FINITE_VERTEX_SQL})), vertices -> {coordinates_sql}))",
    )


def explode_ward_edges(wards_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per edge: ``ward_id, zone_name, polygon_no, ring_no, x1, y1, x2, y2`` and ``passthrough_cols``.

    Ring 0 is a polygon's exterior ring, and vertices without finite coordinates are skipped. Edges are normalised to
    point north, or east if horizontal. Winding order is therefore irrelevant, and adjacent wards represent their
    shared border with identical edges and agree on which side of it a point lies.
    """
    ring_cols = ["ward_id", "zone_name", *passthrough_cols, "polygon_no", "ring_no"]
    endpoints_sql = ", ".join(
        f"named_struct('y', ring[{i}][1], 'x', ring[{i}][0])"
        for i in ("i", "pmod(i + 1, size(ring))")
    )
    return (
        wards_df.selectExpr(
            "ward_id",
            "zone_name",
            *passthrough_cols,
            "posexplode(polygons) AS (polygon_no, polygon)",
        )
        .selectExpr("*", "posexplode(polygon) AS (ring_no, ring)")
        .selectExpr(*ring_cols, f"filter(ring, {_IS_FINITE_VERTEX_SQL}) AS ring")
        .selectExpr("*", "posexplode_outer(ring) AS (i, vertex)")
        .filter("i IS NOT NULL")
        .selectExpr(
            *ring_cols,
            f"least({endpoints_sql}) AS a",
            f"greatest({endpoints_sql}) AS b",
        )
        .selectExpr(*ring_cols, "a.x AS x1", "a.y AS y1", "b.x AS x2", "b.y AS y2")
    )


def compute_ward_areas(wards_df: DataFrame) -> DataFrame:
    """Return ``ward_id, zone_name, area_km2``, using an equirectangular projection at each ward's centre latitude."""
    _, centre_lat = bbox_centre(_VERTICES_SQL)
    area = planar_area("polygons") * KM_PER_DEGREE**2 * cos(radians(centre_lat))
    return wards_df.select("ward_id", "zone_name", area.alias("area_km2"))


def sample_ward_points(
    wards_df: DataFrame, n_scanlines: int = 16, points_per_segment: int = 8
) -> DataFrame:
    """Sample points ``ward_id, lon, lat`` inside each ward, each with the ``area`` it represents in square degrees.

    Each polygon is crossed by ``n_scanlines`` evenly spaced horizontal scanlines, and each interior segment gets
    ``points_per_segment`` points. The spacing scales with the polygon's size, so even sliver polygons are sampled.
    """
    edges_df = explode_ward_edges(wards_df)
    polygon_window = Window.partitionBy("ward_id", "polygon_no")
    south = F.min("y1").over(polygon_window)
    north = F.max("y2").over(polygon_window)
    return (
        edges_df.withColumns({"south": south, "spacing": (north - south) / n_scanlines})
        .selectExpr("*", f"explode(sequence(0, {n_scanlines - 1})) AS line")
        .selectExpr("*", "south + (line + 0.5D) * spacing AS lat")
        .filter("y1 <= lat AND lat < y2")
        .groupBy("ward_id", "polygon_no", "lat", "spacing")
        .agg(
            expr(
                "sort_array(collect_list(x1 + (x2 - x1) * (lat - y1) / (y2 - y1))) AS crossings"
            )
        )
        .selectExpr("*", "posexplode(crossings) AS (i, west)")
        .selectExpr(
            "*", f"(get(crossings, i + 1) - west) / {points_per_segment} AS step"
        )
        .filter("i & 1 = 0 AND step > 0")
        .selectExpr("*", f"explode(sequence(0, {points_per_segment - 1})) AS point")
        .selectExpr(
            "ward_id",
            "west + (point + 0.5D) * step AS lon",
            "lat",
            "step * spacing AS area",
        )
    )


def find_ward_neighbours(wards_df: DataFrame) -> DataFrame:
    """Return ``ward_id, neighbour`` in both directions for wards that share a vertex."""
    vertices_df = wards_df.selectExpr("ward_id", f"explode({_VERTICES_SQL}) AS vertex")
    coordinates_df = filter_not_null(
        vertices_df.selectExpr("ward_id", "get(vertex, 0) AS x", "get(vertex, 1) AS y"),
        "x",
        "y",
    )
    return (
        _find_adjacent_areas(coordinates_df, ["x", "y"], "ward_id")
        .select("ward_id", "neighbour")
        .distinct()
    )


def compute_zone_borders(wards_df: DataFrame) -> DataFrame:
    """Return ``zone_name, neighbour, border_km`` in both directions for zones that share edges."""
    shared_edges_df = _find_adjacent_areas(
        explode_ward_edges(wards_df), ["x1", "y1", "x2", "y2"], "zone_name"
    )
    length_km = haversine_km("x1", "y1", "x2", "y2")
    return (
        shared_edges_df.groupBy("zone_name", "neighbour")
        .agg(F.sum(length_km).alias("border_km"))
        .filter("border_km > 0")
    )


def _find_adjacent_areas(
    df: DataFrame, coordinate_cols: Sequence[str], area_col: str
) -> DataFrame:
    """Pair each area with every ``neighbour`` sharing a vertex or edge. Few areas meet at one, so fan-out is small."""
    return (
        df.groupBy(*coordinate_cols)
        .agg(collect_set(area_col).alias("areas"))
        .selectExpr("*", f"explode(areas) AS {area_col}")
        .selectExpr(
            *coordinate_cols,
            area_col,
            f"explode(array_remove(areas, {area_col})) AS neighbour",
        )
    )
