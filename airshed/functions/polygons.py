"""Planar geometry on arrays nested as polygons > rings > vertices > [longitude, latitude].

Arguments are SQL expression strings, usually column names, because nested lambdas are more readable in SQL.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def distance_to_edge(x: str, y: str) -> Column:
    """Compute the planar distance from a point to the line segment in columns ``x1, y1, x2, y2``."""
    projection = f"try_divide(({x} - x1) * (x2 - x1) + ({y} - y1) * (y2 - y1), pow(x2 - x1, 2) + pow(y2 - y1, 2))"
    clamped = f"least(greatest({projection}, 0D), 1D)"
    return expr(
        f"hypot({x} - x1 - {clamped} * (x2 - x1), {y} - y1 - {clamped} * (y2 - y1))"
    )


def planar_area(polygons: str) -> Column:
    """Compute the area of the exterior rings minus the holes in square degrees, regardless of winding order."""
    # Measure heights from the ring's first vertex to keep the trapezoids small and limit floating-point error.
    trapezoid = "(get(b, 0) - get(a, 0)) * (get(a, 1) + get(b, 1) - 2 * get(get(ring, 0), 1)) / 2"
    trapezoids = f"zip_with(ring, slice(ring, 2, size(ring)), (a, b) -> {trapezoid})"
    ring_areas = f"transform(polygon, (ring, i) -> IF(i = 0, 1, -1) * abs({_array_sum_sql(trapezoids)}))"
    return expr(
        _array_sum_sql(
            f"transform({polygons}, polygon -> {_array_sum_sql(ring_areas)})"
        )
    )


def bbox_centre(vertices: str) -> tuple[Column, Column]:
    """Return the longitude and latitude of the centre of a vertex array's bounding box, or nulls if it is empty."""
    lon, lat = (f"transform({vertices}, v -> get(v, {axis}))" for axis in (0, 1))
    return expr(f"(array_min({lon}) + array_max({lon})) / 2"), expr(
        f"(array_min({lat}) + array_max({lat})) / 2"
    )


def _array_sum_sql(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, part) -> total + coalesce(part, 0D))"
