"""Point-in-polygon join, implemented as an equi-join on grid cells.

Each ward is indexed on a grid. Interior cells match without a geometry test, exterior cells are
omitted, and boundary cells store the few edges that pass through them. A point falls in exactly one
cell, so it needs one hash lookup however detailed the boundaries are (Patel and DeWitt, "Partition based
spatial-merge join", 1996). Unusually large wards use coarser grids, and the outermost cells of every grid
extend to infinity. An outlier vertex therefore has no effect on other wards and little effect on its own.

Containment uses ray casting: a point is inside a ring if an eastward ray crosses the ring an odd number of times
(Hormann and Agathos, "The point in polygon problem for arbitrary polygons", 2001). The ray only needs tracing
within the point's grid column. The ring leaves and re-enters the column through the edges that cross its eastern
boundary, so the number of crossings beyond the column is odd exactly when an odd number of those edges end south
of the point. For edges in lower cells, this parity is precomputed.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, expr, lead, lit, struct, when

from airshed.domain import BoundingBox
from airshed.operators.readings import filter_finite
from airshed.operators.wards import explode_ward_edges, with_coordinates
from airshed.runtime import broadcast_if_small

# The median ward is about this many cells across. Cell sizes differ by powers of _GRID_RATIO to limit the grid count.
_CELLS_PER_WARD_SIDE = 12
_GRID_RATIO = 4
_MIN_CELL_DEG = 2.0**-20

# Estimated bytes per cell for a ring (excluding the zone name) and for an edge.
_RING_BYTES = 144
_EDGE_BYTES = 56

_RING_KEYS = ["ward_id", "zone_name", "_cell_deg", "polygon_no", "ring_no"]
_CELL_KEYS = ["_cell_deg", "_cell_x", "_cell_y"]

# Whether the ray crosses edge e; null if the point lies on the edge.
_RAY_CROSSES_EDGE_SQL = """
    lat >= e.y1 AND lat <= e.y2 AND
    CASE WHEN (e.x2 - e.x1) * (lat - e.y1) < (e.y2 - e.y1) * (lon - e.x1) THEN false
         WHEN (e.x2 - e.x1) * (lat - e.y1) > (e.y2 - e.y1) * (lon - e.x1) THEN lat < e.y2
         WHEN lon < least(e.x1, e.x2) OR lon > greatest(e.x1, e.x2) THEN false END"""
# For each ring: its mark if the point is inside, 0 if outside, null if on the boundary.
_RING_MARKS_SQL = f"""
    transform(_rings, ring -> ring.mark * int(
        aggregate(ring.edges, ring.odd_below, (odd, e) -> (odd != (e.exit_y <= lat)) != ({_RAY_CROSSES_EDGE_SQL}))))"""
# True if the point is inside an exterior ring and none of its holes. If any mark is null, array_contains is never false.
_CONTAINS_POINT_SQL = f"""
    _rings IS NULL
    OR exists(array({_RING_MARKS_SQL}), marks -> exists(marks, mark -> mark > 0 AND NOT array_contains(marks, -mark)))"""


def spatial_join(
    points_df: DataFrame, wards_df: DataFrame, cell_deg: float | None = None
) -> DataFrame:
    """Join each row to every ward that strictly contains its ``lon, lat``, adding ``ward_id, zone_name``.

    Coordinates are planar. A point on an edge, in a hole or without finite coordinates matches nothing,
    and a point in two wards produces two rows. ``ward_id`` must be unique. The cell size does not affect results.

    The points are not shuffled unless the cell index is too large to broadcast. Every row is tested, so reduce
    readings to distinct positions first.
    """
    return (
        join_candidate_cells(points_df, wards_df, cell_deg)
        .filter(_CONTAINS_POINT_SQL)
        .select(*points_df.columns, "ward_id", "zone_name")
    )


def join_candidate_cells(
    points_df: DataFrame, wards_df: DataFrame, cell_deg: float | None = None
) -> DataFrame:
    """Join each point to the candidate wards that overlap its cell, with the ``_rings`` to test it against."""
    grid_spec, wards_df = _choose_grids(wards_df, cell_deg)
    cell_sizes, size_bytes = _estimate_cell_index_size(wards_df, grid_spec)
    return (
        filter_finite(points_df, "lon", "lat")
        .withColumn("_cell_deg", explode(lit(cell_sizes or [1.0])))
        .selectExpr(
            "*",
            f"{grid_spec.column('lon')} AS _cell_x",
            f"{grid_spec.row('lat')} AS _cell_y",
        )
        .join(
            broadcast_if_small(_build_ward_cells(wards_df, grid_spec), size_bytes or 0),
            _CELL_KEYS,
        )
    )


class _GridSpec(NamedTuple):
    """Builds SQL expressions that clamp coordinates to ``extent`` and map them to cells of size ``_cell_deg``."""

    extent: BoundingBox

    def x(self, lon: str) -> str:
        return f"least(greatest({lon}, {self.extent.west}D), {self.extent.east}D)"

    def y(self, lat: str) -> str:
        return f"least(greatest({lat}, {self.extent.south}D), {self.extent.north}D)"

    def column(self, lon: str) -> str:
        return f"floor({self.x(lon)} / _cell_deg)"

    def row(self, lat: str) -> str:
        return f"floor({self.y(lat)} / _cell_deg)"

    def edge_cells(self) -> tuple[str, str, str, str]:
        """Return SQL for an edge's first and last grid column, and its first and last grid row."""
        return (
            self.column("least(x1, x2)"),
            self.column("greatest(x1, x2)"),
            self.row("y1"),
            self.row("y2"),
        )


def _choose_grids(
    wards_df: DataFrame, cell_deg: float | None
) -> tuple[_GridSpec, DataFrame]:
    """Return the grid spec and the wards with their cell size added as ``_cell_deg``.

    For robustness to outliers, the extent is based on each ward's median vertex and the scale on the median ward size.
    """
    median_lon, median_lat = (
        f"sort_array({axis})[size({axis}) DIV 2]" for axis in ("lons", "lats")
    )
    side_sql = (
        "greatest(array_max(lons) - array_min(lons), array_max(lats) - array_min(lats))"
    )
    agg_exprs = [
        f"min({median_lon})",
        f"min({median_lat})",
        f"max({median_lon})",
        f"max({median_lat})",
        "approx_percentile(side, 0.5)",
        "max(side)",
    ]
    ward_sizes_df = (
        with_coordinates(wards_df)
        .filter("size(lons) > 0")
        .selectExpr("*", f"{side_sql} AS side")
    )
    west, south, east, north, median_side, max_side = ward_sizes_df.selectExpr(
        *agg_exprs
    ).first()
    if median_side is None:
        return _GridSpec(BoundingBox(0, 0, 0, 0)), wards_df.withColumn(
            "_cell_deg", lit(1.0)
        )
    grid_spec = _GridSpec(
        BoundingBox(
            west - median_side,
            south - median_side,
            east + median_side,
            north + median_side,
        )
    )
    base_cell_deg = 2.0 ** round(
        math.log2(max(median_side / _CELLS_PER_WARD_SIDE, _MIN_CELL_DEG))
    )
    if cell_deg or max_side < _GRID_RATIO * _CELLS_PER_WARD_SIDE * base_cell_deg:
        return grid_spec, wards_df.withColumn(
            "_cell_deg", lit(cell_deg or base_cell_deg)
        )
    width = f"{grid_spec.x('array_max(lons)')} - {grid_spec.x('array_min(lons)')}"
    height = f"{grid_spec.y('array_max(lats)')} - {grid_spec.y('array_min(lats)')}"
    level = f"floor(log({_GRID_RATIO}, greatest(greatest({width}, {height}) / {_CELLS_PER_WARD_SIDE * base_cell_deg}D, 1)))"
    return grid_spec, with_coordinates(wards_df).selectExpr(
        "*", f"{base_cell_deg}D * pow({_GRID_RATIO}, {level}) AS _cell_deg"
    )


def _estimate_cell_index_size(
    wards_df: DataFrame, grid_spec: _GridSpec
) -> tuple[list[float], int | None]:
    """Return the cell sizes in use and an upper bound on the size of the ``_build_ward_cells`` output in bytes."""
    west, east, south, north = grid_spec.edge_cells()
    edges_by_ring = explode_ward_edges(wards_df, "_cell_deg").groupBy(*_RING_KEYS)
    cell_counts_df = edges_by_ring.agg(
        expr(
            f"(max({east}) - min({west}) + 1) * (max({north}) - min({south}) + 1) AS ring_cells"
        ),
        expr(f"sum(({east} - {west} + 1) * ({north} - {south} + 1)) AS edge_cells"),
    )
    size_bytes_sql = f"sum(({_RING_BYTES} + coalesce(octet_length(zone_name), 0)) * ring_cells + {_EDGE_BYTES} * edge_cells)"
    return cell_counts_df.selectExpr("collect_set(_cell_deg)", size_bytes_sql).first()


def _build_ward_cells(wards_df: DataFrame, grid_spec: _GridSpec) -> DataFrame:
    """Build the cell index: one row per ward and overlapping cell, with the ``_rings`` to test (null if interior).

    A ring's ``mark`` is the 1-based index of its polygon, negated for a hole.
    """
    ring_struct = struct(
        expr("IF(ring_no = 0, 1, -1) * (polygon_no + 1) AS mark"), "odd_below", "edges"
    )
    is_interior = expr("bool_and(ring_no = 0 AND size(edges) = 0)")
    rings_by_cell = _build_ring_cells(
        wards_df.repartition("ward_id"), grid_spec
    ).groupBy("ward_id", "zone_name", *_CELL_KEYS)
    return rings_by_cell.agg(
        when(~is_interior, collect_list(ring_struct)).alias("_rings")
    )


def _build_ring_cells(wards_df: DataFrame, grid_spec: _GridSpec) -> DataFrame:
    """Return one row per ring and cell that it passes through or encloses, with ``edges`` and ``odd_below``."""
    west, east, south, north = grid_spec.edge_cells()
    exit_y_sql = f"CASE WHEN _cell_x = {east} THEN double('inf') WHEN x1 > x2 THEN y1 ELSE y2 END"
    boundary_cells_df = (
        explode_ward_edges(wards_df, "_cell_deg")
        .selectExpr("*", f"explode(sequence({west}, {east})) AS _cell_x")
        .selectExpr("*", f"explode(sequence({south}, {north})) AS _cell_y")
        .groupBy(*_RING_KEYS, "_cell_x", "_cell_y")
        .agg(
            expr(
                f"collect_list(struct(x1, y1, x2, y2, {exit_y_sql} AS exit_y)) AS edges"
            ),
            expr(f"count_if(_cell_x < {east} AND _cell_y = {north}) AS exits"),
        )
    )
    grid_column_window = Window.partitionBy(*_RING_KEYS, "_cell_x").orderBy("_cell_y")
    # When the cumulative exit count is odd, the cells up to the next boundary cell are inside the ring.
    return (
        boundary_cells_df.withColumns(
            {
                "passed": F.sum("exits").over(grid_column_window),
                "next_y": lead("_cell_y").over(grid_column_window),
            }
        )
        .selectExpr(
            "*",
            "explode(sequence(0, IF(passed & 1 = 1, next_y - _cell_y - 1, 0))) AS step",
        )
        .selectExpr(
            *_RING_KEYS,
            "_cell_x",
            "_cell_y + step AS _cell_y",
            "IF(step = 0, edges, array()) AS edges",
            "step > 0 OR (passed - exits) & 1 = 1 AS odd_below",
        )
    )
