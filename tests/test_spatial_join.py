"""Tests comparing the point-in-polygon join with hand-written cases and an exact-arithmetic reference."""

import itertools
import math
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from airshed.operators.spatial_join import join_candidate_cells, spatial_join
from airshed.runtime import create_small_df
from tests.support import (
    frame,
    get_physical_plan,
    collect_sorted_rows,
    make_square_ring,
    make_ward,
)


def run_spatial_join(spark, points, wards, cell_deg=None):
    points_df = create_small_df(spark, points, "lon double, lat double")
    return collect_sorted_rows(
        spatial_join(points_df, frame(spark, wards, "wards"), cell_deg),
        "lon",
        "lat",
        "ward_id",
    )


def exact_point_in_polygons(polygons, x, y):
    """Check strict containment by ray casting with exact fractions. The ray points north rather than east."""
    x, y = Fraction(x), Fraction(y)
    inside = []
    for polygon in polygons:
        crossings = [0] * len(polygon)
        for ring_index, ring in enumerate(polygon):
            for (x1, y1), (x2, y2) in itertools.pairwise(
                [tuple(map(Fraction, vertex)) for vertex in ring]
            ):
                is_collinear = (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1)
                if (
                    is_collinear
                    and min(x1, x2) <= x <= max(x1, x2)
                    and min(y1, y2) <= y <= max(y1, y2)
                ):
                    return False
                crossings[ring_index] += (x1 > x) != (x2 > x) and y1 + (y2 - y1) * (
                    x - x1
                ) / (x2 - x1) > y
        inside.append(
            crossings[0] % 2 and not any(count % 2 for count in crossings[1:])
        )
    return any(inside)


@pytest.mark.parametrize("cell_deg", [None, 1.0, 0.3, 100.0])
def test_only_strictly_interior_points_match(spark, cell_deg):
    concave_ring = [[0, 0], [8, 0], [8, 8], [4, 5], [0, 8], [0, 0]]
    inside = [(0.5, 1), (2, 5), (6, 2)]
    outside = [
        (2, 2),
        (1, 2),
        (0, 4),
        (6, 6.5),
        (8, 8),
        (4, 7),
        (4, 5),
        (9, 1),
        (None, 1),
        (math.nan, 1),
        (1e300, 1),
    ]
    wards = [
        make_ward(1, "A", [concave_ring, make_square_ring(1, 1, 2)]),
        make_ward(2, "A", [concave_ring[::-1], make_square_ring(1, 1, 2)[::-1]]),
    ]
    assert run_spatial_join(spark, inside + outside, wards, cell_deg) == [
        (*point, n) for point in inside for n in (1, 2)
    ]


def test_invalid_geometry_parts_are_skipped(spark):
    malformed_ring = [[0, 0], None, [4, 0], [math.nan, 2], [4, 4], [7], [0, 4], [0, 0]]
    wards = [
        make_ward(1, "A", None, [], [malformed_ring, None, []]),
        make_ward(2, "A"),
        make_ward(3, "A", [None, make_square_ring(0, 0, 4)]),
    ]
    assert run_spatial_join(spark, [(1, 1), (5, 1)], wards) == [(1, 1, 1)]


def test_skewed_ward_sizes_do_not_inflate_grid_cell_count(spark):
    wards = [
        make_ward(1, "A", [make_square_ring(80, 13, 0.001)]),
        make_ward(2, "A", [[[81, 13], [81, 14], [-1e6, -1e6], [81, 13]]]),
    ]
    assert run_spatial_join(spark, [(80.0005, 13.0009), (80.9, 13.5)], wards) == [
        (80.0005, 13.0009, 1),
        (80.9, 13.5, 2),
    ]


def test_outlier_vertex_does_not_inflate_candidate_wards_or_edges_per_point(spark):
    def make_circle_ring(x, y):
        ring = [
            [
                x + 0.01 * math.cos(n * math.tau / 400),
                y + 0.01 * math.sin(n * math.tau / 400),
            ]
            for n in range(400)
        ]
        return [*ring, ring[0]]

    rings = [
        make_circle_ring(80.11 + 0.02 * (n % 8), 12.91 + 0.02 * (n // 8))
        for n in range(64)
    ]
    rings[45][250] = [0, 0]
    wards = [make_ward(n, "A", [ring]) for n, ring in enumerate(rings)]
    points = [(80.1 + x / 400, 12.9 + y / 400) for x in range(64) for y in range(64)]
    cells = join_candidate_cells(
        create_small_df(spark, points, "lon double, lat double"),
        frame(spark, wards, "wards"),
    )
    by_point = cells.selectExpr("*", "size(flatten(_rings.edges)) AS edges").groupBy(
        "lon", "lat"
    )
    candidate_counts = by_point.agg({"*": "count", "edges": "sum"})
    assert candidate_counts.filter("`count(1)` > 5 OR `sum(edges)` > 300").isEmpty()
    assert candidate_counts.filter("`sum(edges)` > 80").count() < len(points) / 20
    outlier_ward_points = [
        (x, y)
        for x, y, ward_id in run_spatial_join(spark, points[::9], wards)
        if ward_id == 45
    ]
    assert outlier_ward_points and outlier_ward_points == [
        point for point in points[::9] if exact_point_in_polygons([[rings[45]]], *point)
    ]


vertex_strategy = st.lists(st.integers(-6, 6), min_size=2, max_size=2)
ring_strategy = st.lists(vertex_strategy, min_size=3, max_size=8, unique_by=tuple).map(
    lambda ring: [*ring, ring[0]]
)
multipolygon_strategy = st.lists(
    st.lists(ring_strategy, min_size=1, max_size=3), min_size=1, max_size=2
)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=HealthCheck,
)
@given(
    st.lists(multipolygon_strategy, min_size=8, max_size=8),
    st.sampled_from([None, 1.0, 2.0, 0.7]),
)
def test_self_intersecting_polygons_match_exact_arithmetic(
    spark, multipolygons, cell_deg
):
    points = [(x / 2, y / 2) for x in range(-13, 14) for y in range(-13, 14)]
    expected = [
        (*point, n)
        for point in points
        for n, polygons in enumerate(multipolygons)
        if exact_point_in_polygons(polygons, *point)
    ]
    assert (
        run_spatial_join(
            spark,
            points,
            [make_ward(n, "A", *polygons) for n, polygons in enumerate(multipolygons)],
            cell_deg,
        )
        == expected
    )


def test_cells_are_broadcast_only_below_broadcast_limit(session, strained):
    points = session.range(10).selectExpr("double(id) AS lon", "id / 2 AS lat")
    plan = get_physical_plan(
        spatial_join(
            points,
            frame(session, [make_ward(1, "A", [make_square_ring(0, 0, 4)])], "wards"),
        )
    )
    assert ("SortMergeJoin" if session is strained else "BroadcastHashJoin") in plan
    assert "NestedLoop" not in plan and "Python" not in plan
