"""Tests for zone percentiles with more groups than one task can sketch without a sort-based aggregation."""

import re

from airshed.plans.zones.areas import compute_zone_percentiles
from tests.support import (
    frame,
    get_physical_plan,
    make_measurement,
    collect_sorted_rows,
    make_square_ring,
    make_ward,
)


def test_many_groups_are_repartitioned_before_partial_aggregation(strained):
    rows = [
        make_measurement(pollutant=f"p{n:03}", value=n + offset, place=(1, 1))
        for n in range(200)
        for offset in (0.0, 1.0, 2.0)
    ]
    percentiles_df = compute_zone_percentiles(
        frame(strained, rows),
        frame(strained, [make_ward(1, "A", [make_square_ring(0, 0, 4)])], "wards"),
    )
    assert re.search(
        r"partial_percentile_approx.*hashpartitioning\(zone_name",
        get_physical_plan(percentiles_df),
        re.DOTALL,
    )
    assert collect_sorted_rows(percentiles_df) == [
        ("A", f"p{n:03}", 3, n + 1, n + 2, n + 2) for n in range(200)
    ]
