"""Tests for the per-cell trace counts in the pollution source map."""

import re

from airshed.plans.weather.directions import pollution_source_map
from tests.support import (
    assert_same_rows,
    time_at,
    run_sql_definition,
    get_physical_plan,
    make_measurement,
    write_tables,
)


def test_trace_revisiting_a_cell_counts_once_without_grouping_by_trace(spark, tmp_path):
    wind_speeds = [
        make_measurement(pollutant="wind_speed", value=1.0, time=time_at(hour))
        for hour in range(3)
    ]
    wind_directions = [
        {"measurement_id": wind["id"], "direction_deg": direction}
        for wind, direction in zip(wind_speeds, (90.0, 270.0, 90.0))
    ]
    pm25 = make_measurement(time=time_at(2), place=(80.2, 13.003))
    data_dir = write_tables(
        tmp_path, measurements=[*wind_speeds, pm25], wind_directions=wind_directions
    )
    cells = pollution_source_map(spark, data_dir)
    assert not re.search(r"keys=\[[^]]*pm25", get_physical_plan(cells))
    actual = cells.toArrow()
    assert (
        set(actual["n_traces"].to_pylist()) == {1}
        and sum(actual["n_steps"].to_pylist()) == 18
    )
    assert_same_rows(actual, run_sql_definition(data_dir, "pollution_source_map"))
