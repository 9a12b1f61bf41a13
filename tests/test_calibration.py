"""Tests for sensor calibration against a brute-force pairwise comparison and a dense solver."""

import numpy as np
import pandas as pd

from airshed.operators.graph_equations import solve_laplacian_system
from airshed.plans.network.calibration import sensor_calibration
from airshed.runtime import create_small_df
from airshed.sources.versions import read_published
from tests.support import run_sql_definition, great_circle_km, collect_sorted_rows


def test_calibration_factors_match_least_squares_solution(spark, data_dir, tmp_path):
    readings = (
        run_sql_definition(data_dir, "city_readings")
        .to_pandas()
        .query("pollutant == 'pm25' and 0 < value < inf")
    )
    readings = readings.dropna(subset=["station_name", "measured_at"]).sort_values("id")
    by_hour = readings.groupby(["station_name", readings.measured_at.dt.floor("h")])
    hourly = by_hour.agg({"value": "mean", "lon": "last", "lat": "last"}).reset_index()
    pairs = hourly.merge(hourly, on="measured_at").query(
        "station_name_x != station_name_y"
    )
    pairs = pairs[
        great_circle_km(pairs.lon_x, pairs.lat_x, pairs.lon_y, pairs.lat_y) <= 0.1
    ]
    stations = sorted(set(readings.station_name))
    pair_counts = pd.crosstab(pairs.station_name_x, pairs.station_name_y).reindex(
        stations, columns=stations, fill_value=0
    )
    log_ratio_sums = (
        np.log(pairs.value_y / pairs.value_x)
        .groupby(pairs.station_name_x)
        .sum()
        .reindex(stations, fill_value=0)
    )

    actual = (
        sensor_calibration(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("station_name")
        .sort_index()
    )
    assert len(pairs) and list(actual.index) == stations
    assert list(actual.n_meetings) == list(pair_counts.sum()) and list(
        actual.n_partners
    ) == list((pair_counts > 0).sum())
    assert np.allclose(
        np.log(actual.factor),
        np.linalg.solve(np.diag(1 + pair_counts.sum()) - pair_counts, log_ratio_sums),
    )
    calibrated = (
        read_published(spark, f"{tmp_path}/calibrated_readings")
        .toPandas()
        .sort_values("id")
    )
    assert np.allclose(
        calibrated.calibrated_value,
        readings.value * readings.station_name.map(actual.factor),
    )


def test_laplacian_solver_matches_numpy_with_single_and_multiple_blocks(session):
    weights = np.zeros((5, 5))
    weights[[0, 1, 2, 3, 0], [1, 2, 3, 4, 3]] = [1000, 2, 30, 1, 7]
    weights, targets = weights + weights.T, np.array([5.0, -1, 0, 2, -3])
    rows = [(a, b, weights[a, b]) for a, b in np.argwhere(weights).tolist()]
    edges_df = create_small_df(
        session, rows, "node bigint, neighbour bigint, weight double"
    )
    solution_df = solve_laplacian_system(
        edges_df,
        create_small_df(
            session, list(enumerate(targets)), "node bigint, target double"
        ),
    )
    expected = np.linalg.solve(np.diag(1 + weights.sum(axis=1)) - weights, targets)
    assert np.allclose(
        [value for _, value in collect_sorted_rows(solution_df)], expected
    )
