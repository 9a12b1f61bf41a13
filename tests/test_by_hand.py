"""Small test cases with hand-calculated expected results."""

import numpy as np
import pytest

from airshed.operators.wards import sample_ward_points
from airshed.plans.maps.surfaces import aggregate_surface_by_ward
from airshed.plans.models.dispersion import model_dispersion
from airshed.plans.models.faults import score_sensors
from airshed.plans.network.movements import compute_daily_movements
from airshed.plans.stations.air_quality_index import compute_daily_aqi
from airshed.plans.weather.directions import (
    compute_wind_roses,
    compute_back_trajectories,
)
from airshed.plans.weather.fits import fit_confidence_band, robust_weather_fits
from airshed.plans.weather.reports import humidity_report, weather_report
from airshed.plans.zones.sensitivity import score_equal_weighted_zone_risk
from airshed.runtime import create_small_df
from tests.support import (
    time_at,
    frame,
    make_measurement,
    collect_sorted_rows,
    make_square_ring,
    make_ward,
    write_tables,
)

CITY_WARDS = [make_ward(1, "Centre", [make_square_ring(80, 12.5, 1)])]


def make_unevenly_polled_measurements(value_fns: dict) -> list[dict]:
    """Build readings at four timestamps, two polled three times. Averaging three copies of 60.2 introduces rounding error."""
    hours = (0, 1, 2, 2, 2, 3, 3, 3)
    return [
        make_measurement("A", pollutant, value_fn(hour), time_at(hour))
        for pollutant, value_fn in value_fns.items()
        for hour in hours
    ]


def test_constant_predictor_with_duplicates_yields_no_fit(spark, tmp_path):
    rows = make_unevenly_polled_measurements(
        {
            "pm25": lambda hour: 10.0 * hour,
            "humidity": lambda _: 60.2,
            "temperature": lambda _: 0.1,
        }
    )
    data_dir = write_tables(tmp_path, measurements=rows)
    assert collect_sorted_rows(
        humidity_report(spark, data_dir), "n", "slope", "intercept", "r2"
    ) == [(4, None, None, None)]
    assert collect_sorted_rows(
        weather_report(spark, data_dir), "temp_pairs", "temp_slope", "temp_r2"
    ) == [(4, None, None)]
    assert (
        collect_sorted_rows(
            robust_weather_fits(spark, data_dir), "n", "slope", "mean_loss"
        )
        == [(4, None, None)] * 2
    )
    assert fit_confidence_band(spark, data_dir).isEmpty()


def test_constant_pm25_with_duplicates_yields_null_r2(spark, tmp_path):
    rows = make_unevenly_polled_measurements(
        {"pm25": lambda _: 60.2, "humidity": lambda hour: 10.0 * hour}
    )
    fit = humidity_report(spark, write_tables(tmp_path, measurements=rows)).first()
    assert (fit.slope, fit.intercept, fit.r2) == pytest.approx((0, 60.2, None))


def test_surface_aggregation_covers_wards_of_any_size(spark):
    """PM2.5 increases by 10 per 0.01 degrees eastward and is 60 at longitude 80.165."""
    cells = [
        (time_at().date(), x, y, 10.0 * x, 1.0) for x in range(25) for y in range(40)
    ]
    surface_df = create_small_df(
        spark, cells, "day date, grid_x int, grid_y int, pm25 double, nearest_km double"
    )
    wards = [
        make_ward(1, "A", [make_square_ring(80.1647, 13.0001, 0.0004)]),
        make_ward(2, "A", [make_square_ring(80.2, 13, 0.1)]),
        make_ward(3, "A"),
    ]
    ward_stats_df = aggregate_surface_by_ward(surface_df, frame(spark, wards, "wards"))
    expected = [(1, 59.9, 0.25, "Moderate"), (2, 145, 1, "High"), (3, None, None, None)]
    assert collect_sorted_rows(
        ward_stats_df, "ward_id", "avg_pm25", "share_over", "level"
    ) == [pytest.approx(row) for row in expected]


def test_sample_points_exclude_holes_and_sum_to_ward_area(spark):
    wards_df = frame(
        spark,
        [
            make_ward(
                1,
                "A",
                [make_square_ring(0, 0, 4), make_square_ring(1, 1, 2)],
                [make_square_ring(10, 10, 0.5)],
            )
        ],
        "wards",
    )
    points = collect_sorted_rows(sample_ward_points(wards_df), "lon", "lat", "area")
    assert sum(area for _, _, area in points) == pytest.approx(12.25)
    assert not any(1 <= lon <= 3 and 1 <= lat <= 3 for lon, lat, _ in points)


def test_shared_station_name_is_not_classified_as_movement(spark):
    lat_offsets = {
        "fixed": [0] * 4,
        "wobbling": [0, 1e-4] * 2,
        "moved": [0, 0, 0.1, 0.1],
        "mobile": [0, 0.01, 0.02, 0.03],
    }
    lat_offsets |= {"in turns": [0, 0.1] * 2}
    rows = [
        make_measurement(name, time=time_at(hour), place=(80.2, 13 + offset))
        for name in lat_offsets
        for hour, offset in enumerate(lat_offsets[name])
    ]
    rows += [
        make_measurement("at once", time=time_at(hour), place=(80.2, 13 + offset))
        for hour in range(4)
        for offset in (0, 0.1)
    ]
    assert collect_sorted_rows(
        compute_daily_movements(frame(spark, rows)),
        "station_name",
        "movement",
        "distance_km",
    ) == [
        ("at once", "shared_name", None),
        ("fixed", "fixed", 0),
        ("in turns", "shared_name", None),
        ("mobile", "mobile", pytest.approx(3.3358, abs=1e-4)),
        ("moved", "moved", pytest.approx(11.1195, abs=1e-4)),
        ("wobbling", "wobbling", pytest.approx(0.0334, abs=1e-4)),
    ]


def test_aqi_uses_highest_pollutant_sub_index(spark):
    daily_series = [
        ("A", "pm25", 75.0, 16),
        ("A", "no2", 60.0, 24),
        ("B", "pm25", 300.0, 15),
        ("B", "no2", 20.0, 16),
    ]
    rows = [
        make_measurement(name, pollutant, value, time_at(hour))
        for name, pollutant, value, n_hours in daily_series
        for hour in range(n_hours)
    ]
    assert collect_sorted_rows(compute_daily_aqi(frame(spark, rows)).drop("day")) == [
        ("A", 150, 75, 150, "pm25", "Moderate"),
        ("B", None, 25, 25, "no2", "Good"),
    ]


def test_zone_risk_weights_stations_and_days_equally(spark):
    rows = [make_measurement("Busy", value=100.0) for _ in range(8)] + [
        make_measurement("Calm", value=20.0, time=time_at(h)) for h in (0, 24)
    ]
    risk_df = score_equal_weighted_zone_risk(
        frame(spark, rows), frame(spark, CITY_WARDS, "wards")
    )
    assert collect_sorted_rows(
        risk_df, "busiest_share", "pooled_pm25", "avg_pm25", "level"
    ) == [(0.8, 84, 40, "Moderate")]


def test_early_sensor_fault_is_not_treated_as_baseline(spark):
    rng = np.random.default_rng(0)
    city_levels = rng.lognormal(4, 0.3, 60)
    rows = []
    for n in range(12):
        station_levels = (
            city_levels
            * rng.lognormal(0, 0.02, 60)
            * np.where((np.arange(60) < 7) & (n == 0), 2, 1)
        )
        rows += [
            make_measurement(
                f"S{n}", "pm25", value, time_at(days=d), (80.2 + n / 100, 13)
            )
            for d, value in enumerate(station_levels)
        ]
    flagged_df = score_sensors(frame(spark, rows)).filter("fault_score >= 0.5")
    assert collect_sorted_rows(flagged_df, "station_name", "day") == [
        ("S0", time_at(24 * day).date()) for day in range(7)
    ]


def test_day_without_wind_data_keeps_measured_level(spark):
    rows = [
        make_measurement(value=20.0),
        make_measurement("A", "wind_speed", 2.0),
        make_measurement(value=97.0, time=time_at(24)),
    ]
    daily_df = model_dispersion(frame(spark, rows), frame(spark, CITY_WARDS, "wards"))
    assert collect_sorted_rows(
        daily_df, "measured_pm25", "measured_level", "adjusted_pm25"
    ) == [(20, "Low", 58.5), (97, "High", None)]


def test_north_wind_yields_north_sector_and_back_trajectory(spark):
    wind_speeds = [
        make_measurement("A", "wind_speed", speed) for speed in (4.0, 8.0, 0.0, 5.0)
    ]
    degrees = (0.0, 360.0, None, 990.0)
    wind_directions = [
        {"measurement_id": row["id"], "direction_deg": value}
        for row, value in zip(wind_speeds, degrees)
    ]
    input_dfs = frame(spark, [make_measurement(value=80.0), *wind_speeds]), frame(
        spark, wind_directions, "wind_directions"
    )
    assert collect_sorted_rows(
        compute_wind_roses(*input_dfs), "sector", "frequency", "avg_wind"
    ) == [(-1, 1 / 3, 0), (0, 2 / 3, 6)]
    # Each step covers 3.6 km (4.14 cells), and the preceding hour has no wind data.
    assert collect_sorted_rows(compute_back_trajectories(*input_dfs)) == [
        (10265, 1664 + 4 * step, 1, 1, 80) for step in range(1, 7)
    ]
