"""Tests for the trained models: against NumPy where an exact solution exists, otherwise on held-out data."""

import itertools
import math
import sys

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from airshed.definitions import list_definitions
from airshed.domain import WEATHER_PARAMETERS
from airshed.jobs import JOBS
from airshed.operators.readings import aggregate_hourly_pm25
from airshed.plans.models.dispersion import model_dispersion, wind_dispersion
from airshed.plans.models.faults import (
    score_sensors,
    score_stations,
    sensor_fault_scores,
)
from airshed.plans.models.forecasts import (
    backtest_daily,
    backtest_hourly,
    exceedance_forecast,
    pm25_forecast,
)
from airshed.plans.models.profiles import (
    cluster_profiles,
    build_daily_profiles,
    station_profile_clusters,
)
from airshed.plans.models.weather_model import (
    pm25_weather_model,
    weather_normalized_pm25,
)
from airshed.sources.tables import read_table
from tests.support import (
    UNITS,
    assert_same_rows,
    time_at,
    run_sql_definition,
    frame,
    make_measurement,
    collect_sorted_rows,
    make_square_ring,
    make_ward,
    write_tables,
)

JOBS_WITHOUT_SQL_DEFINITION = [name for name in JOBS if name not in list_definitions()]


def compute_station_means(data_dir: str, period: str) -> pd.DataFrame:
    return (
        run_sql_definition(data_dir, "station_pm25")
        .to_pandas()
        .groupby(["station_name", period], as_index=False)
        .value.mean()
    )


def get_80th_percentile(periods: pd.Series):
    return periods.sort_values().iloc[math.ceil(len(periods) * 4 / 5) - 1]


def test_weather_model_matches_numpy_and_can_be_reloaded(spark, data_dir, tmp_path):
    readings = run_sql_definition(data_dir, "series_readings").to_pandas()
    readings = readings[
        np.where(
            readings.pollutant == "pm25",
            readings.value >= 0,
            readings.unit == readings.pollutant.map(UNITS),
        )
    ]
    examples = readings.pivot_table(
        "value", ["station_name", "day", "measured_at"], "pollutant"
    )
    examples = examples[["pm25", *WEATHER_PARAMETERS]].dropna()
    design_matrix = np.column_stack(
        [np.ones(len(examples)), examples[list(WEATHER_PARAMETERS)]]
    )
    coefficients = np.linalg.lstsq(design_matrix, examples.pm25)[0]
    predicted = design_matrix @ coefficients
    mse = np.mean((examples.pm25 - predicted) ** 2)
    metrics = (math.sqrt(mse), 1 - mse / examples.pm25.var(ddof=0))
    model = pm25_weather_model(spark, data_dir, str(tmp_path)).first()
    assert model == pytest.approx((len(design_matrix), *coefficients, *metrics))

    normalized = weather_normalized_pm25(spark, data_dir).toArrow()
    expected = (
        (examples.pm25 - predicted + predicted.mean())
        .groupby(["station_name", "day"])
        .mean()
    )
    assert np.allclose(
        normalized.to_pandas()
        .set_index(["station_name", "day"])
        .normalized_pm25.sort_index(),
        expected,
    )
    assert_same_rows(
        weather_normalized_pm25(spark, data_dir, f"{tmp_path}/weather_model").toArrow(),
        normalized,
    )


@pytest.mark.parametrize("wind", [lambda n: 0.1, lambda n: 0.1 * n - 0.3 * n**2])
def test_weather_model_is_null_for_collinear_features(spark, tmp_path, wind):
    observations = [
        {"pm25": n**3, "temperature": n, "humidity": n**2, "wind_speed": wind(n)}
        for n in range(9)
    ]
    rows = [
        make_measurement("A", name, value, time_at(n))
        for n, observation in enumerate(observations)
        for name, value in observation.items()
    ]
    # Add duplicates to introduce floating-point error: the mean of three copies of 0.1 is not exactly 0.1.
    data_dir = write_tables(
        tmp_path,
        measurements=rows
        + [make_measurement("A", "wind_speed", wind(0)) for _ in range(2)],
    )
    assert pm25_weather_model(spark, data_dir).first() == (9, *[None] * 6)
    assert collect_sorted_rows(
        weather_normalized_pm25(spark, data_dir), "n_examples", "normalized_pm25"
    ) == [(9, None)]


def test_hourly_forecast_beats_persistence_baseline(spark, data_dir):
    hourly = compute_station_means(data_dir, "hour")
    origins = hourly[hourly.hour >= get_80th_percentile(hourly.hour)].assign(
        hour=lambda df: df.hour + pd.Timedelta("6h")
    )
    expected = origins.merge(hourly, on=["station_name", "hour"])
    forecasts = (
        pm25_forecast(spark, data_dir)
        .toPandas()
        .sort_values(["station_name", "target_hour"])
    )
    assert list(zip(forecasts.station_name, forecasts.target_hour)) == list(
        zip(expected.station_name, expected.hour)
    )
    assert np.allclose(
        forecasts[["last_known", "actual"]], expected[["value_x", "value_y"]]
    )
    assert forecasts.predicted.between(0, 1e4).all()
    assert (forecasts.predicted - forecasts.actual).abs().mean() < 0.9 * (
        forecasts.last_known - forecasts.actual
    ).abs().mean()


def test_daily_forecast_beats_base_rate(spark, sample_dir):
    assert_daily_forecast_beats_the_base_rate(spark, sample_dir)


def test_daily_forecast_tracks_slow_cycles_despite_missing_and_invalid_data(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    rows = [
        make_measurement(None),
        make_measurement(time=None),
        make_measurement("S0", value=math.nan),
        make_measurement("S1", value=-999.0, time=time_at(900)),
    ]
    for n, day in itertools.product(range(12), range(40)):
        level = 60 * math.exp(0.5 * math.sin(day / 5 + n) + rng.normal(0, 0.1))
        rows += [
            make_measurement(f"S{n}", value=level, time=time_at(24 * day + hour))
            for hour in range(rng.integers(0, 9))
        ]
    assert_daily_forecast_beats_the_base_rate(
        spark, write_tables(tmp_path, measurements=rows)
    )


def assert_daily_forecast_beats_the_base_rate(spark, data_dir):
    daily = compute_station_means(data_dir, "day")
    examples = daily.assign(day=daily.day + pd.Timedelta("1D")).merge(
        daily, on=["station_name", "day"]
    )
    is_test = examples.day >= get_80th_percentile(examples.day)
    forecasts = (
        exceedance_forecast(spark, data_dir)
        .toPandas()
        .sort_values(["station_name", "day"])
    )
    assert list(zip(forecasts.station_name, forecasts.day)) == list(
        zip(examples[is_test].station_name, examples[is_test].day)
    )
    assert np.allclose(forecasts.previous_mean, examples[is_test].value_x)
    assert list(forecasts.exceeded) == list(examples[is_test].value_y > 60)
    assert forecasts.probability.between(0, 1).all()
    base_rate = (examples[~is_test].value_y > 60).mean()
    assert ((forecasts.probability - forecasts.exceeded) ** 2).mean() < 0.8 * (
        (base_rate - forecasts.exceeded) ** 2
    ).mean()


@pytest.mark.parametrize(
    ("backtest", "future", "made_before", "forecast"),
    [
        (
            lambda df: backtest_hourly(aggregate_hourly_pm25(df)),
            time_at(62),
            f"target_hour < '{time_at(68)}'",
            "predicted",
        ),
        (backtest_daily, time_at(48), "true", "probability"),
    ],
)
def test_forecasts_do_not_leak_future_data(
    spark, odd_dir, backtest, future, made_before, forecast
):
    history_df = read_table(spark, odd_dir, "measurements")
    perturbed_df = history_df.withColumn(
        "value", expr(f"IF(measured_at >= '{future}', value * 7, value)")
    )
    expected_df, actual_df = (
        backtest(df).where(made_before).select("station_name", forecast)
        for df in (history_df, perturbed_df)
    )
    assert not expected_df.isEmpty()
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def test_clustering_is_compact_deterministic_and_assigns_nearest_centroid(
    spark, data_dir
):
    readings = run_sql_definition(data_dir, "station_pm25").to_pandas()
    means = readings.pivot_table("value", "station_name", readings.measured_at.dt.hour)
    profiles = means.div(means.mean(axis=1), axis=0).dropna()
    assignments = station_profile_clusters(spark, data_dir).toArrow()
    actual = assignments.to_pandas().set_index("station_name").sort_index()
    centroids = profiles.groupby(actual.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(actual.index) == list(profiles.index) and list(centroids.index) == [
        0,
        1,
        2,
        3,
    ]
    assert list(actual.peak_hour) == list(profiles.idxmax(axis=1))
    assert np.allclose(actual.distance, distances.min(axis=1))
    assert (actual.distance**2).sum() < 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    shuffled_df = read_table(spark, data_dir, "measurements").repartition(5)
    assert_same_rows(
        cluster_profiles(build_daily_profiles(shuffled_df)).toArrow(), assignments
    )


@pytest.mark.parametrize("peaks", [[3, 3], [3, 3, 8], [1, 2, 3, 4, 4, 4]])
def test_cluster_count_matches_distinct_profile_count(spark, peaks):
    rows = [
        make_measurement(f"S{n}", value=10.0 + (h == peak), time=time_at(h))
        for n, peak in enumerate(peaks)
        for h in range(24)
    ]
    cluster_peaks = set(
        collect_sorted_rows(
            cluster_profiles(build_daily_profiles(frame(spark, rows))),
            "cluster",
            "peak_hour",
        )
    )
    assert sorted(cluster for cluster, _ in cluster_peaks) == list(
        range(len(set(peaks)))
    )


def test_wind_dilutes_pollution_and_transports_it_to_adjacent_zones(spark):
    wards = [
        make_ward(n, zone, [make_square_ring(80 + n / 16, 13, 1 / 16)])
        for n, zone in enumerate(["Dirty", "Clean", "Blind"])
    ]
    rows = []
    for day, wind in enumerate([0.0, 1.0, 2.0, 3.0, 4.0]):
        rows += [
            make_measurement(
                "Mast",
                "wind_speed",
                wind * 3.6,
                time_at(24 * day),
                (80.01, 13.01),
                unit="km/h",
            )
        ]
        for lon, calm_level in ((80.01, 200), (80.07, 20)):
            rows += [
                make_measurement(
                    "A",
                    "pm25",
                    calm_level * math.exp(-0.25 * wind),
                    time_at(24 * day),
                    (lon, 13.01),
                )
            ]
    actual = (
        model_dispersion(frame(spark, rows), frame(spark, wards, "wards"))
        .toPandas()
        .sort_values("day")
    )
    polluted, clean, unmonitored = (
        actual[actual.zone_name == zone].reset_index()
        for zone in ("Dirty", "Clean", "Blind")
    )

    assert np.allclose(
        polluted.dilution, np.exp(-0.25 * (np.arange(5) - 2))
    ) and np.allclose(clean.wind_speed, range(5))
    assert (
        polluted.exchanged_share[0] == 0
        and polluted.exchanged_share.is_monotonic_increasing
    )
    assert (polluted.imported_pm25[1:] < polluted.imported_pm25[0]).all()
    assert (clean.imported_pm25[1:] > clean.imported_pm25[0]).all()
    assert np.allclose(clean.inflow_pm25[1:], polluted.measured_pm25[1:])
    assert np.allclose(unmonitored.adjusted_pm25[1:], clean.measured_pm25[1:])
    assert set(clean.usual_level) == {"Low"} and np.allclose(
        polluted.risk_score, polluted.adjusted_pm25 / 60 * 100
    )


def test_wind_adjustment_has_lower_mae_than_baseline(spark, sample_dir):
    actual = (
        wind_dispersion(spark, sample_dir).toPandas().dropna(subset="measured_pm25")
    )
    assert not actual.duplicated(["zone_name", "day"]).any()
    mae = {
        name: (actual[name] - actual.measured_pm25).abs().mean()
        for name in ("adjusted_pm25", "usual_pm25")
    }
    assert mae["adjusted_pm25"] < mae["usual_pm25"]


def test_detects_injected_faults_without_flagging_citywide_smog(spark):
    rng = np.random.default_rng(0)
    city_pm25 = rng.lognormal(4, 0.3, 30) * np.where(np.arange(30) == 22, 4, 1)
    faults = {
        "drift": lambda day, value: value * (1 + 0.05 * max(day - 14, 0)),
        "stuck": lambda day, value: city_pm25[day] if day == 27 else value,
        "outlier": lambda day, value: value * 3 if day == 27 else value,
        "invalid_values": lambda day, value: -999.0 if day == 27 else value,
    }
    rows = []
    for n, name in enumerate([*faults, *(f"healthy {n}" for n in range(12))]):
        coordinates = rng.uniform((80.1, 12.8), (80.35, 13.2)).tolist()
        inject_fault = faults.get(name, lambda day, value: value)
        for day, hour in itertools.product(range(30), range(0, 24, 4)):
            value = inject_fault(
                day, city_pm25[day] * (0.9 + n / 10) * rng.lognormal(0, 0.1)
            )
            rows.append(
                make_measurement(
                    name, "pm25", value, time_at(24 * day + hour), coordinates
                )
            )
    # A single extreme outlier must not reduce the model's sensitivity for other stations.
    rows += [
        make_measurement(
            "absurd", value=1e30 if day == 5 else city_pm25[day], time=time_at(24 * day)
        )
        for day in range(30)
    ]
    scores = score_stations(score_sensors(frame(spark, rows))).toPandas()

    fault_day_scores = scores[scores.day == time_at(24 * 27).date()].set_index(
        "station_name"
    )
    assert {name: fault_day_scores.diagnosis[name] for name in faults} == {
        name: name for name in faults
    }
    healthy_scores = scores[scores.station_name.str.startswith("healthy")]
    assert (healthy_scores.fault_score >= 0.5).mean() < 0.01


def test_every_station_day_has_fault_score(spark, odd_dir):
    readings_df = read_table(spark, odd_dir, "measurements").where(
        col("pollutant").isin(*UNITS)
    )
    station_days_df = (
        readings_df.selectExpr("station_name", "date(measured_at)").dropna().distinct()
    )
    scores = collect_sorted_rows(
        sensor_fault_scores(spark, odd_dir), "station_name", "day", "fault_score"
    )
    assert [row[:2] for row in scores] == collect_sorted_rows(station_days_df)
    assert all(0 <= score <= 1 for _, _, score in scores)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL_DEFINITION)
def test_jobs_without_sql_definition_handle_empty_tables(spark, empty_dir, name):
    expected = {
        "pm25_weather_model": [(0, *[None] * 6)],
        "robust_weather_fits": [
            (predictor, 0, None, None, None)
            for predictor in ("humidity", "temperature")
        ],
    }
    assert collect_sorted_rows(JOBS[name](spark, empty_dir)) == expected.get(name, [])
