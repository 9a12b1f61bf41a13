"""Tests for the approximate and iterative jobs against exact or brute-force results."""

import math

import numpy as np
import pandas as pd
import pytest

from airshed.definitions import load_definition
from airshed.operators.huber import fit_huber_by_group
from airshed.plans.history.summaries import (
    approx_network_counts,
    build_daily_sketches,
    rollup_period_counts,
)
from airshed.plans.maps.surfaces import ward_pm25_fill
from airshed.plans.network.coverage import choose_monitor_sites, monitor_placement
from airshed.plans.weather.fits import fit_confidence_band, robust_weather_fits
from airshed.plans.weather.wind import (
    sample_per_station,
    scatter_sample,
    build_wind_pairs,
)
from airshed.plans.zones.areas import PERCENTILES, approx_zone_percentiles
from airshed.runtime import create_small_df
from airshed.sources.tables import read_table
from airshed.sources.versions import read_published
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    frame,
    great_circle_km,
    collect_sorted_rows,
    run_sql,
    make_square_ring,
    make_ward,
)


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    valid_filter = "isfinite(value) AND pollutant IS NOT NULL AND zone_name IS NOT NULL"
    matches = run_sql(
        data_dir, f"FROM ({load_definition('ward_matches')}) WHERE {valid_filter}"
    ).to_pandas()
    sorted_values = {
        key: np.sort(group)
        for key, group in matches.groupby(["zone_name", "pollutant"]).value
    }
    estimates = approx_zone_percentiles(spark, data_dir).collect()
    assert len(estimates) == len(sorted_values)
    for row in estimates:
        values = sorted_values[row.zone_name, row.pollutant]
        n = row.n_readings
        assert n == len(values)
        for name, q in PERCENTILES.items():
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n + 1), n)
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_approx_counts_are_within_five_percent_and_match_stored_sketches(
    spark, data_dir, tmp_path
):
    period_rows = run_sql(
        data_dir,
        """SELECT unnest(['day', 'month', 'all']) AS period,
                  unnest([measured_at::DATE, date_trunc('month', measured_at)::DATE, NULL]) AS period_start, *
           FROM measurements WHERE station_name IS NOT NULL AND pollutant IS NOT NULL AND measured_at IS NOT NULL""",
    ).to_pandas()
    rows_by_period = {
        (period, start or None): rows
        for (period, start), rows in period_rows.fillna("").groupby([*period_rows][:2])
    }
    estimates = collect_sorted_rows(
        approx_network_counts(spark, data_dir, str(tmp_path))
    )
    assert len(estimates) == len(rows_by_period)
    for period, start, n_rows, n_stations, n_readings in estimates:
        rows = rows_by_period[period, start]
        assert n_rows == len(rows)
        assert n_stations == pytest.approx(rows.station_name.nunique(), rel=0.05)
        assert n_readings == pytest.approx(
            len(rows.groupby(["station_name", "pollutant", "measured_at"])), rel=0.05
        )
    assert (
        collect_sorted_rows(
            rollup_period_counts(read_published(spark, f"{tmp_path}/daily_sketches"))
        )
        == estimates
    )


def test_approx_counts_ignore_duplicates_and_row_order(spark):
    readings_df = spark.range(30_000, numPartitions=1).selectExpr(
        "string(id) AS station_name",
        "'pm25' AS pollutant",
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' AS measured_at",
    )
    expected_df, actual_df = (
        rollup_period_counts(build_daily_sketches(df)).drop("n_rows")
        for df in (readings_df, readings_df.union(readings_df).repartition(3))
    )
    assert collect_sorted_rows(expected_df) == collect_sorted_rows(actual_df)


def test_sample_is_stratified_by_station_and_ignores_row_order(spark, data_dir):
    sample = scatter_sample(spark, data_dir).toArrow()
    pairs = run_sql_definition(data_dir, "wind_pm25_pairs").to_pandas()
    sampled_pairs = sample.to_pandas().merge(
        pairs, on=["station_name", "measured_at"], validate="1:1"
    )
    assert len(sampled_pairs) == sample.num_rows
    assert np.allclose(
        sampled_pairs[["wind_speed_x", "pm25_x"]],
        sampled_pairs[["wind_speed_y", "pm25_y"]],
    )
    for name, station_pairs in pairs.groupby("station_name"):
        station_sample = sampled_pairs[sampled_pairs.station_name == name]
        assert len(station_sample) == min(len(station_pairs), 100)
        assert set(station_sample.station_pairs) == {
            len(station_pairs)
        } and station_sample.weight.sum() == pytest.approx(len(station_pairs))
        assert (
            len(station_pairs) <= 100
            or 20
            <= (station_sample.measured_at < station_pairs.measured_at.median()).sum()
            <= 80
        )
    shuffled_df = read_table(spark, data_dir, "measurements").repartition(5)
    assert_same_rows(
        sample_per_station(build_wind_pairs(shuffled_df)).toArrow(), sample
    )


def test_confidence_band_matches_pairs_bootstrap(spark, data_dir):
    band = fit_confidence_band(spark, data_dir).toPandas().sort_values("point_no")
    pairs = run_sql_definition(data_dir, "pm25_pairs").to_pandas()
    rng = np.random.default_rng(0)
    for predictor in ("humidity", "temperature"):
        x, y = (
            pairs[pairs.predictor == predictor]
            .sort_values(["x", "y"])[["x", "y"]]
            .to_numpy()
            .T
        )
        actual, grid = band[band.predictor == predictor], np.linspace(
            x.min(), x.max(), 100
        )
        resamples = (rng.integers(len(x), size=len(x)) for _ in range(2000))
        predictions = [
            np.polyval(np.polyfit(x[indices], y[indices], 1), grid)
            for indices in resamples
        ]
        low, high = np.percentile(predictions, [2.5, 97.5], axis=0)
        assert np.allclose(actual.x, grid) and np.allclose(
            actual.y_hat, np.polyval(np.polyfit(x, y, 1), grid)
        )
        assert (
            np.maximum(abs(actual.lo - low), abs(actual.hi - high))
            < 0.15 * (high - low)
        ).all()


def assert_minimises_huber_loss(fit, x, y):
    """Assert that the Huber loss has zero gradient at the fit, which implies a minimum because the loss is convex."""
    residuals = y - fit.intercept - fit.slope * x
    clipped_residuals = np.clip(residuals, -30, 30)
    assert fit.n == len(x)
    assert (
        abs(clipped_residuals.mean()) < 1e-6
        and abs((clipped_residuals * (x - x.mean())).mean() / x.std()) < 1e-6
    )
    assert fit.mean_loss == pytest.approx(
        np.mean(clipped_residuals * (residuals - clipped_residuals / 2)),
        rel=1e-12,
        abs=1e-9,
    )


def test_robust_fits_minimise_huber_loss(spark, data_dir):
    pairs = run_sql_definition(data_dir, "pm25_pairs").to_pandas()
    fits = robust_weather_fits(spark, data_dir).collect()
    assert [fit.predictor for fit in fits] == ["humidity", "temperature"]
    for fit in fits:
        assert_minimises_huber_loss(
            fit, *pairs[pairs.predictor == fit.predictor][["x", "y"]].to_numpy().T
        )


def test_huber_fit_handles_few_inliers_and_constant_x(spark):
    rng = np.random.default_rng(0)
    groups = {
        "wild": (rng.uniform(0, 100, 41), rng.normal(0, 1e5, 41)),
        "two": (np.array([1.0, 2.0]), np.array([-999.0, 5000.0])),
        "lever": (
            np.append(rng.uniform(20, 30, 50), 1e5),
            np.append(rng.normal(60, 5, 50), 1e9),
        ),
        "constant": (np.ones(3), np.arange(3.0)),
    }
    rows = [(name, x, y) for name, points in groups.items() for x, y in zip(*points)]
    fits = fit_huber_by_group(
        create_small_df(spark, rows, "g string, x double, y double"),
        "g",
        [*groups, "absent"],
        30,
    ).collect()
    for fit in fits[:3]:
        assert_minimises_huber_loss(fit, *groups[fit.g])
    assert fits[3:] == [
        ("constant", 3, None, None, None),
        ("absent", 0, None, None, None),
    ]


def test_imputed_ward_values_solve_laplacian_system(spark, data_dir):
    actual = ward_pm25_fill(spark, data_dir).toPandas().set_index("ward_id")
    vertices = run_sql_definition(data_dir, "ring_edges").to_pandas()[
        ["ward_id", "x1", "y1"]
    ]
    adjacent_pairs = vertices.merge(vertices, on=["x1", "y1"]).query(
        "ward_id_x != ward_id_y"
    )
    adjacency = (
        pd.crosstab(adjacent_pairs.ward_id_x, adjacent_pairs.ward_id_y).reindex(
            actual.index, columns=actual.index
        )
        > 0
    )
    matches = (
        run_sql_definition(data_dir, "ward_matches")
        .to_pandas()
        .query("pollutant == 'pm25' and 0 <= value < inf")
    )
    means = matches.groupby("ward_id").value.mean().reindex(actual.index)

    is_reachable = is_measured = means.notna()
    for _ in actual.index:
        is_reachable = is_reachable | (adjacency @ is_reachable)
    is_imputed = is_reachable & ~is_measured
    laplacian = np.diag(adjacency[is_imputed].sum(axis=1)) - adjacency.loc[
        is_imputed, is_imputed
    ].astype(int)
    means[is_imputed] = np.linalg.solve(
        laplacian,
        adjacency.loc[is_imputed, is_measured].astype(int) @ means[is_measured],
    )

    assert len(actual) == run_sql(data_dir, "FROM wards").num_rows and is_imputed.any()
    assert list(actual.n_neighbours) == list(adjacency.sum(axis=1))
    assert list(actual.basis) == list(
        np.select([is_measured, is_reachable], ["measured", "estimated"], "unknown")
    )
    assert np.allclose(actual.pm25, means, rtol=1e-10, equal_nan=True)


def test_monitor_placement_greedily_selects_farthest_site(spark, data_dir):
    sites = run_sql(
        data_dir,
        f"""SELECT ward_id, (min(x1) + max(x1)) / 2 AS lon, (min(y1) + max(y1)) / 2 AS lat
            FROM ({load_definition("ring_edges")}) WHERE polygon_no = 1 AND ring_no = 1 GROUP BY ALL ORDER BY ward_id""",
    ).to_pylist()
    readings = (
        run_sql_definition(data_dir, "city_readings")
        .to_pandas()
        .query("pollutant == 'pm25' and abs(value) < inf")
    )
    monitors, expected = readings[["lon", "lat"]].drop_duplicates().to_numpy(), []
    for pick_no in range(1, 11):
        nearest_km = np.round(
            [
                great_circle_km(site["lon"], site["lat"], *monitors.T).min()
                for site in sites
            ],
            9,
        )
        site = sites.pop(nearest_km.argmax())
        monitors = np.vstack([monitors, [site["lon"], site["lat"]]])
        expected.append(
            (
                pick_no,
                site["ward_id"],
                site["lon"],
                site["lat"],
                pytest.approx(nearest_km.max()),
            )
        )
    assert (
        collect_sorted_rows(
            monitor_placement(spark, data_dir),
            "pick_no",
            "ward_id",
            "lon",
            "lat",
            "gap_km",
        )
        == expected
    )


def test_monitor_placement_starts_at_lowest_ward_id_without_existing_monitors(spark):
    wards = [
        make_ward(1, "A"),
        *(
            make_ward(n, "A", [make_square_ring(x, -0.5, 1)])
            for n, x in ((2, 0), (3, 1), (4, 5))
        ),
    ]
    sites_df = choose_monitor_sites(frame(spark, []), frame(spark, wards, "wards"))
    actual = collect_sorted_rows(sites_df, "pick_no", "ward_id", "gap_km")
    assert actual == [
        (1, 2, None),
        (2, 4, pytest.approx(5 * 111.195)),
        (3, 3, pytest.approx(111.195)),
    ]
