"""Unit tests for column expressions, using hand-written inputs."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import lit, struct

from airshed.functions.geometry import (
    haversine_km,
    in_bbox,
    make_point,
    point_x,
    point_y,
)
from airshed.functions.json_text import parse_json_strict
from airshed.functions.labels import (
    format_fixed_point,
    pm25_label,
    risk_labels,
    station_label,
)
from airshed.functions.risk import classify_risk, risk_level, risk_score
from airshed.functions.times import epoch_hour, hour_start, parse_utc, seconds_between
from airshed.functions.units import to_standard_unit
from airshed.operators.zones import with_advice
from airshed.runtime import create_small_df


def evaluate_expression(spark, schema, rows, expression):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_small_df(spark, rows, schema).select(expression).collect()
    ]


def test_risk_thresholds_are_exclusive(spark):
    means = [-6.0, 30.0, 30.06, 60.0, 60.06, 150.0, math.nan, None]
    levels = ["Low", "Low", "Moderate", "Moderate", "High", "High"]
    score = risk_score("mean")
    assert evaluate_expression(spark, "mean double", means, score)[5] == 250
    assert evaluate_expression(spark, "mean double", means, risk_level(score)) == [
        *levels,
        None,
        None,
    ]
    assert evaluate_expression(
        spark, "mean double", means, classify_risk(score).level
    ) == [*levels, "Low", "Low"]
    assert evaluate_expression(
        spark, "mean double", means, classify_risk(score, True).level
    ) == [*levels, "Unknown", "Unknown"]


@pytest.mark.parametrize("decimals", [1, 2])
def test_format_fixed_point_matches_python_formatting(spark, decimals):
    values = [n / 1000 for n in range(-2000, 4000, 5)] + [
        2.675,
        1234567.25,
        1e22,
        -0.004,
    ]
    assert evaluate_expression(
        spark, "v double", values, format_fixed_point("v", decimals)
    ) == [f"{v:.{decimals}f}" for v in values]


def test_station_label_uses_shortest_round_trip_representation(spark):
    values = [
        *(10 ** np.random.default_rng(0).uniform(-3, 7, 500)).tolist(),
        42.0,
        -math.inf,
        math.nan,
        None,
    ]
    labels = evaluate_expression(
        spark, "v double", values, station_label(lit("<b> %s"), "v")
    )
    assert labels == [f"Station: <b> %s\nPM2.5: {value} µg/m³" for value in values]


def test_pm25_label_distinguishes_missing_from_invalid_readings(spark):
    rows = [(2.675, True), (None, True), (None, False)]
    schema = "mean double, matched boolean"
    assert evaluate_expression(spark, schema, rows, pm25_label("mean", "matched")) == [
        "2.67 µg/m³",
        "nan µg/m³",
        "No Data",
    ]
    assert evaluate_expression(
        spark, schema, rows, pm25_label("mean", "matched", True)
    ) == ["2.67 µg/m³", "No Data", "No Data"]


@pytest.mark.parametrize(
    ("flag_missing", "without_pm25"),
    [
        (
            False,
            (
                "Low (nan%)",
                "nan µg/m³",
                "No Data",
                "Air quality is good. Enjoy outdoor activities.",
            ),
        ),
        (True, ("No Data", "No Data", "0.0 m/s", None)),
    ],
)
def test_risk_labels(spark, flag_missing, without_pm25):
    rows = [(74.04, 0.35, True), (None, 0.0, True), (None, None, False)]
    zones_df = with_advice(
        create_small_df(
            spark, rows, "avg_pm25 double, avg_wind double, matched boolean"
        ),
        flag_missing,
    )
    assert [
        tuple(row[0])
        for row in zones_df.select(
            risk_labels(struct("*"), "matched", flag_missing)
        ).collect()
    ] == [
        (
            "High (123.4%)",
            "74.0 µg/m³",
            "0.3 m/s",
            "Wear N95 masks; limit outdoor exercise.",
        ),
        without_pm25,
        ("Unknown (No Sensors)", "N/A", None, "Monitor installation recommended."),
    ]


def test_parse_utc_preserves_wall_clock_time_and_returns_null_for_invalid_input(
    strained,
):
    time_in_dst_gap = datetime(2025, 3, 9, 2, 30)
    valid = [
        "2025-03-09T02:30:00Z",
        "2025-03-09T02:30:00+05:30",
        "2025-03-09T02:30",
        "2025-03-09T02:30:00.000-0800",
    ]
    invalid = [
        "2025-03-09",
        "2025",
        "02:30:00",
        "not set",
        "",
        None,
        "2025-02-30T00:00:00Z",
        "2025-03-09T02:30:00Z\n",
    ]
    parsed = evaluate_expression(
        strained, "text string", valid + invalid, parse_utc("text")
    )
    assert parsed == [time_in_dst_gap] * len(valid) + [None] * len(invalid)


def test_timestamp_arithmetic_ignores_session_time_zone(strained):
    timestamps = [
        datetime(2025, 3, 9, 2, 59, 59, 999_999),
        datetime(1969, 12, 31, 23, 30),
    ]
    hours = evaluate_expression(
        strained, "t timestamp_ntz", timestamps, hour_start(epoch_hour("t"))
    )
    assert hours == [datetime(2025, 3, 9, 2), datetime(1969, 12, 31, 23)]
    elapsed_seconds = evaluate_expression(
        strained,
        "t timestamp_ntz",
        timestamps,
        seconds_between(hour_start(epoch_hour("t") - 2), "t"),
    )
    assert elapsed_seconds == [10_799.999_999, 9000]


def test_parse_json_strict_requires_single_value_matching_schema(spark):
    # Synthetic inputs that are deliberately malformed or do not match the schema.
    invalid = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        '[{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
    ]
    invalid += ['{"a":"1"}', '{"a":1', "null", " ", None]
    valid = ['{"a":1}', ' {"error":"mine", "a":1e0}\n']
    assert (
        evaluate_expression(
            spark,
            "t string",
            valid + invalid,
            parse_json_strict("t", "struct<a: double>").a,
        )
        == [1, 1] + [None] * 12
    )


def test_points_use_lon_lat_order_and_bbox_is_inclusive(spark):
    rows = [(80.35, 12.8), (80.36, 13.0), (None, 13.0), (math.nan, 13.0)]
    schema = "lon double, lat double"
    point = make_point("lon", "lat")
    assert evaluate_expression(spark, schema, rows[:3], point) == [
        (80.35, 12.8, 4326),
        (80.36, 13.0, 4326),
        None,
    ]
    assert evaluate_expression(
        spark, schema, rows, in_bbox(point_x(point), point_y(point))
    ) == [True, False, False, False]


def test_haversine_handles_antipodal_points(spark):
    rows = [(0.0, 1.0), (180.0, 0.0), (None, 0.0)]
    distances = evaluate_expression(
        spark,
        "lon double, lat double",
        rows,
        haversine_km(lit(0.0), lit(0.0), "lon", "lat"),
    )
    assert distances == [
        pytest.approx(6371 * math.pi / 180),
        pytest.approx(6371 * math.pi),
        None,
    ]


def test_unit_conversion_is_parameter_specific(spark):
    rows = [
        ("temperature", 212.0, " F "),
        ("no2", -2.0, "PPM"),
        ("pm25", 2.0, "ppm"),
        ("pm25", 2.0, None),
    ]
    converted = evaluate_expression(
        spark, "p string, v double, u string", rows, to_standard_unit("p", "v", "u")
    )
    assert converted == [100, -3760, None, None]
