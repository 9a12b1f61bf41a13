"""Tests for the GeoJSON and chart data written by the map and report jobs, and for the full refresh pipeline."""

import json
import math

import pytest

from airshed.plans.ingest.boundaries import load_ward_boundaries
from airshed.plans.maps.layers import (
    marker_clusters,
    pollution_map_markers,
    pollution_map_zones,
    risk_map,
)
from airshed.plans.refresh import StageFailed, publish_overlays, refresh_all
from airshed.plans.weather.fits import fit_confidence_band
from airshed.plans.weather.reports import humidity_report, weather_report
from airshed.sources.geojson import read_wards
from airshed.sources.tables import read_table
from airshed.sources.versions import read_published
from tests.support import (
    assert_same_rows,
    time_at,
    make_listing,
    make_location,
    make_measurement,
    make_response,
    result,
    collect_sorted_rows,
    make_square_ring,
    stopping_at,
    make_ward,
    write_tables,
)

CENTRE_POLYGON = [make_square_ring(80, 12.5, 1), make_square_ring(80.5, 13, 0.25)]
WARDS = [
    make_ward(1, "Centre", CENTRE_POLYGON),
    make_ward(2, "Isles", [make_square_ring(0, 0, 1)], [make_square_ring(2, 2, 1)]),
    make_ward(3, "Centre"),
]


def read_features_by_id(layer_dir) -> dict[int, dict]:
    def reject_constant(constant):
        raise ValueError(f"{constant} is not JSON")

    lines = [
        line
        for part_file in layer_dir.glob("version=0/part-*")
        for line in part_file.read_text().splitlines()
    ]
    features = [json.loads(line, parse_constant=reject_constant) for line in lines]
    assert all(feature["type"] == "Feature" for feature in features)
    return {feature["id"]: feature for feature in features}


def test_ward_features_preserve_geometry_and_properties_and_add_labels(spark, tmp_path):
    wards = [
        WARDS[0],
        WARDS[1] | {"properties": '{"Risk":"stale","area":1.25}'},
        WARDS[2] | {"properties": None},
    ]
    data_dir = write_tables(
        tmp_path,
        measurements=[
            make_measurement(value=75.0),
            make_measurement("A", "wind_speed", 2.5),
        ],
        wards=wards,
    )
    risk_map(spark, data_dir, data_dir)
    pollution_map_zones(spark, data_dir, data_dir)

    risk = read_features_by_id(tmp_path / "risk_zones")
    pollution = read_features_by_id(tmp_path / "pollution_zones")
    assert [risk[n]["geometry"] for n in (1, 2, 3)] == [
        {"type": "Polygon", "coordinates": CENTRE_POLYGON},
        {"type": "MultiPolygon", "coordinates": WARDS[1]["polygons"]},
        None,
    ]
    assert risk[1]["properties"] == json.loads(WARDS[0]["properties"]) | {
        "Risk": "High (125.0%)",
        "PM25": "75.0 µg/m³",
        "Wind": "2.5 m/s",
        "Action": "Wear N95 masks; limit outdoor exercise.",
        "color_class": 3,
        "class_edges": pytest.approx([125, 125 + 1 / 6]),
    }
    assert (risk[2]["properties"]["Risk"], risk[2]["properties"]["area"]) == (
        "Unknown (No Sensors)",
        1.25,
    )
    assert [pollution[n]["properties"]["current_pm25"] for n in (1, 2, 3)] == [
        "75.00 µg/m³",
        "No Data",
        "75.00 µg/m³",
    ]


def test_only_markers_with_valid_coordinates_become_features(spark, tmp_path):
    rows = [
        make_measurement('"A"\\', value=math.nan, id=1),
        make_measurement(place=None),
        make_measurement(place=(math.inf, 13.0)),
    ]
    assert (
        pollution_map_markers(
            spark, write_tables(tmp_path, measurements=rows), str(tmp_path)
        ).count()
        == 3
    )
    (marker,) = read_features_by_id(tmp_path / "pollution_markers").values()
    assert marker["geometry"] == {"type": "Point", "coordinates": [80.2, 13.0]}
    assert marker["properties"]["label"] == 'Station: "A"\\\nPM2.5: nan µg/m³'


@pytest.mark.parametrize(
    "job", [pollution_map_zones, risk_map, humidity_report, weather_report]
)
def test_empty_history_logs_warning(spark, empty_dir, caplog, job):
    job(spark, empty_dir)
    assert [
        record.levelname
        for record in caplog.records
        if record.name.startswith("airshed")
    ] == ["WARNING"]


def test_chart_is_skipped_when_its_parameter_is_missing(spark, tmp_path):
    rows = [
        make_measurement("A", name, value * n, time_at(n))
        for n in (1, 2)
        for name, value in (("pm25", 30), ("temperature", 10))
    ]
    weather_report(spark, write_tables(tmp_path, measurements=rows), str(tmp_path))
    chart_dir = f"{tmp_path}/temperature_chart"
    assert collect_sorted_rows(
        read_published(spark, f"{chart_dir}/points"), "temperature", "pm25"
    ) == [(10, 30), (20, 60)]
    assert read_published(spark, f"{chart_dir}/line").first() == pytest.approx(
        (2, 3, 0, 1, 10, 20)
    )
    summary = collect_sorted_rows(read_published(spark, f"{tmp_path}/weather_summary"))
    assert summary == [("max", 60, None, 20, None), ("mean", 45, None, 15, None)]
    assert not (tmp_path / "wind_chart").exists()
    weather_report(
        spark,
        write_tables(tmp_path / "later", measurements=[make_measurement()]),
        str(tmp_path),
    )
    assert read_published(spark, f"{chart_dir}/points").isEmpty()


def test_overlays_match_standalone_cluster_and_band_jobs(spark, odd_dir, tmp_path):
    publish_overlays(spark, odd_dir, str(tmp_path))
    clusters = marker_clusters(spark, odd_dir)
    bands = fit_confidence_band(spark, odd_dir)
    published = read_published(spark, f"{tmp_path}/marker_clusters").select(
        *clusters.columns
    )
    assert_same_rows(published.toArrow(), clusters.toArrow())
    for name in ("humidity", "temperature"):
        expected = bands.filter(f"predictor = '{name}'").drop("predictor").toArrow()
        assert_same_rows(
            read_published(spark, f"{tmp_path}/{name}_chart/band").toArrow(), expected
        )


def test_boundary_load_publishes_valid_wards_and_quarantines_invalid_input(
    spark, tmp_path
):
    geometry = json.dumps({"type": "Polygon", "coordinates": CENTRE_POLYGON}, indent=1)
    valid_feature = f'{{"properties": {{"Zone Name": " Café", "Zone_No" : 1.10, "area": "Old Town"}}, "geometry": {geometry}}}'
    boundary_dir = tmp_path / "boundary_files"
    boundary_dir.mkdir()
    (boundary_dir / "whole.geojson").write_text(
        f'{{"features": [\n{valid_feature},\n{{"geometry": null}}\n]}}\n'
    )
    # Deliberately truncated JSON.
    (boundary_dir / "torn.geojson").write_text('{"features": [')

    load_ward_boundaries(spark, str(tmp_path), f"{tmp_path}/out")
    (loaded,) = read_published(spark, f"{tmp_path}/out/wards").collect()
    assert (loaded.ward_id, loaded.zone_name, loaded.zone_no, loaded.polygons) == (
        1,
        " Café",
        "1.10",
        [CENTRE_POLYGON],
    )
    assert json.loads(loaded.properties) == json.loads(valid_feature)["properties"]
    rejected = collect_sorted_rows(
        read_published(spark, f"{tmp_path}/out/rejected_boundaries"),
        "file_name",
        "reason",
    )
    assert rejected == [("torn.geojson", "malformed"), ("whole.geojson", "no_geometry")]
    assert read_table(spark, f"{tmp_path}/out", "wards").collect() == [loaded]
    assert collect_sorted_rows(
        read_wards(spark, str(boundary_dir / "whole.geojson"), name_key="area"),
        "zone_name",
    ) == [("Old Town",)]


def test_failed_refresh_reports_failed_stage_and_resumes_from_it(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        measurements=[
            make_measurement(value=30.0),
            *(
                make_measurement("A", name, 5.0)
                for name in ("temperature", "wind_speed")
            ),
        ],
        wards=WARDS,
        location_payloads=[make_listing(1, make_location(1))],
        latest_payloads=[make_response(1, 1, result(value=90.0))],
    )
    out_dir = tmp_path / "out"
    with stopping_at(f"{out_dir}/risk_zones"), pytest.raises(
        StageFailed, match="risk_map"
    ):
        refresh_all(spark, data_dir, str(out_dir))
    assert not (out_dir / "humidity_chart").exists()

    resumed = collect_sorted_rows(refresh_all(spark, data_dir, str(out_dir)))
    assert {
        ("ingest_measurements", "rows_total", 4),
        ("risk_map", "Centre", 100),
    } <= set(resumed)
    outputs = [
        "measurements",
        "pollution_zones",
        "pollution_markers",
        "risk_zones",
        "weather_summary",
    ]
    outputs += ["humidity_chart/line", "temperature_chart/line", "wind_chart/points"]
    outputs += [
        "pollution_legend",
        "risk_legend",
        "marker_clusters",
        "humidity_chart/band",
        "temperature_chart/band",
    ]
    assert all(
        [version_dir.name for version_dir in (out_dir / name).glob("version=*")]
        == ["version=0"]
        for name in outputs
    )

    assert collect_sorted_rows(refresh_all(spark, data_dir, str(out_dir))) == resumed
    assert not (out_dir / "measurements/version=1").exists()
