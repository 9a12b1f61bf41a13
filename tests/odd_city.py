"""Edge-case dataset for a small city. All names and payloads, including malformed ones, are synthetic."""

import json
import math
import random
from datetime import datetime

from tests.support import (
    UNITS,
    time_at,
    make_listing,
    make_location,
    make_measurement,
    make_response,
    result,
    make_square_ring,
    make_ward,
)

# Ward corners are multiples of this, which is exact in binary, so points can lie exactly on edges.
WARD_WIDTH_DEG = 1 / 32


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Build the rows of every input table, keyed by table name."""
    listings, responses = _make_polls()
    measurements = (
        _make_regular_series()
        + _make_skewed_station_readings()
        + _make_special_readings()
    )
    return {
        "measurements": measurements,
        "location_payloads": listings,
        "latest_payloads": responses,
        "stations": _make_stations(),
        "wards": _wards(),
        "boundary_files": _make_boundary_files(),
        "wind_directions": _make_wind_directions(measurements),
    }


def _make_wind_directions(measurements: list[dict]) -> list[dict]:
    """Assign a wind direction to most measurements, including those that are not wind speeds."""
    degrees = [
        0.0,
        360.0,
        11.25,
        348.75,
        90.0,
        200.5,
        33.0,
        None,
        math.nan,
        -999.0,
        990.0,
    ]
    sampled_rows = (row for index, row in enumerate(measurements) if index % 13)
    return [
        {"measurement_id": row["id"], "direction_deg": degrees[n % len(degrees)]}
        for n, row in enumerate(sampled_rows)
    ]


def grid_to_lon_lat(x: float, y: float) -> tuple[float, float]:
    """Convert an offset in ward widths from the grid's south-west corner to (lon, lat)."""
    return 80.125 + x * WARD_WIDTH_DEG, 12.875 + y * WARD_WIDTH_DEG


def _make_square_ring(x: float, y: float, side: float = 1) -> list[list[float]]:
    return make_square_ring(*grid_to_lon_lat(x, y), side * WARD_WIDTH_DEG)


def _wards() -> list[dict]:
    concave_ring = [
        list(grid_to_lon_lat(x, y))
        for x, y in [(2, 0), (3, 0), (3, 1), (2.5, 0.5), (2, 1), (2, 0)]
    ]
    return [
        make_ward(1, "North", [_make_square_ring(0, 0)]),
        make_ward(
            2,
            "North",
            [_make_square_ring(1, 0)[::-1], _make_square_ring(1.25, 0.25, 0.5)],
        ),
        make_ward(3, "East", [concave_ring]),
        make_ward(4, "East", [_make_square_ring(0, 1)], [_make_square_ring(5, 5)]),
        make_ward(5, "north", [_make_square_ring(1, 1)]),
        make_ward(6, "North ", [_make_square_ring(2, 1)]),
        make_ward(7, None, [_make_square_ring(0, 2)]) | {"properties": None},
        make_ward(8, "Twice", [_make_square_ring(1, 2)]),
        make_ward(9, "Twice", [_make_square_ring(1, 2)]),
        make_ward(
            10,
            "Overlap",
            [_make_square_ring(1.5, 2.5)],
            [_make_square_ring(1.75, 2.75)],
        ),
        make_ward(11, "Empty", [_make_square_ring(0, 3)]),
        make_ward(12, "Empty", [_make_square_ring(0, 4)]),
        make_ward(13, "Empty", [_make_square_ring(3, 8)]),
        make_ward(14, "Calm", [_make_square_ring(4, 0)]),
        make_ward(15, "Broken", [_make_square_ring(4, 2)]),
        make_ward(16, "East"),
        make_ward(17, "Unmapped") | {"polygons": []},
    ]


def _make_regular_series() -> list[dict]:
    """Generate three days of hourly readings with gaps, duplicates, revisions, error codes and missing fields."""
    rng = random.Random(1)
    station_coords = {
        "Alder": grid_to_lon_lat(0.5, 0.5),
        "alder ": grid_to_lon_lat(0.5, 1.5),
        "Birch": grid_to_lon_lat(1.1, 0.1),
        "In the hole": grid_to_lon_lat(1.5, 0.53),
        "On the edge": grid_to_lon_lat(1, 0.37),
        "In the notch": grid_to_lon_lat(2.5, 0.8),
        "Café": grid_to_lon_lat(1.43, 1.57),
        "Café": grid_to_lon_lat(2.41, 1.5),
        "": grid_to_lon_lat(0.5, 2.5),
        "\U0001f32b": grid_to_lon_lat(1.9, 2.9),
        "￮": grid_to_lon_lat(1.9, 2.9),
        "Island": grid_to_lon_lat(5.5, 5.5),
    }
    rows = []
    for station_index, (name, coords) in enumerate(station_coords.items()):
        for hour in range(72):
            if rng.random() < 0.06 or 30 <= hour < 30 + station_index:
                continue
            wind_speed = rng.randrange(200) / 16
            values = {
                "pm25": round(
                    16
                    * (
                        35
                        + 5 * station_index
                        + 25 * math.sin(hour / 3.82 + station_index)
                        - wind_speed
                    )
                )
                / 16,
                "no2": rng.randrange(800) / 16,
                "temperature": (
                    25.0 if station_index == 2 else 20 + rng.randrange(160) / 16
                ),
                "humidity": (
                    70.0
                    if 10 <= hour < 14 + station_index
                    else 50 + rng.randrange(880) / 16
                ),
                "wind_speed": wind_speed,
                "pressure": 1000.0,
            }
            for pollutant, value in values.items():
                delay_minutes = (
                    10 * (station_index - 7)
                    if station_index > 7 and pollutant == "humidity"
                    else 0
                )
                row = make_measurement(
                    name,
                    pollutant,
                    value,
                    time_at(hour, minutes=station_index + delay_minutes),
                    coords,
                )
                rows += [row, *_make_altered_duplicates(row, rng)]
    return rows


def _make_altered_duplicates(row: dict, rng: random.Random) -> list[dict]:
    """With 15% probability, return a duplicate of the reading with a new ID and usually one altered field."""
    overrides = [
        *(
            {"value": value}
            for value in (
                None,
                math.nan,
                math.inf,
                -999.0,
                -0.5,
                900.0,
                row["value"] + 1,
            )
        ),
        *(
            {name: None}
            for name in ("station_name", "pollutant", "unit", "measured_at", "geom")
        ),
        *(
            {"unit": unit}
            for unit in (
                " UG/M3 ",
                "ppb",
                "ppm",
                "F",
                "C",
                "km/h",
                "Pa",
                "raw",
                "ΜG/M³",
            )
        ),
        *({"pollutant": name} for name in ("PM25", "pm25 ", "so2")),
        {
            "geom": {
                "x": grid_to_lon_lat(0.25, 0)[0],
                "y": grid_to_lon_lat(0, 1.25)[1],
                "srid": 4326,
            }
        },
        *[{}] * 5,
    ]
    return (
        [row | {"id": make_measurement()["id"]} | rng.choice(overrides)]
        if rng.random() < 0.15
        else []
    )


def _make_skewed_station_readings() -> list[dict]:
    """Generate a third of all rows for one station: irregular timestamps, a sub-second burst and a heavily duplicated reading."""
    rng = random.Random(2)
    timestamps = [
        time_at(microseconds=rng.randrange(3 * 86_400 * 10**6)) for _ in range(450)
    ]
    timestamps += [time_at(40, microseconds=offset) for offset in range(150)] + [
        time_at(16),
        time_at(64),
        time_at(24),
        time_at(48),
    ]
    rows = [
        make_measurement(
            "Hub",
            pollutant,
            rng.randrange(upper_bound) / 4,
            timestamp,
            grid_to_lon_lat(0.7, 0.2),
        )
        for timestamp in timestamps
        for pollutant, upper_bound in (
            ("pm25", 600),
            ("humidity", 2),
            ("wind_speed", 50),
        )
        if rng.random() < 0.9
    ]
    return rows + [
        make_measurement("Hub", "pm25", 61.0, time_at(5), grid_to_lon_lat(0.7, 0.2))
        for _ in range(800)
    ]


def _make_special_readings() -> list[dict]:
    edge_case_coords = [
        (0.0, 0.0),
        (math.nan, 13.0),
        (80.2, None),
        (math.inf, 13.0),
        (200.0, 89.0),
        grid_to_lon_lat(1, 1),
        (80.1, 13.2),
    ]
    rows = [
        make_measurement("Lost", place=coords, time=time_at(hour))
        for hour, coords in enumerate(edge_case_coords)
    ]
    rows += [
        make_measurement(
            "Still", "wind_speed", 0.0, time_at(hour), grid_to_lon_lat(4.5, 0.5)
        )
        for hour in range(8)
    ]
    rows += [
        make_measurement("Dead", "pm25", value, time_at(1), grid_to_lon_lat(4.5, 2.5))
        for value in (None, math.nan)
    ]
    rows += [
        make_measurement(
            "   ",
            "pm25",
            30.0,
            datetime(1969, 12, 31, 23, 30),
            grid_to_lon_lat(0.9, 0.9),
        )
    ]
    for hour in range(24):
        rows += [
            make_measurement(
                "Zero", pollutant, 0.0, time_at(hour), grid_to_lon_lat(2.2, 0.1)
            )
            for pollutant in ("pm25", "wind_speed")
        ]
    for hour in range(6):
        # A chain of stations 22 m apart with a final gap of 33 m, and a cluster of co-located stations.
        rows += [
            make_measurement(
                f"Link {n}", time=time_at(hour), place=(80.3, 13.1 + n * 1e-4)
            )
            for n in (0, 2, 4, 6, 8, 10, 13)
        ]
        rows += [
            make_measurement(
                f"Crowd {n}",
                value=70.0 + n,
                time=time_at(hour),
                place=grid_to_lon_lat(0.31, 0.83),
            )
            for n in range(9)
        ]
        rows += [
            make_measurement(
                "Van",
                value=90.0,
                time=time_at(hour),
                place=grid_to_lon_lat(3.03 + hour / 4, 3.02 + hour / 4),
            )
        ]
    return rows


def _make_polls() -> tuple[list[dict], list[dict]]:
    all_sensors = list(enumerate(UNITS, start=10))
    edge_case_sensors = [
        (10, "no2"),
        (11, "so2"),
        (None, "pm25"),
        (10, "humidity"),
        (2**40, "pm25"),
        (13, None),
    ]
    listings, responses = [], []
    for poll_id in range(1, 31):
        renamed_location = make_location(
            1,
            "Alder" if poll_id not in (8, 9, 20) else "Alder II",
            grid_to_lon_lat(0.5, 0.5),
            all_sensors,
        )
        mobile_location = make_location(
            2**35,
            "Van",
            grid_to_lon_lat(0.5 + poll_id // 2 / 16, 1.5),
            edge_case_sensors,
        )
        other_locations = [
            make_location(3, None),
            make_location(4, "Far", (77.5, 13.0)),
            make_location(5, "Adrift", None),
            make_location(None),
        ]
        irregular_entries = [
            make_location(6, "12"),
            make_location(6, "Second", (80.35, 12.8)),
            {"id": 7},
            None,
        ]
        listings.append(
            make_listing(
                poll_id,
                renamed_location,
                mobile_location,
                *other_locations[poll_id % 3 :],
                *irregular_entries,
            )
        )
        iso_time = time_at(poll_id // 2 * 6).isoformat()
        timestamps = [
            f"{iso_time}Z",
            f"{iso_time}+05:30",
            f"{iso_time}.250Z",
            "not set",
            None,
            "2025-03-08",
            "2025-02-30T00:00:00Z",
        ]
        responses += [
            make_response(
                poll_id,
                1,
                *(
                    result(sensor_id, poll_id + 0.5, timestamps[0])
                    for sensor_id, _ in all_sensors
                ),
            ),
            make_response(
                poll_id,
                1,
                result(15, 1000, timestamps[1]),
                result(99),
                result(None),
                result(10, None, timestamps[2]),
                None,
            ),
            make_response(
                poll_id,
                2**35,
                *(
                    result(sensor_id, 7.0, timestamps[poll_id % 7])
                    for sensor_id, _ in edge_case_sensors
                ),
            ),
            make_response(poll_id, 3 + poll_id % 6, result(), {}),
        ]
    malformed_bodies = [
        None,
        "",
        "<html>",
        '{"results":[{"id":1',
        "[]",
        "null",
        '{"results":{}}',
        '{"results":[]} {}',
    ]
    listings += [
        make_listing(40 + n, body=body)
        for n, body in enumerate([*malformed_bodies, '{"results":[{"name":5}]}'])
    ]
    listings += [make_listing(60 + n, make_location(1)) for n in range(12)]
    type_mismatch_bodies = [
        json.dumps({"results": [entry]})
        for entry in (result(value="7"), result(1.5), result(utc=1))
    ]
    responses += [
        make_response(60 + n, 1, body=body)
        for n, body in enumerate(malformed_bodies + type_mismatch_bodies)
    ]
    responses += [
        make_response(poll_id, 1, result())
        for poll_id in (40, 48, 60, 67, 70, 71, 80, 81, 99)
    ]
    listings += [
        make_listing(80, make_location(1), http_status=500),
        make_listing(81, body='{"detail":"slow down"}'),
        make_listing(82),
    ]
    responses += [make_response(80, 2, body='{"results":null}', http_status=None)]
    return listings + listings[:3], responses + responses[:5]


def _make_stations() -> list[dict]:
    alder_lon, alder_lat = grid_to_lon_lat(0.5, 0.5)
    rows = [
        ("Alder", 13.0, 80.0),
        ("Alder", alder_lat, alder_lon),
        ("Van", None, None),
        ("Gone", 13.0, 80.2),
    ]
    rows += [(None, 13.0, 80.2), ("Second", 13.0, 80.2)]
    return [
        dict(id=3 * n, station_name=name, lat=lat, lon=lon)
        for n, (name, lat, lon) in enumerate(rows, start=1)
    ]


def _make_boundary_files() -> list[dict]:
    def make_feature(zone_name, geometry_type, coordinates, zone_no=1) -> dict:
        geometry = {"type": geometry_type, "coordinates": coordinates}
        return {
            "type": "Feature",
            "properties": {"Zone Name": zone_name, "Zone_No": zone_no},
            "geometry": geometry,
        }

    large_feature = make_feature(
        "North", "Polygon", [[[*vertex, 12] for vertex in _make_square_ring(0, 0, 2)]]
    )
    features = [
        large_feature,
        large_feature,
        make_feature(
            "New ",
            "MultiPolygon",
            [
                [_make_square_ring(0, 2, 3), _make_square_ring(0.25, 2.25, 0.5)],
                [_make_square_ring(5, 5)],
            ],
            "07",
        ),
        make_feature("Vacant", "Polygon", [_make_square_ring(6, 0)], None),
        make_feature(None, "Polygon", [_make_square_ring(2, 0)]) | {"properties": None},
        make_feature("Open", "Polygon", [_make_square_ring(0, 0)[:-1]]),
        make_feature("Short", "Polygon", [[[0, 0], [1, 1], [0, 0]]]),
        make_feature("Words", "Polygon", [[["a", "b"]] * 4]),
        make_feature("Shallow", "MultiPolygon", [_make_square_ring(0, 0)]),
        make_feature("Hollow", "MultiPolygon", []),
        make_feature("Dot", "Point", [80.2, 13.0]),
        make_feature("Typeless", None, None),
        make_feature("Nowhere", None, None) | {"geometry": None},
        None,
    ]
    full_geojson = json.dumps(
        {"type": "FeatureCollection", "features": features}, indent=1
    )
    bodies = [
        full_geojson,
        json.dumps({"features": features[2:4]}),
        full_geojson[:500],
        None,
        "[]",
        "{}",
        '{"features":[]}',
    ]
    return [
        dict(file_id=n, file_name=f"sheet_{n}.geojson", body=body)
        for n, body in enumerate(bodies, start=1)
    ]
