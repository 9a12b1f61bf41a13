"""Input table schemas. Timestamps are timezone-naive UTC; coordinates are WGS84 degrees."""

# Nesting order: polygons, rings (exterior ring first), vertices, [longitude, latitude].
POLYGONS_TYPE = "array<array<array<array<double>>>>"

SCHEMAS = {
    "measurements": (
        "id bigint, station_name string, pollutant string, value double, unit string, "
        "measured_at timestamp_ntz, geom struct<x: double, y: double, srid: int>"
    ),
    "location_payloads": "poll_id bigint, fetched_at timestamp_ntz, http_status int, body string",
    "latest_payloads": (
        "response_id bigint, poll_id bigint, location_id bigint, fetched_at timestamp_ntz, "
        "http_status int, body string"
    ),
    "stations": "id bigint, station_name string, lat double, lon double",
    "wards": (
        "ward_id bigint, zone_name string, zone_no string, properties string, "
        f"geometry_type string, polygons {POLYGONS_TYPE}"
    ),
    "boundary_files": "file_id bigint, file_name string, body string",
    "wind_directions": "measurement_id bigint, direction_deg double",
}
