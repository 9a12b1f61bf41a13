"""Test helpers for building input rows and comparing results."""

import contextlib
import itertools
import json
import uuid
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from airshed.definitions import load_definition
from airshed.runtime import create_small_df
from airshed.sources.folders import rename_new
from airshed.sources.schemas import SCHEMAS

# Daylight saving time starts one day later in the time zone of the ``strained`` session fixture.
START_TIME = datetime(2025, 3, 8)

_TIME = pa.timestamp("us")
_ID = pa.int64()
_TEXT = pa.string()
_NUMBER = pa.float64()
_POINT_TYPE = pa.struct({"x": _NUMBER, "y": _NUMBER, "srid": pa.int32()})
_PAYLOAD_FIELDS = {"fetched_at": _TIME, "http_status": pa.int32(), "body": _TEXT}
_TABLE_FIELDS = {
    "measurements": dict(
        id=_ID,
        station_name=_TEXT,
        pollutant=_TEXT,
        value=_NUMBER,
        unit=_TEXT,
        measured_at=_TIME,
        geom=_POINT_TYPE,
    ),
    "location_payloads": dict(poll_id=_ID, **_PAYLOAD_FIELDS),
    "latest_payloads": dict(
        response_id=_ID, poll_id=_ID, location_id=_ID, **_PAYLOAD_FIELDS
    ),
    "stations": dict(id=_ID, station_name=_TEXT, lat=_NUMBER, lon=_NUMBER),
    "wards": dict(
        ward_id=_ID,
        zone_name=_TEXT,
        zone_no=_TEXT,
        properties=_TEXT,
        geometry_type=_TEXT,
        polygons=pa.list_(pa.list_(pa.list_(pa.list_(_NUMBER)))),
    ),
    "boundary_files": dict(file_id=_ID, file_name=_TEXT, body=_TEXT),
    "wind_directions": dict(measurement_id=_ID, direction_deg=_NUMBER),
}
UNITS = {
    "pm25": "µg/m³",
    "no2": "µg/m³",
    "temperature": "c",
    "humidity": "%",
    "wind_speed": "m/s",
    "pressure": "hpa",
}

_id_counter = itertools.count(1)
_stops: set[str] = set()


def time_at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``START_TIME``."""
    return START_TIME + timedelta(hours=hours, **timedelta_kwargs)


def make_measurement(
    station="A",
    pollutant="pm25",
    value=50.0,
    time=START_TIME,
    place=(80.2, 13.0),
    **overrides,
) -> dict:
    """Build a measurement row with a monotonically increasing ID."""
    row = {
        "id": next(_id_counter),
        "station_name": station,
        "pollutant": pollutant,
        "value": value,
        "unit": UNITS.get(pollutant),
        "measured_at": time,
        "geom": place and {"x": place[0], "y": place[1], "srid": 4326},
    }
    return row | overrides


def make_square_ring(west: float, south: float, side: float) -> list[list[float]]:
    """Build a closed square ring from its south-west corner and side length."""
    east, north = west + side, south + side
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def make_ward(ward_id: int, zone_name: str | None, *polygons: list) -> dict:
    """Build a ward row from the given polygons, each a list of rings."""
    return {
        "ward_id": ward_id,
        "zone_name": zone_name,
        "zone_no": str(ward_id),
        "properties": json.dumps(
            {"Zone Name": zone_name, "Ward_No": ward_id, "coastal": True}
        ),
        "geometry_type": "MultiPolygon" if len(polygons) > 1 else "Polygon",
        "polygons": list(polygons) or None,
    }


def make_location(
    location_id, name="A", place=(80.2, 13.0), sensors=((10, "pm25"),)
) -> dict:
    """Build a location entry for a listing payload."""
    return {
        "id": location_id,
        "name": name,
        "coordinates": place and {"longitude": place[0], "latitude": place[1]},
        "sensors": [
            {
                "id": sensor_id,
                "parameter": {"name": pollutant, "units": UNITS.get(pollutant)},
            }
            for sensor_id, pollutant in sensors
        ],
    }


def make_listing(poll_id: int, *locations: dict | None, **overrides) -> dict:
    """Build a raw ``location_payloads`` row, fetched ``poll_id`` hours after ``START_TIME``."""
    body = json.dumps({"results": locations})
    return {
        "poll_id": poll_id,
        "fetched_at": time_at(poll_id),
        "http_status": 200,
        "body": body,
    } | overrides


def result(sensor_id=10, value=42.0, utc="2025-03-08T00:00:00Z") -> dict:
    """Build a sensor result entry for a response payload."""
    return {"sensorsId": sensor_id, "value": value, "datetime": {"utc": utc}}


def make_response(
    poll_id: int, location_id: int, *results: dict | None, **overrides
) -> dict:
    """Build a raw ``latest_payloads`` row with a unique response ID."""
    id_fields = {
        "response_id": next(_id_counter),
        "poll_id": poll_id,
        "location_id": location_id,
    }
    return (
        id_fields
        | {
            "fetched_at": time_at(poll_id),
            "http_status": 200,
            "body": json.dumps({"results": results}),
        }
        | overrides
    )


def frame(
    spark: SparkSession, rows: list[dict], table: str = "measurements"
) -> DataFrame:
    """Create a DataFrame from rows using the schema of the given input table."""
    return create_small_df(
        spark,
        [tuple(row[name] for name in _TABLE_FIELDS[table]) for row in rows],
        SCHEMAS[table],
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append the rows to each named table in a data directory as one Parquet file."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(_TABLE_FIELDS[name])),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in _TABLE_FIELDS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return its result."""
    return run_sql(data_dir, load_definition(name))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) of a small DataFrame as sorted tuples, nulls first."""
    selected_df = df.select(*columns or df.columns)
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def great_circle_km(lon_a, lat_a, lon_b, lat_b) -> np.ndarray:
    """Compute great-circle distances from chord lengths, independently of the library's haversine formula."""

    def to_unit_vector(lon, lat):
        lon, lat = np.radians(lon), np.radians(lat)
        return np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
        )

    return (
        2
        * 6371
        * np.arcsin(
            np.linalg.norm(
                to_unit_vector(lon_a, lat_a) - to_unit_vector(lon_b, lat_b), axis=-1
            )
            / 2
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


class SimulatedJobFailure(Exception):
    """Raised to simulate the job being killed."""


@contextlib.contextmanager
def stopping_at(table: str) -> Iterator[None]:
    """Inject a job failure after a new version of the table at this path is written, but before it is committed."""
    _stops.add(table)
    try:
        yield
    finally:
        _stops.remove(table)


def rename_unless_stopped(spark: SparkSession, source: str, target: str) -> None:
    """Replace ``rename_new`` during tests, raising for tables registered with ``stopping_at``."""
    if target.rpartition("/version=")[0] in _stops:
        raise SimulatedJobFailure(target)
    rename_new(spark, source, target)


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-8
) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order. Floats may differ by ``tolerance``."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    expected = pa.table(
        {field.name: expected[field.name].cast(field.type) for field in actual.schema}
    )
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [
        field.name
        for field in actual.schema
        if field.name not in float_columns and not pa.types.is_nested(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_column, expected_column = actual[name], expected[name]
        if name in float_columns:
            match_mask = np.isclose(
                actual_column.to_numpy(),
                expected_column.to_numpy(),
                tolerance,
                tolerance,
                equal_nan=True,
            )
            match_mask &= (
                actual_column.is_null().to_numpy()
                == expected_column.is_null().to_numpy()
            )
        elif actual_column.equals(expected_column):
            continue
        else:
            match_mask = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual_column.to_pylist(), expected_column.to_pylist()
                    )
                ]
            )
        mismatch_indices = np.flatnonzero(~match_mask)[:3]
        assert not len(
            mismatch_indices
        ), f"{name}: got {actual.take(mismatch_indices).to_pylist()}, not {expected.take(mismatch_indices).to_pylist()}"
