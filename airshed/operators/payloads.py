"""Parse the collector's raw JSON payloads into rows.

Each poll lands one *listing* of locations and their sensors, plus one *response* per location with the latest
reading of each sensor. A body's ``state`` is ``malformed`` if it is not a single JSON object matching the
schema, ``error`` if it has no ``results``, and ``ok`` otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, asc_nulls_last, explode, posexplode

from airshed.domain import CITY_BBOX, PARAMETERS, BoundingBox
from airshed.functions.geometry import make_point
from airshed.functions.json_text import parse_json_strict
from airshed.functions.times import parse_utc
from airshed.operators.numbering import top_n_per_group
from airshed.operators.readings import filter_bbox, filter_parameters, filter_not_null

# Payload body schemas. Text fields are read as variant because a string field would accept any JSON value.
_LISTING_SCHEMA = """struct<results: array<struct<
    id: bigint, name: variant, coordinates: struct<longitude: double, latitude: double>,
    sensors: array<struct<id: bigint, parameter: struct<name: variant, units: variant>>>>>>"""
_RESPONSE_SCHEMA = "struct<results: array<struct<sensorsId: bigint, value: double, datetime: struct<utc: variant>>>>"


def parse_listings(payloads_df: DataFrame) -> DataFrame:
    """Deduplicate and parse listings into ``poll_id, fetched_at, http_status, state, entries``."""
    type_check_sql = f"""{_is_string_or_null_sql("r.name")} AND
        forall(r.sensors, s -> {_is_string_or_null_sql("s.parameter.name")} AND {_is_string_or_null_sql("s.parameter.units")}) IS NOT FALSE"""
    entry_sql = """named_struct(
        'location_id', r.id, 'station_name', string(r.name),
        'lon', r.coordinates.longitude, 'lat', r.coordinates.latitude,
        'sensors', transform(r.sensors, s -> named_struct(
            'sensor_id', s.id, 'pollutant', string(s.parameter.name), 'unit', string(s.parameter.units))))"""
    return _parse_payloads(
        payloads_df, "poll_id", _LISTING_SCHEMA, type_check_sql, entry_sql
    )


def parse_responses(payloads_df: DataFrame) -> DataFrame:
    """Deduplicate and parse responses, replacing ``body`` with ``state, entries``."""
    entry_sql = "named_struct('sensor_id', r.sensorsId, 'value', r.value, 'measured_at', string(r.datetime.utc))"
    return _parse_payloads(
        payloads_df,
        "response_id",
        _RESPONSE_SCHEMA,
        _is_string_or_null_sql("r.datetime.utc"),
        entry_sql,
    )


def flatten_locations(listings_df: DataFrame) -> DataFrame:
    """Explode listing entries into ``poll_id, fetched_at, loc_pos, location_id, station_name, lon, lat, sensors``."""
    entries_df = listings_df.select(
        "poll_id", "fetched_at", posexplode("entries").alias("loc_pos", "entry")
    )
    return entries_df.select("poll_id", "fetched_at", "loc_pos", "entry.*")


def flatten_readings(responses_df: DataFrame) -> DataFrame:
    """Explode responses to one row per reading, replacing ``entries`` with ``pos, sensor_id, value, measured_at``."""
    passthrough_cols = [name for name in responses_df.columns if name != "entries"]
    entries_df = responses_df.select(
        *passthrough_cols, posexplode("entries").alias("pos", "entry")
    )
    return entries_df.select(*passthrough_cols, "pos", "entry.*").withColumn(
        "measured_at", parse_utc("measured_at")
    )


def deduplicate_locations(listings_df: DataFrame) -> DataFrame:
    """Return the last entry per poll and non-null ``location_id``, with the schema of ``flatten_locations``.

    Each listing is a single row, so sorting its entries array deduplicates them without a shuffle.
    """
    entry_sql = (
        "struct(e.location_id, i AS loc_pos, e.station_name, e.lon, e.lat, e.sensors)"
    )
    is_last_sql = "e.location_id IS NOT NULL AND e.location_id IS DISTINCT FROM get(by_id, i + 1).location_id"
    sorted_entries_df = listings_df.selectExpr(
        "*", f"sort_array(transform(entries, (e, i) -> {entry_sql})) AS by_id"
    )
    return sorted_entries_df.selectExpr(
        "poll_id", "fetched_at", f"inline(filter(by_id, (e, i) -> {is_last_sql}))"
    )


def deduplicate_sensors(locations_df: DataFrame) -> DataFrame:
    """Return one row per location row and distinct ``sensor_id``, with the ``pollutant, unit`` of its last entry."""
    sensors_df = locations_df.selectExpr(
        "*", "explode(array_distinct(sensors.sensor_id)) AS sensor_id"
    )
    return resolve_sensors(filter_not_null(sensors_df, "sensor_id"))


def limit_locations(locations_df: DataFrame, n: int = 5) -> DataFrame:
    """Keep the ``n`` entries per poll with the lowest location ids. Nulls sort last; position breaks ties."""
    return top_n_per_group(
        locations_df, ["poll_id"], [asc_nulls_last("location_id"), "loc_pos"], n
    )


def join_locations(
    responses_df: DataFrame, locations_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each response to the ``loc_pos, station_name, lon, lat, sensors`` listed in the same poll."""
    # Force a sort-merge join: Spark estimates the locations' size from compressed JSON and would broadcast too much.
    return responses_df.join(
        locations_df.drop("fetched_at").hint("merge"), ["poll_id", "location_id"], how
    )


def resolve_sensors(readings_df: DataFrame) -> DataFrame:
    """Replace ``sensors`` with ``sensor_known`` and the ``pollutant, unit`` of the row's ``sensor_id``.

    The lookup uses the row's own array, so it is scoped to the location and needs no second join. For
    duplicate ids the last entry is used, and a null id matches nothing.
    """
    last_index_sql = (
        "size(sensors) - int(array_position(reverse(sensors.sensor_id), sensor_id))"
    )
    resolved_df = readings_df.selectExpr(
        "*", f"get(sensors, {last_index_sql}) AS sensor"
    )
    resolved_df = resolved_df.selectExpr(
        "*", "sensor IS NOT NULL AS sensor_known", "sensor.pollutant", "sensor.unit"
    )
    return resolved_df.drop("sensors", "sensor")


def find_malformed_bodies(listings_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return the malformed bodies that cause a poll to be rejected: ``poll_id, response_id, http_status, reason``."""
    bodies_df = listings_df.selectExpr(
        "poll_id", "bigint(NULL) AS response_id", "http_status", "state"
    ).unionByName(responses_df.select("poll_id", "response_id", "http_status", "state"))
    reason_sql = (
        "IF(response_id IS NULL, 'malformed_listing', 'malformed_response') AS reason"
    )
    return bodies_df.filter("state = 'malformed'").selectExpr(
        "poll_id", "response_id", "http_status", reason_sql
    )


def extract_measurements(
    listings_df: DataFrame,
    responses_df: DataFrame,
    bbox: BoundingBox = CITY_BBOX,
    parameters: Sequence[str] = PARAMETERS,
) -> DataFrame:
    """Extract readings from listed sensors that lie within ``bbox`` and measure one of ``parameters``.

    The result has the measurement history's columns except ``id``, plus ``poll_id, response_id, pos``. Values and
    timestamps are not validated. Responses are joined before being exploded to keep the shuffle small.
    """
    joined_df = join_locations(
        responses_df, filter_bbox(deduplicate_locations(listings_df), bbox)
    )
    readings_df = filter_parameters(
        resolve_sensors(flatten_readings(joined_df)), parameters
    )
    columns = [
        "poll_id",
        "response_id",
        "pos",
        "station_name",
        "pollutant",
        "value",
        "unit",
        "measured_at",
    ]
    return readings_df.select(*columns, make_point("lon", "lat").alias("geom"))


def _parse_payloads(
    payloads_df: DataFrame, key: str, schema: str, type_check_sql: str, entry_sql: str
) -> DataFrame:
    """Deduplicate on ``key`` and parse ``body`` into ``state, entries``. The SQL arguments refer to a result as ``r``."""
    passthrough_cols = [name for name in payloads_df.columns if name != "body"]
    state_sql = f"""
        CASE WHEN document IS NULL THEN 'malformed'
             WHEN document.results IS NULL THEN 'error'
             WHEN forall(document.results, r -> {type_check_sql}) THEN 'ok'
             ELSE 'malformed' END"""
    # The generator blocks predicate pushdown, so downstream filters cannot make Spark parse a body twice.
    document = explode(array(parse_json_strict("body", schema)))
    return (
        payloads_df.dropDuplicates([key])
        .select(*passthrough_cols, document.alias("document"))
        .selectExpr("*", f"{state_sql} AS state")
        .selectExpr(
            *passthrough_cols,
            "state",
            f"IF(state = 'ok', transform(document.results, r -> {entry_sql}), NULL) AS entries",
        )
    )


def _is_string_or_null_sql(variant_sql: str) -> str:
    return f"coalesce(schema_of_variant({variant_sql}), 'VOID') IN ('STRING', 'VOID')"
