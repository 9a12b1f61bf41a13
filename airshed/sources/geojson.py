"""GeoJSON I/O: parse boundary files into rows and write map layers as features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    inline_outer,
    json_tuple,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    posexplode,
    regexp_replace,
    size,
    to_json,
    when,
    xxhash64,
)

from airshed.functions.json_text import parse_json_strict
from airshed.operators.numbering import assign_ids
from airshed.operators.readings import filter_finite
from airshed.sources import folders
from airshed.sources.schemas import POLYGONS_TYPE
from airshed.sources.versions import VersionedTable

# Feature property keys for a ward's zone name and zone number.
ZONE_NAME_KEY = "Zone Name"
ZONE_NUMBER_KEY = "Zone_No"

_FEATURE_COLLECTION_SCHEMA = "struct<features: array<string>>"
_FEATURE_SCHEMA = "properties string, geometry string"

_IS_VALID_RING_SQL = """
    size(ring) >= 4
    AND forall(ring, v -> get(v, 0) IS NOT NULL AND get(v, 1) IS NOT NULL)
    AND slice(get(ring, 0), 1, 2) = slice(get(ring, size(ring) - 1), 1, 2)"""
_STATUS_SQL = f"""
    CASE WHEN geometry IS NULL THEN 'no_geometry'
         WHEN (geometry_type IN ('Polygon', 'MultiPolygon')) IS NOT TRUE THEN 'unsupported_type'
         WHEN size(flatten(polygons)) > 0 AND forall(flatten(polygons), ring -> {_IS_VALID_RING_SQL}) THEN 'ok'
         ELSE 'bad_ring' END"""
_DROP_ALTITUDES_SQL = "transform(polygons, polygon -> transform(polygon, ring -> transform(ring, v -> slice(v, 1, 2))))"


def read_boundary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read single-line or multiline GeoJSON files as ``file_id, file_name, body``.

    Files under a ``file_id=<n>`` partition directory use that ID; all others use a hash of their path.
    """
    files_df = spark.read.format("binaryFile").load(folders.literal(path))
    file_id = (
        col("file_id").cast("long")
        if "file_id" in files_df.columns
        else xxhash64("path")
    )
    return files_df.select(
        file_id.alias("file_id"),
        "_metadata.file_name",
        col("content").cast("string").alias("body"),
    )


def find_unreadable_files(files_df: DataFrame) -> DataFrame:
    """Return the boundary files that are malformed or have no features, as ``file_id, file_name, reason``."""
    collection = parse_json_strict("body", _FEATURE_COLLECTION_SCHEMA)
    reason = when(collection.isNull(), "malformed").when(
        size(collection["features"]) > 0, None
    )
    return files_df.select(
        "file_id", "file_name", reason.otherwise("no_features").alias("reason")
    ).dropna(subset="reason")


def parse_features(
    files_df: DataFrame,
    name_key: str = ZONE_NAME_KEY,
    number_key: str = ZONE_NUMBER_KEY,
) -> DataFrame:
    """Explode each FeatureCollection in ``body`` into one row per feature, with its index in ``feature_pos``.

    ``status`` is ``ok`` or the reason the feature is not a valid ward: ``no_geometry``, ``unsupported_type`` or
    ``bad_ring`` (no rings, or a ring that is unclosed, has fewer than four vertices or has invalid coordinates).
    ``polygons`` is null for invalid features. A Polygon becomes a single-element array, and altitudes are dropped.
    """
    # JSON parsing would normalize a zone number such as 1.10, so read the zone from a copy with the number quoted.
    number_pattern = r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"
    quoted_body = regexp_replace(
        "body",
        rf'("(?:\Q{name_key}\E|\Q{number_key}\E)"\s*:\s*)({number_pattern})',
        '$1"$2"',
    )
    feature_json_pairs = arrays_zip(
        parse_json_strict("body", _FEATURE_COLLECTION_SCHEMA)["features"].alias(
            "plain"
        ),
        parse_json_strict(quoted_body, _FEATURE_COLLECTION_SCHEMA)["features"].alias(
            "quoted"
        ),
    )
    zone_properties = from_json("text.quoted", "properties map<string, string>")[
        "properties"
    ]
    features_df = (
        files_df.select(
            "file_id",
            "file_name",
            posexplode(feature_json_pairs).alias("feature_pos", "text"),
        )
        .withColumns(
            {
                "zone_name": zone_properties[name_key],
                "zone_no": zone_properties[number_key],
            }
        )
        .select("*", inline_outer(array(from_json("text.plain", _FEATURE_SCHEMA))))
        .select(
            "*",
            json_tuple("geometry", "type", "coordinates").alias(
                "geometry_type", "coordinates"
            ),
        )
    )
    multipolygon_json = expr(
        "IF(geometry_type = 'Polygon', concat('[', coordinates, ']'), coordinates)"
    )
    return (
        features_df.withColumn(
            "polygons", parse_json_strict(multipolygon_json, POLYGONS_TYPE)
        )
        .withColumn("status", expr(_STATUS_SQL))
        .withColumn("polygons", expr(f"IF(status = 'ok', {_DROP_ALTITUDES_SQL}, NULL)"))
        .drop("text", "geometry", "coordinates")
    )


def features_to_wards(features_df: DataFrame) -> DataFrame:
    """Convert the valid rows from ``parse_features`` to a ward table, assigning IDs in file and feature order."""
    valid_df = assign_ids(
        features_df.filter("status = 'ok'"), ("file_id", "feature_pos"), name="ward_id"
    )
    return valid_df.select(
        "ward_id", "zone_name", "zone_no", "properties", "geometry_type", "polygons"
    )


def read_wards(
    spark: SparkSession, path: str, name_key: str = ZONE_NAME_KEY
) -> DataFrame:
    """Read a ward table from a GeoJSON file or a directory of GeoJSON files."""
    return features_to_wards(parse_features(read_boundary_files(spark, path), name_key))


def write_features(
    df: DataFrame, path: str, id_col: str, geometry: Column, properties: Column
) -> None:
    """Write one GeoJSON Feature per line. ``geometry`` and ``properties`` must be JSON string columns."""
    feature_json = concat(
        lit('{"type":"Feature","id":'),
        col(id_col).cast("string"),
        lit(',"geometry":'),
        coalesce(geometry, lit("null")),
        lit(',"properties":'),
        properties,
        lit("}"),
    )
    VersionedTable(df.sparkSession, path, "feature string").commit(
        df.select(feature_json.alias("feature")), file_format="text"
    )


def write_ward_features(
    wards_df: DataFrame, path: str, property_cols: dict[str, str]
) -> None:
    """Write wards with their original properties plus ``property_cols``, which maps property names to columns."""
    geometry = expr(
        """
        CASE WHEN size(polygons) = 1 AND geometry_type IS DISTINCT FROM 'MultiPolygon'
             THEN to_json(named_struct('type', 'Polygon', 'coordinates', polygons[0]))
             WHEN polygons IS NOT NULL
             THEN to_json(named_struct('type', 'MultiPolygon', 'coordinates', polygons)) END"""
    )
    added_props = map_from_arrays(
        lit(list(property_cols)),
        array(*(col(name).cast("variant") for name in property_cols.values())),
    )
    original_props = map_filter(
        from_json("properties", "map<string, variant>"),
        lambda key, _: ~key.isin(*property_cols),
    )
    write_features(
        wards_df,
        path,
        "ward_id",
        geometry,
        to_json(coalesce(map_concat(original_props, added_props), added_props)),
    )


def write_point_features(
    points_df: DataFrame, path: str, id_col: str, properties: Column
) -> None:
    """Write rows with a finite ``lon`` and ``lat`` as Point features. ``properties`` must be a struct column."""
    geometry = expr(
        """concat('{"type":"Point","coordinates":[', string(lon), ',', string(lat), ']}')"""
    )
    valid_df = filter_finite(points_df, "lon", "lat")
    write_features(
        valid_df,
        path,
        id_col,
        geometry,
        to_json(properties, {"ignoreNullFields": "false"}),
    )
