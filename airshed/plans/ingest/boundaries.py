"""Ingestion of ward boundaries from GeoJSON."""

from pyspark.sql import DataFrame, SparkSession

from airshed.runtime import checkpoint, resolve_output_dir
from airshed.sources.geojson import (
    parse_features,
    find_unreadable_files,
    features_to_wards,
)
from airshed.sources.tables import read_table
from airshed.sources.versions import publish


def load_ward_boundaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load GeoJSON boundary files into a ward table and report the status of every feature.

    Valid features are written to ``<out_dir>/wards`` with new ids and their original properties. Files without
    features and features without valid geometry are written to ``<out_dir>/rejected_boundaries`` with the reason.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    files = read_table(spark, data_dir, "boundary_files")
    features = checkpoint(parse_features(files))
    invalid_features = features.filter("status != 'ok'").selectExpr(
        "file_id", "file_name", "feature_pos", "status AS reason"
    )
    publish(
        invalid_features.unionByName(
            find_unreadable_files(files), allowMissingColumns=True
        ),
        f"{out_dir}/rejected_boundaries",
    )
    publish(features_to_wards(features), f"{out_dir}/wards")
    return features.select(
        "file_id",
        "feature_pos",
        "zone_name",
        "zone_no",
        "geometry_type",
        "status",
        "polygons",
    )
