"""Build the PM2.5 and health-risk map layers as DataFrames and publish them as GeoJSON."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from airshed.functions.labels import pm25_label, risk_labels, station_label
from airshed.functions.values import finite_or_null
from airshed.operators.layers import (
    choropleth_classes,
    choropleth_legend,
    cluster_points,
)
from airshed.operators.readings import select_sensor_points
from airshed.operators.zones import (
    join_zone_stats,
    with_advice,
    compute_zone_conditional_means,
    compute_zone_means,
    filter_zoned_wards,
)
from airshed.runtime import checkpoint, resolve_output_dir
from airshed.sources.geojson import write_point_features, write_ward_features
from airshed.sources.tables import read_table, read_tables
from airshed.sources.versions import publish

logger = logging.getLogger(__name__)

# Maps each GeoJSON property of the risk map to its source column.
RISK_PROPERTIES = {
    "Risk": "risk_label",
    "PM25": "pm25_label",
    "Wind": "wind_label",
    "Action": "action",
}
_CLASS_PROPERTIES = {name: name for name in ("color_class", "class_edges")}
# Legend captions, keyed by value column.
_CAPTIONS = {
    "avg_value": "Average PM2.5 (µg/m³)",
    "risk_score": "Health Risk Score (Based on Indian AQI Standards)",
}


def pollution_map_zones(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the PM2.5 zone layer and publish it as GeoJSON to ``<out_dir>/pollution_zones``."""
    measurements, wards = read_tables(spark, data_dir, "measurements", "wards")
    return write_pollution_layer(
        checkpoint(compute_zone_means(measurements, wards)),
        wards,
        resolve_output_dir(spark, out_dir),
    )


def build_pollution_layer(
    zone_means: DataFrame, wards: DataFrame, flag_missing: bool = False
) -> DataFrame:
    """Join each ward to its zone's ``avg_value`` from ``compute_zone_means``, adding ``color_class`` and ``current_pm25``."""
    layer = join_zone_stats(
        wards,
        choropleth_classes(
            filter_zoned_wards(zone_means), "avg_value", with_edges=True
        ),
    )
    return layer.withColumn(
        "current_pm25", pm25_label("avg_value", "matched", flag_missing)
    )


def write_pollution_layer(
    zone_means: DataFrame, wards: DataFrame, out_dir: str
) -> DataFrame:
    """Publish the pollution layer and return it without geometry. ``zone_means`` should be checkpointed."""
    if zone_means.isEmpty():
        logger.warning(
            "No PM2.5 measurement lies in any ward; the zone layer has no data."
        )
    layer = build_pollution_layer(zone_means, wards)
    write_ward_features(
        layer,
        f"{out_dir}/pollution_zones",
        {"current_pm25": "current_pm25"} | _CLASS_PROPERTIES,
    )
    return layer.select(
        "ward_id", "zone_name", "avg_value", "color_class", "current_pm25"
    )


def pollution_map_markers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the PM2.5 marker layer and publish it as GeoJSON to ``<out_dir>/pollution_markers``."""
    return write_marker_layer(
        read_table(spark, data_dir, "measurements"), resolve_output_dir(spark, out_dir)
    )


def build_marker_layer(measurements: DataFrame) -> DataFrame:
    """Return a marker with a ``label`` for every stored PM2.5 reading, including duplicates and invalid readings."""
    return select_sensor_points(measurements).withColumn(
        "label", station_label("station_name", "value")
    )


def write_marker_layer(measurements: DataFrame, out_dir: str) -> DataFrame:
    """Publish the markers that have coordinates and return the unfiltered marker layer."""
    markers = build_marker_layer(measurements)
    properties = struct("station_name", finite_or_null("value").alias("value"), "label")
    write_point_features(markers, f"{out_dir}/pollution_markers", "id", properties)
    return markers


def marker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the PM2.5 markers at each zoom level from 0 to 18, with a marker count per cluster."""
    return cluster_points(
        select_sensor_points(read_table(spark, data_dir, "measurements"))
    )


def write_marker_clusters(measurements: DataFrame, out_dir: str) -> None:
    """Publish the marker clusters, partitioned by zoom level."""
    publish(
        cluster_points(select_sensor_points(measurements)),
        f"{out_dir}/marker_clusters",
        partition_by="zoom",
    )


def risk_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the health-risk layer and publish it as GeoJSON to ``<out_dir>/risk_zones``."""
    measurements, wards = read_tables(spark, data_dir, "measurements", "wards")
    zone_means = checkpoint(compute_zone_conditional_means(measurements, wards))
    return write_risk_layer(zone_means, wards, resolve_output_dir(spark, out_dir))


def build_risk_layer(
    zone_means: DataFrame, wards: DataFrame, flag_missing: bool = False
) -> DataFrame:
    """Join each ward to its zone's means, risk score, risk level, ``color_class`` and labels.

    ``zone_means`` is the output of ``compute_zone_conditional_means``. The risk level uses fixed
    thresholds, whereas the colour class is relative to the other zones.
    """
    zone_risk = with_advice(filter_zoned_wards(zone_means), flag_missing)
    layer = join_zone_stats(
        wards, choropleth_classes(zone_risk, "risk_score", with_edges=True)
    )
    risk_struct = struct("avg_pm25", "avg_wind", "risk_score", "level", "advice")
    return layer.withColumn(
        "labels", risk_labels(risk_struct, "matched", flag_missing)
    ).select(*layer.columns, "labels.*")


def write_risk_layer(
    zone_means: DataFrame, wards: DataFrame, out_dir: str
) -> DataFrame:
    """Publish the risk layer and return it without geometry. ``zone_means`` should be checkpointed."""
    if zone_means.isEmpty():
        logger.warning("No measurement lies in any ward; the risk layer has no data.")
    layer = build_risk_layer(zone_means, wards)
    write_ward_features(
        layer, f"{out_dir}/risk_zones", RISK_PROPERTIES | _CLASS_PROPERTIES
    )
    metric_cols = ["avg_pm25", "avg_wind", "risk_score", "level", "color_class"]
    return layer.select("ward_id", "zone_name", *metric_cols, *RISK_PROPERTIES.values())


def write_legend(layer: DataFrame, value_col: str, path: str) -> None:
    """Publish a captioned legend listing all colour classes of a zone layer's ``value_col``."""
    legend = choropleth_legend(layer, value_col)
    publish(
        legend.select(
            "color_class",
            lit(_CAPTIONS[value_col]).alias("caption"),
            *legend.columns[1:],
        ),
        path,
    )
