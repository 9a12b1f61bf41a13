"""Sensor coverage by ward, and site selection for new monitors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    count_distinct,
    desc,
    expr,
    greatest,
    least,
    lit,
    min_by,
    transform,
    try_divide,
)

from airshed.functions.geometry import haversine_km
from airshed.functions.polygons import bbox_centre, distance_to_edge
from airshed.functions.risk import INSTALL_MONITOR_ADVICE
from airshed.operators.nearest import Extent, find_knn_candidates, knn_join
from airshed.operators.readings import (
    filter_bbox,
    filter_finite_pm25,
    filter_finite,
    with_position,
)
from airshed.operators.spatial_join import spatial_join
from airshed.operators.wards import compute_ward_areas, explode_ward_edges
from airshed.operators.zones import pooled_count, aggregate_ward_totals
from airshed.runtime import checkpoint, create_small_df
from airshed.sources.tables import read_tables

# Tolerance, in degrees, within which two distances are treated as equal.
_DISTANCE_TOLERANCE = 1e-9
_SELECTED_SITES_SCHEMA = "pick_no int, ward_id bigint, zone_name string, lon double, lat double, gap_km double"


def unmonitored_wards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the wards that need a monitor because their entire zone has no readings."""
    return find_wards_without_readings(
        *read_tables(spark, data_dir, "measurements", "wards")
    )


def find_wards_without_readings(measurements: DataFrame, wards: DataFrame) -> DataFrame:
    """Return wards whose zone has no measurements of any parameter, plus wards with no zone."""
    monitored_zones = (
        aggregate_ward_totals(measurements, wards).select("zone_name").distinct()
    )
    unmonitored = wards.join(monitored_zones, "zone_name", "left_anti")
    return unmonitored.select(
        "ward_id", "zone_name", "zone_no", lit(INSTALL_MONITOR_ADVICE).alias("action")
    )


def ward_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ward's area, PM2.5 station count and stations per square kilometre."""
    return compute_station_density(
        *read_tables(spark, data_dir, "measurements", "wards")
    )


def compute_station_density(measurements: DataFrame, wards: DataFrame) -> DataFrame:
    """Return every ward with its area, finite PM2.5 reading count, distinct station count and station density."""
    totals = aggregate_ward_totals(
        filter_finite_pm25(measurements), wards, "station_name"
    )
    counts = totals.groupBy("ward_id").agg(
        pooled_count().alias("n_readings"),
        count_distinct("station_name").alias("n_stations"),
    )
    coverage = (
        compute_ward_areas(wards)
        .join(counts, "ward_id", "left")
        .fillna(0, ["n_readings", "n_stations"])
    )
    return coverage.withColumn("stations_per_km2", try_divide("n_stations", "area_km2"))


def unplaced_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor positions outside every ward, which zone means exclude, and the nearest ward to each."""
    return find_positions_outside_wards(
        *read_tables(spark, data_dir, "measurements", "wards")
    )


def find_positions_outside_wards(
    measurements: DataFrame, wards: DataFrame
) -> DataFrame:
    """Return each unmatched position with ``n_readings``, the nearest ward and the planar distance to its boundary."""
    geolocated = filter_finite(with_position(measurements), "lon", "lat")
    positions = checkpoint(
        geolocated.groupBy("lon", "lat").agg(count("*").alias("n_readings"))
    )
    unmatched = checkpoint(
        positions.join(spatial_join(positions, wards), ["lon", "lat"], "left_anti")
    )
    return unmatched.join(
        find_nearest_wards(unmatched.select("lon", "lat"), wards),
        ["lon", "lat"],
        "left",
    )


def find_nearest_wards(positions: DataFrame, wards: DataFrame) -> DataFrame:
    """Return ``nearest_ward_id, zone_name, distance_deg`` for distinct ``lon, lat``, breaking ties by lowest id."""
    west = least("x1", "x2")
    east = greatest("x1", "x2")
    south = col("y1")
    north = col("y2")
    extent = Extent(low=[west, south], high=[east, north], place=[west, south])
    position_keys = ["lon", "lat"]
    coords = [col(name) for name in position_keys]
    return (
        find_knn_candidates(
            positions,
            coords,
            explode_ward_edges(wards),
            extent,
            k=1,
            query_id=position_keys,
            slack=_DISTANCE_TOLERANCE,
        )
        .withColumn("distance", distance_to_edge("lon", "lat"))
        .withColumn(
            "shortest", F.min("distance").over(Window.partitionBy(*position_keys))
        )
        .filter(f"distance - shortest <= {_DISTANCE_TOLERANCE}D")
        .groupBy(*position_keys)
        .agg(
            F.min("ward_id").alias("nearest_ward_id"),
            min_by("zone_name", "ward_id").alias("zone_name"),
            expr(
                f"IF(min(distance) < {_DISTANCE_TOLERANCE}D, 0D, min(distance)) AS distance_deg"
            ),
        )
    )


def monitor_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten wards for new monitors, greedily taking the one farthest from any existing or planned monitor."""
    return choose_monitor_sites(*read_tables(spark, data_dir, "measurements", "wards"))


def choose_monitor_sites(
    measurements: DataFrame, wards: DataFrame, n: int = 10
) -> DataFrame:
    """Return up to ``n`` wards in selection order, each with its site and ``gap_km`` to the nearest monitor.

    A site is the bounding box centre of the ward's first ring. The history is scanned once, to find each site's
    nearest PM2.5 monitor; each greedy iteration then reads only the checkpointed sites.
    """
    lon, lat = bbox_centre("get(get(polygons, 0), 0)")
    sites = filter_finite(
        wards.select("ward_id", "zone_name", lon.alias("lon"), lat.alias("lat")),
        "lon",
        "lat",
    )
    monitors = filter_bbox(with_position(filter_finite_pm25(measurements))).selectExpr(
        "lon near_lon", "lat near_lat"
    )
    nearest_monitors = knn_join(sites, monitors.distinct(), k=1, query_id=["ward_id"])
    sites = checkpoint(
        sites.join(
            nearest_monitors.selectExpr("ward_id", "distance_km AS gap_km"),
            "ward_id",
            "left",
        )
    )

    planned_distances = transform(
        "planned", lambda site: haversine_km("lon", "lat", site[0], site[1])
    )
    gap_km = least("gap_km", array_min(planned_distances)).alias("gap_km")
    selected = []
    while len(selected) < n:
        planned_sql = ", ".join(f"array({row.lon}D, {row.lat}D)" for row in selected)
        farthest = (
            sites.filter(~col("ward_id").isin([row.ward_id for row in selected]))
            .selectExpr(
                "*", f"CAST(array({planned_sql}) AS array<array<double>>) AS planned"
            )
            .select("ward_id", "zone_name", "lon", "lat", gap_km)
            .orderBy(desc("gap_km"), "ward_id")
            .first()
        )
        if farthest is None:
            break
        selected.append(farthest)
    return create_small_df(
        wards.sparkSession,
        [(rank, *row) for rank, row in enumerate(selected, start=1)],
        _SELECTED_SITES_SCHEMA,
    )
