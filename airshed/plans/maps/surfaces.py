"""Spatial interpolation of PM2.5 between sensor locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from airshed.domain import CITY_BBOX, PM25_LIMIT, BoundingBox
from airshed.operators.nearest import knn_join
from airshed.operators.readings import (
    filter_bbox,
    filter_valid_pm25,
    with_day,
    with_position,
)
from airshed.operators.smoothing import interpolate_harmonic
from airshed.operators.statistics import ABSOLUTE_TOLERANCE
from airshed.operators.wards import find_ward_neighbours, sample_ward_points
from airshed.operators.zones import pooled_mean, aggregate_ward_totals, with_risk
from airshed.runtime import checkpoint
from airshed.sources.tables import read_table, read_tables

# Shorter distances are clamped to this value when computing inverse distance weights.
_MIN_DISTANCE_KM = 0.01
_STEP_DEG = 0.01


def pm25_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate a daily PM2.5 surface over the city bounding box from the nearest measurement locations."""
    return interpolate_daily_surface(read_table(spark, data_dir, "measurements")).drop(
        "lon", "lat"
    )


def interpolate_daily_surface(
    measurements: DataFrame,
    bbox: BoundingBox = CITY_BBOX,
    step_deg: float = _STEP_DEG,
    k: int = 8,
) -> DataFrame:
    """Interpolate PM2.5 at each grid cell centre (``lon, lat``) for each day with a reading in ``bbox``.

    Readings are averaged per location and day to form source points. Each cell uses inverse distance
    weighting (IDW, power 2) over its ``k`` nearest source points, with no maximum distance.
    """
    readings = filter_bbox(
        with_position(with_day(filter_valid_pm25(measurements, "measured_at"))), bbox
    )
    by_location = readings.groupBy(
        "day", col("lon").alias("near_lon"), col("lat").alias("near_lat")
    )
    source_points = checkpoint(by_location.agg(avg("value").alias("value")))
    n_cols, n_rows = _get_grid_shape(bbox, step_deg)
    first_lon, first_lat = (
        round(origin + step_deg / 2, 12) for origin in (bbox.west, bbox.south)
    )
    grid = (
        source_points.select("day")
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {n_cols - 1})) AS grid_x")
        .selectExpr("*", f"explode(sequence(0, {n_rows - 1})) AS grid_y")
        .selectExpr(
            "*",
            f"{first_lon}D + {step_deg}D * grid_x AS lon",
            f"{first_lat}D + {step_deg}D * grid_y AS lat",
        )
    )
    cell_keys = ["day", "grid_x", "grid_y"]
    return (
        knn_join(grid, source_points, k, query_id=cell_keys, on=["day"])
        .selectExpr(
            "*", f"1 / pow(greatest(distance_km, {_MIN_DISTANCE_KM}D), 2) AS weight"
        )
        .groupBy(*cell_keys, "lon", "lat")
        .agg(
            expr("sum(weight * value) / sum(weight) AS pm25"),
            expr("int(count(*)) AS n_sources"),
            F.min("distance_km").alias("nearest_km"),
        )
    )


def ward_daily_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily exposure per ward from the interpolated surface, including wards without sensors."""
    measurements, wards = read_tables(spark, data_dir, "measurements", "wards")
    return aggregate_surface_by_ward(interpolate_daily_surface(measurements), wards)


def aggregate_surface_by_ward(
    surface: DataFrame,
    wards: DataFrame,
    limit: float = PM25_LIMIT,
    bbox: BoundingBox = CITY_BBOX,
    step_deg: float = _STEP_DEG,
) -> DataFrame:
    """Compute mean PM2.5, risk and the fraction of area above ``limit`` per ward and day.

    ``surface`` is the output of ``interpolate_daily_surface``. It is sampled across each ward using bilinear
    interpolation, clamped at the grid edges, so results are weighted by area rather than by sensor density.
    ``nearest_km`` is the minimum distance from a measurement to any of the grid points used. Wards with no
    area have no sample points and null metrics.
    """
    n_cols, n_rows = _get_grid_shape(bbox, step_deg)
    samples = wards.select("ward_id", "zone_name").join(
        sample_ward_points(wards), "ward_id", "left"
    )
    for axis, coord_col, origin, n_cells in (
        ("x", "lon", bbox.west, n_cols),
        ("y", "lat", bbox.south, n_rows),
    ):
        grid_coord_sql = f"least(greatest(({coord_col} - {origin}D) / {step_deg}D - 0.5D, 0), {n_cells - 1})"
        samples = samples.selectExpr(
            "*", f"least(int({grid_coord_sql}), {n_cells - 2}) AS patch_{axis}"
        )
        samples = samples.selectExpr("*", f"{grid_coord_sql} - patch_{axis} AS {axis}")
    corner_offsets = {"sw": (0, 0), "se": (1, 0), "nw": (0, 1), "ne": (1, 1)}
    patches = (
        surface.selectExpr(
            "*", f"inline(array{tuple(corner_offsets.values())}) AS (east, north)"
        )
        .groupBy(
            "day", expr("grid_x - east AS patch_x"), expr("grid_y - north AS patch_y")
        )
        .agg(
            *(
                expr(f"max(IF(east = {x} AND north = {y}, pm25, NULL)) AS {name}")
                for name, (x, y) in corner_offsets.items()
            ),
            F.min("nearest_km").alias("nearest_km"),
        )
    )
    interpolated = samples.join(patches, ["patch_x", "patch_y"]).selectExpr(
        "*", "(1 - y) * ((1 - x) * sw + x * se) + y * ((1 - x) * nw + x * ne) AS pm25"
    )
    return with_risk(
        interpolated.groupBy("ward_id", "zone_name", "day").agg(
            count("area").alias("n_points"),
            expr("round(sum(area * pm25) / sum(area), 9) AS avg_pm25"),
            expr(
                f"sum(IF(pm25 > {limit + ABSOLUTE_TOLERANCE}D, area, 0)) / sum(area) AS share_over"
            ),
            expr("min(IF(area IS NULL, NULL, nearest_km)) AS nearest_km"),
        )
    )


def _get_grid_shape(bbox: BoundingBox, step_deg: float) -> tuple[int, int]:
    return round((bbox.east - bbox.west) / step_deg), round(
        (bbox.north - bbox.south) / step_deg
    )


def ward_pm25_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute PM2.5 for wards without sensors from their neighbours to fill gaps in the map."""
    return impute_ward_pm25(*read_tables(spark, data_dir, "measurements", "wards"))


def impute_ward_pm25(measurements: DataFrame, wards: DataFrame) -> DataFrame:
    """Return each ward with ``n_neighbours``, ``pm25`` and a ``basis`` indicating how ``pm25`` was derived.

    ``measured`` wards use the mean of their own readings. ``estimated`` wards use harmonic interpolation: the
    mean of all neighbouring values, including other estimates. Wards with no path to a measured ward are ``unknown``.
    """
    ward_means = (
        aggregate_ward_totals(filter_valid_pm25(measurements), wards)
        .groupBy("ward_id")
        .agg(pooled_mean().alias("measured"))
    )
    ward_means = checkpoint(ward_means)
    edges = checkpoint(find_ward_neighbours(wards))
    estimates = interpolate_harmonic(
        edges.toDF("node", "neighbour"), ward_means.toDF("node", "value")
    )
    basis_sql = "CASE WHEN measured IS NOT NULL THEN 'measured' WHEN estimate IS NULL THEN 'unknown' ELSE 'estimated' END"
    return (
        wards.join(edges.groupBy("ward_id").count(), "ward_id", "left")
        .join(ward_means, "ward_id", "left")
        .join(estimates.toDF("ward_id", "estimate"), "ward_id", "left")
        .selectExpr(
            "ward_id",
            "zone_name",
            "int(coalesce(count, 0)) AS n_neighbours",
            f"{basis_sql} AS basis",
            "coalesce(measured, estimate) AS pm25",
        )
    )
