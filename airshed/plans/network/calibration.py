"""Cross-calibrate PM2.5 sensors using the hours in which they were co-located."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, greatest, least, xxhash64

from airshed.domain import CITY_BBOX
from airshed.functions.geometry import KM_PER_DEGREE, haversine_km
from airshed.operators.graph_equations import solve_laplacian_system
from airshed.operators.readings import (
    OBSERVATION_KEYS,
    filter_bbox,
    filter_finite_pm25,
    with_hour,
    with_position,
)
from airshed.runtime import checkpoint, broadcast_if_small, resolve_output_dir
from airshed.sources.tables import read_table
from airshed.sources.versions import publish

# Grid cell size for the spatial self-join, as a multiple of the search radius.
_CELL_SIZE_IN_RADII = 5


def sensor_calibration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and apply per-station calibration factors that align co-located PM2.5 sensors.

    Returns the factors and writes them to ``<out_dir>/calibration_factors`` for ``apply_calibration_factors``.
    The readings used to fit them are calibrated and written to ``<out_dir>/calibrated_readings``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    city_readings = filter_bbox(
        with_position(
            filter_finite_pm25(
                read_table(spark, data_dir, "measurements"), *OBSERVATION_KEYS
            )
        )
    )
    readings = city_readings.filter("value > 0")
    factors = publish(
        compute_calibration_factors(readings), f"{out_dir}/calibration_factors"
    )
    publish(
        apply_calibration_factors(readings.drop("lon", "lat"), factors),
        f"{out_dir}/calibrated_readings",
    )
    return factors


def compute_calibration_factors(
    readings: DataFrame, radius_km: float = 0.1
) -> DataFrame:
    """Compute ``n_meetings``, ``n_partners`` and ``factor`` per station from positive ``readings`` within the city.

    Two stations are co-located in an hour if their last positions in that hour are within ``radius_km``. The factors
    minimise the squared differences between the log calibrated hourly means over all co-locations, plus an L2
    penalty on the log factors. A station with no co-locations therefore has a factor of 1.
    """
    agg_exprs = [
        "ln(avg(value)) AS level",
        "max_by(lon, id) AS lon",
        "max_by(lat, id) AS lat",
    ]
    keyed_readings = readings.withColumn("node", xxhash64("station_name"))
    station_hours = (
        with_hour(keyed_readings).groupBy("node", "hour").agg(*map(expr, agg_exprs))
    )
    edges = checkpoint(
        _aggregate_colocations(
            checkpoint(station_hours.filter("level < double('inf')")), radius_km
        )
    )
    node_stats = edges.groupBy("node").agg(
        *map(expr, ["sum(weight) n_meetings", "count(*) n_partners", "sum(gap) target"])
    )
    log_factors = solve_laplacian_system(
        edges.drop("gap"), node_stats.select("node", "target")
    )
    stations = (
        keyed_readings.select("station_name", "node")
        .distinct()
        .join(node_stats.join(log_factors, "node"), "node", "left")
    )
    return stations.fillna(0).selectExpr(
        "station_name", "n_meetings", "n_partners", "exp(value) AS factor"
    )


def apply_calibration_factors(readings: DataFrame, factors: DataFrame) -> DataFrame:
    """Add ``calibrated_value`` to PM2.5 readings. Stations without a factor keep their original values."""
    joined = readings.join(
        broadcast_if_small(factors.select("station_name", "factor")),
        "station_name",
        "left",
    )
    return joined.selectExpr(
        *readings.columns, "value * coalesce(factor, 1) AS calibrated_value"
    )


def _aggregate_colocations(station_hours: DataFrame, radius_km: float) -> DataFrame:
    """Return the co-location count (``weight``) and summed log difference (``gap``) per ``node, neighbour`` edge.

    ``gap`` is positive when the neighbour reads higher. The spatial self-join matches each co-location once, with
    the western station probing the grid cells that overlap its search radius. Cells are several radii wide, so each
    row probes fewer than two on average.
    """
    radius_deg_sql = f"{1.01 * radius_km / (KM_PER_DEGREE * math.cos(math.radians(CITY_BBOX.north)))}D"

    def cell_index_sql(coord_sql: str) -> str:
        return f"floor(({coord_sql}) / ({_CELL_SIZE_IN_RADII} * {radius_deg_sql}))"

    probes = station_hours.selectExpr(
        "*",
        f"explode(sequence({cell_index_sql('lon')}, {cell_index_sql(f'lon + {radius_deg_sql}')})) AS x",
    )
    probes = probes.selectExpr(
        "*",
        f"explode(sequence({cell_index_sql(f'lat - {radius_deg_sql}')}, {cell_index_sql(f'lat + {radius_deg_sql}')})) AS y",
    )
    neighbour_exprs = [
        f"{name} AS near_{name}" for name in ("node", "level", "lon", "lat")
    ]
    candidates = station_hours.selectExpr(
        "hour",
        f"{cell_index_sql('lon')} AS x",
        f"{cell_index_sql('lat')} AS y",
        *neighbour_exprs,
    )
    pairs = (
        probes.join(candidates.hint("merge"), ["hour", "x", "y"])
        .filter("lon < near_lon OR lon = near_lon AND node < near_node")
        .filter(
            f"near_lon - lon <= {radius_deg_sql} AND abs(near_lat - lat) <= {radius_deg_sql}"
        )
        .filter(haversine_km("lon", "lat", "near_lon", "near_lat") <= radius_km)
        .groupBy(
            least("node", "near_node").alias("a"),
            greatest("node", "near_node").alias("b"),
        )
        .agg(
            count("*").alias("weight"),
            expr("sum(IF(node < near_node, 1, -1) * (near_level - level)) AS rise"),
        )
    )
    bidirectional_edges = pairs.selectExpr(
        "weight", "stack(2, a, b, rise, b, a, -rise) AS (node, neighbour, gap)"
    )
    return bidirectional_edges.select("node", "neighbour", "weight", "gap")
