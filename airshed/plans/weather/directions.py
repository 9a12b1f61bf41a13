"""Pollution roses and back trajectories. Wind direction is where the wind blows from, clockwise from north."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    avg,
    col,
    collect_list,
    count,
    expr,
    floor,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from airshed.domain import PM25_LIMIT
from airshed.functions.geometry import in_bbox
from airshed.operators.readings import (
    OBSERVATION_KEYS,
    filter_bbox,
    filter_finite_readings,
    filter_not_null,
    aggregate_hourly_pm25,
    filter_valid_pm25,
    with_hour,
    with_position,
)
from airshed.runtime import broadcast_if_small
from airshed.sources.tables import read_tables

CALM_SECTOR = -1
_CELLS_PER_DEGREE = 128
# Cell ids are encoded as column * _GRID_ROWS + row.
_GRID_ROWS = 90 * _CELLS_PER_DEGREE
_STEPS_PER_HOUR = 6
# Metres per degree of longitude and of latitude, at the city's latitude.
_METRES_EAST, _METRES_NORTH = 108_345, 111_195


def pollution_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each station's wind, PM2.5 and limit exceedances by wind direction."""
    return compute_wind_roses(
        *read_tables(spark, data_dir, "measurements", "wind_directions")
    )


def compute_wind_roses(
    measurements: DataFrame,
    directions: DataFrame,
    n_sectors: int = 16,
    limit: float = PM25_LIMIT,
) -> DataFrame:
    """Return wind frequency, mean wind speed and PM2.5 statistics per station and ``sector``.

    An observation is a wind speed paired with its station's mean PM2.5 for that hour. Sector 0 is centred on north.
    A speed of 0 maps to ``CALM_SECTOR`` regardless of direction; other speeds are dropped if they lack a direction.
    """
    sector_width = f"{360 / n_sectors}D"
    sector = expr(
        f"IF(value = 0, {CALM_SECTOR}, int((direction_deg + {sector_width} / 2) / {sector_width}) % {n_sectors})"
    )
    winds = filter_not_null(
        _join_wind_directions(
            filter_not_null(measurements, *OBSERVATION_KEYS), directions
        ).withColumn("sector", sector),
        "sector",
    )
    # Pre-aggregate by hour so that a high-frequency station does not skew the join.
    hourly_winds = winds.groupBy("station_name", "hour", "sector").agg(
        expr("count(*) AS n"), expr("sum(value) AS speeds")
    )
    by_station_sector = hourly_winds.join(
        aggregate_hourly_pm25(measurements), ["station_name", "hour"]
    ).groupBy("station_name", "sector")
    sum_exprs = [
        "sum(n) n",
        "sum(speeds) speeds",
        "sum(n * pm25) load",
        f"sum(IF(pm25 > {limit}D, n, 0)) n_over",
    ]
    station_window = Window.partitionBy("station_name")
    return by_station_sector.agg(*map(expr, sum_exprs)).select(
        "station_name",
        "sector",
        col("n").alias("n_observations"),
        (col("n") / F.sum("n").over(station_window)).alias("frequency"),
        *map(
            expr,
            [
                "speeds / n AS avg_wind",
                "load / n AS avg_pm25",
                "n_over / n AS share_over",
            ],
        ),
        try_divide("load", F.sum("load").over(station_window)).alias("pm25_share"),
    )


def pollution_source_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map likely pollution sources using wind back trajectories from the PM2.5 readings."""
    return compute_back_trajectories(
        *read_tables(spark, data_dir, "measurements", "wind_directions")
    )


def compute_back_trajectories(
    measurements: DataFrame, directions: DataFrame, lookback_hours: int = 3
) -> DataFrame:
    """Return the number of ten-minute steps and trajectories in each grid cell, and the mean PM2.5 over those steps.

    A trajectory starts at the end of the hour for each position and hour with PM2.5, and moves upwind using the
    citywide mean wind of each hour. It ends after ``lookback_hours``, at an hour with no wind data, or where it
    would leave the city bounding box.
    """
    readings = filter_bbox(
        with_position(with_hour(filter_valid_pm25(measurements, "measured_at")))
    )
    start_points = readings.groupBy("lon", "lat", "hour").agg(
        avg("value").alias("pm25")
    )

    def is_in_city(offset):
        return in_bbox(col("lon") + offset["east"], col("lat") + offset["north"])

    def to_cell_id(offset):
        coords = col("lon") + offset["east"], col("lat") + offset["north"]
        x, y = (floor(degrees * _CELLS_PER_DEGREE) for degrees in coords)
        return x * _GRID_ROWS + y

    exit_index = array_position(
        array_append(transform("path", is_in_city), False), False
    )
    trajectories = start_points.join(
        broadcast_if_small(
            _build_upwind_paths(measurements, directions, lookback_hours)
        ),
        "hour",
    ).select(
        "pm25",
        transform(F.slice("path", 1, exit_index.cast("int") - 1), to_cell_id).alias(
            "cells"
        ),
    )
    # Use an outer explode: an inner one would recompute each trajectory to check whether it is empty.
    steps = filter_not_null(
        trajectories.select("*", posexplode_outer("cells").alias("step", "cell")),
        "cell",
    )
    # Count a trajectory only at its first step in a cell, so tasks keep one total per cell and no per-trajectory state.
    totals = steps.groupBy("cell").agg(
        count("*").alias("n_steps"),
        expr("count_if(array_position(cells, cell) = step + 1) AS n_traces"),
        avg("pm25").alias("avg_pm25"),
    )
    cell_coord_exprs = (
        f"int(cell DIV {_GRID_ROWS}) AS cell_x",
        f"int(cell % {_GRID_ROWS}) AS cell_y",
    )
    return totals.selectExpr(*cell_coord_exprs, "n_steps", "n_traces", "avg_pm25")


def _build_upwind_paths(
    measurements: DataFrame, directions: DataFrame, lookback_hours: int
) -> DataFrame:
    """Return the ``path`` shared by each ``hour``'s trajectories, as cumulative ``east, north`` offsets in degrees."""
    winds = filter_not_null(
        _join_wind_directions(filter_bbox(with_position(measurements)), directions),
        "direction_deg",
    )
    step_seconds = 3600 // _STEPS_PER_HOUR
    displacements = winds.groupBy("hour").agg(
        expr(
            f"avg(value * sin(radians(direction_deg))) * {step_seconds} / {_METRES_EAST} AS east"
        ),
        expr(
            f"avg(value * cos(radians(direction_deg))) * {step_seconds} / {_METRES_NORTH} AS north"
        ),
    )
    steps = displacements.selectExpr(
        "*", f"explode(sequence(0, {lookback_hours * _STEPS_PER_HOUR - 1})) AS step"
    )
    steps = steps.withColumn("hour", expr(f"hour + step DIV {_STEPS_PER_HOUR}"))
    path_window = Window.partitionBy("hour").orderBy("step")
    cumulative_offset = struct(
        "step",
        *(F.sum(axis).over(path_window).alias(axis) for axis in ("east", "north")),
    )
    contiguous_steps = steps.select(
        "hour",
        when(
            row_number().over(path_window) == col("step") + 1, cumulative_offset
        ).alias("reached"),
    )
    return contiguous_steps.groupBy("hour").agg(
        sort_array(collect_list("reached")).alias("path")
    )


def _join_wind_directions(measurements: DataFrame, directions: DataFrame) -> DataFrame:
    """Return finite, non-negative wind speeds with their ``hour`` and ``direction_deg`` (null if missing or invalid)."""
    speeds = filter_finite_readings(measurements, "measured_at").filter(
        "pollutant = 'wind_speed' AND value >= 0"
    )
    valid_directions = directions.filter(
        "direction_deg BETWEEN 0 AND 360"
    ).withColumnRenamed("measurement_id", "id")
    return with_hour(speeds).join(valid_directions, "id", "left")
