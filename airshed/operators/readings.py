"""Common filters and reshaping operations on the measurement history, used at the start of most jobs."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr

from airshed.domain import CITY_BBOX, PARAMETERS, BoundingBox
from airshed.functions.geometry import in_bbox, point_x, point_y
from airshed.functions.times import utc_date, epoch_hour
from airshed.functions.values import is_finite

# An observation is one station at one exact timestamp; a reading is one parameter of an observation.
OBSERVATION_KEYS = ("station_name", "measured_at")
SERIES_KEYS = ("station_name", "pollutant")
READING_KEYS = ("station_name", "pollutant", "measured_at")


def with_position(measurements_df: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat`` from ``geom``."""
    return measurements_df.withColumns({"lon": point_x("geom"), "lat": point_y("geom")})


def with_day(df: DataFrame) -> DataFrame:
    """Add ``day``, the UTC date of ``measured_at``."""
    return df.withColumn("day", utc_date("measured_at"))


def with_hour(df: DataFrame) -> DataFrame:
    """Add ``hour``, the number of whole hours from the Unix epoch to ``measured_at``."""
    return df.withColumn("hour", epoch_hour("measured_at"))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in columns) or "true"
    )


def filter_finite(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are finite numbers."""
    return df.filter(functools.reduce(operator.and_, map(is_finite, columns)))


def filter_parameters(
    df: DataFrame, parameters: Sequence[str] = PARAMETERS
) -> DataFrame:
    """Keep rows whose ``pollutant`` exactly matches one of ``parameters``."""
    return df.filter(col("pollutant").isin(*parameters))


def filter_bbox(df: DataFrame, bbox: BoundingBox = CITY_BBOX) -> DataFrame:
    """Keep rows whose ``lon`` and ``lat`` lie within the bounding box, including its boundary."""
    return df.filter(in_bbox("lon", "lat", bbox))


def filter_finite_readings(
    measurements_df: DataFrame, *required_cols: str
) -> DataFrame:
    """Keep measurements with a finite value, including negative ones, and no nulls in ``required_cols``."""
    return filter_not_null(measurements_df, "value", *required_cols).filter(
        is_finite("value")
    )


def filter_finite_pm25(measurements_df: DataFrame, *required_cols: str) -> DataFrame:
    """Keep the PM2.5 measurements that pass ``filter_finite_readings``."""
    return filter_finite_readings(measurements_df, *required_cols).filter(
        "pollutant = 'pm25'"
    )


def filter_valid_pm25(measurements_df: DataFrame, *required_cols: str) -> DataFrame:
    """Keep finite, non-negative PM2.5 measurements. Negative values are error codes or sensor noise."""
    return filter_finite_pm25(measurements_df, *required_cols).filter("value >= 0")


def aggregate_hourly_pm25(measurements_df: DataFrame) -> DataFrame:
    """Average valid PM2.5 per station and clock hour, returning ``station_name, hour, pm25``.

    This yields at most 8,784 rows per station and year at any reporting rate, which fits in one window partition.
    """
    readings_df = with_hour(filter_valid_pm25(measurements_df, *OBSERVATION_KEYS))
    return readings_df.groupBy("station_name", "hour").agg(avg("value").alias("pm25"))


def select_sensor_points(
    measurements_df: DataFrame, pollutant: str = "pm25"
) -> DataFrame:
    """Select ``id, station_name, value, lat, lon`` for all measurements of one parameter, including invalid ones."""
    points_df = with_position(filter_parameters(measurements_df, [pollutant]))
    return points_df.select("id", "station_name", "value", "lat", "lon")


def pivot_readings(
    measurements_df: DataFrame, parameters: Sequence[str] = PARAMETERS
) -> DataFrame:
    """Pivot to one row per observation with any of ``parameters``, with each one's mean finite value as a column.

    Conditional aggregation needs one shuffle where ``pivot`` needs two, and combines duplicates before the shuffle.
    """
    mean_aggs = [
        expr(f"avg(IF(pollutant = '{name}', value, NULL)) AS `{name}`")
        for name in parameters
    ]
    return (
        filter_parameters(
            filter_finite_readings(measurements_df, *OBSERVATION_KEYS), parameters
        )
        .groupBy(*OBSERVATION_KEYS)
        .agg(*mean_aggs)
    )


def select_paired_series(
    wide_df: DataFrame, x: str = "wind_speed", y: str = "pm25"
) -> DataFrame:
    """Select the observations from ``pivot_readings`` that have both parameters, as points for a scatter plot."""
    return filter_not_null(wide_df, x, y).select(*OBSERVATION_KEYS, x, y)


def build_predictor_pairs(
    measurements_df: DataFrame, predictors: Sequence[str], y: str = "pm25"
) -> DataFrame:
    """Pair each predictor with ``y``, returning ``station_name, measured_at, predictor, x, y``."""
    return unpivot_predictor_pairs(
        pivot_readings(measurements_df, [y, *predictors]), predictors, y
    )


def unpivot_predictor_pairs(
    wide_df: DataFrame, predictors: Sequence[str], y: str = "pm25"
) -> DataFrame:
    """Unpivot already pivoted observations into the format of ``build_predictor_pairs``."""
    observations_df = filter_not_null(wide_df, y).withColumnRenamed(y, "y")
    return filter_not_null(
        observations_df.unpivot(
            [*OBSERVATION_KEYS, "y"], list(predictors), "predictor", "x"
        ),
        "x",
    )
