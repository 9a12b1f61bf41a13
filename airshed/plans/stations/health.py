"""Sensor health checks: gaps, flatlines, spikes and deviation from neighbouring stations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lag, max_by, try_divide

from airshed.functions.times import hour_start
from airshed.operators.nearest import neighbour_medians
from airshed.operators.ordered import find_runs
from airshed.operators.quantiles import compute_median_deviations
from airshed.operators.readings import (
    OBSERVATION_KEYS,
    READING_KEYS,
    SERIES_KEYS,
    filter_bbox,
    filter_finite_readings,
    filter_valid_pm25,
    with_day,
    with_hour,
    with_position,
)
from airshed.runtime import checkpoint, broadcast_if_small
from airshed.sources.tables import read_table

STATION_DAY_KEYS = ["station_name", "day"]


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data completeness for each station and parameter."""
    return compute_completeness(read_table(spark, data_dir, "measurements"))


def compute_completeness(measurements: DataFrame) -> DataFrame:
    """Return the fraction of clock hours with a finite reading, and gap statistics, per station and parameter.

    ``silent_hours`` is the lag between the last hour of the series and the latest hour across the whole network.
    """
    reported_hours = (
        with_hour(filter_finite_readings(measurements, *READING_KEYS))
        .select(*SERIES_KEYS, "hour")
        .distinct()
    )
    gap = (
        col("hour")
        - lag("hour").over(Window.partitionBy(*SERIES_KEYS).orderBy("hour"))
        - 1
    )
    series_stats = checkpoint(
        reported_hours.withColumn("gap", gap)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            count("*").alias("hours_reported"),
            expr("count(*) / (max(hour) - min(hour) + 1) AS completeness"),
            expr("count_if(gap > 0) AS n_gaps"),
            expr("coalesce(max(gap), 0) AS longest_gap_hours"),
        )
    )
    lag_hours = series_stats.select(F.max("last_hour")).scalar() - col("last_hour")
    return series_stats.withColumns(
        {
            "first_hour": hour_start("first_hour"),
            "last_hour": hour_start("last_hour"),
            "silent_hours": lag_hours,
        }
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that reported a constant value for several hours."""
    return find_flatline_runs(read_table(spark, data_dir, "measurements"))


def find_flatline_runs(
    measurements: DataFrame, min_readings: int = 6, min_hours: int = 3
) -> DataFrame:
    """Return one row per run of equal consecutive values that meets both ``min_readings`` and ``min_hours``.

    Readings are deduplicated first, keeping the latest, so that a re-fetched reading does not look like a flatline.
    """
    readings = (
        filter_finite_readings(measurements, *READING_KEYS)
        .groupBy(*READING_KEYS)
        .agg(max_by("value", "id").alias("value"))
    )
    return (
        find_runs(readings, SERIES_KEYS, "measured_at", "value", min_rows=min_readings)
        .filter(f"last - first >= INTERVAL {min_hours} HOURS")
        .selectExpr(
            *SERIES_KEYS,
            "first AS started_at",
            "last AS ended_at",
            "n_rows AS n_readings",
            "value",
        )
    )


def pm25_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag PM2.5 readings that are high outliers for their station and day."""
    return find_spikes(read_table(spark, data_dir, "measurements"))


def find_spikes(
    measurements: DataFrame, min_score: float = 6, min_readings: int = 8
) -> DataFrame:
    """Return readings more than ``min_score`` median absolute deviations (MAD) above their station's daily median.

    Days with fewer than ``min_readings`` readings, or with a MAD of zero, are skipped.
    """
    readings = with_day(filter_valid_pm25(measurements, *OBSERVATION_KEYS))
    candidate_days = (
        compute_median_deviations(readings, STATION_DAY_KEYS, "value")
        .filter(f"n >= {min_readings} AND mad > 0 AND widest > {min_score} * mad")
        .selectExpr(*STATION_DAY_KEYS, "median AS day_median", "mad AS day_mad")
    )
    return (
        readings.join(broadcast_if_small(candidate_days), STATION_DAY_KEYS)
        .filter(f"value - day_median > {min_score} * day_mad")
        .selectExpr(
            "id",
            *OBSERVATION_KEYS,
            "value",
            "day_median",
            "day_mad",
            "(value - day_median) / day_mad AS score",
        )
    )


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's daily PM2.5 with that of its nearest neighbours."""
    return compare_with_neighbours(read_table(spark, data_dir, "measurements"))


def compare_with_neighbours(measurements: DataFrame, k: int = 5) -> DataFrame:
    """Return each station's daily mean, the median of its ``k`` nearest neighbours, and their ``ratio``.

    Only readings within the city bounding box are used. A high ratio suggests a local source or a miscalibrated
    sensor. A station that moved during the day is assigned its last stored position.
    """
    readings = filter_bbox(
        with_position(with_day(filter_valid_pm25(measurements, *OBSERVATION_KEYS)))
    )
    daily_means = readings.groupBy(*STATION_DAY_KEYS).agg(
        avg("value").alias("avg_pm25"),
        max_by("lon", "id").alias("lon"),
        max_by("lat", "id").alias("lat"),
    )
    comparison = neighbour_medians(checkpoint(daily_means), ["day"], ["avg_pm25"], k)
    comparison = comparison.withColumnRenamed("near_avg_pm25", "neighbour_median")
    return comparison.withColumn("ratio", try_divide("avg_pm25", "neighbour_median"))
