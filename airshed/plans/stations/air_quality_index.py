"""Daily air quality index (AQI) covering gaseous pollutants as well as PM2.5."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, expr, greatest, hour, when

from airshed.functions.units import to_standard_unit
from airshed.operators.readings import (
    OBSERVATION_KEYS,
    SERIES_KEYS,
    filter_parameters,
    filter_not_null,
    with_day,
)
from airshed.sources.tables import read_table

# India's National Air Quality Index: the categories and their lower breakpoints, as index values and as daily
# mean concentrations in micrograms per cubic metre. The last category has no upper bound.
CATEGORIES = ("Good", "Satisfactory", "Moderate", "Poor", "Very Poor", "Severe")
INDEX_BREAKPOINTS = (0, 50, 100, 200, 300, 400)
CONCENTRATION_BREAKPOINTS = {
    "pm25": (0, 30, 60, 90, 120, 250),
    "no2": (0, 40, 80, 180, 280, 400),
}


def station_air_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily AQI from PM2.5 and NO2, and identify the dominant pollutant."""
    return compute_daily_aqi(read_table(spark, data_dir, "measurements"))


def compute_daily_aqi(measurements: DataFrame, min_hours: int = 16) -> DataFrame:
    """Return the sub-indices, their maximum ``aqi``, and its ``pollutant`` and ``category`` per station and UTC day.

    A daily mean is the mean of the hourly means in micrograms per cubic metre, excluding negative readings. It
    requires at least ``min_hours`` hours of data; a day on which no pollutant qualifies is kept with nulls.
    """
    readings = filter_not_null(
        filter_parameters(measurements, list(CONCENTRATION_BREAKPOINTS)),
        *OBSERVATION_KEYS,
    )
    readings = readings.withColumn(
        "value", to_standard_unit("pollutant", "value", "unit")
    ).filter("value >= 0")
    hourly = (
        with_day(readings)
        .groupBy(*SERIES_KEYS, "day", hour("measured_at"))
        .agg(avg("value").alias("mean"))
    )

    sub_indices = {}
    for name, breakpoints in CONCENTRATION_BREAKPOINTS.items():
        hourly_mean = expr(f"IF(pollutant = '{name}', mean, NULL)")
        sub_indices[name] = when(
            count(hourly_mean) >= min_hours, _interpolate(avg(hourly_mean), breakpoints)
        )
    daily = hourly.groupBy("station_name", "day").agg(
        *(index.alias(f"{name}_index") for name, index in sub_indices.items())
    )

    aqi = col("aqi")
    pollutant_cases = (when(col(f"{name}_index") == aqi, name) for name in sub_indices)
    category_cases = (
        when(aqi <= upper_bound, name)
        for name, upper_bound in zip(CATEGORIES, (*INDEX_BREAKPOINTS[1:], float("inf")))
    )
    return daily.withColumn(
        "aqi", greatest(*(f"{name}_index" for name in sub_indices))
    ).withColumns(
        {"pollutant": coalesce(*pollutant_cases), "category": coalesce(*category_cases)}
    )


def _interpolate(concentration: Column, breakpoints: tuple[int, ...]) -> Column:
    """Convert a concentration to a sub-index by piecewise linear interpolation, extrapolating the last segment."""
    segments = []
    for low, high, index_low, index_high in zip(
        breakpoints, breakpoints[1:], INDEX_BREAKPOINTS, INDEX_BREAKPOINTS[1:]
    ):
        index = index_low + (concentration - low) * (index_high - index_low) / (
            high - low
        )
        segments.append(
            index if high == breakpoints[-1] else when(concentration <= high, index)
        )
    return coalesce(*segments)
