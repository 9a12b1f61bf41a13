"""Analyses of the effect of wind speed on PM2.5."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    expr,
    inline,
    lag,
    lit,
    struct,
    when,
    xxhash64,
)

from airshed.operators.numbering import top_n_per_group
from airshed.operators.quantiles import compute_exact_quantiles
from airshed.operators.readings import (
    OBSERVATION_KEYS,
    filter_parameters,
    filter_finite_readings,
    filter_not_null,
    select_paired_series,
    pivot_readings,
    with_hour,
)
from airshed.operators.statistics import ABSOLUTE_TOLERANCE, safe_corr
from airshed.runtime import checkpoint
from airshed.sources.tables import read_table

_WIND_AND_PM25 = ("wind_speed", "pm25")


def wind_pm25_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scatter plot points of PM2.5 against wind speed, labelled by station."""
    return build_wind_pairs(read_table(spark, data_dir, "measurements"))


def build_wind_pairs(measurements: DataFrame) -> DataFrame:
    """Return ``station_name, measured_at, wind_speed, pm25`` for observations that have both values."""
    return select_paired_series(pivot_readings(measurements, _WIND_AND_PM25))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the wind scatter points for plotting, stratified so that every station is represented."""
    return sample_per_station(
        checkpoint(build_wind_pairs(read_table(spark, data_dir, "measurements")))
    )


def sample_per_station(pairs_df: DataFrame, n: int = 100, seed: int = 0) -> DataFrame:
    """Sample up to ``n`` rows per station, adding the station's total ``station_pairs`` and a sampling ``weight``.

    Selecting the rows with the lowest hash gives a uniform sample that is independent of row order.
    """
    sample_df = top_n_per_group(
        pairs_df,
        ["station_name"],
        [xxhash64(lit(seed), *OBSERVATION_KEYS), "measured_at"],
        n,
    )
    counts_df = pairs_df.groupBy("station_name").agg(count("*").alias("station_pairs"))
    return sample_df.join(counts_df, "station_name").selectExpr(
        "*", f"station_pairs / least(station_pairs, {n}) AS weight"
    )


def wind_cleansing_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PM2.5 by wind speed class, both in absolute terms and relative to each station's mean."""
    return compute_pm25_by_wind_class(
        build_wind_pairs(read_table(spark, data_dir, "measurements"))
    )


def compute_pm25_by_wind_class(
    pairs_df: DataFrame, max_wind_class: int = 10
) -> DataFrame:
    """Compute pair and station counts and mean and median PM2.5 per 1 m/s bin, capped at ``max_wind_class``.

    ``avg_ratio`` normalises each pair by its station's mean, so it is not biased by which stations are
    windiest. Pairs with a negative value are excluded.
    """
    wind_class = expr(f"int(floor(least(wind_speed, {max_wind_class}))) AS wind_class")
    valid_df = pairs_df.filter("wind_speed >= 0 AND pm25 >= 0")
    counts_df = checkpoint(valid_df.groupBy("station_name", wind_class, "pm25").count())
    station_window = Window.partitionBy("station_name")
    means_df = (
        counts_df.groupBy("station_name", "wind_class")
        .agg(expr("sum(count) AS n"), expr("sum(count * pm25) AS total"))
        .withColumn(
            "usual",
            F.sum("total").over(station_window) / F.sum("n").over(station_window),
        )
        .groupBy("wind_class")
        .agg(
            expr("sum(n) AS n_pairs"),
            expr("count(*) AS n_stations"),
            expr("sum(total) / sum(n) AS avg_pm25"),
            expr(
                "sum(try_divide(total, usual)) / sum(IF(usual > 0, n, NULL)) AS avg_ratio"
            ),
        )
    )
    pooled_counts_df = counts_df.groupBy("wind_class", "pm25").agg(
        F.sum("count").alias("count")
    )
    return means_df.join(
        compute_exact_quantiles(
            pooled_counts_df, ["wind_class"], "pm25", {"median_pm25": 0.5}
        ),
        "wind_class",
    ).select(
        "wind_class", "n_pairs", "n_stations", "avg_pm25", "median_pm25", "avg_ratio"
    )


def wind_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each station's PM2.5 with lagged wind speed to estimate its response time in hours."""
    return compute_lagged_correlations(read_table(spark, data_dir, "measurements"))


def compute_lagged_correlations(
    measurements: DataFrame, max_lag_hours: int = 12
) -> DataFrame:
    """Compute the correlation between hourly PM2.5 and earlier hourly wind speed, per station and lag.

    Lags are in clock hours, so a missing hour yields no pair. The correlation is null for fewer than three pairs.
    """
    readings_df = filter_parameters(
        filter_finite_readings(measurements, *OBSERVATION_KEYS), _WIND_AND_PM25
    ).filter("value >= 0")
    mean_aggs = (
        expr(f"avg(IF(pollutant = '{name}', value, NULL)) AS {name}")
        for name in _WIND_AND_PM25
    )
    hourly_df = with_hour(readings_df).groupBy("station_name", "hour").agg(*mean_aggs)
    # There is at most one row per station and hour, so looking back max_lag_hours rows covers every lag.
    station_window = Window.partitionBy("station_name").orderBy("hour")
    wind_struct = struct("hour", "wind_speed")
    lagged_wind = array(
        *(
            lag(wind_struct, offset).over(station_window)
            for offset in range(max_lag_hours + 1)
        )
    )
    pair_count = count("*")
    return (
        filter_not_null(hourly_df.withColumn("recent", lagged_wind), "pm25")
        .select(
            "station_name", "hour", "pm25", inline("recent").alias("wind_hour", "wind")
        )
        .filter(f"wind IS NOT NULL AND hour - wind_hour <= {max_lag_hours}")
        .groupBy("station_name", expr("int(hour - wind_hour) AS lag_hours"))
        .agg(
            pair_count.alias("n"),
            when(pair_count >= 3, safe_corr("wind", "pm25", ABSOLUTE_TOLERANCE)).alias(
                "correlation"
            ),
        )
    )
