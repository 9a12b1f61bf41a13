"""Per-station time series: rolling means, exceedance episodes, trends and hourly resampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lead, row_number

from airshed.domain import PM25_LIMIT
from airshed.functions.risk import risk_score
from airshed.functions.times import hour_start
from airshed.operators.ordered import (
    FOLLOWING,
    RunningAggregate,
    with_running_aggregates,
)
from airshed.operators.readings import (
    OBSERVATION_KEYS,
    READING_KEYS,
    SERIES_KEYS,
    filter_finite_readings,
    filter_not_null,
    aggregate_hourly_pm25,
    filter_valid_pm25,
    with_day,
    with_hour,
)
from airshed.operators.trend import compute_theil_sen_slopes
from airshed.sources.tables import read_table


def rolling_24h_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's trailing 24-hour PM2.5 mean and risk score at every reported timestamp."""
    return compute_rolling_24h_stats(read_table(spark, data_dir, "measurements"))


def compute_rolling_24h_stats(measurements: DataFrame) -> DataFrame:
    """Return each observation's ``pm25`` with the station's trailing 24-hour count, mean and maximum.

    An observation exactly 24 hours old is excluded. Spark recomputes a sliding frame for every row, which is
    quadratic for high-frequency stations. To avoid that, the window is split at midnight into two running
    aggregates: today's observations so far, and yesterday's observations that expire later today.
    """
    events = filter_valid_pm25(measurements, *OBSERVATION_KEYS).selectExpr(
        "station_name",
        "stack(2, measured_at, value, NULL, measured_at + INTERVAL 24 HOURS, NULL, value)"
        " AS (measured_at, pm25, expiring)",
    )
    event_means = events.groupBy(*OBSERVATION_KEYS).agg(
        avg("pm25").alias("pm25"), avg("expiring").alias("expiring")
    )
    running_aggs = {
        "n_today": RunningAggregate(F.sum, expr("int(pm25 IS NOT NULL)")),
        "sum_today": RunningAggregate(F.sum, "pm25"),
        "max_today": RunningAggregate(F.max, "pm25"),
        "n_earlier": RunningAggregate(
            F.sum, expr("int(expiring IS NOT NULL)"), FOLLOWING
        ),
        "sum_earlier": RunningAggregate(F.sum, "expiring", FOLLOWING),
        "max_earlier": RunningAggregate(F.max, "expiring", FOLLOWING),
    }
    rolling_stats = filter_not_null(
        with_running_aggregates(
            with_day(event_means), ["station_name", "day"], "measured_at", running_aggs
        ),
        "pm25",
    ).selectExpr(
        *OBSERVATION_KEYS,
        "pm25",
        "n_today + coalesce(n_earlier, 0) AS n_moments",
        "(sum_today + coalesce(sum_earlier, 0)) / n_moments AS avg_24h",
        "greatest(max_today, max_earlier) AS max_24h",
    )
    return rolling_stats.withColumn("risk_score", risk_score("avg_24h"))


def exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's runs of consecutive hours with PM2.5 above the limit."""
    return find_episodes(
        aggregate_hourly_pm25(read_table(spark, data_dir, "measurements"))
    )


def find_episodes(hourly: DataFrame, limit: float = PM25_LIMIT) -> DataFrame:
    """Return one row per run of ``aggregate_hourly_pm25`` means above ``limit``. A missing hour ends the run."""
    # Gaps and islands: hour minus row number is constant across consecutive hours, so it identifies the episode.
    episode_id = col("hour") - row_number().over(
        Window.partitionBy("station_name").orderBy("hour")
    )
    return (
        hourly.filter(col("pm25") > limit)
        .withColumn("spell", episode_id)
        .groupBy("station_name", "spell")
        .agg(
            hour_start(F.min("hour")).alias("start_hour"),
            hour_start(F.max("hour") + 1).alias("end_hour"),
            count("*").alias("n_hours"),
            avg("pm25").alias("avg_pm25"),
            F.max("pm25").alias("peak_pm25"),
            hour_start(expr("min_by(hour, struct(-pm25, hour))")).alias("peak_hour"),
        )
        .drop("spell")
    )


def station_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's PM2.5 trend with a method that is robust to outliers."""
    return compute_daily_trends(read_table(spark, data_dir, "measurements"))


def compute_daily_trends(measurements: DataFrame) -> DataFrame:
    """Return the Theil-Sen slope of each station's daily PM2.5 means, or null if it has only one day of data."""
    by_station_day = with_day(
        filter_valid_pm25(measurements, *OBSERVATION_KEYS)
    ).groupBy("station_name", "day")
    return compute_theil_sen_slopes(
        by_station_day.agg(avg("value").alias("pm25")), ["station_name"], "pm25"
    )


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series to hourly intervals and interpolate short gaps."""
    return interpolate_hourly_gaps(read_table(spark, data_dir, "measurements"))


def interpolate_hourly_gaps(
    measurements: DataFrame, max_gap_hours: int = 6
) -> DataFrame:
    """Return hourly means per station and parameter, linearly interpolating gaps of up to ``max_gap_hours``.

    Longer gaps are left unfilled, and a series is never extrapolated beyond its first or last hour.
    """
    by_series_hour = with_hour(
        filter_finite_readings(measurements, *READING_KEYS)
    ).groupBy(*SERIES_KEYS, "hour")
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("hour")
    return (
        by_series_hour.agg(avg("value").alias("mean"), count("*").alias("n"))
        .withColumns(
            {
                "next_hour": lead("hour").over(series_window),
                "next_mean": lead("mean").over(series_window),
            }
        )
        .selectExpr("*", "next_hour - hour - 1 AS gap")
        .selectExpr(
            "*", f"explode(sequence(0, IF(gap <= {max_gap_hours}, gap, 0))) AS step"
        )
        .select(
            *SERIES_KEYS,
            hour_start(expr("hour + step")).alias("hour_start"),
            expr(
                "IF(step = 0, mean, mean + (next_mean - mean) * step / (gap + 1)) AS value"
            ),
            expr("IF(step = 0, n, 0) AS n_readings"),
            expr("step > 0 AS is_filled"),
        )
    )
