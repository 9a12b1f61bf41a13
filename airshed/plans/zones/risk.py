"""Health risk by zone: full-history, current, daily and hour-of-day views."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    expr,
    lag,
    median,
    rank,
    trunc,
    when,
)

from airshed.domain import PM25_LIMIT
from airshed.operators.numbering import top_n_per_group
from airshed.operators.readings import (
    OBSERVATION_KEYS,
    filter_valid_pm25,
    with_day,
    with_hour,
)
from airshed.operators.zones import (
    pooled_count,
    pooled_mean,
    tag_with_wards,
    aggregate_ward_totals,
    with_advice,
    with_risk,
    compute_zone_conditional_means,
    filter_zoned_wards,
)
from airshed.runtime import checkpoint
from airshed.sources.tables import read_tables


def zone_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each zone's health risk from its mean PM2.5 over the full history."""
    return score_zone_risk(*read_tables(spark, data_dir, "measurements", "wards"))


def score_zone_risk(
    measurements: DataFrame, wards: DataFrame, flag_missing: bool = False
) -> DataFrame:
    """Return mean PM2.5 and wind speed, plus risk score, level, colour and advice, for each zone with readings.

    All finite values are included, even duplicates and negatives. Wind speed is reported but does not affect
    the level. A zone without PM2.5 is rated Low, or Unknown if ``flag_missing`` is set.
    """
    return with_advice(
        compute_zone_conditional_means(measurements, wards).drop("has_pm25"),
        flag_missing,
    )


def current_zone_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each zone's health risk from its stations' latest PM2.5 readings."""
    return score_current_zone_risk(
        *read_tables(spark, data_dir, "measurements", "wards")
    )


def score_current_zone_risk(
    measurements: DataFrame, wards: DataFrame, max_age_hours: int = 24
) -> DataFrame:
    """Compute mean PM2.5 and risk per zone from the latest reading of each active station.

    A station is active if its latest reading is less than ``max_age_hours`` older than the latest overall.
    """
    readings_df = filter_valid_pm25(measurements, *OBSERVATION_KEYS)
    cutoff = readings_df.selectExpr(
        f"max(measured_at) - INTERVAL {max_age_hours} HOURS"
    ).scalar()
    recent_df = readings_df.filter(col("measured_at") > cutoff)
    latest_df = top_n_per_group(
        recent_df, ["station_name"], [desc("measured_at"), desc("id")]
    )
    grouped_by_zone = tag_with_wards(
        checkpoint(latest_df), filter_zoned_wards(wards)
    ).groupBy("zone_name")
    return with_risk(
        grouped_by_zone.agg(
            count_distinct("station_name").alias("n_stations"),
            avg("value").alias("avg_pm25"),
            F.max("measured_at").alias("newest_at"),
        )
    )


def daily_zone_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each zone's daily mean PM2.5 against the daily limit."""
    return score_daily_risk(
        compute_daily_zone_means(*read_tables(spark, data_dir, "measurements", "wards"))
    )


def compute_daily_zone_means(measurements: DataFrame, wards: DataFrame) -> DataFrame:
    """Return ``zone_name, day, n_readings, avg_pm25, max_pm25`` for each zone and UTC day with valid PM2.5."""
    totals_df = aggregate_ward_totals(
        with_day(filter_valid_pm25(measurements, "measured_at")),
        filter_zoned_wards(wards),
        "day",
    )
    return totals_df.groupBy("zone_name", "day").agg(
        pooled_count().alias("n_readings"),
        pooled_mean().alias("avg_pm25"),
        F.max("high").alias("max_pm25"),
    )


def score_daily_risk(daily_df: DataFrame) -> DataFrame:
    """Add the risk of each daily mean, plus ``previous_level`` if the previous calendar day has data."""
    zone_window = Window.partitionBy("zone_name").orderBy("day")
    is_consecutive_day = lag("day").over(zone_window) == date_sub("day", 1)
    return with_risk(daily_df).withColumn(
        "previous_level", when(is_consecutive_day, lag("level").over(zone_window))
    )


def zone_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the zones each month by how often their daily mean PM2.5 exceeded the limit."""
    return rank_zones_by_month(
        compute_daily_zone_means(*read_tables(spark, data_dir, "measurements", "wards"))
    )


def rank_zones_by_month(daily_df: DataFrame, limit: float = PM25_LIMIT) -> DataFrame:
    """Compute the share of observed days over the limit, the worst day and the rank, per zone and month."""
    monthly_df = daily_df.groupBy(
        "zone_name", trunc("day", "month").alias("month")
    ).agg(
        count("*").alias("days_observed"),
        expr(f"count_if(avg_pm25 > {limit}D) AS days_over"),
        expr(f"count_if(avg_pm25 > {limit}D) / count(*) AS share_over"),
        expr("min_by(day, struct(-avg_pm25, day)) AS worst_day"),
        F.max("avg_pm25").alias("worst_mean"),
    )
    return monthly_df.withColumn(
        "zone_rank",
        rank().over(Window.partitionBy("month").orderBy(desc("share_over"))),
    )


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each zone's PM2.5 by hour of day to identify peak pollution hours."""
    return compute_diurnal_profile(
        compute_hourly_zone_means(
            *read_tables(spark, data_dir, "measurements", "wards")
        )
    )


def compute_hourly_zone_means(measurements: DataFrame, wards: DataFrame) -> DataFrame:
    """Return ``zone_name, hour, avg_pm25`` for each zone and clock hour with valid PM2.5."""
    totals_df = aggregate_ward_totals(
        with_hour(filter_valid_pm25(measurements, "measured_at")),
        filter_zoned_wards(wards),
        "hour",
    )
    return totals_df.groupBy("zone_name", "hour").agg(pooled_mean().alias("avg_pm25"))


def compute_diurnal_profile(
    hourly_df: DataFrame, limit: float = PM25_LIMIT
) -> DataFrame:
    """Compute mean and median PM2.5 and the share of days over the limit, per zone and UTC hour of day.

    Each group has one value per day, so the memory needed for the exact median is bounded by the number of days.
    """
    return hourly_df.groupBy(
        "zone_name", expr("int(pmod(hour, 24)) AS hour_of_day")
    ).agg(
        count("*").alias("n_days"),
        avg("avg_pm25").alias("avg_pm25"),
        median("avg_pm25").alias("median_pm25"),
        expr(f"count_if(avg_pm25 > {limit}D) / count(*) AS share_over"),
    )
