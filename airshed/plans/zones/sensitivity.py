"""Sensitivity of zone risk ratings to boundary changes, duplicate readings and high-volume stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, desc, expr, struct

from airshed.functions.risk import risk_level, risk_score
from airshed.operators.numbering import top_n_per_group
from airshed.operators.readings import (
    OBSERVATION_KEYS,
    filter_finite_pm25,
    filter_valid_pm25,
    with_day,
)
from airshed.operators.zones import (
    pooled_count,
    pooled_mean,
    aggregate_ward_totals,
    with_risk,
    filter_zoned_wards,
)
from airshed.runtime import checkpoint
from airshed.sources.geojson import parse_features
from airshed.sources.tables import read_tables


def rezoning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each zone's PM2.5 and risk level would change under the new boundary files."""
    measurements, wards, boundary_files = read_tables(
        spark, data_dir, "measurements", "wards", "boundary_files"
    )
    new_wards = (
        parse_features(boundary_files)
        .filter("status = 'ok'")
        .withColumn("ward_id", struct("file_id", "feature_pos"))
    )
    return compare_zonings(measurements, wards, new_wards)


def compare_zonings(
    measurements: DataFrame, old_wards: DataFrame, new_wards: DataFrame
) -> DataFrame:
    """Compare each zone's finite PM2.5 count, mean and risk level under the old and new boundaries.

    Zones from either version are included. The two versions are unioned so the measurements are scanned once.
    """
    old_df, new_df = (
        filter_zoned_wards(wards).selectExpr(
            f"struct('{version}' edition, string(ward_id) id) AS ward_id",
            "zone_name",
            "polygons",
        )
        for version, wards in (("old", old_wards), ("new", new_wards))
    )
    all_wards_df = checkpoint(old_df.unionByName(new_df))
    totals_df = aggregate_ward_totals(
        filter_finite_pm25(measurements), all_wards_df
    ).select("zone_name", "ward_id.edition", "n_values", "total")
    grouped_by_zone = totals_df.unionByName(
        all_wards_df.select("zone_name"), allowMissingColumns=True
    ).groupBy("zone_name")
    stats_df = grouped_by_zone.agg(
        *(
            pooled_count(f"edition = '{version}'").alias(f"{version}_n")
            for version in ("old", "new")
        ),
        *(
            pooled_mean(f"edition = '{version}'").alias(f"{version}_avg")
            for version in ("old", "new")
        ),
    )
    level_columns = {
        f"{version}_level": risk_level(risk_score(f"{version}_avg"))
        for version in ("old", "new")
    }
    return stats_df.withColumns(level_columns).selectExpr(
        "*", "old_level IS DISTINCT FROM new_level AS level_changed"
    )


def repeat_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates from repeated polling bias each zone's mean PM2.5 and risk level."""
    return compare_with_deduplicated(
        *read_tables(spark, data_dir, "measurements", "wards")
    )


def compare_with_deduplicated(measurements: DataFrame, wards: DataFrame) -> DataFrame:
    """Compare each zone's finite PM2.5 count, mean and risk level before and after deduplication.

    The duplicate with the highest ``id`` is kept. Rows with a null station or timestamp are never deduplicated.
    """
    readings_df = filter_finite_pm25(measurements)
    keyed_df = readings_df.selectExpr(
        "*", "IF(station_name IS NULL OR measured_at IS NULL, id, NULL) AS alone"
    )
    deduplicated_df = top_n_per_group(
        keyed_df, [*OBSERVATION_KEYS, "alone"], [desc("id")]
    )
    combined_df = readings_df.selectExpr("geom", "value", "'all' AS basis").unionByName(
        deduplicated_df.selectExpr("geom", "value", "'distinct' AS basis")
    )
    bases = ("all", "distinct")
    grouped_by_zone = aggregate_ward_totals(
        combined_df, filter_zoned_wards(wards), "basis"
    ).groupBy("zone_name")
    stats_df = grouped_by_zone.agg(
        *(pooled_count(f"basis = '{basis}'").alias(f"n_{basis}") for basis in bases),
        *(pooled_mean(f"basis = '{basis}'").alias(f"avg_{basis}") for basis in bases),
    )
    return stats_df.withColumns(
        {f"level_{basis}": risk_level(risk_score(f"avg_{basis}")) for basis in bases}
    )


def balanced_zone_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each zone's risk with stations and days weighted equally, regardless of reading volume."""
    return score_equal_weighted_zone_risk(
        *read_tables(spark, data_dir, "measurements", "wards")
    )


def score_equal_weighted_zone_risk(
    measurements: DataFrame, wards: DataFrame
) -> DataFrame:
    """Score each zone's risk from ``avg_pm25``, which averages station means within each day, then across days.

    ``pooled_pm25`` is the unweighted mean of the same valid readings, and ``busiest_share`` is the fraction from
    the highest-volume station. When that share is large, the pooled mean mostly reflects that station.
    """
    totals_df = aggregate_ward_totals(
        with_day(filter_valid_pm25(measurements, *OBSERVATION_KEYS)),
        filter_zoned_wards(wards),
        "station_name",
        "day",
    )
    station_daily_df = checkpoint(
        totals_df.groupBy("zone_name", "station_name", "day").agg(
            pooled_count().alias("n"), pooled_mean().alias("mean")
        )
    )
    daily_means_df = station_daily_df.groupBy("zone_name", "day").agg(
        avg("mean").alias("mean")
    )
    station_totals_df = station_daily_df.groupBy("zone_name", "station_name").agg(
        expr("sum(n) n"), expr("sum(n * mean) total")
    )
    equal_weighted_df = daily_means_df.groupBy("zone_name").agg(
        count("*").alias("n_days"), avg("mean").alias("avg_pm25")
    )
    pooled_df = station_totals_df.groupBy("zone_name").agg(
        count("*").alias("n_stations"),
        expr("max(n) / sum(n) AS busiest_share"),
        expr("sum(total) / sum(n) AS pooled_pm25"),
    )
    return with_risk(pooled_df.join(equal_weighted_df, "zone_name"))
