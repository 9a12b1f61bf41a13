"""Readings and their statistics by ward, zone and city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    percentile_approx,
)

from airshed.operators.numbering import top_n_per_group
from airshed.operators.readings import (
    OBSERVATION_KEYS,
    filter_finite_readings,
    filter_valid_pm25,
)
from airshed.operators.zones import (
    pooled_count,
    pooled_mean,
    tag_with_wards,
    aggregate_ward_totals,
    filter_zoned_wards,
)
from airshed.runtime import resolve_output_dir, get_max_task_rows
from airshed.sources.tables import read_tables
from airshed.sources.versions import publish

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}
# Number of salt buckets per group, and minimum number of partitions, for building percentile sketches.
_SKETCH_LOTS, _SKETCH_TASKS = 8, 64


def readings_by_ward(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tag every stored reading with the wards that contain it and publish to ``<out_dir>/readings_by_ward``."""
    tagged_df = tag_with_wards(*read_tables(spark, data_dir, "measurements", "wards"))
    output_df = tagged_df.select(
        "id",
        "ward_id",
        "zone_name",
        "station_name",
        "pollutant",
        "value",
        "measured_at",
    )
    return publish(output_df, f"{resolve_output_dir(spark, out_dir)}/readings_by_ward")


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up every parameter to ward, zone and city level."""
    return summarise_areas(*read_tables(spark, data_dir, "measurements", "wards"))


def summarise_areas(measurements: DataFrame, wards: DataFrame) -> DataFrame:
    """Compute the reading count, station count, mean, min and max of finite readings per parameter and area.

    ``area_level`` is ``ward``, ``zone`` or ``city``. Each level averages the readings, not the lower-level means.
    """
    totals_df = aggregate_ward_totals(
        filter_finite_readings(measurements, "pollutant"),
        wards,
        "pollutant",
        "station_name",
    )
    group_keys = ["pollutant", "zone_name", "ward_id"]
    area_level_sql = "CASE WHEN grouping(zone_name) = 1 THEN 'city' WHEN grouping(ward_id) = 1 THEN 'zone' ELSE 'ward' END"
    aggs = {
        "n_readings": pooled_count(),
        "n_stations": count_distinct("station_name"),
        "avg_value": pooled_mean(),
        "min_value": F.min("low"),
        "max_value": F.max("high"),
    }
    return (
        totals_df.groupingSets(
            [group_keys, group_keys[:2], group_keys[:1]], *group_keys
        )
        .agg(
            expr(area_level_sql).alias("area_level"),
            *(column.alias(name) for name, column in aggs.items()),
        )
        .select("area_level", "zone_name", "ward_id", "pollutant", *aggs)
    )


def worst_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three stations with the highest mean PM2.5 in each zone."""
    return rank_stations(*read_tables(spark, data_dir, "measurements", "wards"))


def rank_stations(measurements: DataFrame, wards: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` stations per zone by mean PM2.5, using only the readings taken in that zone."""
    totals_df = aggregate_ward_totals(
        filter_valid_pm25(measurements, *OBSERVATION_KEYS),
        filter_zoned_wards(wards),
        "station_name",
    )
    station_means_df = totals_df.groupBy("zone_name", "station_name").agg(
        pooled_count().alias("n_readings"), pooled_mean().alias("avg_pm25")
    )
    ranked_df = top_n_per_group(
        station_means_df,
        ["zone_name"],
        [desc("avg_pm25"), "station_name"],
        n,
        rank="place",
    )
    return ranked_df.select(
        "zone_name", "place", "station_name", "n_readings", "avg_pm25"
    )


def approx_zone_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the upper percentiles of every parameter in each zone."""
    return compute_zone_percentiles(
        *read_tables(spark, data_dir, "measurements", "wards")
    )


def compute_zone_percentiles(
    measurements: DataFrame, wards: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Compute ``n_readings`` and approximate ``PERCENTILES`` per zone and parameter using mergeable sketches.

    The rank error is at most ``n_readings / accuracy``. Spark falls back to sort-based aggregation when a task sees
    more than 128 groups, so large inputs are salted and repartitioned to keep the number of groups per task low.
    """
    readings_df = tag_with_wards(
        filter_finite_readings(measurements, "pollutant"), filter_zoned_wards(wards)
    )
    spark = measurements.sparkSession
    group_keys = ["zone_name", "pollutant"]
    if measurements.count() > get_max_task_rows(spark):
        salted_df = readings_df.selectExpr(
            *group_keys, "value", f"pmod(hash(value, lon, lat), {_SKETCH_LOTS}) AS lot"
        )
        readings_df = salted_df.repartition(
            max(_SKETCH_TASKS, spark.sparkContext.defaultParallelism),
            *group_keys,
            "lot",
        )
    percentiles_df = readings_df.groupBy(*group_keys).agg(
        count("*").alias("n_readings"),
        percentile_approx("value", list(PERCENTILES.values()), accuracy).alias("found"),
    )
    return percentiles_df.withColumns(
        {name: col("found")[i] for i, name in enumerate(PERCENTILES)}
    ).drop("found")
