"""Per-zone statistics of readings. A zone is the set of wards that share the exact same name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    count,
    expr,
    lit,
    xxhash64,
)

from airshed.functions.risk import classify_risk, risk_level, risk_score
from airshed.functions.values import finite_or_null
from airshed.operators.readings import filter_parameters, filter_not_null, with_position
from airshed.operators.spatial_join import spatial_join
from airshed.runtime import (
    BROADCAST_BYTES_KEY,
    checkpoint,
    broadcast_if_small,
    get_setting,
    measure_size_bytes,
)

# Estimated bytes per position in the lookup table, enough for two wards and their zone names.
_POSITION_BYTES = 256


def filter_zoned_wards(wards: DataFrame) -> DataFrame:
    """Return the wards that belong to a zone."""
    return filter_not_null(wards, "zone_name")


def tag_with_wards(measurements: DataFrame, wards: DataFrame) -> DataFrame:
    """Return one row per measurement and containing ward, with ``lon, lat, ward_id, zone_name`` added.

    The distinct positions are spatially joined once to build a broadcast lookup table. If there are too many to
    broadcast, the lookup is built from a bounded random sample of readings, which favours frequent positions, and the
    remaining readings are spatially joined row by row. This avoids shuffling the readings or their full set of
    positions, however many distinct positions mobile stations produce.
    """
    readings = with_position(measurements)
    position_cols = ["lon", "lat"]
    n_readings, n_positions = readings.agg(
        count("*"), approx_count_distinct(xxhash64(*position_cols))
    ).first()
    max_broadcast_bytes = get_setting(measurements.sparkSession, BROADCAST_BYTES_KEY)
    max_positions = max_broadcast_bytes // _POSITION_BYTES
    fits_broadcast = min(n_readings, n_positions) <= max_positions
    positions = readings.select(*position_cols)
    lookup_positions = checkpoint(
        (
            positions
            if fits_broadcast
            else positions.sample(max_positions / n_readings, seed=0)
        ).distinct()
    )
    ward_lookup = checkpoint(spatial_join(lookup_positions, wards))
    # When many wards overlap, the lookup can be too large to broadcast even with few positions.
    if measure_size_bytes(ward_lookup) > max_broadcast_bytes:
        return spatial_join(readings, wards)
    matched = readings.join(broadcast(ward_lookup), position_cols)
    if fits_broadcast:
        return matched
    remaining = readings.join(
        broadcast_if_small(lookup_positions, max_positions * _POSITION_BYTES),
        position_cols,
        "left_anti",
    )
    return matched.unionByName(spatial_join(remaining, wards))


def aggregate_ward_totals(
    measurements: DataFrame, wards: DataFrame, *keys: str
) -> DataFrame:
    """Compute partial aggregates per position and ``keys``, joined to the wards that contain the position.

    Stations repeat their position on every reading, so pre-aggregating leaves few points for the spatial join
    and removes skew from high-volume stations before the shuffle. ``n_rows`` counts all measurements;
    ``n_values, total, low, high`` cover only finite values.
    """
    value = finite_or_null("value")
    by_position = with_position(measurements).groupBy("lon", "lat", *keys)
    totals = by_position.agg(
        count("*").alias("n_rows"),
        count(value).alias("n_values"),
        F.sum(value).alias("total"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    return spatial_join(totals, wards)


def pooled_mean(condition: str = "true") -> Column:
    """Return the pooled mean of the partial aggregates matching a SQL condition, or null if they have no values."""
    return expr(
        f"try_divide(sum(IF({condition}, total, NULL)), sum(IF({condition}, n_values, NULL)))"
    )


def pooled_count(condition: str = "true") -> Column:
    """Return the total value count of the partial aggregates matching a SQL condition."""
    return expr(f"sum(IF({condition}, n_values, 0))")


def compute_zone_means(
    measurements: DataFrame, wards: DataFrame, pollutant: str = "pm25"
) -> DataFrame:
    """Return ``zone_name, avg_value`` over the full history for each zone with a ``pollutant`` measurement."""
    totals = aggregate_ward_totals(filter_parameters(measurements, [pollutant]), wards)
    return totals.groupBy("zone_name").agg(pooled_mean().alias("avg_value"))


def compute_zone_conditional_means(
    measurements: DataFrame, wards: DataFrame
) -> DataFrame:
    """Return ``zone_name, avg_pm25, avg_wind`` over the full history for each zone with any measurement.

    ``has_pm25`` distinguishes zones with no PM2.5 measurements from zones with no finite PM2.5 values.
    """
    by_zone = aggregate_ward_totals(measurements, wards, "pollutant").groupBy(
        "zone_name"
    )
    return by_zone.agg(
        pooled_mean("pollutant = 'pm25'").alias("avg_pm25"),
        pooled_mean("pollutant = 'wind_speed'").alias("avg_wind"),
        expr("bool_or(pollutant <=> 'pm25') AS has_pm25"),
    )


def with_risk(means: DataFrame) -> DataFrame:
    """Add ``risk_score`` and ``level`` derived from ``avg_pm25``; both are null when it is null."""
    return means.withColumn("risk_score", risk_score("avg_pm25")).withColumn(
        "level", risk_level("risk_score")
    )


def with_advice(means: DataFrame, flag_missing: bool = False) -> DataFrame:
    """Add ``risk_score`` derived from ``avg_pm25``, and ``level, color, advice`` from ``classify_risk``."""
    scored = means.withColumn("risk_score", risk_score("avg_pm25"))
    return scored.withColumn(
        "rating", classify_risk("risk_score", flag_missing)
    ).select(*scored.columns, "rating.*")


def join_zone_stats(wards: DataFrame, stats: DataFrame) -> DataFrame:
    """Left join wards to ``stats`` on ``zone_name``. ``matched`` flags the wards that have a match."""
    joined = wards.join(stats.withColumn("matched", lit(True)), "zone_name", "left")
    return joined.fillna({"matched": False})
