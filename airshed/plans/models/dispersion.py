"""Model how daily wind shifts each zone's risk relative to its baseline.

Wind dilutes pollution within a zone and exchanges air between zones. Only wind speed is used,
so wind direction is assumed to be uniformly distributed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, exp, expr

from airshed.functions.risk import risk_level, risk_score
from airshed.functions.units import to_standard_unit
from airshed.operators.readings import filter_parameters, filter_not_null, with_day
from airshed.operators.wards import compute_ward_areas, compute_zone_borders
from airshed.operators.zones import (
    pooled_mean,
    aggregate_ward_totals,
    filter_zoned_wards,
)
from airshed.runtime import checkpoint
from airshed.sources.tables import read_tables

_KMH_PER_MS = 3.6


def wind_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pollution dispersion within and between zones from wind speed, and adjust each zone's risk."""
    return model_dispersion(*read_tables(spark, data_dir, "measurements", "wards"))


def model_dispersion(
    measurements: DataFrame, wards: DataFrame, mixing_hours: float = 0.25
) -> DataFrame:
    """Return wind-adjusted PM2.5 for each zone and day with readings in that zone or an adjacent one.

    ``usual_pm25`` is the zone's baseline (its mean over all days), and ``dilution`` is the multiplier for the
    day's ``wind_speed``. ``exchanged_share`` is the fraction of the zone's air replaced within ``mixing_hours``
    by air from adjacent zones, whose measured concentration is ``inflow_pm25``. The baseline already includes
    the average exchange, so ``imported_pm25`` is only the deviation from that average and may be negative.

    ``adjusted_pm25``, with its ``risk_score`` and ``level``, is the baseline adjusted for wind alone. It is a
    model estimate, so ``usual_level`` and the day's ``measured_pm25`` and ``measured_level`` are included for
    comparison. Zones with no PM2.5 history fall back to ``inflow_pm25``. Adjustments are null on days with no
    wind readings.
    """
    zone_days = checkpoint(
        _aggregate_zone_days(measurements, filter_zoned_wards(wards))
    )
    zone_window = Window.partitionBy("zone_name")
    baseline_wind = expr("avg(IF(measured_pm25 IS NULL, NULL, wind_speed))").over(
        zone_window
    )
    net_inflow = expr(
        "coalesce(exchanged_share * (inflow_pm25 - usual_pm25 * dilution), 0 * wind_speed)"
    )
    adjusted_pm25 = expr(
        """
        CASE WHEN usual_pm25 IS NULL THEN inflow_pm25
             WHEN dilution IS NOT NULL THEN greatest(usual_pm25 * dilution + imported_pm25, 0) END"""
    )
    return (
        zone_days.join(
            _compute_inflow(zone_days, filter_zoned_wards(wards), mixing_hours),
            ["zone_name", "day"],
            "full",
        )
        .withColumn("wind_speed", coalesce("wind_speed", "border_wind"))
        .withColumn("usual_pm25", avg("measured_pm25").over(zone_window))
        .withColumn(
            "dilution",
            exp(-_fit_clearing_rate(zone_days) * (col("wind_speed") - baseline_wind)),
        )
        .withColumn("imported_pm25", net_inflow - avg(net_inflow).over(zone_window))
        .withColumns(
            {"adjusted_pm25": adjusted_pm25, "risk_score": risk_score(adjusted_pm25)}
        )
        .withColumns(
            {
                "level": risk_level("risk_score"),
                "usual_level": risk_level(risk_score("usual_pm25")),
            }
        )
        .withColumn("measured_level", risk_level(risk_score("measured_pm25")))
        .drop("border_wind")
    )


def _aggregate_zone_days(measurements: DataFrame, wards: DataFrame) -> DataFrame:
    """Compute daily mean PM2.5 and wind speed per zone, imputing missing wind with that day's mean across zones."""
    readings = filter_not_null(
        filter_parameters(measurements, ["pm25", "wind_speed"]), "measured_at"
    )
    readings = readings.withColumn(
        "value", to_standard_unit("pollutant", "value", "unit")
    ).filter("value >= 0")
    return (
        aggregate_ward_totals(with_day(readings), wards, "day", "pollutant")
        .groupBy("zone_name", "day")
        .agg(
            pooled_mean("pollutant = 'pm25'").alias("measured_pm25"),
            pooled_mean("pollutant = 'wind_speed'").alias("wind_speed"),
        )
        .withColumn(
            "wind_speed",
            coalesce("wind_speed", avg("wind_speed").over(Window.partitionBy("day"))),
        )
    )


def _fit_clearing_rate(zone_days: DataFrame) -> float:
    """Estimate the decrease in log PM2.5 per m/s of wind, or return zero if the data show no decrease.

    Uses a within-zone (fixed effects) regression, so a polluted zone that happens to have little wind
    does not confound the estimate.
    """
    zone_stats = zone_days.groupBy("zone_name").agg(
        expr("regr_sxy(ln(measured_pm25), wind_speed) AS sxy"),
        expr("regr_sxx(ln(measured_pm25), wind_speed) AS sxx"),
    )
    return zone_stats.selectExpr(
        "greatest(-try_divide(sum(sxy), sum(sxx)), 0D)"
    ).first()[0]


def _compute_inflow(
    zone_days: DataFrame, wards: DataFrame, mixing_hours: float
) -> DataFrame:
    """Compute ``exchanged_share`` and ``inflow_pm25`` per receiving zone and day.

    Averaged over all directions, wind of speed u carries air inwards across a border at u / pi.
    """
    zone_areas = (
        compute_ward_areas(wards)
        .groupBy("zone_name")
        .agg(F.sum("area_km2").alias("area_km2"))
    )
    source_zones = filter_not_null(zone_days, "measured_pm25").withColumnRenamed(
        "zone_name", "neighbour"
    )
    return (
        source_zones.join(
            compute_zone_borders(wards).join(zone_areas, "zone_name"), "neighbour"
        )
        .selectExpr(
            "*",
            f"try_divide(wind_speed * {_KMH_PER_MS}D / pi() * border_km, area_km2) AS per_hour",
        )
        .groupBy("zone_name", "day")
        .agg(
            avg("wind_speed").alias("border_wind"),
            expr(f"1 - exp(-sum(per_hour) * {mixing_hours}D) AS exchanged_share"),
            expr(
                "try_divide(sum(per_hour * measured_pm25), sum(per_hour)) AS inflow_pm25"
            ),
        )
    )
