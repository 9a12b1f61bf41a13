"""Weather reports and the wide observation table they are built from.

Readings are paired only on an exact match of station name and timestamp. Duplicate readings are averaged
first, so they carry no extra weight.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, expr, inline, lit, struct

from airshed.domain import SUMMARY_PARAMETERS
from airshed.operators.quantiles import (
    QUARTILES,
    compute_exact_quantiles,
    compute_value_counts,
)
from airshed.operators.readings import (
    OBSERVATION_KEYS,
    select_paired_series,
    pivot_readings,
)
from airshed.operators.statistics import (
    build_regression_aggs,
    fit_linear_regression,
    build_summary_aggs,
    unpivot_summary,
)
from airshed.operators.zones import aggregate_ward_totals
from airshed.runtime import checkpoint, resolve_output_dir, create_small_df
from airshed.sources.tables import read_table, read_tables
from airshed.sources.versions import VersionedTable, publish

logger = logging.getLogger(__name__)

_SUMMARY_STATS = ("mean", "max")

# Parameters required by each weather report.
_REQUIRED_PARAMETERS = {
    "humidity_fit": ("pm25", "humidity"),
    "temperature_fit": ("pm25", "temperature"),
    "wind_scatter": ("pm25", "wind_speed"),
    "summary": SUMMARY_PARAMETERS,
}
REPORT_PARAMETERS = sorted(
    {name for required in _REQUIRED_PARAMETERS.values() for name in required}
)


def wide_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the measurements to one row per station and timestamp, with one column per parameter."""
    return pivot_readings(read_table(spark, data_dir, "measurements"))


def humidity_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a single linear regression of PM2.5 on humidity over the full history."""
    wide_df = pivot_readings(
        read_table(spark, data_dir, "measurements"),
        _REQUIRED_PARAMETERS["humidity_fit"],
    )
    return write_humidity_report(wide_df, resolve_output_dir(spark, out_dir))


def write_humidity_report(wide_df: DataFrame, out_dir: str) -> DataFrame:
    """Publish ``humidity_chart/points`` and ``humidity_chart/line``, and return the line's one row."""
    points_df = publish(
        select_paired_series(wide_df, "humidity"), f"{out_dir}/humidity_chart/points"
    )
    fit_df = publish(
        fit_linear_regression(points_df, "humidity"), f"{out_dir}/humidity_chart/line"
    )
    if not fit_df.first().n:
        logger.warning(
            "No moment has both humidity and PM2.5; the humidity chart is empty."
        )
    return fit_df


def weather_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Produce the temperature fit, the wind scatter plot, and the mean and maximum of each summary parameter."""
    wide_df = checkpoint(
        pivot_readings(read_table(spark, data_dir, "measurements"), SUMMARY_PARAMETERS)
    )
    return write_weather_report(wide_df, resolve_output_dir(spark, out_dir))


def write_weather_report(wide_df: DataFrame, out_dir: str) -> DataFrame:
    """Publish ``temperature_chart``, ``wind_chart`` and ``weather_summary``, and return one row of key metrics.

    ``wide_df`` is read several times, so it should be checkpointed. A chart with a missing parameter is skipped,
    unless it was published before; then an empty version is committed so stale data does not appear current.
    """
    regression_aggs = build_regression_aggs("temperature", "pm25")
    stats_df = checkpoint(
        wide_df.agg(
            *(column.alias(name) for name, column in regression_aggs.items()),
            expr("count(wind_speed, pm25) AS wind_pairs"),
            expr(
                "count(DISTINCT IF(wind_speed IS NULL OR pm25 IS NULL, NULL, station_name)) AS wind_stations"
            ),
            *build_summary_aggs(SUMMARY_PARAMETERS, _SUMMARY_STATS),
        )
    )
    stats_row = stats_df.first()
    missing_parameters = [
        name for name in SUMMARY_PARAMETERS if stats_row[f"max_{name}"] is None
    ]
    if len(missing_parameters) == len(SUMMARY_PARAMETERS):
        logger.warning(
            "The history holds nothing to report on; the summary is empty and there are no charts."
        )
    elif missing_parameters:
        logger.warning(
            "The history has no readings of %s; charts that need them are skipped.",
            ", ".join(missing_parameters),
        )
    for table_name, predictor, chart_df in (
        (
            "temperature_chart/points",
            "temperature",
            select_paired_series(wide_df, "temperature"),
        ),
        ("temperature_chart/line", "temperature", stats_df.select(*regression_aggs)),
        (
            "wind_chart/points",
            "wind_speed",
            select_paired_series(wide_df, "wind_speed"),
        ),
    ):
        chart_table = VersionedTable(
            wide_df.sparkSession, f"{out_dir}/{table_name}", chart_df.schema
        )
        if not {"pm25", predictor} & set(missing_parameters) or chart_table.versions():
            chart_table.commit(chart_df)
    publish(
        unpivot_summary(stats_df, SUMMARY_PARAMETERS, _SUMMARY_STATS),
        f"{out_dir}/weather_summary",
    )
    column_renames = {
        "n": "temp_pairs",
        "slope": "temp_slope",
        "intercept": "temp_intercept",
        "r2": "temp_r2",
    }
    return stats_df.drop("x_min", "x_max").withColumnsRenamed(column_renames)


def parameter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each summary parameter."""
    return describe_parameters(read_table(spark, data_dir, "measurements"))


def describe_parameters(
    measurements: DataFrame, parameters: tuple[str, ...] = SUMMARY_PARAMETERS
) -> DataFrame:
    """Return descriptive statistics over each parameter's non-null observations, with a row even if it has none."""
    values_df = pivot_readings(measurements, parameters).unpivot(
        list(OBSERVATION_KEYS), list(parameters), "pollutant", "value"
    )
    counts_df = compute_value_counts(values_df, ["pollutant"], "value")
    quantiles_df = compute_exact_quantiles(
        counts_df,
        ["pollutant"],
        "value",
        {"min_value": 0.0, **QUARTILES, "max_value": 1.0},
    )
    # The quantiles are safe to broadcast (one row per parameter). Centring on the median avoids catastrophic cancellation.
    sum_squares_sql = (
        "sum(count * pow(value - p50, 2)) - pow(sum(count * (value - p50)), 2) / n"
    )
    stats_df = (
        counts_df.join(broadcast(quantiles_df), "pollutant")
        .groupBy(*quantiles_df.columns)
        .agg(
            expr("sum(count * value) / n AS mean_value"),
            expr(
                f"sqrt(try_divide(greatest({sum_squares_sql}, 0), n - 1)) AS std_value"
            ),
        )
    )
    parameters_df = create_small_df(
        measurements.sparkSession, [(name,) for name in parameters], "pollutant string"
    )
    return parameters_df.join(stats_df, "pollutant", "left").selectExpr(
        "pollutant",
        "coalesce(n, 0) AS n",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def data_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each map and report has its required input data before a refresh."""
    return check_inputs(*read_tables(spark, data_dir, "measurements", "wards"))


def check_inputs(measurements: DataFrame, wards: DataFrame) -> DataFrame:
    """Return one row per ``report`` with its ``n_inputs`` count and ``ready`` flag.

    Maps count the measurements inside wards; weather reports count the observations with all required
    parameters. A weather report is ready once each parameter has data, even if no observation has them all.
    """
    map_counts_df = aggregate_ward_totals(measurements, wards, "pollutant").selectExpr(
        "coalesce(sum(n_rows), 0) AS risk_map",
        "coalesce(sum(IF(pollutant = 'pm25', n_rows, 0)), 0) AS pollution_map",
    )
    map_status_df = map_counts_df.unpivot([], None, "report", "n_inputs").selectExpr(
        "*", "n_inputs > 0 AS ready"
    )

    wide_df = pivot_readings(measurements, REPORT_PARAMETERS)
    status_structs = [
        struct(
            lit(report).alias("report"),
            expr(f"count({', '.join(required)}) AS n_inputs"),
            expr(" AND ".join(f"count({name}) > 0" for name in required)).alias(
                "ready"
            ),
        )
        for report, required in _REQUIRED_PARAMETERS.items()
    ]
    return map_status_df.unionByName(
        wide_df.agg(array(*status_structs).alias("states")).select(inline("states"))
    )
