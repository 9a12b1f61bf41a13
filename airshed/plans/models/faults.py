"""Daily fault detection scores for each station's sensors.

A sensor's daily level is compared with the level predicted from its own history, its neighbours and the
weather. Real pollution events also affect the neighbours, so a large residual suggests an instrument fault.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lag,
    lit,
    max_by,
    median,
    sort_array,
    struct,
    when,
)

from airshed.domain import PARAMETERS, WEATHER_PARAMETERS
from airshed.functions.geometry import in_bbox
from airshed.functions.units import out_of_range, to_standard_unit
from airshed.functions.values import finite_or_null, lookup
from airshed.operators.linear_model import fit_least_squares_by_group
from airshed.operators.nearest import neighbour_medians
from airshed.operators.readings import (
    OBSERVATION_KEYS,
    SERIES_KEYS,
    filter_parameters,
    filter_not_null,
    with_day,
    with_position,
)
from airshed.runtime import checkpoint
from airshed.sources.tables import read_table

# Parameters whose errors scale with their value, so they are compared on a log scale.
_MULTIPLICATIVE_PARAMETERS = ("pm25", "no2", "wind_speed")
# Acceptable daily error for a healthy sensor: relative for the parameters above, otherwise in standard units.
_TOLERANCES = {
    "pm25": 0.05,
    "no2": 0.05,
    "temperature": 0.3,
    "humidity": 1.5,
    "wind_speed": 0.05,
    "pressure": 0.5,
}
# Sensor-days that differ from their neighbours by more than this many tolerances are excluded from training.
_GROSS_ERROR_THRESHOLD = 20

_SENSOR_DAY_KEYS = [*SERIES_KEYS, "day"]
_STATION_DAY_KEYS = ["station_name", "day"]
_CONTEXT_FEATURES = ["neighbours", *WEATHER_PARAMETERS]
_NUM_NEIGHBOURS = 8

_DRIFT_DAYS = 7
# Prior weight, in days, for shrinking a sensor's noise estimate towards the network-wide error.
_PRIOR_DAYS = 5

# SQL expression for each symptom's score, normalised so that 1 is the fault threshold.
_SYMPTOM_SCORE_SQL = {
    "invalid_values": "invalid_share / 0.25",
    "stuck": "flat_hours / 6",
    "drift": "IF(deviation * signum(drift) >= abs(drift) / 2, abs(drift) / 3, 0)",
    "outlier": "abs(deviation) / 5",
}


def sensor_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each station-day for drift or malfunction using its history, the weather and its neighbours."""
    return score_stations(score_sensors(read_table(spark, data_dir, "measurements")))


def score_stations(sensor_scores: DataFrame) -> DataFrame:
    """Return ``n_sensors``, ``n_faulty`` and the highest-scoring sensor's metrics per station and day."""
    metric_cols = [
        name
        for name in sensor_scores.columns
        if name not in (*_SENSOR_DAY_KEYS, "fault_score")
    ]
    station_scores = sensor_scores.groupBy("station_name", "day").agg(
        count("*").alias("n_sensors"),
        expr("count_if(diagnosis != 'ok') AS n_faulty"),
        F.max(struct("fault_score", "pollutant", *metric_cols)).alias("worst"),
    )
    return station_scores.select(
        "station_name", "day", "n_sensors", "n_faulty", "worst.*"
    )


def score_sensors(measurements: DataFrame) -> DataFrame:
    """Compute a ``fault_score`` from 0 to 1 per station, parameter and day, where 0.5 or more indicates a fault.

    ``diagnosis`` is the highest-scoring symptom for a fault, and ``ok`` otherwise. The supporting metrics are
    ``deviation``, the day's residual in units of the sensor's typical noise; ``drift``, its rolling median over
    the last week, ignored once the daily deviation returns to normal; ``flat_hours``, the duration of the
    readings if the value was constant all day; and ``invalid_share``. The baseline is the sensor's median over
    its full history, including later days.
    """
    metrics = _with_deviation(
        _with_residual(_with_context_features(_aggregate_sensor_days(measurements)))
    )
    symptom_structs = (
        f"named_struct('size', coalesce({score_sql}, 0D), 'name', '{name}')"
        for name, score_sql in _SYMPTOM_SCORE_SQL.items()
    )
    return metrics.selectExpr(
        "*", f"greatest({', '.join(symptom_structs)}) AS symptom"
    ).selectExpr(
        *_SENSOR_DAY_KEYS,
        "1 - 1 / (1 + symptom.size) AS fault_score",
        "IF(symptom.size >= 1, symptom.name, 'ok') AS diagnosis",
        *("deviation", "drift", "flat_hours", "invalid_share"),
    )


def _aggregate_sensor_days(measurements: DataFrame) -> DataFrame:
    """Aggregate to one row per sensor and day, with its last position and ``anomaly`` relative to its median level."""
    readings = with_position(
        with_day(filter_not_null(filter_parameters(measurements), *OBSERVATION_KEYS))
    )
    valid_value = when(~out_of_range("pollutant", "value"), finite_or_null("value"))
    standard_value = to_standard_unit("pollutant", "valid", "unit")
    readings = readings.withColumns(
        {"valid": valid_value, "placed_id": when(in_bbox("lon", "lat"), col("id"))}
    )
    sensor_days = (
        readings.withColumn("standard", standard_value)
        .groupBy(*_SENSOR_DAY_KEYS)
        .agg(
            expr(
                f"avg(IF(pollutant IN {_MULTIPLICATIVE_PARAMETERS}, log1p(standard), standard)) AS level"
            ),
            expr("1 - count(valid) / count(*) AS invalid_share"),
            expr("min(valid) = max(valid) AND count(valid) >= 4 AS is_flat"),
            expr("bigint(max(measured_at) - min(measured_at)) / 3600 AS hours"),
            *(max_by(name, "placed_id").alias(name) for name in ("lon", "lat")),
        )
    )
    anomaly = col("level") - median("level").over(Window.partitionBy(*SERIES_KEYS))
    flat_hours = expr("IF(is_flat, hours, 0D) AS flat_hours")
    return checkpoint(
        sensor_days.select(
            *_SENSOR_DAY_KEYS,
            "lon",
            "lat",
            "invalid_share",
            flat_hours,
            anomaly.alias("anomaly"),
        )
    )


def _with_context_features(sensor_days: DataFrame) -> DataFrame:
    """Add the median anomaly of nearby stations for the same parameter (``neighbours``) and each weather parameter.

    Weather features also come from nearby stations, so one faulty sensor does not inflate the scores of the
    other sensors at its station.
    """
    by_station_day = filter_not_null(sensor_days, "lon").groupBy(*_STATION_DAY_KEYS)
    station_days = by_station_day.agg(
        F.max(struct("lon", "lat")).alias("place"),
        *(
            expr(f"max(IF(pollutant = '{name}', anomaly, NULL)) AS {name}")
            for name in PARAMETERS
        ),
    )
    station_days = checkpoint(
        station_days.select(*_STATION_DAY_KEYS, "place.*", *PARAMETERS)
    )
    neighbour_stats = neighbour_medians(
        station_days, ["day"], PARAMETERS, _NUM_NEIGHBOURS
    )
    neighbour_stats = neighbour_stats.selectExpr(
        *_STATION_DAY_KEYS, *(f"near_{name} AS {name}" for name in PARAMETERS)
    )
    neighbour_anomaly = coalesce(
        *(expr(f"IF(pollutant = '{name}', {name}, NULL)") for name in PARAMETERS)
    )
    enriched = sensor_days.join(neighbour_stats, _STATION_DAY_KEYS, "left").withColumn(
        "neighbours", neighbour_anomaly
    )
    return checkpoint(
        enriched.select(*sensor_days.columns, *_CONTEXT_FEATURES).fillna(
            0, _CONTEXT_FEATURES
        )
    )


def _with_residual(sensor_days: DataFrame) -> DataFrame:
    """Regress anomalies on the context features per parameter, and add ``residual`` and ``typical_error`` (RMSE)."""
    sensor_days = sensor_days.withColumn("tolerance", lookup("pollutant", _TOLERANCES))
    inliers = sensor_days.filter(
        f"abs(anomaly - neighbours) <= {_GROSS_ERROR_THRESHOLD} * tolerance"
    )
    prediction = lit(None).cast("struct<expected: double, error: double>")
    for parameter, model in fit_least_squares_by_group(
        inliers, "pollutant", _CONTEXT_FEATURES, "anomaly", ridge=1
    ).items():
        parameter_prediction = struct(
            model.prediction().alias("expected"), lit(model.rmse).alias("error")
        )
        prediction = when(
            col("pollutant") == parameter, parameter_prediction
        ).otherwise(prediction)
    return sensor_days.withColumns(
        {
            "residual": col("anomaly") - prediction["expected"],
            "typical_error": prediction["error"],
        }
    )


def _with_deviation(sensor_days: DataFrame) -> DataFrame:
    """Add ``deviation`` and ``drift``. Noise is estimated from first differences, which are robust to slow drift."""
    sensor_window = Window.partitionBy(*SERIES_KEYS)
    ordered_window = sensor_window.orderBy("day")
    diffs = sensor_days.withColumn(
        "step", F.abs(col("residual") - lag("residual").over(ordered_window))
    )
    baselines = diffs.withColumns(
        {
            "offset": median("residual").over(sensor_window),
            "own_noise": median("step").over(sensor_window),
            "n_steps": count("step").over(sensor_window),
        }
    )
    noise_sql = f"(coalesce(own_noise, 0) * n_steps + typical_error * {_PRIOR_DAYS}) / (n_steps + {_PRIOR_DAYS})"
    recent_deviations = sort_array(
        collect_list("deviation").over(ordered_window.rowsBetween(1 - _DRIFT_DAYS, 0))
    )
    return (
        baselines.selectExpr(
            "*", f"(residual - offset) / greatest({noise_sql}, tolerance) AS deviation"
        )
        .withColumn("recent", recent_deviations)
        .selectExpr(
            "*",
            f"IF(size(recent) * 2 > {_DRIFT_DAYS}, recent[size(recent) DIV 2], NULL) AS drift",
        )
    )
