"""Hourly and daily PM2.5 forecasts per station, backtested with a chronological 80/20 train/test split.

Both models are linear in log PM2.5, which makes changes roughly symmetric and limits the influence of
spikes. Each model is shared across all stations; station-specific behaviour is captured by features
computed only from that station's past data.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    expm1,
    expr,
    greatest,
    lead,
    least,
    lit,
)

from airshed.domain import PM25_LIMIT
from airshed.functions.times import hour_start
from airshed.operators.linear_model import fit_least_squares
from airshed.operators.readings import (
    OBSERVATION_KEYS,
    filter_not_null,
    aggregate_hourly_pm25,
    filter_valid_pm25,
    with_day,
)
from airshed.runtime import checkpoint
from airshed.sources.tables import read_table

TRAIN_FRACTION = 0.8

# Shrinks the models towards a persistence (no change) forecast when there are few training examples.
_RIDGE_PENALTY = 5
# Log-scale residual standard deviation of the daily model: its lower bound, and its default without training data.
_MIN_SPREAD = 0.05
_DEFAULT_SPREAD = 0.3
# Caps log-scale predictions to prevent overflow on extreme input.
_MAX_LOG = 700


def pm25_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's hourly PM2.5 six hours ahead, backtested on the most recent hours."""
    return backtest_hourly(
        aggregate_hourly_pm25(read_table(spark, data_dir, "measurements"))
    )


def backtest_hourly(hourly_pm25: DataFrame, horizon: int = 6) -> DataFrame:
    """Return ``last_known, actual, predicted`` for each test station-hour with an observation ``horizon`` hours later.

    The model captures mean reversion to recent levels and the station's daily seasonality.
    """
    if not 0 < horizon <= 24:
        raise ValueError(
            "The horizon must be 1 to 24 hours, or yesterday's outcome would lie in the future."
        )
    examples, feature_cols = _build_hourly_features(hourly_pm25, horizon)
    examples = checkpoint(examples)
    cutoff = _find_training_cutoff(examples, "hour")
    model = fit_least_squares(
        examples.filter(f"hour + {horizon} <= {cutoff}"),
        feature_cols,
        "change",
        _RIDGE_PENALTY,
    )
    log_prediction = least(
        greatest(col("level") + model.prediction(), lit(0)), lit(_MAX_LOG)
    )
    return filter_not_null(examples.filter(f"hour >= {cutoff}"), "actual").select(
        "station_name",
        hour_start(col("hour") + horizon).alias("target_hour"),
        col("pm25").alias("last_known"),
        "actual",
        expm1(log_prediction).alias("predicted"),
    )


def exceedance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a station's mean PM2.5 will exceed the daily limit on the next day."""
    return backtest_daily(read_table(spark, data_dir, "measurements"))


def backtest_daily(measurements: DataFrame, limit: float = PM25_LIMIT) -> DataFrame:
    """Return ``previous_mean, exceeded, probability`` for each test station-day with data for the previous day.

    The model predicts the next day's mean, and its training RMSE converts the margin to ``limit`` into an
    exceedance probability. Unlike a classifier, this works even if no training day exceeded the limit.
    """
    examples, feature_cols = _build_daily_features(measurements)
    examples = checkpoint(examples)
    cutoff = _find_training_cutoff(examples, "unix_date(day)")
    model = fit_least_squares(
        examples.filter(f"unix_date(day) < {cutoff}"),
        feature_cols,
        "change",
        _RIDGE_PENALTY,
    )
    residual_std = max(model.rmse, _MIN_SPREAD) if model.n else _DEFAULT_SPREAD
    # A logistic distribution with this scale has standard deviation ``residual_std``.
    scaled_margin = (math.log1p(limit) - col("level") - model.prediction()) / (
        residual_std * math.sqrt(3) / math.pi
    )
    return examples.filter(f"unix_date(day) >= {cutoff}").select(
        "station_name",
        "day",
        "previous_mean",
        (col("mean") > limit).alias("exceeded"),
        (1 / (1 + exp(scaled_margin))).alias("probability"),
    )


def _build_hourly_features(
    hourly_pm25: DataFrame, horizon: int
) -> tuple[DataFrame, list[str]]:
    """Return station-hour examples and their feature names. The ``change`` label is null where the outcome is unknown."""
    station_window = Window.partitionBy("station_name").orderBy("hour")
    same_hour_window = (
        Window.partitionBy("station_name", "hour_of_day")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def seasonal_mean(col_name: str) -> Column:
        """Return the mean for this hour of day over previous days, shrunk towards zero for small samples."""
        return coalesce(F.sum(col_name).over(same_hour_window), lit(0)) / (
            count(col_name).over(same_hour_window) + 1
        )

    log_levels = hourly_pm25.selectExpr(
        "*", "log1p(pm25) AS level", "pmod(hour, 24) AS hour_of_day"
    ).withColumns(
        {
            "actual": F.max("pm25").over(station_window.rangeBetween(horizon, horizon)),
            "last_hours": avg("level").over(station_window.rangeBetween(-2, 0)),
            "last_day": avg("level").over(station_window.rangeBetween(-23, 0)),
            "lifetime": avg("level").over(station_window),
        }
    )
    log_levels = log_levels.selectExpr(
        "*",
        "level - last_day AS above_now",
        "log1p(actual) - last_day AS above_then",
        "log1p(actual) - level AS change",
    )
    feature_exprs = {
        f"to_{mean_col}": expr(f"{mean_col} - level")
        for mean_col in ("last_hours", "last_day", "lifetime")
    }
    feature_exprs |= {
        "rhythm_now": seasonal_mean("above_now"),
        "rhythm_then": seasonal_mean("above_then"),
    }
    examples = log_levels.withColumns(feature_exprs).select(
        *hourly_pm25.columns, "level", "actual", "change", *feature_exprs
    )
    return examples, list(feature_exprs)


def _build_daily_features(measurements: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return examples for consecutive station-days, with lagged features and a ``change`` label, and the feature names."""
    # The evening feature weights later hours more heavily because they best predict the next day.
    readings = with_day(filter_valid_pm25(measurements, *OBSERVATION_KEYS)).selectExpr(
        "*", "exp(hour(measured_at) / 4) AS lateness"
    )
    station_days = readings.groupBy("station_name", "day").agg(
        avg("value").alias("previous_mean"),
        expr("log1p(avg(value)) AS level"),
        expr("log1p(avg(value)) - avg(log1p(value)) AS spikiness"),
        expr(
            "sum(lateness * log1p(value)) / sum(lateness) - avg(log1p(value)) AS evening"
        ),
    )
    station_window = Window.partitionBy("station_name").orderBy("day")
    consecutive_days = station_days.withColumns(
        {
            "to_lifetime": avg("level").over(station_window) - col("level"),
            "usual_evening": avg("evening").over(station_window),
            "next_day": lead("day").over(station_window),
            "mean": lead("previous_mean").over(station_window),
        }
    ).filter("next_day = day + 1")
    examples = consecutive_days.withColumns(
        {"day": col("next_day"), "change": expr("log1p(mean) - level")}
    )
    return examples, ["to_lifetime", "spikiness", "evening", "usual_evening"]


def _find_training_cutoff(examples: DataFrame, period_sql: str) -> int:
    """Return the earliest period with at least ``TRAIN_FRACTION`` of the rows in or before it.

    The exact percentile keeps one count per distinct period, so memory use is bounded by the date range.
    """
    return int(
        examples.selectExpr(
            f"percentile_disc({TRAIN_FRACTION}) WITHIN GROUP (ORDER BY {period_sql})"
        ).first()[0]
        or 0
    )
