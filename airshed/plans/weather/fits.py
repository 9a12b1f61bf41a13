"""Additional regressions for the weather charts: per-station fits, confidence bands and robust fits."""

from pyspark.sql import DataFrame, SparkSession

from airshed.domain import WEATHER_PARAMETERS
from airshed.operators.bootstrap import fit_band
from airshed.operators.huber import fit_huber_by_group
from airshed.operators.readings import (
    OBSERVATION_KEYS,
    build_predictor_pairs,
    unpivot_predictor_pairs,
)
from airshed.operators.statistics import ABSOLUTE_TOLERANCE, fit_linear_regression
from airshed.runtime import checkpoint
from airshed.sources.tables import read_table
from airshed.sources.versions import publish

# Predictors whose charts include a regression line.
CHART_PREDICTORS = ("humidity", "temperature")

# Huber loss threshold in µg/m³. Larger residuals have no additional influence on the fit.
OUTLIER_THRESHOLD = 30.0


def station_weather_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress PM2.5 on each weather parameter per station, exposing differences that the pooled fit hides."""
    pairs_df = build_predictor_pairs(
        read_table(spark, data_dir, "measurements"), WEATHER_PARAMETERS
    )
    return fit_linear_regression(
        pairs_df,
        "x",
        "y",
        by=["station_name", "predictor"],
        min_span=ABSOLUTE_TOLERANCE,
    ).drop("x_min", "x_max")


def fit_confidence_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the humidity and temperature regression lines with a 95% bootstrap confidence band."""
    return fit_band(
        build_predictor_pairs(
            read_table(spark, data_dir, "measurements"), CHART_PREDICTORS
        ),
        "predictor",
        OBSERVATION_KEYS,
    )


def write_bands(wide_df: DataFrame, out_dir: str) -> None:
    """Publish each chart's confidence band to ``<predictor>_chart/band``, alongside its regression line."""
    bands_df = checkpoint(
        fit_band(
            unpivot_predictor_pairs(wide_df, CHART_PREDICTORS),
            "predictor",
            OBSERVATION_KEYS,
        )
    )
    for predictor in CHART_PREDICTORS:
        publish(
            bands_df.filter(f"predictor = '{predictor}'").drop("predictor"),
            f"{out_dir}/{predictor}_chart/band",
        )


def robust_weather_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Huber regressions of PM2.5 on humidity and temperature, limiting the effect of spikes and error codes."""
    pairs_df = build_predictor_pairs(
        read_table(spark, data_dir, "measurements"), CHART_PREDICTORS
    )
    return fit_huber_by_group(
        pairs_df, "predictor", CHART_PREDICTORS, OUTLIER_THRESHOLD
    )
