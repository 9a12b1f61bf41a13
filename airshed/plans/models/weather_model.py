"""Linear regression of PM2.5 on temperature, humidity and wind, and weather normalisation of PM2.5."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from airshed.domain import WEATHER_PARAMETERS
from airshed.functions.units import standard_unit
from airshed.operators.linear_model import LinearModel, fit_least_squares
from airshed.operators.readings import filter_not_null, pivot_readings, with_day
from airshed.runtime import checkpoint, resolve_output_dir, create_small_df
from airshed.sources.tables import read_table
from airshed.sources.versions import publish, read_published

_MODEL_SCHEMA = (
    "intercept double, coefficients map<string, double>, means map<string, double>, "
    "n bigint, is_unique boolean, rmse double, r2 double"
)


def pm25_weather_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a multiple regression of PM2.5 on temperature, humidity and wind to separate their effects.

    The model is saved to ``<out_dir>/weather_model`` and can be read with ``load_model``. Returns one row
    of coefficients and fit metrics, which are null if the regression has no unique solution.
    """
    model = fit_least_squares(
        build_weather_features(read_table(spark, data_dir, "measurements")),
        WEATHER_PARAMETERS,
        "pm25",
    )
    saved_model = save_model(
        spark, model, f"{resolve_output_dir(spark, out_dir)}/weather_model"
    )
    output_exprs = {"intercept": "intercept"} | {
        f"coef_{name}": f"coefficients['{name}']" for name in WEATHER_PARAMETERS
    }
    output_exprs |= {"rmse": "rmse", "r2": "r2"}
    return saved_model.selectExpr(
        "n",
        *(
            f"IF(is_unique, {expr}, NULL) AS {name}"
            for name, expr in output_exprs.items()
        ),
    )


def weather_normalized_pm25(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Remove the effect of weather from each station's daily PM2.5 to reveal changes in emissions.

    Loads the model from ``model_path`` if given; otherwise fits one on the same measurements.
    """
    examples = build_weather_features(read_table(spark, data_dir, "measurements"))
    if model_path:
        return adjust_for_weather(examples, load_model(spark, model_path))
    examples = checkpoint(examples)
    return adjust_for_weather(
        examples, fit_least_squares(examples, WEATHER_PARAMETERS, "pm25")
    )


def build_weather_features(measurements: DataFrame) -> DataFrame:
    """Pivot the readings, keeping rows with non-negative PM2.5 and all three weather values in standard units."""
    is_valid_pm25 = when(F.expr("pollutant = 'pm25'"), F.expr("value >= 0"))
    readings = measurements.filter(
        is_valid_pm25.otherwise(col("unit") == standard_unit("pollutant"))
    )
    return filter_not_null(
        pivot_readings(readings, ["pm25", *WEATHER_PARAMETERS]),
        "pm25",
        *WEATHER_PARAMETERS,
    )


def adjust_for_weather(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return mean PM2.5 per station and day, plus its value normalised to average weather, which may be negative."""
    weather_effect = model.effect() if model.is_unique else lit(None).cast("double")
    by_station_day = with_day(examples).groupBy("station_name", "day")
    return by_station_day.agg(
        count("*").alias("n_examples"),
        avg("pm25").alias("avg_pm25"),
        (avg("pm25") - avg(weather_effect)).alias("normalized_pm25"),
    )


def save_model(spark: SparkSession, model: LinearModel, path: str) -> DataFrame:
    """Publish a model as a single-row table and return that table."""
    return publish(create_small_df(spark, [astuple(model)], _MODEL_SCHEMA), path)


def load_model(spark: SparkSession, path: str) -> LinearModel:
    """Load the latest model saved at ``path``."""
    return LinearModel(**read_published(spark, path).first().asDict())
