"""As-of join of PM2.5 readings to the weather readings with the nearest timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from airshed.domain import WEATHER_PARAMETERS
from airshed.operators.ordered import (
    CURRENT_AND_FOLLOWING,
    CURRENT_AND_PRECEDING,
    RunningAggregate,
    with_running_aggregates,
)
from airshed.operators.readings import OBSERVATION_KEYS, filter_not_null, pivot_readings
from airshed.sources.tables import read_table


def nearest_time_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the nearest weather readings in time to each PM2.5 reading, for stations with unaligned clocks."""
    return align_weather(read_table(spark, data_dir, "measurements"))


def align_weather(
    measurements: DataFrame,
    parameters: Sequence[str] = WEATHER_PARAMETERS,
    max_minutes: int = 30,
) -> DataFrame:
    """Add the station's nearest value of each parameter, and its time ``<parameter>_at``, to each PM2.5 observation.

    Both are null if there is no reading within ``max_minutes``. Ties go to the earlier reading. A forward fill
    and a backward fill over each station's observations avoid a range join.
    """
    running_aggs = {}
    nearest_exprs = []
    output_exprs = []
    for name in parameters:
        reading = expr(
            f"IF({name} IS NULL, NULL, named_struct('at', measured_at, 'value', {name}))"
        )
        running_aggs[f"last_{name}"] = RunningAggregate(
            F.max, reading, CURRENT_AND_PRECEDING
        )
        running_aggs[f"next_{name}"] = RunningAggregate(
            F.min, reading, CURRENT_AND_FOLLOWING
        )
        since_last = f"measured_at - last_{name}.at"
        until_next = f"next_{name}.at - measured_at"
        nearest_exprs.append(
            f"""
            CASE WHEN {since_last} <= least({until_next}, INTERVAL {max_minutes} MINUTES) THEN last_{name}
                 WHEN {until_next} <= INTERVAL {max_minutes} MINUTES THEN next_{name} END AS {name}"""
        )
        output_exprs += [f"{name}.value AS {name}", f"{name}.at AS {name}_at"]
    observations = with_running_aggregates(
        pivot_readings(measurements, ["pm25", *parameters]),
        ["station_name"],
        "measured_at",
        running_aggs,
    )
    return (
        filter_not_null(observations, "pm25")
        .selectExpr(*OBSERVATION_KEYS, "pm25", *nearest_exprs)
        .selectExpr(*OBSERVATION_KEYS, "pm25", *output_exprs)
    )
