"""Label formatting for the map layers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_number,
    format_string,
    lit,
    lower,
    nanvl,
    replace,
    struct,
    translate,
    when,
)

from airshed.functions.risk import INSTALL_MONITOR_ADVICE
from airshed.functions.values import ColumnOrName, as_column

# Label placeholders and format strings.
NO_DATA = "No Data"
NO_SENSORS = "Unknown (No Sensors)"
NOT_AVAILABLE = "N/A"
CONCENTRATION_FORMAT = "%s µg/m³"
SPEED_FORMAT = "%s m/s"
LEVEL_AND_SCORE_FORMAT = "%s (%s%%)"
MARKER_FORMAT = "Station: %s\nPM2.5: %s µg/m³"


def format_fixed_point(value: ColumnOrName, decimals: int) -> Column:
    """Format a number with a fixed number of decimal places, or as ``nan`` if it is null or NaN.

    Uses ``format_number`` because it is the only Spark formatter that rounds the exact binary value half to even.
    """
    formatted = translate(format_number(nanvl(value, lit(None)), decimals), ",", "")
    return coalesce(formatted, lit("nan"))


def pm25_label(
    mean: ColumnOrName, has_readings: ColumnOrName, flag_missing: bool = False
) -> Column:
    """Format a zone's mean PM2.5. ``has_readings`` indicates whether the zone has any PM2.5 readings.

    A zone with readings but a null mean is labelled ``nan µg/m³``, or ``No Data`` with ``flag_missing``.
    """
    show_mean = (
        as_column(has_readings) & as_column(mean).isNotNull()
        if flag_missing
        else as_column(has_readings)
    )
    return when(
        show_mean, format_string(CONCENTRATION_FORMAT, format_fixed_point(mean, 2))
    ).otherwise(NO_DATA)


def risk_labels(
    risk: ColumnOrName, has_readings: ColumnOrName, flag_missing: bool = False
) -> Column:
    """Build the ``struct<risk_label, pm25_label, wind_label, action>`` for a ward.

    ``risk`` is a struct of the zone's ``avg_pm25, avg_wind, risk_score, level, advice``, and ``has_readings``
    indicates whether the zone has any readings. By default a null PM2.5 mean is formatted as ``nan`` and a
    mean wind speed of zero is treated as missing; ``flag_missing`` gives ``No Data`` and ``0.0 m/s`` instead.
    """
    risk = as_column(risk)
    has_readings = as_column(has_readings)
    pm25, wind = risk["avg_pm25"], risk["avg_wind"]
    level_text = format_string(
        LEVEL_AND_SCORE_FORMAT, risk["level"], format_fixed_point(risk["risk_score"], 1)
    )
    pm25_text = format_string(CONCENTRATION_FORMAT, format_fixed_point(pm25, 1))
    if flag_missing:
        level_text, pm25_text = (
            when(pm25.isNull(), NO_DATA).otherwise(text)
            for text in (level_text, pm25_text)
        )
    has_wind = wind.isNotNull() if flag_missing else wind != 0
    wind_text = when(
        has_wind, format_string(SPEED_FORMAT, format_fixed_point(wind, 1))
    ).otherwise(NO_DATA)
    return struct(
        when(has_readings, level_text).otherwise(NO_SENSORS).alias("risk_label"),
        when(has_readings, pm25_text).otherwise(NOT_AVAILABLE).alias("pm25_label"),
        when(has_readings, wind_text).alias("wind_label"),
        when(has_readings, risk["advice"])
        .otherwise(INSTALL_MONITOR_ADVICE)
        .alias("action"),
    )


def station_label(name: ColumnOrName, value: ColumnOrName) -> Column:
    """Format a marker label from the station name and unrounded PM2.5 value. Nulls are rendered as ``None``."""
    value_text = replace(
        lower(as_column(value).cast("string")), lit("infinity"), lit("inf")
    )
    return format_string(
        MARKER_FORMAT, coalesce(name, lit("None")), coalesce(value_text, lit("None"))
    )
