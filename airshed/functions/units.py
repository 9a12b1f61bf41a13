"""Unit conversion and range validation for measured parameters."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, translate, trim

from airshed.functions.values import ColumnOrName, as_column, finite_or_null, lookup

STANDARD_UNITS = {
    "pm25": "µg/m³",
    "no2": "µg/m³",
    "temperature": "c",
    "humidity": "%",
    "wind_speed": "m/s",
    "pressure": "hpa",
}

# Conversions from non-standard units as (offset, factor, divisor), applied as (value + offset) * factor / divisor.
CONVERSIONS = {
    ("pm25", "ug/m3"): (0, 1, 1),
    ("no2", "ug/m3"): (0, 1, 1),
    ("no2", "ppb"): (0, 1.88, 1),
    ("no2", "ppm"): (0, 1880, 1),
    ("temperature", "f"): (-32, 1, 1.8),
    ("wind_speed", "km/h"): (0, 1, 3.6),
    ("pressure", "pa"): (0, 1, 100),
}

NON_NEGATIVE_PARAMETERS = ("pm25", "no2", "humidity", "wind_speed", "pressure")
MAX_HUMIDITY = 100


def out_of_range(pollutant: ColumnOrName, value: ColumnOrName) -> Column:
    """Check whether a finite value is outside the physically valid range for its parameter."""
    pollutant = as_column(pollutant)
    value = finite_or_null(value)
    return pollutant.isin(*NON_NEGATIVE_PARAMETERS) & (value < 0) | (
        pollutant == "humidity"
    ) & (value > MAX_HUMIDITY)


def standard_unit(pollutant: ColumnOrName) -> Column:
    """Return the standard unit for a parameter, or null if the parameter is unknown."""
    return lookup(pollutant, STANDARD_UNITS)


def to_standard_unit(
    pollutant: ColumnOrName, value: ColumnOrName, unit: ColumnOrName
) -> Column:
    """Convert a value to its parameter's standard unit, or null if the unit is unknown or the value is not finite.

    Unit matching ignores ASCII case and leading or trailing spaces.
    """
    rules = dict.fromkeys(STANDARD_UNITS.items(), (0, 1, 1)) | CONVERSIONS
    rules_by_key = {"|".join(key): list(rule) for key, rule in rules.items()}
    normalized_unit = translate(
        trim(unit), string.ascii_uppercase, string.ascii_lowercase
    )
    rule = lookup(concat(pollutant, lit("|"), normalized_unit), rules_by_key)
    return (finite_or_null(value) + rule[0]) * rule[1] / rule[2]
