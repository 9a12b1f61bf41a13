"""Domain constants shared across jobs."""

from typing import NamedTuple


class BoundingBox(NamedTuple):
    """A longitude and latitude range in WGS84 degrees, with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float


# Coverage area of the sensor network.
CITY_BBOX = BoundingBox(80.1, 12.8, 80.35, 13.2)

# Parameters retained during ingestion. Weather readings are stored alongside pollutant readings.
PARAMETERS = ("pm25", "no2", "temperature", "humidity", "wind_speed", "pressure")

# Parameters summarised in the weather report.
SUMMARY_PARAMETERS = ("pm25", "no2", "temperature", "wind_speed")

# Weather parameters used as predictors in PM2.5 regressions.
WEATHER_PARAMETERS = ("temperature", "humidity", "wind_speed")

# Daily PM2.5 limit in µg/m³. Corresponds to a risk score of 100.
PM25_LIMIT = 60.0
