"""Health risk scoring and classification based on mean PM2.5."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import isnan, lit, struct, when

from airshed.domain import PM25_LIMIT
from airshed.functions.values import ColumnOrName, as_column


class RiskRating(NamedTuple):
    """A risk level with its map colour and public health advice."""

    level: str
    color: str | None
    advice: str | None


# Risk ratings and their score thresholds. A score must be strictly above a threshold to reach that level.
HIGH = RiskRating("High", "#d73027", "Wear N95 masks; limit outdoor exercise.")
MODERATE = RiskRating(
    "Moderate", "#fee08b", "Sensitive groups should reduce heavy exertion."
)
LOW = RiskRating("Low", "#1a9850", "Air quality is good. Enjoy outdoor activities.")
UNKNOWN = RiskRating("Unknown", None, None)
HIGH_RISK_THRESHOLD = 100
MODERATE_RISK_THRESHOLD = 50

# Advice shown for areas with no sensors.
INSTALL_MONITOR_ADVICE = "Monitor installation recommended."


def risk_score(pm25: ColumnOrName, limit: float = PM25_LIMIT) -> Column:
    """Return PM2.5 as an uncapped percentage of the daily limit."""
    return as_column(pm25) / limit * 100


def classify_risk(score: ColumnOrName, flag_missing: bool = False) -> Column:
    """Map a risk score to a ``struct<level, color, advice>``.

    A null or NaN score exceeds no threshold and is classified as Low, or as Unknown with ``flag_missing``.
    """

    def to_struct(rating: RiskRating) -> Column:
        return struct(
            *(
                lit(value).cast("string").alias(name)
                for name, value in rating._asdict().items()
            )
        )

    return _select_by_score(
        score, *map(to_struct, (HIGH, MODERATE, LOW, UNKNOWN if flag_missing else LOW))
    )


def risk_level(score: ColumnOrName) -> Column:
    """Return the risk level name for a score, or null if the score is null or NaN."""
    return _select_by_score(score, HIGH.level, MODERATE.level, LOW.level, None)


def _select_by_score(score: ColumnOrName, high, moderate, low, missing) -> Column:
    score = as_column(score)
    return (
        when(score.isNull() | isnan(score), missing)
        .when(score > HIGH_RISK_THRESHOLD, high)
        .when(score > MODERATE_RISK_THRESHOLD, moderate)
        .otherwise(low)
    )
