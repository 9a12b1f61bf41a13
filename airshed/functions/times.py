"""Expressions for ``timestamp_ntz`` values in UTC. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, regexp_extract, unix_date

from airshed.functions.values import ColumnOrName, as_column

# Matches an ISO 8601 date-time and captures the part before the UTC offset.
_ISO_DATE_TIME = (
    r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def parse_utc(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 date-time as ``timestamp_ntz``, ignoring any offset. Invalid input gives null."""
    return regexp_extract(text, _ISO_DATE_TIME, 1).try_cast("timestamp_ntz")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return as_column(timestamp).cast("date")


def epoch_hour(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch, rounding down."""
    return unix_date(utc_date(timestamp)).cast("long") * 24 + F.hour(timestamp)


def hour_start(hour: ColumnOrName) -> Column:
    """Convert an ``epoch_hour`` value to the timestamp at the start of that hour."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + as_column(hour) * expr(
        "INTERVAL 1 HOUR"
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(20, 6)").cast("double")
