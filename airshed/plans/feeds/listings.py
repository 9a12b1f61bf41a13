"""Location and sensor metadata derived from the listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from airshed.functions.geometry import in_bbox
from airshed.operators.ordered import (
    FOLLOWING,
    RunningAggregate,
    with_running_aggregates,
    find_runs,
)
from airshed.operators.payloads import (
    deduplicate_locations,
    deduplicate_sensors,
    flatten_locations,
    parse_listings,
)
from airshed.runtime import checkpoint, resolve_output_dir
from airshed.sources.tables import read_table
from airshed.sources.versions import publish


def listed_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listing entry with its sensor count and whether it is inside the city bounding box."""
    entries = flatten_locations(_read_listings(spark, data_dir))
    return entries.select(
        *(
            "poll_id",
            "loc_pos",
            "fetched_at",
            "location_id",
            "station_name",
            "lon",
            "lat",
        ),
        expr("coalesce(array_size(sensors), 0) AS n_sensors"),
        in_bbox("lon", "lat").alias("in_box"),
    )


def sensor_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per location and sensor, with its latest parameter and unit and first and last seen times."""
    sensors = deduplicate_sensors(
        deduplicate_locations(_read_listings(spark, data_dir))
    )
    return (
        sensors.groupBy("location_id", "sensor_id")
        .agg(
            F.max(struct("fetched_at", "poll_id", "pollutant", "unit")).alias("newest"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            count("*").alias("n_polls"),
        )
        .select(
            "location_id",
            "sensor_id",
            "newest.pollutant",
            "newest.unit",
            "first_seen",
            "last_seen",
            "n_polls",
        )
    )


def location_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each location's name and position change history to ``<out_dir>/location_versions``."""
    versions = build_location_versions(_read_listings(spark, data_dir))
    return publish(versions, f"{resolve_output_dir(spark, out_dir)}/location_versions")


def build_location_versions(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per location and run of polls with the same name and position.

    A version is valid from its first poll until the next version begins. Polls that omit the location do
    not close the version, and reverting to earlier values starts a new one.
    """
    observations = deduplicate_locations(listings).select(
        "location_id",
        struct("fetched_at", "poll_id").alias("poll"),
        struct("station_name", "lon", "lat").alias("details"),
    )
    versions = checkpoint(
        find_runs(checkpoint(observations), ["location_id"], "poll", "details")
    )
    aggregates = {
        "version_no": RunningAggregate(F.sum, lit(1)),
        "valid_to": RunningAggregate(F.min, "first.fetched_at", FOLLOWING),
    }
    return with_running_aggregates(
        versions, ["location_id"], "first", aggregates
    ).selectExpr(
        "location_id",
        "int(version_no) AS version_no",
        "details.*",
        "n_rows AS n_polls",
        "first.fetched_at AS valid_from",
        "valid_to",
    )


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_listings(read_table(spark, data_dir, "location_payloads"))
