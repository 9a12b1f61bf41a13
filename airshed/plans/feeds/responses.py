"""Response audits: dropped readings, rejection reasons and data freshness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnull, when

from airshed.domain import PARAMETERS
from airshed.functions.geometry import in_bbox
from airshed.functions.times import seconds_between
from airshed.operators.payloads import (
    join_locations,
    deduplicate_locations,
    flatten_readings,
    find_malformed_bodies,
    parse_listings,
    parse_responses,
    resolve_sensors,
)
from airshed.operators.quantiles import compute_exact_quantiles, compute_value_counts
from airshed.operators.readings import filter_not_null
from airshed.plans.ingest.measurements import parse_polls
from airshed.runtime import checkpoint, broadcast_if_small
from airshed.sources.tables import PAYLOAD_TABLES, read_table, read_tables


def reading_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fetched reading with its ingestion outcome: kept, or the reason it is dropped."""
    return classify_reading_outcomes(
        *parse_polls(*read_tables(spark, data_dir, *PAYLOAD_TABLES))
    )


def classify_reading_outcomes(listings: DataFrame, responses: DataFrame) -> DataFrame:
    """Label each reading with an ``outcome``: the first ingestion check it fails, or ``kept``."""
    rejected_polls = (
        find_malformed_bodies(listings, responses)
        .selectExpr("poll_id", "true AS rejected")
        .distinct()
    )
    flagged = responses.join(broadcast_if_small(rejected_polls), "poll_id", "left")
    readings = resolve_sensors(
        flatten_readings(
            join_locations(flagged, deduplicate_locations(listings), "left")
        )
    )
    outcome = (
        when(col("rejected"), "poll_rejected")
        .when(isnull("loc_pos"), "unlisted_location")
        .when(~in_bbox("lon", "lat"), "outside_box")
        .when(~col("sensor_known"), "unknown_sensor")
        .when(col("pollutant").isin(*PARAMETERS), "kept")
        .otherwise("other_parameter")
    )
    lineage_cols = ["response_id", "pos", "poll_id", "location_id", "sensor_id"]
    return readings.select(
        *lineage_cols, "value", "measured_at", outcome.alias("outcome")
    )


def poll_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each poll's listing with its responses to surface failures that ingestion silently skips."""
    listings, responses = read_tables(spark, data_dir, *PAYLOAD_TABLES)
    return reconcile_polls(parse_listings(listings), parse_responses(responses))


def reconcile_polls(listings: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the listing state and the location and response counts for each poll in either input.

    A location is unanswered if it is listed but has no successful response, and unlisted if it has a response
    but no listing entry. The inputs are unioned and aggregated instead of joined, so each is scanned once.
    """
    listed = listings.selectExpr(
        "poll_id",
        "state AS listing_state",
        "explode_outer(entries.location_id) location_id",
    )
    locations = (
        listed.unionByName(
            responses.select("poll_id", "location_id", "state"),
            allowMissingColumns=True,
        )
        .groupBy("poll_id", "location_id")
        .agg(
            F.max("listing_state").alias("listing_state"),
            count("state").alias("n_responses"),
            *(
                expr(f"count_if(state = '{state}') AS n_{state}")
                for state in ("ok", "error", "malformed")
            ),
        )
        .selectExpr(
            "*", "listing_state IS NOT NULL AND location_id IS NOT NULL AS is_listed"
        )
    )
    polls = locations.groupBy("poll_id").agg(
        expr("coalesce(max(listing_state), 'missing') AS listing_state"),
        expr("count_if(is_listed) AS n_listed"),
        expr("sum(n_responses) AS n_responses"),
        expr("sum(n_error) AS n_errors"),
        expr("sum(n_malformed) AS n_malformed"),
        expr("count_if(is_listed AND n_ok = 0) AS n_unanswered"),
        expr("count_if(NOT is_listed AND n_responses > 0) AS n_unlisted"),
    )
    return polls.selectExpr(
        "*", "listing_state = 'malformed' OR n_malformed > 0 AS rejected"
    )


def feed_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of readings at fetch time and the number of distinct readings for each location."""
    return compute_reading_ages(
        parse_responses(read_table(spark, data_dir, "latest_payloads"))
    )


def compute_reading_ages(responses: DataFrame) -> DataFrame:
    """Compute fetched and distinct reading counts, and median and maximum age at fetch time, per location.

    Readings without a sensor id or timestamp are excluded. Ages are negative if the sensor's clock runs ahead.
    """
    readings = filter_not_null(flatten_readings(responses), "sensor_id", "measured_at")
    age = seconds_between("measured_at", "fetched_at").alias("age")
    readings = checkpoint(
        readings.select("location_id", "sensor_id", "measured_at", age)
    )
    location_stats = readings.groupBy("location_id").agg(
        count("*").alias("n_fetched"),
        count_distinct("sensor_id", "measured_at").alias("n_distinct"),
        F.max("age").alias("max_age_s"),
        F.max("measured_at").alias("newest_at"),
    )
    age_counts = compute_value_counts(readings, ["location_id"], "age")
    return location_stats.join(
        compute_exact_quantiles(
            age_counts, ["location_id"], "age", {"median_age_s": 0.5}
        ),
        "location_id",
    ).select(
        "location_id",
        "n_fetched",
        "n_distinct",
        "median_age_s",
        "max_age_s",
        "newest_at",
    )
