"""Incremental ingestion of polled readings into the measurement history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airshed.operators.payloads import (
    find_malformed_bodies,
    extract_measurements,
    parse_listings,
    parse_responses,
)
from airshed.operators.readings import with_position
from airshed.runtime import checkpoint, broadcast_if_small, resolve_output_dir
from airshed.sources.inbox import PendingPayloads
from airshed.sources.logs import AppendLog, measurement_log
from airshed.sources.tables import PAYLOAD_TABLES, read_tables, resolve_table_path
from airshed.sources.versions import VersionedTable


def ingest_measurements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse landed listings and responses into measurements and append them to the history.

    The history table, ``<out_dir>/measurements``, is created on first use and seeded with ``measurements`` from
    ``data_dir``, if present. A poll with a malformed body is rejected entirely and recorded with the
    reason in ``<out_dir>/rejected_polls``. Returns all rows that polls have added to the history.
    """
    return read_appended_rows(
        append_polls(spark, data_dir, resolve_output_dir(spark, out_dir))
    )


def append_polls(spark: SparkSession, data_dir: str, out_dir: str) -> AppendLog:
    """Atomically append the readings from responses that have not been ingested yet.

    The history itself tracks the ingested responses, so reruns are idempotent, an interrupted run leaves no
    partial writes, and a late-arriving response is picked up by the next run. If a late response is malformed,
    the rows this job previously ingested from its poll are rolled back, so the result does not depend on how
    payloads are batched across runs. Polls with no new payloads are not parsed again.
    """
    log = measurement_log(spark, out_dir)
    log.adopt(resolve_table_path(spark, data_dir, "measurements"))
    version = log.next_version()
    pending = PendingPayloads(
        f"{out_dir}/seen_payloads", *read_tables(spark, data_dir, *PAYLOAD_TABLES)
    )
    if not pending.has_news:
        return log

    listings, responses = parse_polls(*pending.payloads)
    rejected_polls = _quarantine_malformed(
        find_malformed_bodies(listings, responses), f"{out_dir}/rejected_polls"
    ).select("poll_id")
    if version:
        _roll_back_responses(
            log,
            checkpoint(
                responses.join(rejected_polls, "poll_id", "left_semi").select(
                    "response_id"
                )
            ),
        )
    new_measurements = extract_measurements(
        listings.join(rejected_polls, "poll_id", "left_anti"), log.unseen(responses)
    )
    log.append(new_measurements.withColumn("whole_poll", lit(True)), version)
    pending.tick_off()
    return log


def parse_polls(
    location_payloads: DataFrame, latest_payloads: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Parse the listings and responses, and checkpoint both because parsing is the expensive step."""
    return checkpoint(parse_listings(location_payloads)), checkpoint(
        parse_responses(latest_payloads)
    )


def read_appended_rows(log: AppendLog) -> DataFrame:
    """Return the rows appended to a history, with their lineage columns and position as ``lon, lat``."""
    reading_cols = [
        "station_name",
        "pollutant",
        "value",
        "unit",
        "measured_at",
        "lon",
        "lat",
    ]
    return with_position(log.read()).select(
        "response_id", "pos", "poll_id", "id", *reading_cols
    )


def _roll_back_responses(log: AppendLog, responses: DataFrame) -> None:
    """Roll back the rows this job appended from ``responses``. Rows appended by the streaming job are kept."""
    rollback_rows = checkpoint(
        log.near(responses)
        .filter("whole_poll")
        .join(broadcast_if_small(responses), "response_id", "left_semi")
    )
    if not rollback_rows.isEmpty():
        log.withdrawn.commit(rollback_rows)


def _quarantine_malformed(malformed: DataFrame, path: str) -> DataFrame:
    """Append new malformed bodies to the quarantine table at ``path`` and return the full table."""
    table = VersionedTable(malformed.sparkSession, path, malformed.schema)
    table.commit(malformed.subtract(table.read()))
    return table.read()
