"""Ingestion of listings into the station log and the station registry."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, greatest, lit, struct

from airshed.operators.numbering import top_n_per_group
from airshed.operators.payloads import (
    flatten_locations,
    limit_locations,
    parse_listings,
)
from airshed.operators.readings import filter_bbox, filter_not_null
from airshed.runtime import checkpoint, resolve_output_dir
from airshed.sources.inbox import PendingPayloads
from airshed.sources.logs import station_log
from airshed.sources.tables import read_table, resolve_table_path
from airshed.sources.versions import VersionedTable

logger = logging.getLogger(__name__)

_SUCCEEDED_SQL = "http_status <=> 200 AND state != 'malformed'"
_REGISTRY_SCHEMA = (
    "station_name string, lat double, lon double, action string, "
    "listed struct<fetched_at: timestamp_ntz, poll_id: bigint, loc_pos: int>"
)


def ingest_station_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 5
) -> DataFrame:
    """Append the name and position of up to ``n`` listed locations per poll to the station log.

    The log, ``<out_dir>/stations``, is seeded with ``stations`` from ``data_dir``. Each poll is appended at most
    once. Failed listings are written to ``<out_dir>/failed_listings`` with their status. Returns all rows that
    polls have added to the log.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    log = station_log(spark, out_dir)
    log.adopt(resolve_table_path(spark, data_dir, "stations"))
    version = log.next_version()
    pending = PendingPayloads(
        f"{out_dir}/sampled_listings", read_table(spark, data_dir, "location_payloads")
    )
    if pending.has_news:
        listings = checkpoint(parse_listings(*pending.payloads))
        _report_failures(
            listings.filter(f"NOT ({_SUCCEEDED_SQL})").drop("entries"),
            f"{out_dir}/failed_listings",
        )
        log.append(sample_stations(log.unseen(listings), n), version)
        pending.tick_off()
    return log.read().select("poll_id", "loc_pos", "id", "station_name", "lat", "lon")


def sample_stations(listings: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` entries in the city bounding box with the lowest location ids per successful listing."""
    return limit_locations(
        filter_bbox(flatten_locations(listings.filter(_SUCCEEDED_SQL))).drop("sensors"),
        n,
    )


def upsert_station_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the listings into a registry that stores the current position for each station name.

    The registry, ``<out_dir>/station_registry``, is seeded with the latest row per name in ``stations``.
    ``action`` is this run's effect on each station: ``inserted``, ``moved``, ``unchanged``, or ``unlisted`` if it
    has never appeared in a listing. Only new listings are parsed.
    """
    registry = VersionedTable(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/station_registry",
        _REGISTRY_SCHEMA,
    )
    if not registry.versions():
        stations = filter_not_null(
            read_table(spark, data_dir, "stations"), "station_name"
        )
        latest_stations = top_n_per_group(stations, ["station_name"], [desc("id")])
        registry.commit(
            latest_stations.withColumn("action", lit("unlisted")).to(registry.schema),
            version=0,
        )
    version = registry.next_version()
    pending = PendingPayloads(
        f"{registry.path}_listings", read_table(spark, data_dir, "location_payloads")
    )
    if not pending.has_news:
        action = expr("IF(listed IS NULL, 'unlisted', 'unchanged')")
        return registry.read([version - 1]).withColumn("action", action).drop("listed")
    registry.commit(
        upsert_listings(
            registry.read([version - 1]), parse_listings(*pending.payloads)
        ),
        version,
    )
    pending.tick_off()
    return registry.read([version]).drop("listed")


def upsert_listings(registry: DataFrame, listings: DataFrame) -> DataFrame:
    """Upsert each station's position from its latest listing entry inside the city bounding box.

    ``listed`` tracks the source entry of each position, so a late-arriving older listing cannot overwrite it.
    """
    entries = filter_bbox(filter_not_null(flatten_locations(listings), "station_name"))
    latest_entry = F.max(
        struct(struct("fetched_at", "poll_id", "loc_pos").alias("listed"), "lat", "lon")
    )
    stored = registry.select(
        "station_name", struct("listed", "lat", "lon").alias("stored")
    )
    action_sql = """
        CASE WHEN stored IS NULL THEN 'inserted'
             WHEN winner.listed IS NULL THEN 'unlisted'
             WHEN stored.lat = winner.lat AND stored.lon = winner.lon THEN 'unchanged'
             ELSE 'moved' END AS action"""
    return (
        stored.join(
            entries.groupBy("station_name").agg(latest_entry.alias("offer")),
            "station_name",
            "full",
        )
        .withColumn("winner", greatest("stored", "offer"))
        .selectExpr(
            "station_name", "winner.lat", "winner.lon", action_sql, "winner.listed"
        )
    )


def _report_failures(failed_listings: DataFrame, path: str) -> None:
    table = VersionedTable(failed_listings.sparkSession, path, failed_listings.schema)
    table.commit(table.latest().unionByName(failed_listings).distinct())
    if n_failed := failed_listings.count():
        logger.warning("%d listings failed; see %s.", n_failed, path)
