"""Compaction and upsert jobs that keep only the latest revision of each reading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, greatest, max_by, struct

from airshed.operators.numbering import top_n_per_group
from airshed.operators.readings import (
    READING_KEYS,
    filter_not_null,
    with_day,
    with_position,
)
from airshed.plans.ingest.measurements import append_polls
from airshed.runtime import broadcast_if_small, resolve_output_dir, reduce_by_key_range
from airshed.sources.merged import MergedTable, collect_partition_values
from airshed.sources.tables import read_table
from airshed.sources.versions import VersionedTable, publish

_CONTENT_COLUMNS = ("value", "unit", "lon", "lat")
_KEY_INCOMPLETE_SQL = " OR ".join(f"{name} IS NULL" for name in READING_KEYS)
_ORIGIN_TYPE = "struct<poll_id: bigint, response_id: bigint, pos: int>"
_MERGED_SCHEMA = (
    "station_name string, pollutant string, measured_at timestamp_ntz, value double, unit string, "
    f"lon double, lat double, origin {_ORIGIN_TYPE}, action string, merge_no int, day date"
)


def compact_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the history without the duplicates caused by repeated polling.

    Writes a new version of ``<out_dir>/compacted``, partitioned by day, with an extra partition for rows
    with a null timestamp. The previous version stays readable during the write.
    """
    readings = with_day(
        get_latest_revisions(read_table(spark, data_dir, "measurements"))
    )
    return publish(
        readings, f"{resolve_output_dir(spark, out_dir)}/compacted", "day", gather=False
    ).drop("day")


def get_latest_revisions(measurements: DataFrame) -> DataFrame:
    """Return the latest record for each reading, with ``n_copies``, ``first_id`` and a ``revised`` flag.

    Deduplicates on station, parameter and timestamp. Rows with a null in any of these are never treated as
    duplicates. The result is range-partitioned by day.
    """
    records = with_day(
        with_position(measurements).select("id", *READING_KEYS, *_CONTENT_COLUMNS)
    )
    records = records.withColumn("alone", expr(f"IF({_KEY_INCOMPLETE_SQL}, id, NULL)"))
    dedup_keys = [*READING_KEYS, "alone"]
    agg_exprs = [
        F.max("id").alias("id"),
        max_by(struct(*_CONTENT_COLUMNS), "id").alias("last"),
        count("*").alias("n_copies"),
        F.min("id").alias("first_id"),
        expr(
            "NOT min(value) <=> max(value) OR count(value) NOT IN (0, count(*))"
        ).alias("revised"),
    ]
    readings = reduce_by_key_range(
        records,
        ["day", *dedup_keys],
        lambda df: df.groupBy(*dedup_keys, "day").agg(*agg_exprs),
    )
    return readings.select(
        "id", *READING_KEYS, "last.*", "n_copies", "first_id", "revised"
    )


def merge_measurements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly polled readings into a history that has one row per reading.

    The target table, ``<out_dir>/readings``, is seeded with the latest record of each stored measurement. Each merge
    ingests new polls and atomically rewrites only the day partitions with appended or withdrawn rows. Rows with an
    incomplete key are quarantined under ``<out_dir>/unkeyed``. Returns the full table, where ``action`` is this merge's
    effect on each row: ``inserted``, ``updated``, ``unchanged``, or ``kept`` if it was never polled.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    table = MergedTable(spark, f"{out_dir}/readings", _MERGED_SCHEMA)
    if not table.has(0):
        stored = read_table(spark, data_dir, "measurements")
        publish(stored.filter(_KEY_INCOMPLETE_SQL), f"{out_dir}/unkeyed/stored")
        table.replace(set(), _build_merged_snapshot(stored), version=0, gather=False)

    log = append_polls(spark, data_dir, out_dir)
    merge_no = table.next_version()
    progress = log.progress()
    appends, withdrawals = log.changes(table.notes(merge_no - 1), progress)
    if appends or withdrawals:
        polled = log.read(appends)
        withdrawn = log.withdrawn.read(withdrawals)
        unkeyed_table = VersionedTable(
            spark, f"{out_dir}/unkeyed/polled", polled.schema
        )
        unkeyed_table.commit(
            unkeyed_table.latest()
            .union(polled.filter(_KEY_INCOMPLETE_SQL))
            .subtract(withdrawn)
        )
        affected_days = collect_partition_values(
            with_day(filter_not_null(polled.union(withdrawn), *READING_KEYS)), "day"
        )
        target = table.before(merge_no, affected_days)
        if withdrawals:
            # Reset the withdrawn keys to the stored history, then replay their remaining polled rows.
            withdrawn_keys = broadcast_if_small(
                filter_not_null(withdrawn, *READING_KEYS)
                .select(*READING_KEYS)
                .distinct()
            )
            stored = _build_merged_snapshot(
                read_table(spark, data_dir, "measurements").join(
                    withdrawn_keys, list(READING_KEYS), "left_semi"
                )
            )
            target = target.join(
                withdrawn_keys, list(READING_KEYS), "left_anti"
            ).unionByName(stored)
            polled = polled.unionByName(
                log.read().join(withdrawn_keys, list(READING_KEYS), "left_semi")
            )
        source = with_position(filter_not_null(polled, *READING_KEYS)).withColumn(
            "origin", struct("poll_id", "response_id", "pos")
        )
        table.replace(
            affected_days,
            upsert_readings(target, source, merge_no),
            merge_no,
            progress,
            gather=False,
        )
    action_sql = f"CASE WHEN merge_no = {merge_no} THEN action WHEN origin IS NULL THEN 'kept' ELSE 'unchanged' END"
    return table.current().selectExpr(
        *READING_KEYS, *_CONTENT_COLUMNS, f"{action_sql} AS action"
    )


def upsert_readings(target: DataFrame, source: DataFrame, merge_no: int) -> DataFrame:
    """Upsert ``source`` into ``target``. For matching keys, take the values of the latest ``origin``, even if null.

    ``source`` may contain duplicate keys. The result is range-partitioned by day.
    """
    old, new = (
        df.select(
            *READING_KEYS,
            struct("origin", struct(*_CONTENT_COLUMNS).alias("content")).alias(name),
        )
        for name, df in (("old", target), ("new", source))
    )
    action_sql = """
        CASE WHEN old IS NULL THEN 'inserted'
             WHEN winner.origin IS NULL THEN 'kept'
             WHEN old.content = winner.content THEN 'unchanged'
             ELSE 'updated' END AS action"""
    unioned = with_day(old.unionByName(new, allowMissingColumns=True))
    agg_exprs = [F.max(name).alias(name) for name in ("old", "new")]
    merged = reduce_by_key_range(
        unioned,
        ["day", *READING_KEYS],
        lambda df: df.groupBy(*READING_KEYS, "day").agg(*agg_exprs),
    )
    merged = merged.withColumn("winner", greatest("old", "new"))
    return with_day(
        merged.selectExpr(
            *READING_KEYS,
            "winner.content.*",
            "winner.origin",
            action_sql,
            f"{merge_no} AS merge_no",
        )
    )


def _build_merged_snapshot(measurements: DataFrame) -> DataFrame:
    """Return the latest record for each reading in the merged table's schema, range-partitioned by day."""
    records = with_day(
        with_position(filter_not_null(measurements, *READING_KEYS)).select(
            "id", *READING_KEYS, *_CONTENT_COLUMNS
        )
    )
    latest = reduce_by_key_range(
        records,
        ["day", *READING_KEYS],
        lambda df: top_n_per_group(df, [*READING_KEYS, "day"], [desc("id")]),
    )
    return latest.drop("id").selectExpr(
        "*",
        f"CAST(NULL AS {_ORIGIN_TYPE}) AS origin",
        "'kept' AS action",
        "0 AS merge_no",
    )
