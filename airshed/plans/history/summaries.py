"""Materialized daily summaries that can be queried without scanning the history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    xxhash64,
)

from airshed.operators.readings import (
    READING_KEYS,
    filter_finite_readings,
    filter_not_null,
    with_day,
)
from airshed.operators.zones import aggregate_ward_totals, filter_zoned_wards
from airshed.plans.ingest.measurements import append_polls
from airshed.runtime import resolve_output_dir
from airshed.sources.merged import collect_partition_values
from airshed.sources.tables import read_table
from airshed.sources.versions import VersionedTable, publish

_SUMMARY_KEYS = ("zone_name", "day", "pollutant")
_SUMMARY_SCHEMA = (
    "zone_name string, day date, pollutant string, n_readings bigint, n_added bigint, "
    "avg_value double, min_value double, max_value double, total double"
)

# Each sketch has 2 ** _HLL_LG_CONFIG_K registers, takes at most 16 KB, and has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def update_daily_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest new polls and incrementally update the daily summary by zone, including late-arriving readings.

    Version 0 of ``<out_dir>/daily_summary`` summarises the history before any poll, and each later version records
    how many appends it covers. An update therefore reads only unprocessed appends, and since each response is
    ingested at most once, nothing is double-counted. Days with withdrawn readings are recomputed from version 0 and
    the remaining appended rows. ``n_added`` counts the readings added by polls.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    wards = read_table(spark, data_dir, "wards")
    log = append_polls(spark, data_dir, out_dir)
    summary = VersionedTable(spark, f"{out_dir}/daily_summary", _SUMMARY_SCHEMA)
    if not summary.versions():
        summary.commit(
            _merge_partial_totals(
                _aggregate_daily_totals(log.adopted(), wards, added=False)
            ),
            version=0,
        )

    version = summary.next_version()
    progress = log.progress()
    appends, withdrawals = log.changes(
        summary.notes(version - 1) if version > 1 else {}, progress
    )
    if appends or withdrawals:

        def union_totals(base_version: int, readings: DataFrame) -> DataFrame:
            return (
                summary.read([base_version])
                .drop("avg_value")
                .unionByName(_aggregate_daily_totals(readings, wards, added=True))
            )

        totals = union_totals(version - 1, log.read(appends))
        if withdrawals:
            affected_days = collect_partition_values(
                with_day(
                    filter_not_null(log.withdrawn.read(withdrawals), "measured_at")
                ),
                "day",
            )
            needs_recompute = col("day").cast("string").isin(list(affected_days))
            totals = totals.filter(~needs_recompute).unionByName(
                union_totals(0, log.read()).filter(needs_recompute)
            )
        summary.commit(_merge_partial_totals(totals), version, notes=progress)
    return summary.latest().drop("total")


def approx_network_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate active stations and distinct readings per day, per month and overall.

    Stores one row of sketches per day in ``<out_dir>/daily_sketches`` and derives all estimates from that table.
    """
    sketches = build_daily_sketches(read_table(spark, data_dir, "measurements"))
    return rollup_period_counts(
        publish(sketches, f"{resolve_output_dir(spark, out_dir)}/daily_sketches")
    )


def build_daily_sketches(measurements: DataFrame) -> DataFrame:
    """Compute the exact ``n_rows`` and HyperLogLog sketches of ``stations`` and ``readings`` for each ``day``."""
    by_day = with_day(filter_not_null(measurements, *READING_KEYS)).groupBy("day")
    # Hash the names first, because sketches ignore empty strings.
    return by_day.agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64("station_name"), _HLL_LG_CONFIG_K).alias("stations"),
        hll_sketch_agg(xxhash64(*READING_KEYS), _HLL_LG_CONFIG_K).alias("readings"),
    )


def rollup_period_counts(sketches: DataFrame) -> DataFrame:
    """Roll up the output of ``build_daily_sketches`` into daily, monthly and overall counts."""
    periods_sql = "stack(3, 'day', day, 'month', trunc(day, 'month'), 'all', date(NULL)) AS (period, period_start)"
    return (
        sketches.selectExpr("*", periods_sql)
        .groupBy("period", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            _estimate_cardinality(hll_union_agg("stations")).alias("n_stations"),
            _estimate_cardinality(hll_union_agg("readings")).alias("n_readings"),
        )
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count after a self-union, since an unmerged sketch's estimate depends on input order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _aggregate_daily_totals(
    measurements: DataFrame, wards: DataFrame, added: bool
) -> DataFrame:
    readings = with_day(
        filter_finite_readings(measurements, "pollutant", "measured_at")
    )
    return aggregate_ward_totals(
        readings, filter_zoned_wards(wards), "day", "pollutant"
    ).selectExpr(
        *_SUMMARY_KEYS,
        "n_values AS n_readings",
        "n_values AS n_added" if added else "0L AS n_added",
        "total",
        "low AS min_value",
        "high AS max_value",
    )


def _merge_partial_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_SUMMARY_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("n_readings", "n_added", "total")),
        expr("sum(total) / sum(n_readings) AS avg_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
