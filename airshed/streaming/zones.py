"""Streaming jobs that incrementally update zone-level metrics as readings arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lag, struct, trunc, try_divide

from airshed.functions.risk import risk_score
from airshed.functions.times import hour_start
from airshed.operators.ordered import ENTIRE_GROUP
from airshed.operators.readings import filter_valid_pm25, with_hour
from airshed.operators.zones import (
    pooled_count,
    aggregate_ward_totals,
    with_advice,
    with_risk,
    filter_zoned_wards,
)
from airshed.runtime import checkpoint, resolve_output_dir
from airshed.sources.merged import MergedTable
from airshed.sources.tables import read_table, stream_table
from airshed.sources.versions import VersionedTable
from airshed.streaming.feed import StreamingJob

_ZONE_RISK_SCHEMA = (
    "zone_name string, n_readings bigint, avg_pm25 double, avg_wind double, risk_score double, level string, "
    "n_pm25 bigint, total_pm25 double, n_wind bigint, total_wind double"
)
_ZONE_HOURS_SCHEMA = (
    "zone_name string, hour_start timestamp_ntz, avg_pm25 double, level string, previous_level string, "
    "hour bigint, n_readings bigint, total double, month date"
)
# First hour of the year 9999. Each zone has an empty sentinel row there whose previous_level is its latest level.
_MAX_EPOCH_HOUR = 70_380_768
_WINDOWS_SCHEMA = (
    "zone_name string, window_start timestamp_ntz, window_end timestamp_ntz, "
    "n_readings bigint, avg_pm25 double, max_pm25 double, risk_score double, total double, month date"
)


def stream_zone_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each zone's all-time risk score in ``<out_dir>/live_zone_risk``."""
    return build_zone_risk_job(*_resolve_job_io(spark, data_dir, out_dir)).catch_up()


def build_zone_risk_job(
    measurements: DataFrame, wards: DataFrame, out_dir: str
) -> StreamingJob:
    """Build a job for running means per zone. Each batch commits a full snapshot of per-zone counts and totals."""
    table = VersionedTable(
        measurements.sparkSession, f"{out_dir}/live_zone_risk", _ZONE_RISK_SCHEMA
    )
    sum_exprs = {"n_readings": F.sum("n_rows")}
    mean_exprs = {}
    for name, pollutant in (("pm25", "pm25"), ("wind", "wind_speed")):
        sum_exprs[f"n_{name}"] = pooled_count(f"pollutant = '{pollutant}'")
        sum_exprs[f"total_{name}"] = F.expr(
            f"sum(IF(pollutant = '{pollutant}', total, NULL))"
        )
        mean_exprs[f"avg_{name}"] = try_divide(f"total_{name}", f"n_{name}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_zone = aggregate_ward_totals(batch_df, wards, "pollutant").groupBy(
            "zone_name"
        )
        totals_df = by_zone.agg(*(expr.alias(name) for name, expr in sum_exprs.items()))
        if batch_id:
            by_zone = totals_df.union(
                table.read([batch_id - 1]).select(*totals_df.columns)
            ).groupBy("zone_name")
            totals_df = by_zone.agg(*(F.sum(name).alias(name) for name in sum_exprs))
        table.commit(with_advice(totals_df.withColumns(mean_exprs)), batch_id)

    return StreamingJob(
        measurements,
        table,
        process_batch,
        lambda: table.latest().drop(*list(sum_exprs)[1:]),
    )


def stream_zone_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each zone's sliding 24-hour PM2.5 means in ``<out_dir>/zone_windows``."""
    return build_zone_windows_job(*_resolve_job_io(spark, data_dir, out_dir)).catch_up()


def build_zone_windows_job(
    measurements: DataFrame, wards: DataFrame, out_dir: str, hours: int = 24
) -> StreamingJob:
    """Build a job for the count, mean, maximum and risk score over windows of length ``hours`` that slide hourly.

    Each batch is pre-aggregated by hour before it is exploded into windows, to avoid copying every reading 24 times.
    """
    merge_keys = ("zone_name", "window_start")
    table = MergedTable(
        measurements.sparkSession,
        f"{out_dir}/zone_windows",
        _WINDOWS_SCHEMA,
        "month",
        merge_keys,
    )
    agg_exprs = [
        F.sum("n_readings").alias("n_readings"),
        F.sum("total").alias("total"),
        F.max("max_pm25").alias("max_pm25"),
    ]

    def merge_aggregates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            existing_df.select(*updates_df.columns)
            .unionByName(updates_df)
            .groupBy("zone_name", "window_start", "window_end", "month")
            .agg(*agg_exprs, F.expr("sum(total) / sum(n_readings) AS avg_pm25"))
            .withColumn("risk_score", risk_score("avg_pm25"))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = (
            _aggregate_zone_hours(batch_df, wards)
            .selectExpr("*", f"explode(sequence(hour - {hours - 1}, hour)) AS first")
            .withColumns(
                {
                    "window_start": hour_start("first"),
                    "window_end": hour_start(col("first") + hours),
                }
            )
            .selectExpr("*", "trunc(date(window_start), 'month') AS month")
        )
        table.merge(updates_df.drop("hour", "first"), merge_aggregates, batch_id)

    return StreamingJob(
        measurements,
        table,
        process_batch,
        lambda: table.current().drop("total", "month"),
    )


def stream_risk_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally record the hours in which a zone's risk level changed in ``<out_dir>/risk_alerts``."""
    return build_risk_alerts_job(*_resolve_job_io(spark, data_dir, out_dir)).catch_up()


def build_risk_alerts_job(
    measurements: DataFrame, wards: DataFrame, out_dir: str
) -> StreamingJob:
    """Build a job that stores every zone-hour with its previous level and exposes the rows where the level changed.

    Each batch recomputes a zone from its earliest affected hour, so late data can add, update or retract an alert.
    The first stored row in that range carries the preceding level, however old, so no earlier history is needed.
    """
    alert_filter = "n_readings > 0 AND level IS DISTINCT FROM previous_level"
    merge_keys = ["zone_name", "hour"]
    table = MergedTable(
        measurements.sparkSession,
        f"{out_dir}/risk_alerts",
        _ZONE_HOURS_SCHEMA,
        "month",
        merge_keys,
        alert_filter,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = checkpoint(_aggregate_zone_hours(batch_df, wards).drop("max_pm25"))
        earliest_df = updates_df.groupBy("zone_name").agg(
            F.min("hour").alias("earliest")
        )
        if months := table.partition_names(batch_id):
            (first_month,) = updates_df.select(
                trunc(hour_start(F.min("hour")).cast("date"), "month")
            ).first()
            months = {
                month
                for month in months
                if first_month and month >= first_month.isoformat()
            }
        existing_df = (
            table.before(batch_id, months)
            .join(earliest_df, "zone_name")
            .filter("hour >= earliest")
        )
        sentinels_df = earliest_df.selectExpr(
            "zone_name",
            f"{_MAX_EPOCH_HOUR}L AS hour",
            "0L AS n_readings",
            "0D AS total",
        )
        table.upsert(
            _compute_updated_hours(existing_df, updates_df.unionByName(sentinels_df)),
            batch_id,
        )

    return StreamingJob(
        measurements,
        table,
        process_batch,
        lambda: table.current().drop("hour", "n_readings", "total", "month"),
    )


def _aggregate_zone_hours(measurements: DataFrame, wards: DataFrame) -> DataFrame:
    totals_df = aggregate_ward_totals(
        with_hour(filter_valid_pm25(measurements, "measured_at")),
        filter_zoned_wards(wards),
        "hour",
    )
    return totals_df.groupBy("zone_name", "hour").agg(
        pooled_count().alias("n_readings"),
        F.sum("total").alias("total"),
        F.max("high").alias("max_pm25"),
    )


def _compute_updated_hours(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the zone-hours whose reading count or previous level changed.

    ``existing_df`` must start at each zone's earliest updated hour.
    """
    old_df = existing_df.select(
        *updates_df.columns, struct("n_readings", "previous_level").alias("old")
    )
    by_zone_hour = old_df.unionByName(updates_df, allowMissingColumns=True).groupBy(
        "zone_name", "hour"
    )
    totals_df = by_zone_hour.agg(
        *(F.sum(name).alias(name) for name in ("n_readings", "total")),
        F.max("old").alias("old"),
    )
    zone_window = Window.partitionBy("zone_name").orderBy("hour")
    first_old = first("old", ignorenulls=True).over(
        ENTIRE_GROUP.window(["zone_name"], "hour")
    )
    return (
        with_risk(totals_df.withColumn("avg_pm25", try_divide("total", "n_readings")))
        .withColumn(
            "previous_level",
            coalesce(lag("level").over(zone_window), first_old["previous_level"]),
        )
        .filter("struct(n_readings, previous_level) IS DISTINCT FROM old")
        .withColumn("hour_start", hour_start("hour"))
        .selectExpr("*", "trunc(date(hour_start), 'month') AS month")
    )


def _resolve_job_io(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[DataFrame, DataFrame, str]:
    wards = read_table(spark, data_dir, "wards")
    return (
        stream_table(spark, data_dir, "measurements"),
        wards,
        resolve_output_dir(spark, out_dir),
    )
