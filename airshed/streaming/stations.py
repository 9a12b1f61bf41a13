"""Streaming jobs that incrementally update per-station tables as readings arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    floor,
    lit,
    max_by,
    pmod,
    struct,
    try_divide,
)

from airshed.operators.readings import (
    OBSERVATION_KEYS,
    READING_KEYS,
    SERIES_KEYS,
    filter_parameters,
    filter_finite_readings,
    filter_not_null,
    with_day,
    with_hour,
    with_position,
)
from airshed.runtime import checkpoint, resolve_output_dir, reduce_by_key_range
from airshed.sources.merged import MergedTable
from airshed.sources.tables import stream_table
from airshed.streaming.feed import StreamingJob

_SESSIONS_SCHEMA = "station_name string, first_at timestamp_ntz, last_at timestamp_ntz, n_readings bigint, month date"
_STATION_BUCKETS = 4


def stream_distinct_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate readings that polling delivers repeatedly and write them to ``<out_dir>/distinct_readings``."""
    return build_distinct_readings_job(
        *_resolve_job_io(spark, data_dir, out_dir)
    ).catch_up()


def build_distinct_readings_job(
    measurements_df: DataFrame, out_dir: str
) -> StreamingJob:
    """Build a job that appends readings not yet in the table. A revised value or unit counts as a new row.

    The table itself is the deduplication state, so duplicates are detected no matter how late they arrive.
    """
    readings_df = with_day(
        filter_not_null(measurements_df, *READING_KEYS).select(
            *READING_KEYS, "value", "unit"
        )
    )
    table = MergedTable(
        measurements_df.sparkSession, f"{out_dir}/distinct_readings", readings_df.schema
    )

    def select_distinct_unseen(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*table.schema.names)
            .agg(bool_or("seen").alias("seen"))
            .filter("NOT seen")
            .drop("seen")
        )

    def find_new_readings(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        combined_df = incoming_df.withColumn("seen", lit(False)).unionByName(
            existing_df.withColumn("seen", lit(True))
        )
        return reduce_by_key_range(
            combined_df, ["day", *READING_KEYS], select_distinct_unseen
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df, find_new_readings, batch_id, gather=False)

    return StreamingJob(
        readings_df, table, process_batch, lambda: table.current().drop("day")
    )


def stream_latest_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest reading per station and parameter in ``<out_dir>/latest_readings``."""
    return build_latest_readings_job(
        *_resolve_job_io(spark, data_dir, out_dir)
    ).catch_up()


def build_latest_readings_job(measurements_df: DataFrame, out_dir: str) -> StreamingJob:
    """Build a job that upserts the series in each batch. A late-arriving reading never overwrites a newer one.

    Spark's state store holds the latest reading per series, so a batch does not need to read the table.
    """
    bucket = pmod(F.hash("station_name"), lit(_STATION_BUCKETS))
    latest_df = _get_latest_readings(
        with_position(filter_finite_readings(measurements_df, *READING_KEYS))
    ).withColumn("bucket", bucket)
    table = MergedTable(
        measurements_df.sparkSession,
        f"{out_dir}/latest_readings",
        latest_df.schema,
        "bucket",
        SERIES_KEYS,
    )
    return StreamingJob(
        latest_df,
        table,
        table.upsert,
        lambda: table.current().drop("bucket"),
        output_mode="update",
    )


def stream_humidity_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pair PM2.5 and humidity readings, which arrive independently, in ``<out_dir>/humidity_moments``."""
    return build_humidity_pairs_job(
        *_resolve_job_io(spark, data_dir, out_dir)
    ).catch_up()


def build_humidity_pairs_job(measurements_df: DataFrame, out_dir: str) -> StreamingJob:
    """Build a job that upserts the count, sum and mean of both parameters per station and timestamp.

    Only rows with both parameters are visible. An unmatched reading stays in the table until its match
    arrives, across any number of batches and restarts.
    """
    parameters = ("humidity", "pm25")
    partial_aggs_df = with_day(
        filter_parameters(
            filter_finite_readings(measurements_df, *OBSERVATION_KEYS), parameters
        )
    ).selectExpr(
        *OBSERVATION_KEYS,
        *(f"bigint(pollutant = '{name}') AS n_{name}" for name in parameters),
        *(
            f"IF(pollutant = '{name}', value, 0D) AS total_{name}"
            for name in parameters
        ),
        "day",
    )
    mean_cols = {name: try_divide(f"total_{name}", f"n_{name}") for name in parameters}
    schema = partial_aggs_df.withColumns(mean_cols).schema
    is_paired_sql = "n_humidity > 0 AND n_pm25 > 0"
    table = MergedTable(
        measurements_df.sparkSession,
        f"{out_dir}/humidity_moments",
        schema,
        "day",
        OBSERVATION_KEYS,
        is_paired_sql,
    )
    sum_cols = [
        F.sum(f"{prefix}_{name}").alias(f"{prefix}_{name}")
        for prefix in ("n", "total")
        for name in parameters
    ]

    def aggregate_by_observation(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*OBSERVATION_KEYS, "day").agg(*sum_cols).withColumns(mean_cols)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            aggregate_by_observation(batch_df),
            lambda existing_df, updates_df: aggregate_by_observation(
                existing_df.unionByName(updates_df)
            ),
            batch_id,
        )

    return StreamingJob(
        partial_aggs_df,
        table,
        process_batch,
        lambda: table.current().select(
            *OBSERVATION_KEYS, *parameters, "n_humidity", "n_pm25"
        ),
    )


def stream_station_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each station's periods of continuous reporting, in ``<out_dir>/station_sessions``."""
    return build_station_sessions_job(
        *_resolve_job_io(spark, data_dir, out_dir)
    ).catch_up()


def build_station_sessions_job(
    measurements_df: DataFrame, out_dir: str, max_gap_hours: int = 3
) -> StreamingJob:
    """Build a job that merges each batch into the stored sessions. A late reading can merge two sessions into one.

    All readings in a time slot of ``max_gap_hours`` share a session, so each batch is pre-aggregated to one interval
    per slot. This leaves a few intervals per station per day, regardless of reporting frequency. Sessions are
    partitioned by end month, and months too early for the batch to affect are pruned. A session that merges into an
    earlier one or extends into the next month leaves a tombstone: a hidden row with ``n_readings = 0``.
    """
    keys = ["station_name", "first_at", "month"]
    path = f"{out_dir}/station_sessions"
    table = MergedTable(
        measurements_df.sparkSession,
        path,
        _SESSIONS_SCHEMA,
        "month",
        keys,
        visible="n_readings > 0",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        grouped_by_slot = with_hour(batch_df).groupBy(
            "station_name", floor(col("hour") / max_gap_hours).alias("slot")
        )
        intervals_df = grouped_by_slot.agg(
            F.min("measured_at").alias("first_at"),
            F.max("measured_at").alias("last_at"),
            count("*").alias("n_readings"),
        ).drop("slot")
        if months := table.partition_names(batch_id):
            intervals_df = checkpoint(intervals_df)
            (start_month,) = intervals_df.selectExpr(
                f"trunc(date(min(first_at) - INTERVAL {max_gap_hours} HOURS), 'month')"
            ).first()
            months = {
                month
                for month in months
                if start_month and month >= start_month.isoformat()
            }
        existing_df = (
            table.before(batch_id, months)
            .filter(table.visible)
            .join(intervals_df, "station_name", "left_semi")
        )
        sessions_df = merge_intervals(
            existing_df.drop("month").unionByName(intervals_df), max_gap_hours
        )
        sessions_df = sessions_df.selectExpr(
            "*", "trunc(date(last_at), 'month') AS month"
        )
        if months:
            tombstones_df = existing_df.join(sessions_df, keys, "left_anti").withColumn(
                "n_readings", lit(0)
            )
            sessions_df = sessions_df.subtract(existing_df).unionByName(tombstones_df)
        table.upsert(sessions_df, batch_id)

    return StreamingJob(
        filter_not_null(measurements_df, *OBSERVATION_KEYS).select(*OBSERVATION_KEYS),
        table,
        process_batch,
        lambda: table.current().drop("month"),
    )


def merge_intervals(intervals_df: DataFrame, max_gap_hours: int) -> DataFrame:
    """Merge each station's ``first_at, last_at, n_readings`` intervals that overlap or are at most ``max_gap_hours`` apart."""
    station_window = Window.partitionBy("station_name").orderBy("first_at")
    return (
        intervals_df.withColumn(
            "reached",
            F.max("last_at").over(
                station_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .selectExpr(
            "*", f"first_at > reached + INTERVAL {max_gap_hours} HOURS AS begins"
        )
        .withColumn("session", count_if("begins").over(station_window))
        .groupBy("station_name", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_readings").alias("n_readings"),
        )
        .drop("session")
    )


def _get_latest_readings(readings_df: DataFrame) -> DataFrame:
    latest_row = max_by(
        struct("id", "measured_at", "value", "unit", "lon", "lat"),
        struct("measured_at", "id"),
    )
    return (
        readings_df.groupBy(*SERIES_KEYS)
        .agg(latest_row.alias("row"))
        .select(*SERIES_KEYS, "row.*")
    )


def _resolve_job_io(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[DataFrame, str]:
    return stream_table(spark, data_dir, "measurements"), resolve_output_dir(
        spark, out_dir
    )
