"""Station movement detection. A mobile station contributes readings to every ward it passes through."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, max_by, struct

from airshed.functions.geometry import haversine_km
from airshed.operators.ordered import (
    PRECEDING,
    RunningAggregate,
    with_running_aggregates,
)
from airshed.operators.readings import (
    OBSERVATION_KEYS,
    filter_bbox,
    filter_not_null,
    with_day,
    with_position,
)
from airshed.runtime import checkpoint
from airshed.sources.tables import read_table


def station_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each station's daily movement and report the distance travelled."""
    return compute_daily_movements(read_table(spark, data_dir, "measurements"))


def compute_daily_movements(
    measurements: DataFrame, max_jitter_km: float = 0.05
) -> DataFrame:
    """Return ``n_fixes``, ``distance_km``, ``n_moves`` and the ``movement`` class per station and UTC day.

    A fix is the last stored position within the city bounding box for a timestamp. A segment between consecutive
    fixes belongs to the day on which it ends, and counts as a move if it exceeds ``max_jitter_km``. ``movement``
    is ``fixed`` (zero distance), ``wobbling`` (jitter only), ``moved`` (one move) or ``mobile`` (several moves).

    Stations that share a name report from several locations over the same period. This is detected when the day's
    moves alternate between a few locations, or when at least two timestamps each have conflicting positions. Such
    a day is classified as ``shared_name`` and has a null distance.
    """
    geolocated = filter_bbox(
        with_position(filter_not_null(measurements, *OBSERVATION_KEYS))
    )
    spread_km = haversine_km(F.min("lon"), F.min("lat"), F.max("lon"), F.max("lat"))
    fixes = geolocated.groupBy(*OBSERVATION_KEYS).agg(
        max_by("lon", "id").alias("lon"),
        max_by("lat", "id").alias("lat"),
        (spread_km > max_jitter_km).alias("split"),
    )
    previous_fix = RunningAggregate(
        F.max, struct("measured_at", "lon", "lat"), PRECEDING
    )
    segments = (
        with_day(
            with_running_aggregates(
                checkpoint(fixes),
                ["station_name"],
                "measured_at",
                {"previous": previous_fix},
            )
        )
        .withColumn(
            "step_km", haversine_km("previous.lon", "previous.lat", "lon", "lat")
        )
        .selectExpr("*", f"step_km > {max_jitter_km}D AS is_move")
    )
    # Locations are bucketed into grid cells of about 100 m; the city bounding box contains 100,000 of them.
    destination_cells_sql, origin_cells_sql = (
        f"collect_set(IF(is_move, floor({prefix}lon * 1000) * 1000000 + floor({prefix}lat * 1000), NULL))"
        for prefix in ("", "previous.")
    )
    daily_stats = segments.groupBy("station_name", "day").agg(
        count("*").alias("n_fixes"),
        expr("coalesce(sum(step_km), 0) AS km"),
        count_if("is_move").alias("n_moves"),
        count_if("split").alias("n_split"),
        expr(
            f"size(array_union({destination_cells_sql}, {origin_cells_sql})) AS n_places"
        ),
    )
    is_shared_name_sql = (
        "n_split > 1 OR n_moves > 1 AND n_places <= greatest(2, n_moves / 2)"
    )
    movement_sql = f"""
        CASE WHEN {is_shared_name_sql} THEN 'shared_name' WHEN n_moves > 1 THEN 'mobile' WHEN n_moves = 1 THEN 'moved'
             WHEN km > 0 THEN 'wobbling' ELSE 'fixed' END AS movement"""
    distance_sql = f"IF({is_shared_name_sql}, NULL, km) AS distance_km"
    return daily_stats.selectExpr(
        "station_name", "day", "n_fixes", distance_sql, "n_moves", movement_sql
    )
