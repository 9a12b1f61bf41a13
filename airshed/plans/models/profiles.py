"""Cluster stations by their diurnal PM2.5 profile."""

import itertools

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, count, count_distinct, expr, hour, lit

from airshed.operators.readings import OBSERVATION_KEYS, filter_valid_pm25
from airshed.runtime import checkpoint
from airshed.sources.tables import read_table

_HOURS = range(24)
_PROFILES_PER_TASK = 100_000
# A single k-means run can converge to a poor local optimum, so keep the best of several initialisations.
_NUM_INITS = 3
_MAX_INITS = 20
_MAX_ITERATIONS = 500


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations by the shape of their daily PM2.5 cycle, such as rush-hour or night-time peaks."""
    return cluster_profiles(
        build_daily_profiles(read_table(spark, data_dir, "measurements"))
    )


def build_daily_profiles(measurements: DataFrame) -> DataFrame:
    """Return ``station_name, profile``, where the profile is the 24 hourly means (UTC) divided by their average.

    Stations that are missing an hour of the day or report only zeros are excluded.
    """
    readings = filter_valid_pm25(measurements, *OBSERVATION_KEYS).withColumn(
        "hour", hour("measured_at")
    )
    return (
        readings.groupBy("station_name", "hour")
        .agg(avg("value").alias("mean"))
        .groupBy("station_name")
        .agg(expr("sort_array(collect_list(struct(hour, mean))).mean AS means"))
        .selectExpr(
            "*",
            "aggregate(means, 0D, (total, mean) -> total + mean) / size(means) AS level",
        )
        .filter(f"size(means) = {len(_HOURS)} AND level > 0 AND level < double('inf')")
        .selectExpr("station_name", "transform(means, mean -> mean / level) AS profile")
    )


def cluster_profiles(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Return each station's ``peak_hour``, k-means ``cluster`` and Euclidean ``distance`` to the centroid.

    The number of clusters is ``k``, capped at the number of distinct profiles.
    """
    assignments = _run_k_means(checkpoint(profiles), k)
    centroids = assignments.groupBy("cluster").agg(
        expr(f"array({', '.join(f'avg(profile[{h}])' for h in _HOURS)}) AS mean")
    )
    squared_diffs_sql = "zip_with(profile, mean, (own, shared) -> pow(own - shared, 2))"
    # Broadcasting is safe because there are at most k centroids.
    return assignments.join(broadcast(centroids), "cluster").selectExpr(
        "station_name",
        "int(array_position(profile, array_max(profile)) - 1) AS peak_hour",
        "cluster",
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)) AS distance",
    )


def _run_k_means(profiles: DataFrame, k: int) -> DataFrame:
    """Add a deterministic ``cluster`` assignment with no empty clusters."""
    # K-means initialisation is sensitive to row order and floating-point noise, so round and sort the input.
    points = profiles.selectExpr(
        "*", "transform(profile, share -> round(share, 12)) AS point"
    )
    n_rows, n_distinct = points.agg(count("*"), count_distinct("point")).first()
    k = min(k, n_distinct)
    if k < 2:
        return profiles.withColumn("cluster", lit(0))
    sorted_points = points.repartition(
        n_rows // _PROFILES_PER_TASK + 1, "station_name"
    ).sortWithinPartitions("station_name")
    points = checkpoint(sorted_points.withColumn("features", array_to_vector("point")))
    models = (
        KMeans(k=k, seed=seed, tol=1e-6, maxIter=_MAX_ITERATIONS).fit(points)
        for seed in range(_MAX_INITS)
    )
    valid_models = list(
        itertools.islice(
            (
                model
                for model in models
                if sum(map(bool, model.summary.clusterSizes)) == k
            ),
            _NUM_INITS,
        )
    )
    if not valid_models:
        raise ArithmeticError(f"No start of k-means filled all {k} clusters.")
    best_model = min(
        valid_models, key=lambda model: round(model.summary.trainingCost / n_rows, 9)
    )
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        raise ArithmeticError(f"k-means did not settle in {_MAX_ITERATIONS} steps.")
    return (
        best_model.setPredictionCol("cluster")
        .transform(points)
        .select(*profiles.columns, "cluster")
    )
