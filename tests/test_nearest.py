"""Tests for the k-nearest-neighbour search when the targets are too large to broadcast."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from airshed.operators.nearest import Extent, find_knn_candidates, knn_join
from airshed.runtime import BLOCK_ROWS_KEY, create_small_df
from tests.support import great_circle_km, collect_sorted_rows


def test_candidates_are_limited_to_k_nearest_in_same_group(strained):
    coords = np.random.default_rng(0).random((260, 2))
    days = np.repeat(range(6), [60, 60, 60, 60, 18, 2])
    rows = list(zip(range(260), days.tolist(), *coords.T))
    points = create_small_df(strained, rows, "n int, day int, x double, y double")
    query_cols = [col("x"), col("y")]
    target_cols = [col("u"), col("v")]
    targets = points.toDF("m", "day", "u", "v")
    candidates = find_knn_candidates(
        points,
        query_cols,
        targets,
        Extent(*[target_cols] * 3),
        k=3,
        query_id=["n"],
        on=["day"],
    )
    distances = np.where(
        days[:, None] == days, np.linalg.norm(coords[:, None] - coords, axis=2), np.inf
    )
    expected = [
        (n, m)
        for n in range(260)
        for m in sorted(np.argsort(distances[n])[:3])
        if days[n] == days[m]
    ]
    assert collect_sorted_rows(candidates, "n", "m") == expected


def test_dense_cluster_does_not_fan_out_other_queries_to_many_cells(spark):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_KEY, 4000)
    rng = np.random.default_rng(0)
    coords = np.vstack([rng.random((8000, 2)), rng.normal(0.3, 1e-3, (5000, 2))])
    points = create_small_df(
        session, list(zip(range(13000), *coords.T)), "n int, x double, y double"
    )
    query_cols = [col("x"), col("y")]
    target_cols = [col("u"), col("v")]
    candidates = find_knn_candidates(
        points,
        query_cols,
        points.toDF("m", "u", "v"),
        Extent(*[target_cols] * 3),
        3,
        ["n"],
    )
    pairs = collect_sorted_rows(candidates, "n", "m")
    assert len(set(pairs)) == len(pairs) < 1.5 * 3 * len(coords)
    nearest = {
        (n, m)
        for n in range(0, 13000, 7)
        for m in np.argsort(np.linalg.norm(coords - coords[n], axis=1))[:3]
    }
    assert nearest <= set(pairs)


@pytest.mark.parametrize("k", [2, 40])
def test_knn_join_matches_brute_force_when_group_index_exceeds_block_size(strained, k):
    rng = np.random.default_rng(1)
    days = np.repeat([0, 1, 2], [12000, 50, 1])
    coords = rng.uniform((80.1, 12.8), (80.35, 13.2), (len(days), 2))
    rows = list(zip(range(len(days)), days.tolist(), *coords.T))
    targets = create_small_df(
        strained, rows, "m int, day int, near_lon double, near_lat double"
    )
    query_rows = [*rows[::25], (len(days), 3, 80.2, 13.0)]
    queries = create_small_df(
        strained, query_rows, "n int, day int, lon double, lat double"
    )
    expected = [
        (n, rank, m)
        for n, day, lon, lat in query_rows
        for rank, m in enumerate(
            [
                m
                for m in np.argsort(great_circle_km(lon, lat, *coords.T))
                if days[m] == day
            ][:k],
            1,
        )
    ]
    assert (
        collect_sorted_rows(
            knn_join(queries, targets, k, ["n"], on=["day"]), "n", "nearness", "m"
        )
        == expected
    )
