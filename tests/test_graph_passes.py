"""Tests that iterative graph algorithms converge quickly and keep query planning cost bounded."""

import numpy as np

from airshed.operators import graph_equations
from airshed.operators.components import connected_components
from airshed.runtime import create_small_df
from tests.support import collect_sorted_rows


def test_graph_partitioning_does_not_cut_high_weight_edges(strained, monkeypatch):
    rng = np.random.default_rng(0)
    site_ids = np.arange(12) // 3
    weights = np.triu(
        np.where(site_ids[:, None] == site_ids, rng.integers(100, 2000, (12, 12)), 1.0),
        1,
    )
    weights, targets = weights + weights.T, rng.normal(size=12)
    rows = [(a, b, weights[a, b]) for a, b in np.argwhere(weights).tolist()]
    edges_df = create_small_df(
        strained, rows, "node bigint, neighbour bigint, weight double"
    )
    targets_df = create_small_df(
        strained, list(enumerate(targets)), "node bigint, target double"
    )
    monkeypatch.setattr(graph_equations, "_MAX_PASSES", 5)
    solution = [
        value
        for _, value in collect_sorted_rows(
            graph_equations.solve_laplacian_system(edges_df, targets_df)
        )
    ]
    assert np.allclose(
        solution, np.linalg.solve(np.diag(1 + weights.sum(axis=1)) - weights, targets)
    )


def test_plan_size_estimate_stays_bounded_on_path_graph(spark):
    components_df = connected_components(
        create_small_df(spark, [(n, n + 1) for n in range(20)], "a bigint, b bigint")
    )
    assert collect_sorted_rows(components_df) == [(n, 0) for n in range(1, 21)]
    assert (
        components_df._jdf.queryExecution()
        .optimizedPlan()
        .stats()
        .sizeInBytes()
        .bit_length()
        < 300
    )
