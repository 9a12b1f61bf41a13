"""Tests comparing the generic operators with pandas, NumPy and brute-force references."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airshed.operators.components import connected_components
from airshed.operators.layers import choropleth_classes
from airshed.operators.nearest import Extent, find_knn_candidates, knn_join
from airshed.operators.numbering import assign_ids
from airshed.operators.ordered import (
    FOLLOWING,
    PRECEDING,
    BLOCK_COLUMN,
    CURRENT_AND_FOLLOWING,
    CURRENT_AND_PRECEDING,
    ENTIRE_GROUP,
    SplitPoints,
    RunningAggregate,
    with_running_aggregates,
    find_runs,
)
from airshed.operators.quantiles import compute_exact_quantiles, compute_value_counts
from airshed.operators.readings import pivot_readings
from airshed.operators.smoothing import interpolate_harmonic
from airshed.operators.statistics import fit_linear_regression, compute_summary_stats
from airshed.operators.trend import compute_median_slope
from airshed.runtime import BLOCK_ROWS_KEY, create_small_df
from tests.support import (
    assert_same_rows,
    time_at,
    frame,
    great_circle_km,
    make_measurement,
    collect_sorted_rows,
)


def to_arrow_table(pdf: pd.DataFrame) -> pa.Table:
    return pa.Table.from_pandas(pdf, preserve_index=False)


def make_skewed_groups() -> pd.DataFrame:
    """Build one hot-key group, a large null-key group and many tiny groups. Values repeat in long runs."""
    rng = np.random.default_rng(0)
    keys = ["hot"] * 600 + [None] * 100 + [f"cold {n // 3}" for n in range(90)]
    values = np.repeat(rng.integers(0, 3, 400), rng.integers(1, 14, 400))[: len(keys)]
    return pd.DataFrame(
        {"key": keys, "t": np.arange(len(keys)) ** 2, "v": values.astype(float)}
    )


def test_running_aggregates_span_block_boundaries(session):
    pdf = make_skewed_groups()
    pdf.loc[pdf.v == 0, "v"] = None
    pdf["v"] += pdf.t % 7
    cases = {
        "so_far": (
            RunningAggregate(F.sum, "v", CURRENT_AND_PRECEDING),
            lambda group, t: group.v[group.t <= t].sum(min_count=1),
        ),
        "before": (
            RunningAggregate(F.max, "v", PRECEDING),
            lambda group, t: group.v[group.t < t].max(),
        ),
        "onward": (
            RunningAggregate(F.min, "v", CURRENT_AND_FOLLOWING),
            lambda group, t: group.v[group.t >= t].min(),
        ),
        "after": (
            RunningAggregate(F.sum, "v", FOLLOWING),
            lambda group, t: group.v[group.t > t].sum(min_count=1),
        ),
        "whole": (
            RunningAggregate(F.sum, "v", ENTIRE_GROUP),
            lambda group, t: group.v.sum(min_count=1),
        ),
    }
    aggregates = {name: aggregate for name, (aggregate, _) in cases.items()}
    actual = with_running_aggregates(
        session.createDataFrame(to_arrow_table(pdf)), ["key"], "t", aggregates
    ).toArrow()
    groups = dict(list(pdf.groupby(pdf.key.fillna(""))))
    for name, (_, reference_fn) in cases.items():
        pdf[name] = [
            reference_fn(groups[key or ""], t) for key, t in zip(pdf.key, pdf.t)
        ]
    assert_same_rows(actual, to_arrow_table(pdf))


@pytest.mark.parametrize("min_rows", [1, 9])
def test_runs_are_merged_across_block_boundaries(session, min_rows):
    pdf = make_skewed_groups()
    runs = pdf.groupby(
        ["key", "v", pdf.v.diff().ne(0).cumsum().rename("run")], dropna=False
    ).t
    expected = (
        runs.agg(first="min", last="max", n_rows="size")
        .reset_index()
        .drop(columns="run")
    )
    actual = find_runs(
        session.createDataFrame(to_arrow_table(pdf)), ["key"], "t", "v", min_rows
    )
    assert_same_rows(
        actual.toArrow(), to_arrow_table(expected[expected.n_rows >= min_rows])
    )


def test_burst_within_hot_key_is_split_into_balanced_blocks(spark):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_KEY, 500)
    df = session.range(150_000).selectExpr(
        "IF(id < 50000, -1, id DIV 10) AS key", "IF(id < 10, -id * 1e9, id) AS t"
    )
    blocks = SplitPoints(df, ["key"], "t").with_blocks(df)
    assert (
        blocks.groupBy("key", BLOCK_COLUMN).count().agg(F.max("count")).first()[0]
        < 10 * 500
    )


def test_quantiles_interpolate_like_numpy(session):
    pdf = make_skewed_groups()
    pdf["v"] = np.where(
        pdf.v == 0, 0, np.random.default_rng(1).lognormal(size=len(pdf))
    )
    quantiles = {"low": 0.0, "third": 1 / 3, "middle": 0.5, "high": 0.98, "top": 1.0}
    actual = compute_exact_quantiles(
        compute_value_counts(
            session.createDataFrame(to_arrow_table(pdf)), ["key"], "v"
        ),
        ["key"],
        "v",
        quantiles,
    )
    groups = pdf.groupby("key", dropna=False).v
    expected = pd.DataFrame(
        {"n": groups.size()}
        | {name: groups.quantile(q) for name, q in quantiles.items()}
    )
    assert_same_rows(actual.toArrow(), to_arrow_table(expected.reset_index()))


def test_ids_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = assign_ids(
        session.range(1000).selectExpr("-id AS place"), ["place"], start=2**40
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(numbered_df, "place", "id") == [
        (n - 999, 2**40 + n) for n in range(1000)
    ]


def make_clustered_positions(n: int, seed: int) -> np.ndarray:
    """Generate `n // 3` positions within metres of one point, plus `n` spread uniformly over the city."""
    rng = np.random.default_rng(seed)
    return np.vstack(
        [
            rng.normal((80.2, 13), 1e-5, (n // 3, 2)),
            rng.uniform((80, 12.8), (80.4, 13.2), (n, 2)),
        ]
    )


def test_knn_join_matches_brute_force(session):
    targets = make_clustered_positions(1500, 0)
    queries = np.vstack([make_clustered_positions(30, 1), [(-100, -13), (0, 90)]])
    queries_df, targets_df = (
        create_small_df(
            session,
            [(n, *position) for n, position in enumerate(positions)],
            "n int, lon double, lat double",
        )
        for positions in (queries, targets)
    )
    actual = knn_join(
        queries_df, targets_df.toDF("m", "near_lon", "near_lat"), k=4, query_id=["n"]
    )
    nearest = [np.argsort(great_circle_km(*query, *targets.T))[:4] for query in queries]
    expected = [
        (n, rank, m)
        for n, neighbours in enumerate(nearest)
        for rank, m in enumerate(neighbours, start=1)
    ]
    assert collect_sorted_rows(actual, "n", "nearness", "m") == expected


def test_dense_cluster_does_not_inflate_candidate_count(spark):
    points = create_small_df(
        spark, make_clustered_positions(9000, 2).tolist(), "x double, y double"
    )
    queries = create_small_df(
        spark, make_clustered_positions(150, 3).tolist(), "lon double, lat double"
    )
    query_cols = [col("lon"), col("lat")]
    target_cols = [col("x"), col("y")]
    candidates = find_knn_candidates(
        queries,
        query_cols,
        points,
        Extent(*[target_cols] * 3),
        k=5,
        query_id=["lon", "lat"],
    )
    assert candidates.groupBy("lon", "lat").count().agg(F.max("count")).first()[0] < 400


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = np.random.default_rng(0).permutation(60).tolist()
    edges = (
        list(zip(chain, chain[1:]))
        + [(500, n) for n in range(100, 300)]
        + [(900, 900), (800, 801), (801, 800)]
    )
    expected = (
        [(n, 0) for n in range(1, 60)]
        + [(n, 100) for n in [*range(101, 300), 500]]
        + [(801, 800)]
    )
    assert (
        collect_sorted_rows(
            connected_components(create_small_df(spark, edges, "a bigint, b bigint"))
        )
        == expected
    )


def test_harmonic_interpolation_is_linear_along_a_path(session):
    pairs = [(n, n + 1) for n in range(6)] + [(20, 21)]
    edges = create_small_df(
        session, pairs + [pair[::-1] for pair in pairs], "node bigint, neighbour bigint"
    )
    known = create_small_df(session, [(0, 0.0), (6, 60.0)], "node bigint, value double")
    assert collect_sorted_rows(interpolate_harmonic(edges, known)) == [
        (n, pytest.approx(10 * n)) for n in range(1, 6)
    ]
    known_with_interior = known.union(
        create_small_df(session, [(2, 100.0)], known.schema)
    )
    assert dict(
        collect_sorted_rows(interpolate_harmonic(edges, known_with_interior))
    ) == pytest.approx({1: 50, 3: 90, 4: 80, 5: 70})


@pytest.mark.parametrize("spike", [0, 1e30])
@pytest.mark.parametrize(
    ("n_days", "trend"), [(2, 1), (5, 0), (513, 0.01), (514, 0), (2000, -0.01)]
)
def test_median_slope_of_long_series_matches_all_pairs(n_days, trend, spike):
    rng = np.random.default_rng(n_days)
    x = np.cumsum(rng.integers(1, 4, n_days)).astype(float) + 20_000
    y = np.round(rng.lognormal(3, 1, n_days) + trend * x)
    y[n_days // 3] += spike
    earlier, later = np.triu_indices(n_days, 1)
    assert compute_median_slope(x, y) == np.median(
        (y[later] - y[earlier]) / (x[later] - x[earlier])
    )


@pytest.mark.parametrize(
    ("values", "classes"),
    [
        ([0.0, 10.0, 25.0, 59.0, 60.0, None], [None, 0, 1, 2, 5, 5]),
        ([5.0, 5.0], [3, 3]),
        ([None], [None]),
    ],
)
def test_choropleth_classes(spark, values, classes):
    classified_df = choropleth_classes(
        create_small_df(spark, [(value,) for value in values], "v double"), "v"
    )
    assert [
        color_class for _, color_class in collect_sorted_rows(classified_df)
    ] == classes


def test_pivot_summary_and_fit_match_pandas(spark):
    readings = [
        ("A", 1, "pm25", 10),
        ("A", 1, "pm25", 30),
        ("A", 1, "humidity", 40),
        ("A", 2, "pm25", 30),
    ]
    readings += [
        ("A", 2, "humidity", 50),
        ("A", 3, "pm25", 50),
        ("A", 3, "humidity", 60),
        ("B", 1, "pm25", 60),
    ]
    readings += [
        ("B", 1.001, "humidity", 70),
        ("C", 1, "pm25", None),
        (None, 1, "pm25", 99),
    ]
    rows = [
        make_measurement(station, pollutant, value, time_at(hour))
        for station, hour, pollutant, value in readings
    ]
    expected_pivot = pd.DataFrame(rows).pivot_table(
        "value", ["station_name", "measured_at"], "pollutant"
    )
    stats = ["count", "mean", "std", "min", "max"]

    wide_df = pivot_readings(frame(spark, rows), list(expected_pivot.columns))
    assert_same_rows(wide_df.toArrow(), to_arrow_table(expected_pivot.reset_index()))
    expected_summary = (
        expected_pivot.describe().loc[stats].reset_index(names="statistic")
    )
    assert_same_rows(
        compute_summary_stats(wide_df, list(expected_pivot.columns), stats).toArrow(),
        to_arrow_table(expected_summary),
    )
    assert fit_linear_regression(wide_df, "humidity").first() == pytest.approx(
        (3, 1.5, -41.666667, 0.964286, 40, 60)
    )
