"""Pairwise Pearson and Spearman correlations between all parameters."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, xxhash64

from airshed.domain import PARAMETERS
from airshed.operators.ordered import RunningAggregate, with_running_aggregates
from airshed.operators.readings import OBSERVATION_KEYS, filter_not_null, pivot_readings
from airshed.operators.statistics import safe_corr
from airshed.runtime import checkpoint, broadcast_if_small, row_bytes, create_small_df
from airshed.sources.tables import read_table

# Round to nine decimals so that floating-point error in a mean cannot break a tie. Spark's built-in rounding
# uses BigDecimal and would take longer than the pivot.
_ROUND_9_DECIMALS_SQL = "IF(abs({0}) < 1e15, rint({0} * 1e9) / 1e9, {0}) AS {0}"


def parameter_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations for every pair of pollutant and weather parameters."""
    return correlate_parameters(read_table(spark, data_dir, "measurements"))


def correlate_parameters(
    measurements: DataFrame, parameters: Sequence[str] = PARAMETERS
) -> DataFrame:
    """Return each parameter pair's ``pearson`` and ``spearman`` correlation over the ``n`` observations with both.

    Ranks are exact and computed over those same observations; ties get the average rank. The observations are
    never sorted: ranks are derived from cumulative counts over the distinct values and then joined back.
    """
    pivoted = pivot_readings(measurements, parameters)
    row_hash = xxhash64(*OBSERVATION_KEYS).alias("draw")
    observations = checkpoint(
        pivoted.select(
            *(expr(_ROUND_9_DECIMALS_SQL.format(name)) for name in parameters), row_hash
        )
    )
    ranks = checkpoint(_compute_pairwise_ranks(observations, parameters))
    rank_bytes = dict(ranks.groupBy("parameter").agg(F.sum(row_bytes(ranks))).collect())
    for name in parameters:
        rank_exprs = (f"rank_{other} AS {name}_rank_{other}" for other in parameters)
        lookup = ranks.filter(f"parameter = '{name}'").selectExpr(
            "value", "0L AS salt", *rank_exprs
        )
        # Salt missing values with a join key that matches nothing. Null keys would all go to one task, causing skew.
        salted = observations.selectExpr(
            "*",
            f"coalesce({name}, 0D) AS value",
            f"IF({name} IS NULL, draw | 1, 0L) AS salt",
        )
        observations = salted.join(
            broadcast_if_small(lookup, rank_bytes.get(name, 0)),
            ["value", "salt"],
            "left",
        )
        observations = observations.drop("value", "salt")

    pairs = list(itertools.combinations(sorted(parameters), 2))
    stack_args = ", ".join(
        f"{pair_id}, {a}, {b}, {a}_rank_{b}, {b}_rank_{a}"
        for pair_id, (a, b) in enumerate(pairs)
    )
    stacked = filter_not_null(
        observations.selectExpr(
            f"stack({len(pairs)}, {stack_args}) AS (pair, a, b, rank_a, rank_b)"
        ),
        "a",
        "b",
    )
    correlations = stacked.groupBy("pair").agg(
        count("*").alias("n"),
        safe_corr("a", "b").alias("pearson"),
        safe_corr("rank_a", "rank_b").alias("spearman"),
    )
    rows = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
    pair_names = create_small_df(
        measurements.sparkSession,
        rows,
        "pair int, parameter_a string, parameter_b string",
    )
    return pair_names.join(correlations, "pair", "left").fillna(0, ["n"]).drop("pair")


def _compute_pairwise_ranks(
    observations: DataFrame, parameters: Sequence[str]
) -> DataFrame:
    """Return ``rank_<other>`` per ``parameter, value``: its average rank among observations that also have ``other``."""
    flagged = observations.selectExpr(
        "*", *(f"{name} IS NOT NULL AS has_{name}" for name in parameters)
    )
    unpivoted = flagged.unpivot(
        [f"has_{name}" for name in parameters], list(parameters), "parameter", "value"
    )
    counts = (
        filter_not_null(unpivoted, "value")
        .groupBy("parameter", "value")
        .agg(*(count_if(f"has_{name}").alias(f"n_{name}") for name in parameters))
    )
    running_aggs = {
        f"through_{name}": RunningAggregate(F.sum, f"n_{name}") for name in parameters
    }
    return with_running_aggregates(
        checkpoint(counts), ["parameter"], "value", running_aggs
    ).selectExpr(
        "parameter",
        "value",
        *(f"through_{name} - (n_{name} - 1) / 2 AS rank_{name}" for name in parameters),
    )
