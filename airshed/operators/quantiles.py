"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task's memory. These operators
count each value first and then locate the required ranks using cumulative counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, percentile

from airshed.operators.ordered import (
    ENTIRE_GROUP,
    SplitPoints,
    RunningAggregate,
    with_running_aggregates,
)
from airshed.runtime import checkpoint, broadcast_if_small

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def compute_value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ``count`` of each non-null value per group, checkpointed for reuse in later passes."""
    return checkpoint(df.filter(isnotnull(value_col)).groupBy(*keys, value_col).count())


def compute_exact_quantiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: dict[str, float],
) -> DataFrame:
    """Return each group's size ``n`` and one column per named quantile, given ``compute_value_counts`` output.

    Quantile q lies at position q * (n - 1) of the sorted values and is linearly interpolated.
    """
    cumulative_df = with_running_aggregates(
        counts_df,
        keys,
        value_col,
        {
            "_through": RunningAggregate(F.sum, "count"),
            "_n": RunningAggregate(F.sum, "count", ENTIRE_GROUP),
        },
    )
    rank_predicates, quantile_cols = [], []
    for name, quantile in quantiles.items():
        position = f"{quantile}D * (_n - 1)"
        has_lower_rank, has_upper_rank = (
            f"_through - count <= {rank} AND {rank} < _through"
            for rank in (f"floor({position})", f"ceil({position})")
        )
        lower, upper = (
            f"max(IF({predicate}, {value_col}, NULL))"
            for predicate in (has_lower_rank, has_upper_rank)
        )
        fraction = f"max({position} - floor({position}))"
        rank_predicates += [has_lower_rank, has_upper_rank]
        quantile_cols.append(
            expr(
                f"IF({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction}) AS {name}"
            )
        )
    return (
        cumulative_df.filter(" OR ".join(rank_predicates))
        .groupBy(*keys)
        .agg(F.max("_n").alias("n"), *quantile_cols)
    )


def compute_median_deviations(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's size ``n``, ``median``, and median (``mad``) and maximum (``widest``) absolute deviation.

    Intended for high-cardinality, non-null keys where few groups are large. For small groups, whose distinct
    values are known to fit in one task, both medians are computed with a single shuffle.
    """
    counts_df = df.filter(isnotnull(value_col)).groupBy(*keys, value_col).count()
    split_points = SplitPoints(counts_df, keys, value_col)
    if not split_points:
        return _compute_small_group_deviations(counts_df, keys, value_col)
    large_groups_df = _compute_large_group_deviations(
        checkpoint(counts_df.filter(split_points.is_cut())), keys, value_col
    )
    return _compute_small_group_deviations(
        counts_df.filter(~split_points.is_cut()), keys, value_col
    ).unionByName(large_groups_df)


def _compute_small_group_deviations(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    count = col("count")
    with_median_df = counts_df.withColumn(
        "median", percentile(value_col, 0.5, count).over(Window.partitionBy(*keys))
    )
    abs_deviation = F.abs(col(value_col) - col("median"))
    return with_median_df.groupBy(*keys, "median").agg(
        F.sum(count).alias("n"),
        percentile(abs_deviation, 0.5, count).alias("mad"),
        F.max(abs_deviation).alias("widest"),
    )


def _compute_large_group_deviations(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    medians_df = broadcast_if_small(
        compute_exact_quantiles(counts_df, keys, value_col, {"median": 0.5})
    )
    deviations = counts_df.join(medians_df, list(keys)).groupBy(
        *keys, "median", expr(f"abs({value_col} - median) AS distance")
    )
    deviations = checkpoint(deviations.agg(F.sum("count").alias("count")))
    return compute_exact_quantiles(
        deviations, [*keys, "median"], "distance", {"mad": 0.5, "widest": 1.0}
    )
