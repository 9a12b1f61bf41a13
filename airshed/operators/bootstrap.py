"""Bootstrap confidence bands for linear regression, computed in a single pass over the (x, y) pairs."""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftright, xxhash64

from airshed.operators.statistics import exceeds_tolerance_sql
from airshed.runtime import repartition_across_cluster

# Pairs are hashed into 2 ** _BUCKET_BITS buckets per group, which gives about 1% error in the band width.
_BUCKET_BITS = 12
_MAX_WEIGHT = 10


def fit_band(
    pairs: DataFrame,
    group_col: str,
    id_cols: Sequence[str],
    ci: float = 95,
    n_boot: int = 1000,
    n_points: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Fit a least-squares line of ``y`` on ``x`` with a bootstrap confidence band for each group.

    Returns ``point_no, x, y_hat, lo, hi`` per group, at evenly spaced points over the range of x. Groups
    with constant x produce no rows.

    Reweighting every pair for every resample would cost ``n_boot`` passes. Instead, pairs are bucketed by
    a hash of ``id_cols`` and each resample gives each bucket a Poisson weight. Buckets are independent and
    identically distributed, so the fits vary as they would if individual pairs were resampled (Chamandy
    et al., "Estimating uncertainty for massive data streams", 2012). All randomness comes from hashes, so
    the result is deterministic.
    """
    fits = _fit_resamples(
        _aggregate_buckets(pairs, group_col, id_cols, seed), group_col, n_boot, seed
    )
    tail_prob = (1 - ci / 100) / 2
    return (
        fits.selectExpr("*", f"explode(sequence(0, {n_points - 1})) AS point_no")
        .selectExpr("*", f"x_min + (x_max - x_min) * point_no / {n_points - 1} AS x")
        .selectExpr("*", "mean_y + slope * (x - mean_x) AS y")
        .groupBy(group_col, "point_no", "x")
        .agg(
            expr("max(IF(resample = 0, y, NULL)) AS y_hat"),
            expr(
                f"percentile(IF(resample > 0, y, NULL), array({tail_prob}D, {1 - tail_prob}D)) AS band"
            ),
        )
        .selectExpr(
            group_col, "point_no", "x", "y_hat", "band[0] AS lo", "band[1] AS hi"
        )
    )


def _aggregate_buckets(
    pairs: DataFrame, group_col: str, id_cols: Sequence[str], seed: int
) -> DataFrame:
    """Compute regression sums per hash bucket (``lot``), centring x on the group mean for numerical stability."""
    bucket = shiftright(xxhash64(lit(seed), *id_cols), 64 - _BUCKET_BITS).alias("lot")
    moments = [
        "count(*) n",
        "avg(x) mean_x",
        "sum(y) sy",
        "regr_sxx(y, x) sxx",
        "regr_sxy(y, x) sxy",
    ]
    buckets = pairs.groupBy(group_col, bucket).agg(
        *map(expr, [*moments, "min(x) low", "max(x) high"])
    )
    group_window = Window.partitionBy(group_col)
    return buckets.withColumns(
        {
            "centre": expr("sum(n * mean_x)").over(group_window)
            / F.sum("n").over(group_window),
            "x_min": F.min("low").over(group_window),
            "x_max": F.max("high").over(group_window),
        }
    ).withColumns(
        {
            "sx": expr("n * (mean_x - centre)"),
            "sxx": expr("sxx + n * pow(mean_x - centre, 2)"),
            "sxy": expr("sxy + (mean_x - centre) * sy"),
        }
    )


def _fit_resamples(
    buckets: DataFrame, group_col: str, n_boot: int, seed: int
) -> DataFrame:
    """Fit one line per group and resample, skipping those with constant x. Resample 0 is the original data."""
    return (
        repartition_across_cluster(buckets, "lot")
        .selectExpr("*", f"explode(sequence(0, {n_boot})) AS resample")
        .selectExpr("*", f"xxhash64({seed}, lot, resample) AS draw")
        .selectExpr("*", f"IF(resample = 0, 1, {_poisson_sql('draw')}) AS weight")
        .groupBy(group_col, "centre", "x_min", "x_max", "resample")
        .agg(
            *(
                expr(f"sum(weight * {name}) AS {name}")
                for name in ("n", "sx", "sy", "sxx", "sxy")
            ),
            expr("min(IF(weight > 0, low, NULL)) AS low"),
            expr("max(IF(weight > 0, high, NULL)) AS high"),
        )
        .filter(exceeds_tolerance_sql("low", "high"))
        .selectExpr(
            "*",
            "centre + sx / n AS mean_x",
            "sy / n AS mean_y",
            "try_divide(sxy - sx * sy / n, sxx - sx * sx / n) AS slope",
        )
    )


def _poisson_sql(hash_col: str) -> str:
    """Build a SQL expression that maps a 64-bit hash to a Poisson sample with mean 1."""
    cdf = itertools.accumulate(
        math.exp(-1) / math.factorial(count) for count in range(_MAX_WEIGHT)
    )
    cases = (
        f"WHEN {hash_col} < {int((prob - 0.5) * 2**64)} THEN {count}"
        for count, prob in enumerate(cdf)
    )
    return f"CASE {' '.join(cases)} ELSE {_MAX_WEIGHT} END"
