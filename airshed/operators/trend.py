"""Theil-Sen slope estimation for daily time series: the median slope over all pairs of days."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, pandas_udf

from airshed.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_SLOPE_BATCH_SIZE = 2**18
_RADIX_BITS = 16
_SIGN_BIT = np.uint64(2**63)


def compute_theil_sen_slopes(
    daily_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``n_days, first_day, last_day, slope_per_day`` for each series, given one row per series and ``day``.

    A series has at most 366 values per year regardless of the number of readings, so it fits in one array.
    The pairs of days are never materialised as rows.
    """
    series_df = daily_df.groupBy(*keys).agg(
        count("*").alias("n_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        expr(
            f"sort_array(collect_list(named_struct('x', double(unix_date(day)), 'y', {value_col}))) AS points"
        ),
    )
    return series_df.withColumn(
        "slope_per_day",
        pandas_udf(_compute_slope_batch, "double")("points.x", "points.y"),
    ).drop("points")


def compute_median_slope(x: np.ndarray, y: np.ndarray) -> float | None:
    """Return the median pairwise slope, or ``None`` for fewer than two points. ``x`` must be strictly increasing."""
    if len(x) < 2:
        return None
    n_slopes = len(x) * (len(x) - 1) // 2
    median_ranks = {(n_slopes - 1) // 2, n_slopes // 2}
    return float(np.mean([_radix_select_slope(x, y, rank) for rank in median_ranks]))


def _compute_slope_batch(xs: pd.Series, ys: pd.Series) -> pd.Series:
    return pd.Series(
        [compute_median_slope(x, y) for x, y in zip(xs, ys)], dtype="float64"
    )


def _radix_select_slope(x: np.ndarray, y: np.ndarray, rank: int) -> float:
    """Find the slope at ``rank`` using radix selection, which takes four passes regardless of the values."""
    prefix = 0
    for shift in range(64 - _RADIX_BITS, -1, -_RADIX_BITS):
        counts = np.zeros(2**_RADIX_BITS, np.int64)
        for sort_keys in _iter_slope_sort_keys(x, y):
            digits = (sort_keys >> shift) - np.uint64(prefix << _RADIX_BITS)
            np.add.at(counts, digits[digits < len(counts)], 1)
        digit = int(np.searchsorted(counts.cumsum(), rank, side="right"))
        prefix = prefix << _RADIX_BITS | digit
        rank = rank - counts[:digit].sum()
    sort_key = np.uint64(prefix)
    return (sort_key ^ _SIGN_BIT if sort_key >= _SIGN_BIT else ~sort_key).view(
        np.float64
    )


def _iter_slope_sort_keys(x: np.ndarray, y: np.ndarray) -> Iterator[np.ndarray]:
    """Yield all pairwise slopes in batches, encoded as order-preserving unsigned integers."""
    days_per_batch = max(1, _SLOPE_BATCH_SIZE // len(x))
    for start in range(0, len(x), days_per_batch):
        dx, dy = (
            values[start:] - values[start : start + days_per_batch, None]
            for values in (x, y)
        )
        bits = (dy[dx > 0] / dx[dx > 0]).view(np.uint64)
        yield np.where(bits >= _SIGN_BIT, ~bits, bits | _SIGN_BIT)
