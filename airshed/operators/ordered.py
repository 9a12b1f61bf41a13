"""Order-dependent operators that scale to skewed groups.

A window function sends a whole group to one task, which fails when one station holds a third of the
rows. These operators first split large groups into blocks of consecutive rows. Windows are evaluated per
block, and per-block aggregates propagate the result across block boundaries. Small groups are not split.

Throughout this module, ``order_col`` names a non-null column whose values are unique within a group.
"""

import functools
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    greatest,
    lag,
    lead,
    least,
    row_number,
    sort_array,
    struct,
    when,
)

from airshed.runtime import BLOCK_ROWS_KEY, get_setting

# Caps the size of the broadcast split points and block aggregates. Past this limit, blocks grow instead.
_MAX_SPLIT_POINTS = 100_000
# A group with fewer sampled split points than this is small enough to leave unsplit.
_MIN_SPLIT_POINTS = 3

BLOCK_COLUMN = "_block"


class WindowFrame(NamedTuple):
    """Whether a window frame includes the preceding rows, the current row and the following rows."""

    earlier: bool
    own: bool
    later: bool

    def window(self, keys: Sequence[str], order_col: str) -> WindowSpec:
        """Return the frame as an expanding window, which Spark evaluates in linear time."""
        window_spec = Window.partitionBy(*keys).orderBy(
            asc(order_col) if self.earlier else desc(order_col)
        )
        if self.earlier and self.later:
            return window_spec.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        return window_spec.rowsBetween(Window.unboundedPreceding, 0 if self.own else -1)


PRECEDING = WindowFrame(earlier=True, own=False, later=False)
CURRENT_AND_PRECEDING = WindowFrame(earlier=True, own=True, later=False)
CURRENT_AND_FOLLOWING = WindowFrame(earlier=False, own=True, later=True)
FOLLOWING = WindowFrame(earlier=False, own=False, later=True)
ENTIRE_GROUP = WindowFrame(earlier=True, own=True, later=True)


class RunningAggregate(NamedTuple):
    """A running ``F.sum``, ``F.min`` or ``F.max`` of a value. Nulls are ignored."""

    function: Callable[[Column | str], Column]
    value: Column | str
    frame: WindowFrame = CURRENT_AND_PRECEDING


_COMBINERS = {F.sum: lambda a, b: coalesce(a + b, a, b), F.min: least, F.max: greatest}


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Add one column per running aggregate, partitioned by ``keys`` and ordered by ``order_col``."""
    split_points = SplitPoints(df, keys, order_col)
    partition_keys = [*keys, BLOCK_COLUMN] if split_points else keys
    local_aggs = {
        name: agg.function(agg.value).over(agg.frame.window(partition_keys, order_col))
        for name, agg in aggregates.items()
    }
    if not split_points:
        return df.withColumns(local_aggs)

    def aggregate_other_blocks(name: str, agg: RunningAggregate) -> Column:
        frames = [
            frame
            for frame, included in (
                (PRECEDING, agg.frame.earlier),
                (FOLLOWING, agg.frame.later),
            )
            if included
        ]
        partial_aggs = [
            agg.function(name).over(frame.window(keys, BLOCK_COLUMN))
            for frame in frames
        ]
        return functools.reduce(_COMBINERS[agg.function], partial_aggs).alias(
            f"_outside_{name}"
        )

    block_key = struct(*partition_keys).alias("_piece")
    cross_block_df = (
        split_points.with_blocks(df.filter(split_points.is_cut()))
        .groupBy(*partition_keys)
        .agg(*(agg.function(agg.value).alias(name) for name, agg in aggregates.items()))
        .select(
            block_key,
            *(aggregate_other_blocks(name, agg) for name, agg in aggregates.items()),
        )
    )
    combined_aggs = [
        _COMBINERS[agg.function](col(name), col(f"_outside_{name}")).alias(name)
        for name, agg in aggregates.items()
    ]
    windowed_df = (
        split_points.with_blocks(df).withColumns(local_aggs).select("*", block_key)
    )
    return windowed_df.join(broadcast(cross_block_df), "_piece", "left").select(
        *df.columns, *combined_aggs
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    min_rows: int = 1,
) -> DataFrame:
    """Find maximal runs of at least ``min_rows`` consecutive rows with equal ``value_col`` (gaps and islands).

    Returns ``keys``, ``value_col``, the ``order_col`` value of the run's ``first`` and ``last`` row, and ``n_rows``.
    """
    split_points = SplitPoints(df, keys, order_col)
    if split_points:
        block_runs_df = _find_runs_within_blocks(
            split_points.with_blocks(df),
            [*keys, BLOCK_COLUMN],
            order_col,
            value_col,
            min_rows,
        )
        runs_df = _merge_runs_across_blocks(block_runs_df, keys, value_col)
    else:
        runs_df = _find_runs_within_blocks(df, keys, order_col, value_col, min_rows)
    return runs_df.filter(f"n_rows >= {min_rows}").select(
        *keys, value_col, "first", "last", "n_rows"
    )


def _find_runs_within_blocks(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, min_rows: int
) -> DataFrame:
    """Return each block's runs of at least ``min_rows``, plus its first (``_opens``) and last (``_closes``) run."""
    window_spec = Window.partitionBy(*keys).orderBy(order_col)
    is_first_row = lag(order_col).over(window_spec).isNull()
    is_last_row = lead(order_col).over(window_spec).isNull()
    flagged_df = df.withColumns(
        {
            "_here": struct(
                row_number().over(window_spec).alias("number"),
                col(order_col).alias("at"),
            ),
            "_begins": is_first_row
            | ~lag(value_col).over(window_spec).eqNullSafe(col(value_col)),
            "_ends": is_last_row
            | ~lead(value_col).over(window_spec).eqNullSafe(col(value_col)),
            "_closes": is_last_row,
        }
    )
    # Only a run's first and last rows are needed. Most runs are a single row, so drop those early if too short.
    keep_single_row_sql = f"{min_rows} <= 1 OR _here.number = 1 OR _closes"
    return (
        flagged_df.filter(f"_begins != _ends OR _begins AND ({keep_single_row_sql})")
        .withColumn(
            "_start",
            when(col("_begins"), col("_here")).otherwise(
                lag("_here").over(window_spec)
            ),
        )
        .selectExpr(
            "*",
            "_start.at AS first",
            "_here.at AS last",
            "_here.number - _start.number + 1L AS n_rows",
        )
        .selectExpr("*", "_start.number = 1 AS _opens")
        .filter(f"_ends AND (n_rows >= {min_rows} OR _opens OR _closes)")
    )


def _merge_runs_across_blocks(
    block_runs_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Merge each block's first run into the previous block's last run if their values are equal."""
    # Only a group's boundary runs (two per block) share a window partition; every other run gets its own.
    block_runs_df = block_runs_df.selectExpr(
        "*", "IF(_opens OR _closes, NULL, first) AS _alone"
    )
    window_spec = Window.partitionBy(*keys, "_alone").orderBy("first")
    is_continuation = col("_opens") & col(value_col).eqNullSafe(
        lag(value_col).over(window_spec)
    )
    return (
        block_runs_df.withColumn("_run", count_if(~is_continuation).over(window_spec))
        .groupBy(*keys, "_alone", "_run", value_col)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n_rows").alias("n_rows"),
        )
    )


class SplitPoints:
    """The boundaries at which a DataFrame's large groups are split into blocks. Falsy if no group is large.

    Split points are sampled by row hash, so they follow the data distribution, even within a burst.
    Spark pushes the hash filter below an aggregation on the same columns, so sampling then takes a
    single scan of those columns. The choice of split points never affects results.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_col: str):
        self._group = f"xxhash64({', '.join(keys)})"
        self._order = order_col
        split_points_df = (
            df.selectExpr(
                f"{self._group} AS _group",
                order_col,
                f"xxhash64({self._group}, {order_col}) AS _draw",
            )
            .filter(
                f"_draw BETWEEN 0 AND {(2**64 - 1) // max(get_setting(df.sparkSession, BLOCK_ROWS_KEY), 2)}"
            )
            .orderBy("_draw")
            .limit(_MAX_SPLIT_POINTS)
            .groupBy("_group")
            .agg(sort_array(collect_list(order_col)).alias("_cuts"))
            .filter(f"size(_cuts) >= {_MIN_SPLIT_POINTS}")
        )
        self._table = split_points_df.toArrow()
        self._schema = split_points_df.schema

    def __bool__(self) -> bool:
        return self._table.num_rows > 0

    def is_cut(self) -> Column:
        """Return a predicate that is true for rows in a group large enough to be split."""
        return expr(
            f"{self._group} IN ({', '.join(map(str, self._table['_group'].to_pylist()))})"
        )

    def with_blocks(self, df: DataFrame) -> DataFrame:
        """Add ``BLOCK_COLUMN``, the number of the group's split points at or before each row."""
        split_points_df = broadcast(
            df.sparkSession.createDataFrame(self._table, self._schema)
        )
        blocks_df = df.selectExpr(
            "*", f"{self._group} AS _group", f"0 AS {BLOCK_COLUMN}"
        ).join(split_points_df, "_group", "left")
        # Binary search, unrolled so that it stays within whole-stage codegen.
        for bit in reversed(range(max(map(len, self._table["_cuts"])).bit_length())):
            reached_split_sql = (
                f"get(_cuts, {BLOCK_COLUMN} + {2**bit - 1}) <= {self._order}"
            )
            blocks_df = blocks_df.withColumn(
                BLOCK_COLUMN,
                expr(f"{BLOCK_COLUMN} + IF({reached_split_sql}, {2**bit}, 0)"),
            )
        return blocks_df.select(*df.columns, BLOCK_COLUMN)
