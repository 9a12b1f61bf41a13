"""Sequential id assignment and top-N selection per group."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, monotonically_increasing_id, row_number

from airshed.runtime import checkpoint

# monotonically_increasing_id stores the row position in this many low bits and the partition id in the bits above.
_POSITION_BITS = 33


def assign_ids(
    df: DataFrame, order_by: Sequence[str], start: int = 1, name: str = "id"
) -> DataFrame:
    """Assign consecutive ids from ``start``, ordered by ``order_by``, which must be a unique key.

    Each range partition is numbered independently and offset by the row counts of the preceding
    partitions. Checkpointing fixes the partition boundaries, so the ids stay stable if an executor is lost.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    )
    partition_expr = f"int(shiftright({name}, {_POSITION_BITS}))"
    row_counts = dict(sorted_df.groupBy(expr(partition_expr)).count().collect())
    offsets = itertools.accumulate(
        (
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0))
        ),
        initial=start,
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return sorted_df.withColumn(
        name,
        expr(
            f"array({offsets_sql})[{partition_expr}] + ({name} & {2**_POSITION_BITS - 1})"
        ),
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group, adding the 1-based row number as column ``rank`` if given.

    Spark also applies small window limits before the shuffle, so a skewed group sends only ``n`` rows
    from each task.
    """
    rank_col = rank or "_place"
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_col} <= {n}").drop("_place")
