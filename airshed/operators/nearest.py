"""Exact k-nearest-neighbour joins that avoid a cross join of queries and targets.

Queries and targets are shuffled into cells holding at most one block of targets, where a task prunes candidates by
the minimum and maximum distances between bounding boxes (Roussopoulos, Kelley and Vincent, "Nearest neighbor
queries", 1995). Larger groups are first sorted along a Z-order curve and split into equal-sized leaves, which are
subdivided into small index nodes (Kamel and Faloutsos, "On packing R-trees", 1993). Running the same search on the
nodes' bounding boxes routes each query to the leaves that can contain one of its k nearest targets, usually just one.
No search radius is needed, and a query is only compared with the near edge of a dense cluster.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    xxhash64,
)
from pyspark.sql.types import StructType

from airshed.functions.geometry import haversine_km, unit_vector
from airshed.operators.numbering import top_n_per_group
from airshed.runtime import (
    BLOCK_ROWS_KEY,
    checkpoint,
    broadcast_if_small,
    row_bytes,
    register_pickle_by_value,
    get_setting,
    repartition_across_cluster,
    get_max_task_rows,
)

register_pickle_by_value(__name__)

# Maximum number of boxes per index node.
_BOXES_PER_NODE = 16
# Groups up to this size are never split, since they might not yield fewer index nodes than targets.
_MIN_BLOCK_ROWS = 512
# Grid resolution of the Z-order curve along each axis.
_Z_ORDER_STEPS = 2**30
# Number of query-target pairs that a task compares in one batch.
_PAIR_BATCH_SIZE = 4096
# Prevents floating-point error in the distance bounds from dropping ties.
_DISTANCE_TOLERANCE = 1e-12


class Extent(NamedTuple):
    """A target's bounding box corners (``low``, ``high``) and its two spatial partitioning coordinates (``place``)."""

    low: Sequence[Column]
    high: Sequence[Column]
    place: Sequence[Column]


class _SearchConfig(NamedTuple):
    """Search parameters shared by the target and index node levels."""

    query_id: Sequence[str]
    on: Sequence[str]
    axes: range
    k: int
    slack: float


def neighbour_medians(
    stations: DataFrame, on: Sequence[str], value_cols: Sequence[str], k: int
) -> DataFrame:
    """For each station at ``lon, lat``, compute medians over the ``k`` nearest other stations with the same ``on`` keys.

    Returns ``station_name``, ``on`` and ``value_cols`` with ``n_neighbours``, ``farthest_km``, and the neighbours'
    median of each value column as ``near_<value>``. Distance ties are broken by station name.
    """
    station_keys = ["station_name", *on]
    neighbour_exprs = [
        f"{name} AS near_{name}" for name in ("station_name", "lon", "lat", *value_cols)
    ]
    # Among co-located stations, only the first k + 1 by name can be selected as neighbours.
    candidates = top_n_per_group(
        stations.selectExpr(*on, *neighbour_exprs),
        [*on, "near_lon", "near_lat"],
        ["near_station_name"],
        k + 1,
    )
    nearest = knn_join(
        stations,
        candidates,
        k + 1,
        query_id=station_keys,
        on=on,
        tie_break=["near_station_name"],
    )
    nearest = nearest.selectExpr("*", "near_station_name = station_name AS is_self")
    return (
        top_n_per_group(nearest, station_keys, ["is_self", "nearness"], k)
        .groupBy(*station_keys, *value_cols)
        .agg(
            expr("int(count_if(NOT is_self)) AS n_neighbours"),
            expr("max(IF(is_self, NULL, distance_km)) AS farthest_km"),
            *(
                expr(f"median(IF(is_self, NULL, near_{name})) AS near_{name}")
                for name in value_cols
            ),
        )
    )


def knn_join(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    query_id: Sequence[str],
    on: Sequence[str] = (),
    tie_break: Sequence[str] = ("near_lon", "near_lat"),
    place: Sequence[str] = ("near_lon", "near_lat"),
) -> DataFrame:
    """Join each query at ``lon, lat`` to its ``k`` nearest targets at ``near_lon, near_lat``.

    Only targets that match on the join keys ``on`` are considered, and ``query_id`` must uniquely identify a query.
    Adds the great-circle ``distance_km`` and the 1-based rank ``nearness``. Callers must limit co-located targets
    to at most ``k``. ``place`` may name other coordinates that partition a group's targets more evenly.
    """
    target_coords = unit_vector("near_lon", "near_lat")
    extent = Extent(target_coords, target_coords, [col(name) for name in place])
    candidates = find_knn_candidates(
        queries, unit_vector("lon", "lat"), targets, extent, k, query_id, on
    )
    with_distance = candidates.withColumn(
        "distance_km", haversine_km("lon", "lat", "near_lon", "near_lat")
    )
    return top_n_per_group(
        with_distance, query_id, ["distance_km", *tie_break], k, rank="nearness"
    )


def find_knn_candidates(
    queries: DataFrame,
    query_coords: Sequence[Column],
    targets: DataFrame,
    extent: Extent,
    k: int,
    query_id: Sequence[str],
    on: Sequence[str] = (),
    slack: float = 0.0,
) -> DataFrame:
    """Join each query to a small superset of the targets within its k-th nearest distance plus ``slack``.

    Distances are Euclidean, in the coordinate space of ``query_coords`` and ``extent``.
    """
    coord_cols = {f"_at{axis}": value for axis, value in enumerate(query_coords)}
    query_points = checkpoint(queries.withColumns(coord_cols | {"_leaf": lit(0)}))
    bbox_cols = {f"_low{axis}": value for axis, value in enumerate(extent.low)}
    bbox_cols |= {f"_high{axis}": value for axis, value in enumerate(extent.high)}
    boxes = targets.withColumns(
        bbox_cols | dict(zip(("_u", "_v"), extent.place)) | {"_held": lit(1)}
    )
    target_cols = [name for name in targets.columns if name not in queries.columns]
    return _join_candidate_boxes(
        query_points,
        boxes,
        _SearchConfig(query_id, on, range(len(query_coords)), k, slack),
        queries.columns,
        target_cols,
    )


def _join_candidate_boxes(
    queries: DataFrame,
    boxes: DataFrame,
    config: _SearchConfig,
    query_cols: list[str],
    box_cols: list[str],
) -> DataFrame:
    """Join each query to every box that can contain one of its candidates, selecting ``query_cols`` and ``box_cols``.

    ``_held`` is the number of targets in a box, and ``_inside`` is the leaf that an index node belongs to. When
    searching index nodes, each query gets one row per leaf, with ``_reach`` bounding its search distance there.
    """
    block_rows = max(_MIN_BLOCK_ROWS, get_setting(queries.sparkSession, BLOCK_ROWS_KEY))
    boxes = checkpoint(boxes.withColumn("_leaf", lit(0)))
    n_boxes, max_group_size = (
        n or 0
        for n in boxes.groupBy(*config.on)
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    if needs_split := max_group_size > block_rows:
        boxes = _pack_boxes(boxes.drop("_leaf"), config.on, n_boxes, block_rows)
        routed = _join_candidate_boxes(
            queries,
            _build_node_boxes(boxes, config),
            config,
            queries.drop("_leaf").columns,
            ["_inside"],
        )
        queries = checkpoint(routed.withColumnRenamed("_inside", "_leaf"))
    leaf_boxes = boxes.drop("_u", "_v", "_z", "_bundle")
    query_blocks, box_blocks = _assign_blocks(
        queries, leaf_boxes, [*config.on, "_leaf"], n_boxes, block_rows
    )
    is_routing = "_inside" in box_cols

    def join_block(query_table: pa.Table, box_table: pa.Table) -> pa.Table:
        max_dist = (
            query_table["_reach"].to_numpy().copy()
            if "_reach" in query_table.column_names
            else np.full(len(query_table), np.inf)
        )
        query_rows, box_rows = np.hstack(
            [
                np.empty((2, 0), int),
                *_iter_candidate_pairs(query_table, box_table, max_dist, config),
            ]
        )
        query_rows, box_rows = np.divmod(
            np.unique(query_rows * len(box_table) + box_rows), len(box_table)
        )
        columns = {name: query_table[name].take(query_rows) for name in query_cols}
        columns |= {name: box_table[name].take(box_rows) for name in box_cols}
        return pa.table(
            columns | ({"_reach": max_dist[query_rows]} if is_routing else {})
        )

    schema = StructType(
        [
            *(queries.schema[name] for name in query_cols),
            *(boxes.schema[name] for name in box_cols),
        ]
    )
    schema = schema.add("_reach", "double") if is_routing else schema
    pairs = (
        query_blocks.groupBy("_block")
        .cogroup(box_blocks.groupBy("_block"))
        .applyInArrow(join_block, schema)
    )
    # Deduplicate when the index nodes were themselves split, since several tasks may then return the same leaf.
    return (
        pairs.dropDuplicates([*config.query_id, "_inside"])
        if needs_split and is_routing
        else pairs
    )


def _pack_boxes(
    boxes: DataFrame, on: Sequence[str], n_boxes: int, block_rows: int
) -> DataFrame:
    """Assign each box an index node id (``_bundle``) and a leaf id (``_leaf``) in Z-order.

    A leaf fills half a block, so one block can hold an equal number of queries plus those from around its boundary.
    """
    spark = boxes.sparkSession
    n_partitions = max(
        min(spark.sparkContext.defaultParallelism, n_boxes / block_rows),
        n_boxes / get_max_task_rows(spark),
    )
    sorted_boxes = (
        _with_z_order(boxes)
        .repartitionByRange(math.ceil(n_partitions), *on, "_z")
        .sortWithinPartitions(*on, "_z")
    )
    with_node_ids = sorted_boxes.selectExpr(
        "*", f"monotonically_increasing_id() DIV {_BOXES_PER_NODE} AS _bundle"
    )
    return checkpoint(with_node_ids).selectExpr(
        "*", f"_bundle DIV {block_rows // (2 * _BOXES_PER_NODE)} AS _leaf"
    )


def _with_z_order(boxes: DataFrame) -> DataFrame:
    """Quantise ``_u, _v`` to an integer grid and interleave their bits into the Z-order (Morton) code ``_z``."""
    bounds_exprs = [
        "min(_u)",
        "min(_v)",
        "greatest(max(_u) - min(_u), max(_v) - min(_v))",
    ]
    min_u, min_v, span = boxes.selectExpr(*bounds_exprs).first()
    spread_bits = []
    for name, origin in (("_u", min_u), ("_v", min_v)):
        boxes = boxes.withColumn(
            name,
            expr(
                f"int(({name} - {origin or 0}D) / {span or 1}D * {_Z_ORDER_STEPS - 1})"
            ),
        )
        bits = col(name).cast("long")
        for shift in (16, 8, 4, 2, 1):
            # The mask alternates runs of ones and zeros.
            bits = bits.bitwiseOR(shiftleft(bits, shift)).bitwiseAND(
                (2**64 - 1) // (2**shift + 1)
            )
        spread_bits.append(bits)
    return boxes.withColumn("_z", spread_bits[0] + 2 * spread_bits[1])


def _build_node_boxes(packed_boxes: DataFrame, config: _SearchConfig) -> DataFrame:
    """Compute the bounding box of each index node, with its leaf id as ``_inside``.

    The Z-order curve is discontinuous, so a box could span other leaves and match all their queries. To prevent this,
    nodes are split by the highest bits in which their Z-order codes differ from the leaf's first and last codes.
    """
    leaf_keys = [*config.on, "_leaf"]
    z_ranges = packed_boxes.groupBy(*leaf_keys).agg(
        F.min("_z").alias("_first"), F.max("_z").alias("_last")
    )
    diff_bit_cols = {
        bound: expr(f"floor(log2(_z ^ {bound}))") for bound in ("_first", "_last")
    }
    with_diff_bits = packed_boxes.join(
        broadcast_if_small(z_ranges), leaf_keys
    ).withColumns(diff_bit_cols)
    node_boxes = with_diff_bits.groupBy(*leaf_keys, "_bundle", *diff_bit_cols).agg(
        F.sum("_held").alias("_held"),
        *(F.min(name).alias(name) for name in ("_u", "_v")),
        *(expr(f"min(_low{axis}) AS _low{axis}") for axis in config.axes),
        *(expr(f"max(_high{axis}) AS _high{axis}") for axis in config.axes),
    )
    return node_boxes.drop("_bundle", *diff_bit_cols).withColumnRenamed(
        "_leaf", "_inside"
    )


def _assign_blocks(
    queries: DataFrame,
    boxes: DataFrame,
    cell_keys: list[str],
    n_boxes: int,
    block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Partition queries and boxes by ``_block``, with their cell ids in ``_sought`` and ``_home`` respectively.

    Small cells share a block. Hot cells are salted to avoid skew: their queries are spread over several blocks, and
    their boxes are replicated to each one.
    """
    query_counts = queries.groupBy(*cell_keys).agg(count("*").alias("_queries"))
    cells = checkpoint(query_counts.withColumn("_cell", monotonically_increasing_id()))
    n_queries, size_bytes = (
        total or 0
        for total in cells.agg(F.sum("_queries"), F.sum(row_bytes(cells))).first()
    )
    cells = broadcast_if_small(cells, size_bytes)
    n_blocks = (
        n_queries + n_boxes
    ) // block_rows + 4 * queries.sparkSession.sparkContext.defaultParallelism
    n_salts = ceil(col("_queries") / block_rows)
    block = pmod(F.hash("_cell") + col("_lot"), lit(n_blocks)).alias("_block")
    salted_queries = queries.join(cells, cell_keys).withColumn(
        "_lot", pmod(xxhash64(*queries.columns), n_salts)
    )
    salted_boxes = boxes.join(cells, cell_keys).withColumn(
        "_lot", explode(sequence(lit(0), n_salts - 1))
    )
    salted_queries = salted_queries.select(
        *queries.drop("_leaf").columns, col("_cell").alias("_sought"), block
    )
    salted_boxes = salted_boxes.select(
        *boxes.drop(*cell_keys).columns, col("_cell").alias("_home"), block
    )
    return repartition_across_cluster(
        salted_queries, "_block"
    ), repartition_across_cluster(salted_boxes, "_block")


def _iter_candidate_pairs(
    query_table: pa.Table,
    box_table: pa.Table,
    max_dist: np.ndarray,
    config: _SearchConfig,
) -> Iterator[np.ndarray]:
    """Yield batches of same-cell candidate pairs as 2 x N arrays of query and box row indices.

    A cell's queries are bisected repeatedly, and each half keeps only the boxes within range of its bounding box.
    Each leaf is represented by its first index node, so bisection stops as soon as one leaf remains. ``max_dist``
    holds an upper bound on each query's distance to its candidates and is tightened in place.
    """
    coords, low, high = (
        np.stack([table[f"{prefix}{axis}"].to_numpy() for axis in config.axes]).astype(
            float
        )
        for table, prefix in (
            (query_table, "_at"),
            (box_table, "_low"),
            (box_table, "_high"),
        )
    )
    target_counts = box_table["_held"].to_numpy()
    representatives = np.arange(len(box_table))
    if "_inside" in box_table.column_names:
        _, first_rows, leaf_idx = np.unique(
            box_table["_inside"].to_numpy(), return_index=True, return_inverse=True
        )
        representatives = first_rows[leaf_idx]
    queries_by_cell = _group_indices_by_value(query_table["_sought"].to_numpy())
    boxes_by_cell = _group_indices_by_value(box_table["_home"].to_numpy())
    pending = [
        (query_rows, boxes_by_cell[cell])
        for cell, query_rows in queries_by_cell.items()
        if cell in boxes_by_cell
    ]
    while pending:
        query_rows, box_rows = pending.pop()
        points, candidate_rows = coords.take(query_rows, 1), representatives[box_rows]
        boxes = low.take(box_rows, 1), high.take(box_rows, 1), target_counts[box_rows]
        if (candidate_rows == candidate_rows[0]).all():
            yield np.stack([query_rows, np.full_like(query_rows, candidate_rows[0])])
        elif (
            len(query_rows) == 1 or len(query_rows) * len(box_rows) <= _PAIR_BATCH_SIZE
        ):
            is_candidate, max_dist[query_rows] = _prune_boxes(
                points, points, max_dist[query_rows], boxes, config
            )
            query_idx, box_idx = np.nonzero(is_candidate)
            yield np.stack([query_rows[query_idx], candidate_rows[box_idx]])
        else:
            order, starts = np.argsort(points[np.ptp(points, axis=1).argmax()]), [
                0,
                len(query_rows) // 2,
            ]
            corners = (
                ufunc.reduceat(points.take(order, 1), starts, axis=1)
                for ufunc in (np.minimum, np.maximum)
            )
            is_candidate, _ = _prune_boxes(
                *corners, max_dist[query_rows].max(), boxes, config
            )
            halves = zip(np.split(query_rows[order], starts[1:]), is_candidate)
            pending.extend(
                (half, box_rows[mask]) for half, mask in halves if mask.any()
            )


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values)
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def _prune_boxes(
    query_low: np.ndarray,
    query_high: np.ndarray,
    max_dist: np.ndarray | float,
    boxes: tuple[np.ndarray, ...],
    config: _SearchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the boxes that can contain a candidate for each query box, and the tightened ``max_dist``.

    The corners ``query_low`` and ``query_high`` have one row per axis and one column per query box; the results have
    one row per query box. A query is guaranteed k targets within the distance to the far corners of any k boxes, or
    of a single box containing at least k targets.
    """
    low, high, target_counts = boxes
    min_sq_dist = max_sq_dist = 0
    for query_min, query_max, box_min, box_max in zip(
        query_low[..., None], query_high[..., None], low, high
    ):
        gap_before = box_min - query_max
        gap_after = query_min - box_max
        min_sq_dist = (
            min_sq_dist + np.maximum(np.maximum(gap_before, gap_after), 0) ** 2
        )
        max_sq_dist = max_sq_dist + np.minimum(gap_before, gap_after) ** 2
    kth_sq_bound = max_sq_dist[:, target_counts >= config.k].min(axis=1, initial=np.inf)
    if len(target_counts) >= config.k:
        kth_sq_bound = np.minimum(
            kth_sq_bound, np.partition(max_sq_dist, config.k - 1)[:, config.k - 1]
        )
    max_dist = np.fmin(
        max_dist,
        np.sqrt(kth_sq_bound) * (1 + _DISTANCE_TOLERANCE)
        + config.slack
        + _DISTANCE_TOLERANCE,
    )
    return ~(np.sqrt(min_sq_dist) > max_dist[:, None]), max_dist
