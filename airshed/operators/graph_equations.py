"""Preconditioned conjugate gradient solver for Laplacian systems on weighted graphs."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, xxhash64

from airshed.operators.components import connected_components
from airshed.runtime import (
    BLOCK_ROWS_KEY,
    checkpoint,
    broadcast_if_small,
    register_pickle_by_value,
    get_setting,
    get_max_task_rows,
)

register_pickle_by_value(__name__)

_MAX_PASSES = 1000
# Convergence tolerance for the residual norm, relative to the norm of the right-hand side.
_TOLERANCE = 1e-11
# Oversized partitions are split by dropping edges below this weight, then below its square, and so on.
_WEIGHT_STEP = 8
_NODE_BYTES = 64


def solve_laplacian_system(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Solve ``(I + L) value = target``, where L is the weighted graph Laplacian, and return ``node, value``.

    ``edges`` holds ``node, neighbour, weight`` in both directions, and ``targets`` holds ``node, target`` for every
    node with an edge. The graph is cut at its lowest-weight edges into partitions that each fit in one task. Each
    iteration solves the partitions independently (block Jacobi preconditioning) and takes a conjugate gradient step.
    A single-partition graph converges in one iteration. Larger graphs need only a few, because the high-weight edges
    that slow convergence stay within partitions.
    """
    nodes, n_nodes, n_edges = _partition_graph(edges)
    size_bytes = n_nodes * _NODE_BYTES
    block = pmod(
        xxhash64("part"),
        lit(1 + n_edges // get_setting(edges.sparkSession, BLOCK_ROWS_KEY)),
    ).alias("block")
    inner_edges = edges.join(
        broadcast_if_small(nodes.select("node", "part"), size_bytes), "node"
    )
    inner_edges = inner_edges.join(
        broadcast_if_small(nodes.selectExpr("node AS neighbour", "part"), size_bytes),
        ["neighbour", "part"],
    )
    inner_edges = checkpoint(inner_edges.select("node", "neighbour", "weight", block))
    state = (
        nodes.select("node", "diagonal", block)
        .join(targets, "node")
        .withColumnRenamed("target", "residual")
    )
    state = checkpoint(state.selectExpr("*", "0D AS value", "0D AS way", "0D AS pull"))
    stop_threshold = _TOLERANCE**2 * _squared_residual(state)
    rho = alpha = None
    for _ in range(_MAX_PASSES):
        if _squared_residual(state) <= stop_threshold:
            return state.select("node", "value")
        state = checkpoint(_apply_preconditioner(state, inner_edges, edges, size_bytes))
        prev_rho = rho
        rho, curvature = state.selectExpr(
            "sum(residual * guess)", "sum(effect * guess)"
        ).first()
        beta = rho / prev_rho if prev_rho else 0.0
        alpha = rho / (curvature - (beta * rho / alpha if beta else 0))
        state = state.withColumns(
            {
                "way": expr(f"guess + {beta}D * way"),
                "pull": expr(f"effect + {beta}D * pull"),
            }
        )
        updates = {
            "value": expr(f"value + {alpha}D * way"),
            "residual": expr(f"residual - {alpha}D * pull"),
        }
        state = state.withColumns(updates).drop("guess", "effect")
    raise ArithmeticError("The equations on the graph did not converge.")


def solve_in_memory(
    diagonal: np.ndarray,
    source: np.ndarray,
    target: np.ndarray,
    weights: np.ndarray | float,
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve a positive definite system with the given ``diagonal`` and entries ``-weights`` at ``source, target``."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    rho = residual @ direction
    stop_threshold = rho * 1e-28
    while rho > stop_threshold:
        matvec = diagonal * direction - np.bincount(
            source, weights * direction[target], len(rhs)
        )
        alpha = rho / (direction @ matvec)
        solution = solution + alpha * direction
        residual = residual - alpha * matvec
        rho, prev_rho = residual @ (residual / diagonal), rho
        direction = residual / diagonal + rho / prev_rho * direction
    return solution


def _squared_residual(state: DataFrame) -> float:
    return state.selectExpr("sum(residual * residual)").first()[0] or 0.0


def _partition_graph(edges: DataFrame) -> tuple[DataFrame, int, int]:
    """Return each ``node`` with its ``diagonal`` entry and partition (``part``), plus the node and edge counts."""
    nodes = edges.groupBy("node").agg(
        count("*").alias("n_links"), (1.0 + F.sum("weight")).alias("diagonal")
    )
    nodes = checkpoint(nodes.withColumn("part", lit(0).cast("bigint")))
    n_nodes, n_edges = nodes.selectExpr("count(*)", "coalesce(sum(n_links), 0)").first()
    too_large = expr(
        f"least(sum(n_links), pow(count(*), 2)) > {get_max_task_rows(edges.sparkSession)} AS too_large"
    )
    min_weight = 1
    while not (
        oversized_parts := nodes.groupBy("part").agg(too_large).where("too_large")
    ).isEmpty():
        min_weight *= _WEIGHT_STEP
        nodes = nodes.join(
            broadcast_if_small(oversized_parts, n_nodes * _NODE_BYTES), "part", "left"
        )
        heavy_edges = edges.where(col("weight") >= min_weight).join(
            nodes.where("too_large"), "node", "left_semi"
        )
        components = connected_components(
            heavy_edges.selectExpr("node AS a", "neighbour AS b")
        )
        part_expr = "IF(too_large, xxhash64(coalesce(component, node)), part) AS part"
        nodes = checkpoint(
            nodes.join(components, "node", "left").selectExpr(
                "node", "n_links", "diagonal", part_expr
            )
        )
    return nodes, n_nodes, n_edges


def _apply_preconditioner(
    state: DataFrame, inner: DataFrame, edges: DataFrame, size_bytes: int
) -> DataFrame:
    """Add the preconditioned residual (``guess``) and its product with the full system matrix (``effect``).

    Each partition is solved independently, using only the intra-partition edges in ``inner``.
    """
    blocks = state.groupBy("block").cogroup(
        inner.toDF("source", "neighbour", "weight", "home").groupBy("home")
    )
    preconditioned = checkpoint(
        blocks.applyInPandas(_solve_block, f"{state.schema.toDDL()}, guess double")
    )
    neighbours = edges.join(
        broadcast_if_small(
            preconditioned.selectExpr("node AS neighbour", "guess"), size_bytes
        ),
        "neighbour",
    )
    # Spark estimates a join's size as the product of its inputs. Joining the sums back would square that estimate on
    # every iteration until computing it took longer than the job itself, so union and aggregate instead.
    terms = preconditioned.selectExpr("*", "diagonal * guess AS effect").unionByName(
        neighbours.selectExpr("node", "-weight * guess AS effect"),
        allowMissingColumns=True,
    )
    passthrough_aggs = (
        F.max(name).alias(name) for name in preconditioned.drop("node").columns
    )
    return terms.groupBy("node").agg(*passthrough_aggs, F.sum("effect").alias("effect"))


def _solve_block(nodes: pd.DataFrame, inner: pd.DataFrame) -> pd.DataFrame:
    source, target = (
        pd.Index(nodes["node"]).get_indexer(inner[endpoint])
        for endpoint in ("source", "neighbour")
    )
    diagonal, residual = nodes[["diagonal", "residual"]].to_numpy().T
    return nodes.assign(
        guess=solve_in_memory(
            diagonal, source, target, inner["weight"].to_numpy(float), residual
        )
    )
