"""Connected components of a graph stored as a DataFrame of edges."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from airshed.runtime import checkpoint, broadcast_if_small, checkpoint_with_stats

_NODE_BYTES = 48
_PASSES_PER_CONVERGENCE_CHECK = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a, b`` with its ``component``, the smallest reachable node id.

    The smallest node of each component is omitted from the result. Large-star and small-star steps
    alternate until every component is a star. The number of iterations is logarithmic in the length of the
    longest path (Kiveris et al., "Connected components in MapReduce and beyond", 2014).
    """
    star_edges = checkpoint(
        _deduplicate_edges(
            edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
        )
    )
    iteration = 0
    while (stats := _graph_stats(star_edges)).n_tangled:
        size_bytes = stats.n_nodes * _NODE_BYTES
        star_edges = checkpoint(
            _small_star(_large_star(star_edges, size_bytes), size_bytes)
        )
        iteration += 1
        if iteration % _PASSES_PER_CONVERGENCE_CHECK == 0:
            star_edges = checkpoint_with_stats(star_edges)
    return star_edges.withColumnRenamed("other", "component")


def _large_star(edges: DataFrame, size_bytes: int) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("other")).agg(
        F.min("other").alias("lowest")
    )
    joined = edges.join(broadcast_if_small(min_neighbours, size_bytes), "other", "left")
    return _deduplicate_edges(
        joined.selectExpr("node", "coalesce(lowest, other) AS other")
    )


def _small_star(edges: DataFrame, size_bytes: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    joined = edges.join(broadcast_if_small(min_neighbours, size_bytes), "node")
    return _deduplicate_edges(
        joined.selectExpr("IF(other = lowest, node, other) AS node", "lowest AS other")
    )


def _graph_stats(edges: DataFrame) -> Row:
    """Count all nodes (``n_nodes``) and those that violate the star structure (``n_tangled``).

    A node violates it if it has an edge to a smaller node and at least one other edge.
    """
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, is_higher)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_higher) AND count(*) > 1 AS tangled")
    )
    return nodes.selectExpr(
        "count(*) AS n_nodes", "count_if(tangled) AS n_tangled"
    ).first()


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("node != other").distinct()
