"""Harmonic interpolation on a graph: each missing node value is the mean of its neighbours' values."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from airshed.operators.components import connected_components
from airshed.operators.graph_equations import solve_in_memory
from airshed.runtime import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)


def interpolate_harmonic(links: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return interpolated ``node, value`` for each unknown node that is reachable from a node with a known value.

    ``links`` holds ``node, neighbour`` edges in both directions, and ``known_df`` holds ``node, value``. Removing
    the known nodes splits the graph into independent connected components, which are solved separately.
    """
    unknown_links_df = checkpoint(
        links.join(known_df, "node", "left_anti").join(
            known_df.toDF("neighbour", "given"), "neighbour", "left"
        )
    )
    components_df = connected_components(
        unknown_links_df.where("given IS NULL").selectExpr(
            "node AS a", "neighbour AS b"
        )
    )
    component_links_df = unknown_links_df.join(
        components_df, "node", "left"
    ).withColumn("component", coalesce("component", "node"))
    return component_links_df.groupBy("component").applyInPandas(
        _solve_component, "node bigint, value double"
    )


def _solve_component(links: pd.DataFrame) -> pd.DataFrame:
    """Solve one component's linear system by conjugate gradients, until the residual is within rounding error."""
    nodes, source_idx = np.unique(links["node"], return_inverse=True)
    has_known_value = links["given"].notna().to_numpy()
    if not has_known_value.any():
        return pd.DataFrame()
    target_idx = np.searchsorted(nodes, links["neighbour"][~has_known_value])
    known_sums = np.bincount(
        source_idx[has_known_value], links["given"][has_known_value], len(nodes)
    )
    values = solve_in_memory(
        np.bincount(source_idx),
        source_idx[~has_known_value],
        target_idx,
        1.0,
        known_sums,
    )
    return pd.DataFrame({"node": nodes, "value": values})
