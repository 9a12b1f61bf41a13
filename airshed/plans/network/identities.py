"""Entity resolution for stations. The history stores only names and positions, with no stable station id."""

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    pandas_udf,
)

from airshed.domain import CITY_BBOX, BoundingBox
from airshed.functions.geometry import KM_PER_DEGREE
from airshed.operators.components import connected_components
from airshed.operators.nearest import knn_join
from airshed.operators.readings import filter_bbox, filter_not_null, with_position
from airshed.runtime import checkpoint, broadcast_if_small, register_pickle_by_value
from airshed.sources.tables import read_table

register_pickle_by_value(__name__)

# Cell ids are encoded as column * _GRID_ROWS + row.
_GRID_ROWS = 2**32


def station_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve names and positions to stable station identities across renames, relocations and position jitter."""
    return resolve_identities(read_table(spark, data_dir, "measurements"))


def resolve_identities(
    measurements: DataFrame,
    max_distance_km: float = 0.025,
    min_timestamps: int = 6,
    bbox: BoundingBox = CITY_BBOX,
) -> DataFrame:
    """Return one row per placement, with its ``identity_id`` and that identity's ``n_placements``.

    A placement is a station name and position within ``bbox`` with at least ``min_timestamps`` distinct timestamps.
    Two placements match if they are within ``max_distance_km`` or their names differ only in case, surrounding
    spaces or Unicode form. Matching is transitive. The id is the identity's lowest measurement id.

    To avoid pairwise comparison, placements are bucketed into grid cells small enough that all placements in a
    cell match. The identities are the connected components of the cell graph.
    """
    placements = (
        filter_bbox(with_position(filter_not_null(measurements, "station_name")), bbox)
        .groupBy("station_name", "lon", "lat")
        .agg(
            count("*").alias("n_readings"),
            F.min("id").alias("first_id"),
            count_distinct("measured_at").alias("n_instants"),
        )
        .where(f"n_instants >= {min_timestamps}")
        .withColumn(
            "plain_name", pandas_udf(_normalize_names, "string")("station_name")
        )
    )
    placements, cell_radius = _assign_grid_cells(placements, max_distance_km, bbox)
    placements = checkpoint(placements)

    edges = _link_by_name(placements).union(
        _link_by_distance(placements, max_distance_km, cell_radius)
    )
    components = broadcast_if_small(
        connected_components(edges).withColumnRenamed("node", "cell")
    )
    labelled = placements.join(components, "cell", "left").withColumn(
        "component", coalesce("component", "cell")
    )
    identities = labelled.groupBy("component").agg(
        F.min("first_id").alias("identity_id"), count("*").alias("n_placements")
    )
    return labelled.join(broadcast_if_small(identities), "component").select(
        "station_name", "lon", "lat", "n_readings", "identity_id", "n_placements"
    )


def _normalize_names(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFC").str.lower().str.strip(" ")


def _assign_grid_cells(
    placements: DataFrame, max_distance_km: float, bbox: BoundingBox
) -> tuple[DataFrame, int]:
    """Add the ``cell`` id and the in-cell offsets ``east, north``. Also return the search radius in cells."""
    cell_height = 0.99 * max_distance_km / math.sqrt(2) / KM_PER_DEGREE
    max_cos_lat = math.cos(math.radians(min(max(bbox.south, 0), bbox.north)))
    min_cos_lat = math.cos(math.radians(max(abs(bbox.south), abs(bbox.north))))
    x = f"(lon - {bbox.west}D) / {cell_height / max_cos_lat}D"
    y = f"(lat - {bbox.south}D) / {cell_height}D"
    with_cells = placements.selectExpr(
        "*",
        f"floor({x}) * {_GRID_ROWS} + floor({y}) AS cell",
        f"{x} - floor({x}) AS east",
        f"{y} - floor({y}) AS north",
    )
    return with_cells, math.ceil(1.5 * max_cos_lat / min_cos_lat)


def _link_by_name(placements: DataFrame) -> DataFrame:
    """Return edges from each cell containing a normalized name to the lowest cell id containing that name."""
    named = placements.where("plain_name != ''")
    min_cells = broadcast_if_small(
        named.groupBy("plain_name").agg(F.min("cell").alias("b"))
    )
    return named.join(min_cells, "plain_name").selectExpr("cell AS a", "b")


def _link_by_distance(
    placements: DataFrame, max_distance_km: float, cell_radius: int
) -> DataFrame:
    """Return edges between nearby cells whose closest positions are within ``max_distance_km``."""
    positions = placements.select("cell", "lon", "lat", "east", "north").distinct()
    cell_offsets = [
        x * _GRID_ROWS + y
        for x in range(cell_radius + 1)
        for y in range(-cell_radius, cell_radius + 1)
        if (x, y) > (0, 0)
    ]
    targets = positions.selectExpr(
        "cell AS b", "lon AS near_lon", "lat AS near_lat", "east", "north"
    )
    queries = (
        positions.select("cell", "lon", "lat", explode(lit(cell_offsets)).alias("step"))
        .selectExpr("cell AS a", "cell + step AS b", "lon", "lat")
        .join(broadcast_if_small(targets.select("b").distinct()), "b", "left_semi")
    )
    nearest = knn_join(
        queries,
        targets,
        k=1,
        query_id=["lon", "lat", "b"],
        on=["b"],
        place=["east", "north"],
    )
    return nearest.where(col("distance_km") <= max_distance_km).select("a", "b")
