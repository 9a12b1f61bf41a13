"""Grid-based detection of contiguous polluted areas, independent of ward boundaries."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    floor,
    pandas_udf,
    sort_array,
    struct,
)

from airshed.domain import PM25_LIMIT
from airshed.operators.readings import (
    filter_bbox,
    filter_valid_pm25,
    with_day,
    with_position,
)
from airshed.runtime import register_pickle_by_value
from airshed.sources.tables import read_table

register_pickle_by_value(__name__)

# Cells are about 850 m wide, giving a 33 by 52 grid over the city bounding box.
_CELLS_PER_DEGREE = 128


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells whose mean PM2.5 exceeds the limit into daily hotspots."""
    return find_hotspots(read_table(spark, data_dir, "measurements"))


def find_hotspots(measurements: DataFrame, limit: float = PM25_LIMIT) -> DataFrame:
    """Return one row per day and cell above ``limit``, with the size and peak of its region.

    Regions are 8-connected components (cells sharing a side or corner), identified by their minimum cell.
    Readings are first aggregated to at most 1,716 cells per day, so each day can be labelled in memory.
    """
    readings = filter_bbox(
        with_position(with_day(filter_valid_pm25(measurements, "measured_at")))
    )
    x, y = (
        floor(col(coord_col) * _CELLS_PER_DEGREE).cast("int")
        for coord_col in ("lon", "lat")
    )
    cell_means = readings.groupBy("day", x.alias("cell_x"), y.alias("cell_y")).agg(
        avg("value").alias("avg_pm25")
    )
    hotspot_cells = cell_means.where(col("avg_pm25") > limit)
    cells_by_day = hotspot_cells.groupBy("day").agg(
        sort_array(collect_list(struct("cell_x", "cell_y", "avg_pm25"))).alias("cells")
    )
    labelled = (
        cells_by_day.withColumn(
            "lowest",
            pandas_udf(_label_region_batch, "array<int>")(
                "cells.cell_x", "cells.cell_y"
            ),
        )
        .selectExpr(
            "day",
            "inline(zip_with(cells, lowest, (cell, i) -> named_struct('own', cell, 'low', cells[i])))",
        )
        .selectExpr("day", "own.*", "low.cell_x AS region_x", "low.cell_y AS region_y")
    )
    region_window = Window.partitionBy("day", "region_x", "region_y")
    return labelled.withColumns(
        {
            "region_cells": count("*").over(region_window),
            "region_peak": F.max("avg_pm25").over(region_window),
        }
    )


def _label_region_batch(xs: pd.Series, ys: pd.Series) -> pd.Series:
    return pd.Series([_label_connected_cells(x, y) for x, y in zip(xs, ys)])


def _label_connected_cells(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Label each of one day's sorted cells with the index of the first cell in its connected component."""
    x, y, labels = x - x.min() + 1, y - y.min() + 1, np.arange(len(x))
    grid = np.full((x.max() + 2, y.max() + 2), -1)
    grid[x, y] = labels
    neighbours = np.stack(
        [grid[x + dx, y + dy] for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
    )
    neighbours = np.where(neighbours < 0, labels, neighbours)
    while not np.array_equal(
        new_labels := labels[labels[neighbours].min(axis=0)], labels
    ):
        labels = new_labels
    return labels
