"""Map layer aggregations: choropleth colour classes and marker clusters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, floor, least, lit, when

from airshed.domain import BoundingBox
from airshed.functions.geometry import mercator_pixel
from airshed.functions.values import finite_or_null
from airshed.operators.readings import filter_bbox

# Bounds of the area covered by a Web Mercator map.
_WEB_MERCATOR_BBOX = BoundingBox(-180.0, -85.0, 180.0, 85.0)


def choropleth_classes(
    stats: DataFrame, column: str, bins: int = 6, with_edges: bool = False
) -> DataFrame:
    """Add ``color_class``, the index of the equal-width bin that ``column`` falls into.

    Bins span the column's range, are numbered from 0 and include their lower edge; the last also includes the
    maximum. If all values are equal, they get the middle bin of a unit-wide range centred on them. Missing values
    get a null class. If ``with_edges`` is set, ``class_edges`` holds the lower and upper edges of the row's bin.
    """
    value = finite_or_null(column)
    low, high = stats.agg(F.min(value), F.max(value)).first()
    raw_index = (
        lit(bins // 2) if low == high else floor((value - low) * bins / (high - low))
    )
    bin_index = when(value.isNotNull(), least(raw_index, lit(bins - 1)).cast("int"))
    start, span = ((low or 0) - 0.5, 1) if low == high else (low, high - low)
    edges = when(
        value.isNotNull(),
        array(*(start + (bin_index + offset) * span / bins for offset in (0, 1))),
    )
    return stats.withColumns(
        {"color_class": bin_index} | ({"class_edges": edges} if with_edges else {})
    )


def choropleth_legend(layer: DataFrame, column: str, bins: int = 6) -> DataFrame:
    """Return the edges and the ward and zone counts for each ``color_class`` of a ward layer, including empty classes.

    If all values are equal, the legend spans a unit-wide range centred on them. A layer with no values yields no rows.
    """
    count_exprs = [
        f"named_struct('n_wards', count_if(color_class = {bin_index}), "
        f"'n_zones', bigint(size(collect_set(IF(color_class = {bin_index}, zone_name, NULL)))))"
        for bin_index in range(bins)
    ]
    summary = layer.filter("color_class IS NOT NULL").selectExpr(
        f"min({column}) - IF(min({column}) = max({column}), 0.5D, 0) AS low",
        f"max({column}) + IF(min({column}) = max({column}), 0.5D, 0) AS high",
        f"array({', '.join(count_exprs)}) AS classes",
    )
    classes = summary.filter("low IS NOT NULL").selectExpr(
        "*", "posexplode(classes) AS (color_class, counts)"
    )
    return classes.selectExpr(
        "color_class",
        f"low + color_class * (high - low) / {bins} AS lower_edge",
        f"IF(color_class = {bins - 1}, high, low + (color_class + 1) * (high - low) / {bins}) AS upper_edge",
        "counts.*",
    )


def cluster_points(
    points: DataFrame, zooms: Sequence[int] = range(19), cell_px: int = 80
) -> DataFrame:
    """Cluster points on a square pixel grid, returning ``zoom, cell_x, cell_y, n_markers`` and the mean ``lat, lon``.

    Each cell covers exactly four cells of the next zoom level, so the points are aggregated once at the
    maximum zoom and those aggregates are rolled up to the other levels.
    """
    max_zoom = max(zooms)
    x, y = mercator_pixel("lon", "lat", max_zoom)
    max_zoom_cells = (
        filter_bbox(points, _WEB_MERCATOR_BBOX)
        .groupBy(floor(x / cell_px).alias("x"), floor(y / cell_px).alias("y"))
        .agg(
            count("*").alias("n"), F.sum("lat").alias("lat"), F.sum("lon").alias("lon")
        )
    )
    cell_keys = [
        expr(f"shiftright({axis}, {max_zoom} - zoom) AS cell_{axis}") for axis in "xy"
    ]
    return (
        max_zoom_cells.withColumn("zoom", explode(lit(list(zooms))))
        .groupBy("zoom", *cell_keys)
        .agg(
            F.sum("n").alias("n_markers"),
            expr("sum(lat) / sum(n) AS lat"),
            expr("sum(lon) / sum(n) AS lon"),
        )
    )
