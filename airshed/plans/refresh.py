"""End-to-end refresh pipeline: ingest new polls, then rebuild both maps and both weather reports."""

import functools
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airshed.operators.readings import pivot_readings
from airshed.operators.zones import compute_zone_conditional_means, filter_zoned_wards
from airshed.plans.ingest.measurements import append_polls
from airshed.plans.maps.layers import (
    write_legend,
    write_marker_clusters,
    write_marker_layer,
    write_pollution_layer,
    write_risk_layer,
)
from airshed.plans.weather.fits import write_bands
from airshed.plans.weather.reports import (
    REPORT_PARAMETERS,
    write_humidity_report,
    write_weather_report,
)
from airshed.runtime import checkpoint, resolve_output_dir
from airshed.sources.logs import measurement_log
from airshed.sources.tables import read_table
from airshed.sources.versions import VersionedTable, read_published

logger = logging.getLogger(__name__)

STAGES = (
    "ingest_measurements",
    "pollution_map_zones",
    "pollution_map_markers",
    "risk_map",
    "humidity_report",
    "weather_report",
)


class StageFailed(RuntimeError):
    """Raised when a refresh stage fails. Later stages do not run, and the original exception is chained."""

    def __init__(self, stage: str):
        super().__init__(f"The refresh stopped at stage {stage}.")
        self.stage = stage


def refresh_all(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overlays: bool = True,
) -> DataFrame:
    """Ingest new polls, rebuild both maps and both weather reports, and return their summary metrics.

    Each stage finishes by committing its metrics to ``<out_dir>/figures/<stage>``, versioned by refresh number.
    If a stage fails, ``StageFailed`` identifies it, and the next call resumes the same refresh from that stage.
    If ``overlays`` is false, legends, marker clusters and chart confidence bands are skipped.

    Returns one row per ``report`` and ``item``, with its ``value``: the ingested and total row counts, the marker
    count, each zone's PM2.5 mean and risk score, and every column of the two reports.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    pipeline = _RefreshPipeline(
        spark, data_dir, out_dir, measurement_log(spark, out_dir).history, overlays
    )
    metric_tables = {
        stage: VersionedTable(
            spark, f"{out_dir}/figures/{stage}", "item string, value double"
        )
        for stage in STAGES
    }
    version = metric_tables[STAGES[-1]].next_version()
    for stage in STAGES:
        if metric_tables[stage].has(version):
            continue
        logger.info("Refresh %d: running %s.", version, stage)
        try:
            metric_tables[stage].commit(getattr(pipeline, stage)(), version)
        except Exception as error:
            raise StageFailed(stage) from error
    reports = (
        table.read([version]).select(lit(stage).alias("report"), "*")
        for stage, table in metric_tables.items()
    )
    return functools.reduce(DataFrame.unionByName, reports)


def publish_overlays(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish maps and charts from the stored history, with legends, marker clusters and confidence bands.

    Skips ingestion and builds every output from a single read of the history. Returns the legends by ``layer``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    pipeline = _RefreshPipeline(
        spark,
        data_dir,
        out_dir,
        lambda: read_table(spark, data_dir, "measurements"),
        overlays=True,
    )
    for stage in STAGES[1:]:
        getattr(pipeline, stage)()
    pollution_legend, risk_legend = (
        read_published(spark, f"{out_dir}/{legend_dir}").select(
            lit(layer).alias("layer"), "*"
        )
        for layer, legend_dir in (
            ("pollution_map_zones", "pollution_legend"),
            ("risk_map", "risk_legend"),
        )
    )
    return pollution_legend.union(risk_legend)


@dataclass
class _RefreshPipeline:
    """The refresh stages. Each stage method writes its output and returns its metrics.

    Shared inputs are computed lazily, after ingestion has committed. Every report therefore sees the same
    refreshed history, both maps reuse one spatial join, and both weather reports reuse one pivot.
    """

    spark: SparkSession
    data_dir: str
    out_dir: str
    read_history: Callable[[], DataFrame]
    overlays: bool

    def ingest_measurements(self) -> DataFrame:
        append_polls(self.spark, self.data_dir, self.out_dir)
        return _unpivot_metrics(
            self._history.selectExpr(
                "count(response_id) AS rows_added", "count(*) AS rows_total"
            )
        )

    def pollution_map_zones(self) -> DataFrame:
        zone_means = self._means.filter("has_pm25").selectExpr(
            "zone_name", "avg_pm25 AS avg_value"
        )
        layer = write_pollution_layer(zone_means, self._wards, self.out_dir)
        if self.overlays:
            write_legend(layer, "avg_value", f"{self.out_dir}/pollution_legend")
        return _select_zone_metric(layer, "avg_value")

    def pollution_map_markers(self) -> DataFrame:
        if self.overlays:
            write_marker_clusters(self._history, self.out_dir)
        return _unpivot_metrics(
            write_marker_layer(self._history, self.out_dir).selectExpr(
                "count(*) AS rows"
            )
        )

    def risk_map(self) -> DataFrame:
        layer = write_risk_layer(self._means, self._wards, self.out_dir)
        if self.overlays:
            write_legend(layer, "risk_score", f"{self.out_dir}/risk_legend")
        return _select_zone_metric(layer, "risk_score")

    def humidity_report(self) -> DataFrame:
        return _unpivot_metrics(write_humidity_report(self._wide, self.out_dir))

    def weather_report(self) -> DataFrame:
        if self.overlays:
            write_bands(self._wide, self.out_dir)
        return _unpivot_metrics(write_weather_report(self._wide, self.out_dir))

    @functools.cached_property
    def _history(self) -> DataFrame:
        return self.read_history()

    @functools.cached_property
    def _wards(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "wards")

    @functools.cached_property
    def _means(self) -> DataFrame:
        return checkpoint(compute_zone_conditional_means(self._history, self._wards))

    @functools.cached_property
    def _wide(self) -> DataFrame:
        return checkpoint(pivot_readings(self._history, REPORT_PARAMETERS))


def _unpivot_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.selectExpr(
        *(f"double({name}) AS {name}" for name in metrics.columns)
    ).unpivot([], None, "item", "value")


def _select_zone_metric(layer: DataFrame, metric_col: str) -> DataFrame:
    return (
        filter_zoned_wards(layer)
        .selectExpr("zone_name AS item", f"{metric_col} AS value")
        .distinct()
    )
