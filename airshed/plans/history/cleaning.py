"""Measurement validation and unit normalization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    col,
    concat_ws,
    explode,
    expr,
    isnull,
    split,
    when,
)

from airshed.domain import PARAMETERS
from airshed.functions.geometry import in_bbox
from airshed.functions.units import out_of_range, standard_unit, to_standard_unit
from airshed.functions.values import finite_or_null
from airshed.operators.readings import filter_parameters
from airshed.runtime import resolve_output_dir
from airshed.sources.tables import read_table
from airshed.sources.versions import VersionedTable


def validate_measurements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run data quality checks on the history and return one row per measurement and violated rule.

    Writes the ``verdict=clean`` and ``verdict=quarantine`` partitions of ``<out_dir>/validated``. Both are built
    from the same input files and committed atomically, so every measurement is in exactly one of them.
    """
    checked = with_rule_violations(read_table(spark, data_dir, "measurements"))
    classified = checked.selectExpr(
        "*", "IF(size(rules) = 0, 'clean', 'quarantine') AS verdict"
    )
    table = VersionedTable(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/validated",
        classified.schema,
        partition_by="verdict",
    )
    partitions = {
        verdict: classified.filter(col("verdict") == verdict)
        for verdict in ("clean", "quarantine")
    }
    committed = table.read([table.commit_parts(partitions)])
    quarantined = committed.filter("verdict = 'quarantine'")
    return quarantined.select(
        "id", explode("rules").alias("rule"), "station_name", "pollutant", "value"
    )


def with_rule_violations(measurements: DataFrame) -> DataFrame:
    """Add ``rules``, an array of the names of the rules that each measurement violates."""
    pollutant = col("pollutant")
    has_position = (
        finite_or_null("geom.x").isNotNull() & finite_or_null("geom.y").isNotNull()
    )
    rules = {
        "no_station": expr("station_name IS NULL OR trim(station_name) = ''"),
        "no_time": isnull("measured_at"),
        "unknown_parameter": pollutant.isNull() | ~pollutant.isin(*PARAMETERS),
        "no_value": finite_or_null("value").isNull(),
        "no_unit": isnull("unit"),
        "out_of_range": out_of_range("pollutant", "value"),
        "no_position": ~has_position,
        "outside_box": has_position & ~in_bbox("geom.x", "geom.y"),
    }
    violations = concat_ws(
        " ", *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return measurements.withColumn("rules", array_remove(split(violations, " "), ""))


def normalize_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reading of a known parameter to that parameter's standard unit."""
    readings = filter_parameters(read_table(spark, data_dir, "measurements"))
    return readings.select(
        *("id", "pollutant", "value", "unit"),
        to_standard_unit("pollutant", "value", "unit").alias("std_value"),
        standard_unit("pollutant").alias("std_unit"),
    )
