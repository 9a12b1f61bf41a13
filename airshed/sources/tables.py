"""Read the input tables in a data directory with their declared schemas.

A table is a file or directory named ``<name>.parquet``. The two payload tables may instead be ``<name>.json``, a
directory where the collector writes JSON Lines files, and the boundary files may be raw GeoJSON files in
``boundary_files/``. If the ingestion jobs write to the data directory itself, all other jobs read their
output: the appended measurements and stations, and the latest version of the wards.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airshed.sources import folders
from airshed.sources.geojson import read_boundary_files
from airshed.sources.logs import measurement_log, station_log
from airshed.sources.schemas import SCHEMAS
from airshed.sources.versions import VersionedTable

PAYLOAD_TABLES = ("location_payloads", "latest_payloads")
_LOG_FACTORIES = {"measurements": measurement_log, "stations": station_log}

# Fail on malformed records instead of silently losing them.
_READ_OPTIONS = {"mode": "FAILFAST"}
# By default, a file stream skips files more than a week older than the newest file.
_STREAM_OPTIONS = _READ_OPTIONS | {"maxFileAge": "36500d"}
# Limit how much of a backlog a single micro-batch processes.
_BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(512 * 2**30)}


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of an input table in ``data_dir``. The extension indicates its format."""
    stem = f"{str(data_dir).rstrip('/')}/{name}"
    if name in PAYLOAD_TABLES and folders.exists(spark, f"{stem}.json"):
        return f"{stem}.json"
    return f"{stem}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    table_dir = f"{data_dir}/{name}"
    if folders.exists(spark, table_dir):
        if name == "boundary_files":
            return read_boundary_files(spark, table_dir)
        if name in _LOG_FACTORIES:
            if (log := _LOG_FACTORIES[name](spark, data_dir)).has(0):
                return log.history().to(StructType.fromDDL(SCHEMAS[name]))
        elif (table := VersionedTable(spark, table_dir, SCHEMAS[name])).versions():
            return table.latest()
    path = resolve_table_path(spark, data_dir, name)
    return spark.read.load(
        folders.literal(path), path.rpartition(".")[2], SCHEMAS[name], **_READ_OPTIONS
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an append-only table as a stream of its source files and the versions appended by the ingest job."""
    parent_dir, _, source_name = resolve_table_path(spark, data_dir, name).rpartition(
        "/"
    )
    if not folders.exists(spark, parent_dir):
        raise FileNotFoundError(f"There is no data folder {parent_dir}.")
    limit_options = (
        {"maxFilesPerTrigger": str(files_per_batch)}
        if files_per_batch
        else _BATCH_LIMIT_OPTIONS
    )
    path_glob = f"{folders.literal(parent_dir)}/{{{source_name},{name}/version=*}}"
    return spark.readStream.load(
        path_glob,
        source_name.rpartition(".")[2],
        SCHEMAS[name],
        **_STREAM_OPTIONS,
        **limit_options,
    )
