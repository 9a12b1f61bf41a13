"""Cluster runtime helpers: shared storage, checkpoints, size-checked broadcasts and partitioning."""

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

# Session config keys for performance tuning. They do not affect results.
BROADCAST_BYTES_KEY = "spark.airshed.broadcastBytes"
BLOCK_ROWS_KEY = "spark.airshed.blockRows"
_SETTING_DEFAULTS = {BROADCAST_BYTES_KEY: 64 * 2**20, BLOCK_ROWS_KEY: 50_000}
_BLOCKS_PER_TASK = 20
_SAMPLES_PER_TASK = 200


def get_setting(spark: SparkSession, key: str) -> int:
    """Return the session's value for a tuning config key, or its default if unset."""
    return int(spark.conf.get(key, str(_SETTING_DEFAULTS[key])))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows that a task may hold in memory."""
    return _BLOCKS_PER_TASK * get_setting(spark, BLOCK_ROWS_KEY)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, which the cluster names in ``spark.checkpoint.dir``.

    Only a local session, which has a single machine, may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="airshed-")
    if not current_checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        str(out_dir).rstrip("/")
        if out_dir
        else f"{get_shared_dir(spark)}/airshed-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_stats(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that the optimiser uses its measured size instead of an estimate.

    A plain checkpoint keeps the estimate, whose digit count doubles with each self-join until planning stalls in a loop.
    """
    try:
        df.persist().count()
        return checkpoint(df.select("*"))
    finally:
        df.unpersist()


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a fitted model, through Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def row_bytes(df: DataFrame) -> Column:
    """Return a column estimating each row's in-memory size. Supports nested arrays and structs, but not maps."""
    return expr(_struct_bytes_sql("", df.schema))


def _struct_bytes_sql(prefix: str, schema: StructType) -> str:
    variable_size_exprs = [
        _variable_bytes_sql(f"{prefix}`{field.name}`", field.dataType)
        for field in schema
    ]
    return " + ".join(
        [f"{16 * (len(schema) + 1)}L", *filter(None, variable_size_exprs)]
    )


def _variable_bytes_sql(value_sql: str, data_type: DataType) -> str | None:
    if isinstance(data_type, StringType | BinaryType):
        return f"coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        return _struct_bytes_sql(f"{value_sql}.", data_type)
    if isinstance(data_type, ArrayType):
        element_size_sql = _variable_bytes_sql("item", data_type.elementType) or "0"
        return f"coalesce(aggregate({value_sql}, 0L, (total, item) -> total + 8 + {element_size_sql}), 0)"
    return None


def measure_size_bytes(df: DataFrame) -> int:
    """Return the sum of ``row_bytes`` over ``df``. This triggers a job, so ``df`` should be checkpointed."""
    return df.agg(F.sum(row_bytes(df))).first()[0] or 0


def broadcast_if_small(df: DataFrame, size_bytes: float | None = None) -> DataFrame:
    """Add a broadcast or sort-merge hint to a derived table for joining with a larger, possibly skewed one.

    ``df`` is broadcast only if the upper bound ``size_bytes``, or else its measured size, is within the threshold.
    Otherwise it uses a sort-merge join, where adaptive query execution (AQE) splits skewed partitions. AQE cannot
    do so when one side comes directly from an aggregation on the join key, so ``df`` is checkpointed first.
    """
    broadcast_threshold = get_setting(df.sparkSession, BROADCAST_BYTES_KEY)
    if size_bytes is None or size_bytes > broadcast_threshold:
        df = checkpoint(df)
    if size_bytes is None:
        size_bytes = measure_size_bytes(df)
    return broadcast(df) if size_bytes <= broadcast_threshold else df.hint("merge")


def repartition_across_cluster(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across the whole cluster before a compute-intensive step.

    AQE coalesces partitions by size in bytes, which would leave too few tasks when the cost per row is high.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, *keys)


def reduce_by_key_range(
    df: DataFrame, keys: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Range-partition ``df`` into about ``get_max_task_rows`` rows each and apply ``reduce_fn``, which must group by at least ``keys``.

    Rows are shuffled once, and the result can be written partitioned by the first key without another shuffle. A sample
    sets the partition count and detects hot keys, which are reduced separately with map-side partial aggregation.
    ``df`` is read several times, so it should be little more than a scan.
    """
    spark = df.sparkSession
    max_task_rows = get_max_task_rows(spark)
    sample_fraction = min(1.0, _SAMPLES_PER_TASK / max_task_rows)
    key_hash = xxhash64(*keys).alias("_key")
    key_counts_df = checkpoint(
        df.select(*keys)
        .sample(sample_fraction, seed=0)
        .groupBy(key_hash)
        .agg((count("*") / sample_fraction).alias("n"))
    )
    n_rows, max_key_rows = (
        value or 0 for value in key_counts_df.agg(F.sum("n"), F.max("n")).first()
    )
    target_parallelism = min(
        spark.sparkContext.defaultParallelism,
        n_rows / get_setting(spark, BLOCK_ROWS_KEY),
    )
    num_partitions = math.ceil(max(1, target_parallelism, n_rows / max_task_rows))
    if max_key_rows <= max_task_rows / 2:
        return reduce_fn(df.repartitionByRange(num_partitions, *keys))
    # Safe to broadcast: there are at most twice as many hot keys as partitions.
    hot_keys_df = broadcast(
        key_counts_df.where(col("n") > max_task_rows / 2).select("_key")
    )
    non_skewed_df, skewed_df = (
        df.select("*", key_hash).join(hot_keys_df, "_key", how).drop("_key")
        for how in ("left_anti", "left_semi")
    )
    return reduce_fn(
        non_skewed_df.repartitionByRange(num_partitions, *keys)
    ).unionByName(reduce_fn(skewed_df))


def register_pickle_by_value(module_name: str) -> None:
    """Serialise a module's task functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
