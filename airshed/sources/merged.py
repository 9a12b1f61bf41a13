"""Partitioned merge-on-read tables that support partition overwrites and row-level upserts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from airshed.operators.numbering import top_n_per_group
from airshed.runtime import checkpoint
from airshed.sources import folders
from airshed.sources.versions import CommitLog

# Compact a partition's layers into one when this many of them cover the same number of commits.
_COMPACTION_FAN_IN = 8

# Maps each partition value to its layers, oldest first, as [version storing the layer, number of commits covered].
PartitionLayers = dict[str, list[list[int]]]


class MergedTable(CommitLog):
    """A merge-on-read table. Each version's manifest maps partitions to versions, so writes never scan the full history.

    ``replace`` overwrites partitions. ``upsert`` adds a delta layer whose rows supersede older rows with the same
    ``keys``. Tiered compaction keeps both the number of layers per partition and the number of rewrites per row
    logarithmic. Readers only see rows that match the SQL predicate ``visible``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str = "day",
        keys: Sequence[str] = (),
        visible: str = "true",
    ):
        super().__init__(spark, path, schema, partition_by)
        self.keys, self.visible = list(keys), visible

    def current(self) -> DataFrame:
        """Return the visible rows of the latest snapshot."""
        return self.before(self.next_version()).filter(self.visible)

    def before(self, version: int, partitions: set[str] | None = None) -> DataFrame:
        """Read ``partitions`` (default: all) from the snapshot before ``version``, including hidden rows."""
        layers = self._layers(version)
        return self._resolve(
            layers
            if partitions is None
            else {name: layers[name] for name in partitions & set(layers)}
        )

    def partition_names(self, version: int) -> set[str]:
        """Return the partition values in the snapshot before ``version``."""
        return set(self._layers(version))

    def replace(
        self,
        partitions: set[str],
        df: DataFrame,
        version: int,
        notes: dict | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``df``. Any in ``partitions`` that receive no rows are cleared."""
        staging_dir = self._stage(df, gather=gather)
        retained_layers = {
            name: partition_layers
            for name, partition_layers in self._layers(version).items()
            if name not in partitions
        }
        self._record(
            staging_dir,
            version,
            retained_layers
            | {name: [[version, 1]] for name in self._names_in(staging_dir)},
            notes,
        )

    def upsert(self, df: DataFrame, version: int, gather: bool = True) -> None:
        """Insert or update rows. A row must stay in the partition where its key was first written."""
        layers = self._layers(version)
        layers_to_compact = {}
        if not layers:
            return self.replace(set(), df, version, gather=gather)
        df = checkpoint(df.select(*self.schema.names))
        for name in collect_partition_values(df, self.partition_by):
            retained_layers, commit_count, tail_size = (
                layers.get(name, []),
                1,
                _COMPACTION_FAN_IN - 1,
            )
            while [count for _, count in retained_layers[-tail_size:]] == [
                commit_count
            ] * tail_size:
                retained_layers, commit_count = (
                    retained_layers[:-tail_size],
                    commit_count * _COMPACTION_FAN_IN,
                )
                layers_to_compact[name] = layers[name][len(retained_layers) :]
            layers[name] = [*retained_layers, [version, commit_count]]
        if layers_to_compact:
            existing_df = self._resolve(layers_to_compact)
            df = df.unionByName(
                existing_df.join(df, self.keys, "left_anti")
                if self.keys
                else existing_df
            )
        self._record(
            self._stage(df, gather=gather or bool(layers_to_compact)), version, layers
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        version: int,
        gather: bool = True,
    ) -> None:
        """Upsert ``merge_fn(existing_df, updates_df)``, where ``existing_df`` holds the stored rows with matching keys."""
        existing_df = self.read([])
        if version:
            updates_df = checkpoint(updates_df)
            existing_df = self.before(
                version, collect_partition_values(updates_df, self.partition_by)
            )
            existing_df = (
                existing_df.join(updates_df, self.keys, "left_semi")
                if self.keys
                else existing_df
            )
        self.upsert(merge_fn(existing_df, updates_df), version, gather)

    def superseded(self) -> list[str]:
        """List partition directories the latest version no longer references. Safe to delete while no job is running."""
        version = self.next_version()
        active_layers = {
            (layer_version, name)
            for name, partition_layers in self._layers(version).items()
            for layer_version, _ in partition_layers
        }
        all_layers = (
            (layer_version, name)
            for layer_version in range(version)
            for name in self._names_in(self._folder(layer_version))
        )
        return [
            self._partition(*layer)
            for layer in all_layers
            if layer not in active_layers
        ]

    def _layers(self, version: int) -> PartitionLayers:
        return self.notes(version - 1).get("layers", {})

    def _record(
        self,
        staging_dir: str,
        version: int,
        layers: PartitionLayers,
        metadata: dict | None = None,
    ) -> None:
        table_config = dict(
            schema=self.schema.toDDL(),
            partition_by=self.partition_by,
            keys=self.keys,
            visible=self.visible,
        )
        self._finish(
            staging_dir,
            version,
            {"layers": layers, "table": table_config, **(metadata or {})},
        )

    def _resolve(self, layers: PartitionLayers) -> DataFrame:
        """Read ``layers``, keeping the latest row per key. Only partitions with multiple layers need a shuffle."""
        direct_paths, dedup_paths = [], []
        for name, partition_layers in layers.items():
            paths = (
                dedup_paths if self.keys and len(partition_layers) > 1 else direct_paths
            )
            paths += [
                self._partition(layer_version, name)
                for layer_version, _ in partition_layers
            ]
        if not dedup_paths:
            return self._scan(direct_paths)
        latest_df = top_n_per_group(
            self._scan(dedup_paths, "version"), self.keys, [desc("version")]
        )
        return self._scan(direct_paths).unionByName(latest_df.drop("version"))

    def _partition(self, version: int, name: str) -> str:
        return f"{self._folder(version)}/{self.partition_by}={name}"

    def _names_in(self, directory: str) -> list[str]:
        return [
            path.rpartition("=")[2]
            for path in folders.glob_paths(
                self.spark, directory, f"{self.partition_by}=*"
            )
        ]


def collect_partition_values(df: DataFrame, column: str) -> set[str]:
    """Collect the distinct values of ``column``, formatted as in partition directory names."""
    return {
        row[0]
        for row in df.select(column)
        .distinct()
        .select(col(column).cast("string"))
        .collect()
    }


def open_merged_table(spark: SparkSession, path: str) -> MergedTable:
    """Open the existing ``MergedTable`` at ``path`` using its stored configuration."""
    commit_log = CommitLog(spark, path, StructType())
    if not commit_log.has(0):
        raise FileNotFoundError(f"There is no table at {path}.")
    return MergedTable(spark, path, **commit_log.notes(0)["table"])


def read_merged_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of the ``MergedTable`` at ``path``."""
    return open_merged_table(spark, path).current()
