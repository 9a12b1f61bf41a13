"""Versioned output tables with atomic commits, so an interrupted job cannot corrupt them.

A job writes to a hidden staging directory and then renames it to ``<table>/version=<n>``. Readers therefore
never see a partial version, and nothing is ever overwritten or deleted. Like Structured Streaming
checkpoints, this requires a file system with atomic renames.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from airshed.runtime import create_small_df
from airshed.sources import folders


class VersionedTable:
    """A directory of numbered versions, which are either incremental appends or full snapshots."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return sorted(
            map(_parse_version, folders.glob_paths(self.spark, self.path, "version=*"))
        )

    def next_version(self) -> int:
        """Return the version number for the next commit."""
        return max(self.versions(), default=-1) + 1

    def has(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return folders.exists(self.spark, self._folder(version))

    def commit(
        self,
        df: DataFrame,
        version: int | None = None,
        file_format: str = "parquet",
        gather: bool = True,
        notes: dict | None = None,
    ) -> int:
        """Write ``df`` as a new version and return its number. If two runs commit the same version, one fails.

        ``gather`` rebalances by the partition column to avoid small files, splitting partitions too large for one task.
        ``notes`` is a small dict of JSON metadata that is committed atomically with the data.
        """
        version = self.next_version() if version is None else version
        self._finish(self._stage(df, file_format, gather), version, notes)
        return version

    def commit_parts(self, partition_dfs: dict[str, DataFrame]) -> int:
        """Write a new version from a mapping of partition values to DataFrames and return its number.

        Each DataFrame is written directly to its partition directory, so tasks do not need to sort by partition.
        """
        version = self.next_version()
        staging_dir = self._new_staging()
        for partition_value, df in partition_dfs.items():
            df.drop(self.partition_by).write.parquet(
                f"{staging_dir}/{self.partition_by}={partition_value}"
            )
        self._finish(staging_dir, version, None)
        return version

    def notes(self, version: int) -> dict:
        """Return the commit metadata of ``version``, or an empty dict if ``version`` is negative."""
        return (
            json.loads(
                folders.read_text(self.spark, f"{self._folder(version)}/_notes.json")
            )
            if version >= 0
            else {}
        )

    def read(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read the union of the given versions (default: all)."""
        return self._scan(
            [
                self._folder(version)
                for version in (self.versions() if versions is None else versions)
            ]
        )

    def latest(self) -> DataFrame:
        """Read the latest version."""
        return self.read(range(self.next_version())[-1:])

    def _new_staging(self) -> str:
        return f"{self.path}/_staging-{uuid.uuid4().hex}"

    def _stage(
        self, df: DataFrame, file_format: str = "parquet", gather: bool = True
    ) -> str:
        staging_dir = self._new_staging()
        df = df.select(*(f"`{name}`" for name in self.schema.names))
        if self.partition_by and gather:
            df = df.hint("rebalance", self.partition_by)
        df.write.save(staging_dir, file_format, partitionBy=self.partition_by)
        return staging_dir

    def _finish(self, staging_dir: str, version: int, notes: dict | None) -> None:
        if notes:
            folders.write_text(
                self.spark, f"{staging_dir}/_notes.json", json.dumps(notes)
            )
        folders.rename_new(self.spark, staging_dir, self._folder(version))

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _scan(self, paths: list[str], *extra_cols: str) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(folders.literal, paths)).select(
            *(f"`{name}`" for name in self.schema.names), *extra_cols
        )


class CommitLog(VersionedTable):
    """A table with contiguous versions starting at 0, so the latest can be found without a directory listing."""

    def next_version(self) -> int:
        """Return the version number for the next commit, found by exponential search."""
        upper_bound = 1
        while self.has(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2,
            upper_bound - 1,
            key=lambda version: not self.has(version),
        )

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return list(range(self.next_version()))


class KeyedCommitLog(CommitLog):
    """An append-only commit log with lookups by a numeric, mostly increasing ``key``, such as a request ID.

    Each version records the key's high-water mark, so a lookup skips versions whose mark is below its minimum key.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, key: str
    ):
        super().__init__(spark, path, schema)
        self.key = key

    def add(
        self, df: DataFrame, version: int | None = None, notes: dict | None = None
    ) -> None:
        """Commit ``df``, which must be checkpointed, and update the high-water mark."""
        version = self.next_version() if version is None else version
        max_keys = df.agg(F.max(self.key)).first()[0], self.notes(version - 1).get(
            "highest_key", -(2**63)
        )
        self.commit(
            df,
            version,
            notes={
                "highest_key": max(key for key in max_keys if key is not None),
                **(notes or {}),
            },
        )

    def near(self, df: DataFrame) -> DataFrame:
        """Return the stored rows within the key range of ``df``, which must be checkpointed."""
        versions = range(self.next_version())
        min_key, max_key = df.agg(F.min(self.key), F.max(self.key)).first()
        if min_key is None:
            return self.read([])
        start_version = bisect_left(
            versions, min_key, key=lambda version: self.notes(version)["highest_key"]
        )
        return self.read(versions[start_version:]).filter(
            col(self.key).between(min_key, max_key)
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet stored. ``df`` must be checkpointed."""
        return (
            df.join(self.near(df).select(self.key).distinct(), self.key, "left_anti")
            if self.has(0)
            else df
        )


def publish(
    df: DataFrame, path: str, partition_by: str | None = None, gather: bool = True
) -> DataFrame:
    """Write ``df`` as the latest version of the table at ``path`` and read it back."""
    table = VersionedTable(df.sparkSession, path, df.schema, partition_by)
    return table.read([table.commit(df, gather=gather)])


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version published at ``path``."""
    version_paths = folders.glob_paths(spark, path, "version=*")
    if not version_paths:
        raise FileNotFoundError(f"Nothing has been published at {path}.")
    return spark.read.parquet(folders.literal(max(version_paths, key=_parse_version)))


def _parse_version(path: str) -> int:
    return int(path.rpartition("/version=")[2].partition("/")[0])
