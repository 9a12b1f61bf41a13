"""The two append-only tables: the measurement history and the station log."""

import hashlib
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.numbering import assign_ids
from airshed.runtime import checkpoint, broadcast_if_small
from airshed.sources import folders
from airshed.sources.schemas import SCHEMAS
from airshed.sources.versions import CommitLog, KeyedCommitLog


class AppendLog(KeyedCommitLog):
    """An append-only table whose ``id`` increases in insertion order.

    An existing Parquet dataset can be registered as the base dataset, which holds the oldest rows. It is read in
    place and never modified, so starting a log on a large history copies no data. Files may be added to it later.
    Appended rows are soft-deleted by writing tombstones to the ``withdrawn`` table, which all reads here apply.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        order_by: Sequence[str],
    ):
        super().__init__(spark, path, schema, key)
        self.withdrawn = CommitLog(spark, f"{path}_withdrawn", self.schema)
        self.order_by = order_by
        self._origin = f"{path}/_origin"

    def adopt(self, dataset_path: str) -> None:
        """Register the base dataset of a new log. No-op if the path is missing or the log is already initialized."""
        matched_paths = folders.glob_paths(self.spark, dataset_path)
        if (
            matched_paths
            and not folders.exists(self.spark, self._origin)
            and not self.has(0)
        ):
            folders.write_text(self.spark, self._origin, matched_paths[0])

    def adopted(self) -> DataFrame:
        """Read the base dataset. Missing columns are filled with nulls."""
        if not folders.exists(self.spark, self._origin):
            return self.read([])
        return self.spark.read.schema(self.schema).parquet(
            folders.literal(folders.read_text(self.spark, self._origin))
        )

    def read(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read the rows appended by the given versions (default: all), excluding soft-deleted rows."""
        df = super().read(versions)
        if self.withdrawn.has(0):
            df = df.join(
                broadcast_if_small(self.withdrawn.read().select("id")),
                "id",
                "left_anti",
            )
        return df

    def progress(self) -> dict[str, int]:
        """Return the log's current offsets, which a downstream job stores alongside its output."""
        return {
            "appends": self.next_version(),
            "withdrawals": self.withdrawn.next_version(),
        }

    def changes(self, start_offsets: dict, end_offsets: dict) -> tuple[range, range]:
        """Return the version ranges of the log and of ``withdrawn`` between two results of ``progress``."""
        return tuple(
            range(start_offsets.get(name, 0), end_offsets[name])
            for name in ("appends", "withdrawals")
        )

    def history(self) -> DataFrame:
        """Return the union of the base dataset and the appended rows."""
        return self.adopted().select(*self.schema.names).unionByName(self.read())

    def append(self, df: DataFrame, version: int) -> None:
        """Assign IDs above the stored maximum and commit ``df`` atomically. Empty input creates no version.

        Choose ``version`` before reading the log. A concurrent writer then causes this commit to fail,
        instead of both runs writing the same rows.
        """
        previous_metadata = self.notes(version - 1)
        base_df = self.adopted()
        base_files_hash = hashlib.sha256(
            "\n".join(sorted(base_df.inputFiles())).encode()
        ).hexdigest()
        max_id = previous_metadata.get("highest_id", 0)
        if base_files_hash != previous_metadata.get("adopted_files"):
            max_id = max(max_id, base_df.agg(F.max("id")).first()[0] or 0)
        # Checkpoint first because sorting evaluates its input twice.
        with_ids_df = assign_ids(checkpoint(df), self.order_by, start=max_id + 1)
        if row_count := with_ids_df.count():
            self.add(
                with_ids_df,
                version,
                {"highest_id": max_id + row_count, "adopted_files": base_files_hash},
            )


def measurement_log(spark: SparkSession, out_dir: str) -> AppendLog:
    """Open the measurement history in ``out_dir``. Appended rows also record their source response.

    ``whole_poll`` flags rows that remain valid only while their poll has no malformed body.
    """
    schema = f"{SCHEMAS['measurements']}, poll_id bigint, response_id bigint, pos int, whole_poll boolean"
    return AppendLog(
        spark,
        f"{out_dir}/measurements",
        schema,
        "response_id",
        ("poll_id", "response_id", "pos"),
    )


def station_log(spark: SparkSession, out_dir: str) -> AppendLog:
    """Open the station log in ``out_dir``. Appended rows also record their source listing entry."""
    schema = f"{SCHEMAS['stations']}, poll_id bigint, loc_pos int"
    return AppendLog(
        spark, f"{out_dir}/stations", schema, "poll_id", ("poll_id", "loc_pos")
    )
