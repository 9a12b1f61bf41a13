"""Write a stream to a versioned table with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airshed.sources import folders
from airshed.sources.versions import VersionedTable


@dataclass(frozen=True)
class StreamingJob:
    """A source stream, its sink table, and callbacks to ``store`` a micro-batch and ``read`` the result.

    ``store(batch_df, batch_id)`` must commit exactly one table version, numbered ``batch_id``, as its last step.
    After a restart, Spark replays the unfinished batch, which is skipped if that version already exists.
    """

    stream: DataFrame
    table: VersionedTable
    store: Callable[[DataFrame, int], object]
    read: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if none is given."""
        checkpoint_dir = f"{self.table.path}_checkpoint"
        if self.table.has(0) and not folders.exists(self.table.spark, checkpoint_dir):
            raise FileExistsError(
                f"{self.table.path} holds versions that this stream did not write."
            )
        writer = self.stream.writeStream.outputMode(self.output_mode).option(
            "checkpointLocation", checkpoint_dir
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.foreachBatch(self._take).start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the resulting table."""
        self.start().awaitTermination()
        return self.read()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.has(batch_id):
            self.store(batch_df, batch_id)
        elif self.output_mode != "append":
            # Force evaluation: the state store only commits a batch once all of its rows have been computed.
            batch_df.write.format("noop").mode("append").save()
