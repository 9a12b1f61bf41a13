"""Track processed payloads so that incremental jobs only handle polls with new data."""

from pyspark.sql import DataFrame

from airshed.runtime import checkpoint, broadcast_if_small
from airshed.sources.versions import CommitLog


class PendingPayloads:
    """Holds the ``payloads`` of every poll with data not yet marked as processed in the table at ``path``.

    Only IDs are compared, so old bodies are never parsed. A job calls ``tick_off`` as its last step. If it stops
    before then, the next run receives the same polls, so the job's own steps must be idempotent.
    """

    def __init__(
        self, path: str, listings_df: DataFrame, responses_df: DataFrame | None = None
    ):
        self._seen = CommitLog(
            listings_df.sparkSession, path, "poll_id bigint, response_id bigint"
        )
        self.payloads = [listings_df]
        ids_df = listings_df.selectExpr("poll_id", "bigint(NULL) AS response_id")
        if responses_df is not None:
            self.payloads.append(responses_df)
            ids_df = ids_df.union(responses_df.select("poll_id", "response_id"))
        self._unseen = ids_df.distinct()
        self.has_news = True
        if self._seen.has(0):
            self._unseen = checkpoint(self._unseen.subtract(self._seen.read()))
            self.has_news = not self._unseen.isEmpty()
            pending_polls_df = broadcast_if_small(
                self._unseen.select("poll_id").distinct()
            )
            self.payloads = [
                df.join(pending_polls_df, "poll_id", "left_semi")
                for df in self.payloads
            ]

    def tick_off(self) -> None:
        """Mark the ``payloads`` as processed."""
        self._seen.commit(self._unseen)
