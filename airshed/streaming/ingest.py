"""Streaming ingestion of raw responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airshed.operators.payloads import (
    extract_measurements,
    parse_listings,
    parse_responses,
)
from airshed.plans.ingest.measurements import read_appended_rows
from airshed.runtime import checkpoint, broadcast_if_small, resolve_output_dir
from airshed.sources.logs import measurement_log
from airshed.sources.schemas import SCHEMAS
from airshed.sources.tables import PAYLOAD_TABLES, stream_table, resolve_table_path
from airshed.sources.versions import KeyedCommitLog
from airshed.streaming.feed import StreamingJob


def stream_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the readings of newly landed responses to the history in ``<out_dir>/measurements``.

    It is the same table that the batch ingest keeps, and the two can take turns. Returns the appended rows.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    measurement_log(spark, out_dir).adopt(
        resolve_table_path(spark, data_dir, "measurements")
    )
    return build_ingest_job(
        *(stream_table(spark, data_dir, name) for name in PAYLOAD_TABLES), out_dir
    ).catch_up()


def build_ingest_job(
    listings_df: DataFrame, responses_df: DataFrame, out_dir: str
) -> StreamingJob:
    """Build a job that parses the two raw payload streams into measurements, deduplicating redelivered responses.

    A poll's listing must arrive before its responses, and each batch starts by loading new listings. A stream
    cannot wait for a poll to complete, so malformed responses are quarantined individually, with their bodies, in
    ``<out_dir>/malformed_responses``. That is the last step of a batch; the preceding append is idempotent.
    """
    spark = responses_df.sparkSession
    log = measurement_log(spark, out_dir)
    listings_job = _build_listings_job(listings_df, out_dir)
    quarantine_table = KeyedCommitLog(
        spark,
        f"{out_dir}/malformed_responses",
        SCHEMAS["latest_payloads"],
        "response_id",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        listings_job.start().awaitTermination()
        version = log.next_version()
        parsed_df = checkpoint(parse_responses(batch_df))
        measurements_df = extract_measurements(
            listings_job.table.near(parsed_df), log.unseen(parsed_df)
        )
        log.append(measurements_df.withColumn("whole_poll", lit(False)), version)
        malformed_ids_df = quarantine_table.unseen(
            parsed_df.filter("state = 'malformed'").select("response_id")
        )
        quarantine_table.add(
            checkpoint(
                batch_df.join(
                    broadcast_if_small(malformed_ids_df), "response_id"
                ).distinct()
            ),
            batch_id,
        )

    return StreamingJob(
        responses_df, quarantine_table, process_batch, lambda: read_appended_rows(log)
    )


def _build_listings_job(listings_df: DataFrame, out_dir: str) -> StreamingJob:
    """Build a job that parses each listing once, into a table that supports ``poll_id`` lookups without a full scan."""
    spark = listings_df.sparkSession
    table = KeyedCommitLog(
        spark,
        f"{out_dir}/parsed_listings",
        parse_listings(listings_df).schema,
        "poll_id",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(checkpoint(parse_listings(table.unseen(batch_df))), batch_id)

    return StreamingJob(listings_df, table, process_batch, table.read)
