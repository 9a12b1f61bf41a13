"""Tests for ingestion job output, idempotency and failure recovery."""

import json

import pytest

from airshed.operators.payloads import parse_responses
from airshed.plans.history.cleaning import validate_measurements
from airshed.plans.history.revisions import compact_history, merge_measurements
from airshed.plans.history.summaries import update_daily_summary
from airshed.plans.ingest.measurements import ingest_measurements
from airshed.plans.ingest.stations import ingest_station_sample, upsert_station_registry
from airshed.sources.logs import measurement_log, station_log
from airshed.sources.tables import read_table
from airshed.sources.versions import read_published
from airshed.streaming.ingest import stream_ingest
from airshed.streaming.stations import stream_distinct_readings
from tests.support import (
    SimulatedJobFailure,
    time_at,
    frame,
    make_listing,
    make_location,
    make_measurement,
    make_response,
    result,
    collect_sorted_rows,
    make_square_ring,
    stopping_at,
    make_ward,
    write_tables,
)


def write_landing_files(base_dir, **tables):
    """Add a JSON Lines file to each table's landing directory, simulating the collector."""
    for name, rows in tables.items():
        landing_dir = base_dir / f"{name}.json"
        landing_dir.mkdir(parents=True, exist_ok=True)
        lines = [
            json.dumps(row | {"fetched_at": row["fetched_at"].isoformat()})
            for row in rows
        ]
        (landing_dir / f"{len(list(landing_dir.iterdir()))}.json").write_text(
            "\n".join(lines)
        )
    return str(base_dir)


def test_each_landed_response_is_appended_exactly_once(spark, tmp_path):
    data_dir = tmp_path / "data"
    out_dir = f"{tmp_path}/out"
    write_tables(data_dir, measurements=[make_measurement(value=1.0, id=70)])
    first_response = make_response(1, 1, result(value=2.0))
    # The last response body is deliberately truncated.
    responses = [
        first_response,
        make_response(2, 1, result(value=-1.0)),
        make_response(2, 1, body='{"results":['),
    ]
    write_landing_files(
        data_dir,
        location_payloads=[
            make_listing(poll_id, make_location(1)) for poll_id in (1, 2, 3)
        ],
        latest_payloads=responses,
    )
    with stopping_at(f"{out_dir}/measurements"), pytest.raises(SimulatedJobFailure):
        ingest_measurements(spark, str(data_dir), out_dir)
    assert collect_sorted_rows(measurement_log(spark, out_dir).history(), "id") == [
        (70,)
    ]

    assert collect_sorted_rows(
        ingest_measurements(spark, str(data_dir), out_dir), "id", "value"
    ) == [(71, 2)]
    write_landing_files(
        data_dir,
        latest_payloads=[
            first_response,
            make_response(3, 1, result(value=4.0)),
            make_response(1, 1, result(value=3.0)),
        ],
    )
    with stopping_at(f"{out_dir}/seen_payloads"), pytest.raises(SimulatedJobFailure):
        ingest_measurements(spark, str(data_dir), out_dir)
    ingest_measurements(spark, str(data_dir), out_dir)
    ingest_measurements(spark, str(data_dir), out_dir)

    log = measurement_log(spark, out_dir)
    assert log.versions() == [0, 1]
    assert collect_sorted_rows(log.history(), "id", "value", "geom") == [
        (70 + n, 1 + n, (80.2, 13, 4326)) for n in range(4)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/rejected_polls"), "poll_id", "reason"
    ) == [(2, "malformed_response")]


@pytest.mark.parametrize(
    "job", [ingest_measurements, update_daily_summary, merge_measurements]
)
def test_incremental_run_matches_full_run_after_late_malformed_response(
    spark, tmp_path, job
):
    def make_results(value, *days):
        return (
            result(value=value, utc=day and f"2025-03-{day:02}T00:00:00Z")
            for day in days
        )

    late_response = make_response(1, 1, *make_results(10.0, 9))
    data_dir = write_tables(
        tmp_path,
        measurements=[make_measurement(value=50.0)],
        wards=[make_ward(1, "Centre", [make_square_ring(80, 12.5, 1)])],
        location_payloads=[
            make_listing(poll_id, make_location(1)) for poll_id in (1, 2, 3)
        ],
        latest_payloads=[
            make_response(2, 1, *make_results(20.0, 9)),
            make_response(3, 1, *make_results(2.0, 8, 9, 10, None)),
        ],
    )
    initial_rows = collect_sorted_rows(
        job(spark, data_dir, f"{data_dir}/out").drop("id", "action")
    )
    # The last response body is deliberately truncated.
    write_tables(
        tmp_path,
        latest_payloads=[late_response, make_response(3, 1, body='{"results":[')],
    )
    with stopping_at(f"{data_dir}/out/measurements_withdrawn"), pytest.raises(
        SimulatedJobFailure
    ):
        job(spark, data_dir, f"{data_dir}/out")
    incremental_rows, full_run_rows = (
        collect_sorted_rows(
            job(spark, data_dir, f"{data_dir}/{subdir}").drop("id", "action")
        )
        for subdir in ("out", "fresh")
    )
    assert initial_rows != incremental_rows == full_run_rows


def test_batch_ingest_does_not_retract_streamed_rows(spark, tmp_path):
    # The last response body is deliberately truncated.
    responses = [make_response(1, 1, result()), make_response(1, 1, body="{")]
    data_dir = write_tables(
        tmp_path,
        location_payloads=[make_listing(1, make_location(1))],
        latest_payloads=responses,
    )
    stream_ingest(spark, data_dir, data_dir)
    assert collect_sorted_rows(
        ingest_measurements(spark, data_dir, data_dir), "value"
    ) == [(42,)]


def test_ids_stay_unique_when_file_is_added_to_base_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, location_payloads=[make_listing(1, make_location(1))]
    )
    for ids in ([70], [72, 500]):
        write_tables(
            tmp_path,
            measurements=[make_measurement(id=n) for n in ids],
            latest_payloads=[make_response(1, 1, result())],
        )
        ingest_measurements(spark, data_dir, data_dir)
    assert collect_sorted_rows(read_table(spark, data_dir, "measurements"), "id") == [
        (70,),
        (71,),
        (72,),
        (500,),
        (501,),
    ]


@pytest.mark.parametrize(
    "job", [merge_measurements, ingest_station_sample, upsert_station_registry]
)
def test_rerun_without_new_data_writes_no_files(spark, tmp_path, job):
    payloads = {
        "location_payloads": [make_listing(1, make_location(1))],
        "latest_payloads": [make_response(1, 1, result())],
    }
    data_dir = write_tables(
        tmp_path, measurements=[make_measurement()], stations=[], **payloads
    )
    out_dir = tmp_path / "out"
    initial_rows = collect_sorted_rows(
        job(spark, data_dir, str(out_dir)).drop("action")
    )
    initial_paths = set(out_dir.rglob("*"))
    assert (
        initial_rows
        and collect_sorted_rows(job(spark, data_dir, str(out_dir)).drop("action"))
        == initial_rows
    )
    assert set(out_dir.rglob("*")) == initial_paths


def test_body_that_closes_json_envelope_is_malformed(spark):
    # The body is deliberately crafted to close the parser's JSON envelope early.
    crafted_response = make_response(1, 1, body='{"results":[]}],"closed":true} <html>')
    assert collect_sorted_rows(
        parse_responses(frame(spark, [crafted_response], "latest_payloads")), "state"
    ) == [("malformed",)]


def test_responses_are_deferred_until_listing_arrives(spark, tmp_path):
    data_dir = write_landing_files(
        tmp_path, location_payloads=[], latest_payloads=[make_response(1, 1, result())]
    )
    assert ingest_measurements(spark, data_dir, data_dir).isEmpty()
    write_landing_files(tmp_path, location_payloads=[make_listing(1, make_location(1))])
    assert collect_sorted_rows(
        ingest_measurements(spark, data_dir, data_dir), "id", "value"
    ) == [(1, 42)]


def test_ingest_creates_history_if_missing(spark, tmp_path):
    sensors = [(10, "pm25"), (11, "so2"), (12, "no2"), (12, "humidity")]
    locations = [
        make_location(1, sensors=sensors),
        make_location(2, sensors=[]),
        make_location(3, place=(77.5, 13.0)),
    ]
    results = [
        result(10),
        result(10, None),
        result(11),
        result(12, 70.0),
        result(99),
        result(None),
    ]
    responses = [
        make_response(1, 1, *results),
        make_response(1, 2, result(10)),
        make_response(1, 3, result(10)),
    ]
    data_dir = write_landing_files(
        tmp_path,
        location_payloads=[make_listing(1, *locations)],
        latest_payloads=responses,
    )
    appended_rows = collect_sorted_rows(
        ingest_measurements(spark, data_dir), "id", "pollutant", "value"
    )
    assert appended_rows == [(1, "pm25", 42), (2, "pm25", None), (3, "humidity", 70)]


def test_downstream_jobs_read_rows_ingested_into_data_dir(spark, tmp_path):
    payloads = {
        "location_payloads": [make_listing(1, make_location(1))],
        "latest_payloads": [make_response(1, 1, result(value=2.0))],
    }
    data_dir = write_tables(
        tmp_path, measurements=[make_measurement(value=1.0)], **payloads
    )
    assert collect_sorted_rows(
        stream_distinct_readings(spark, data_dir, data_dir), "value"
    ) == [(1,)]
    ingest_measurements(spark, data_dir, data_dir)
    assert collect_sorted_rows(
        read_table(spark, data_dir, "measurements"), "value"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        stream_distinct_readings(spark, data_dir, data_dir), "value"
    ) == [(1,), (2,)]


def test_read_fails_on_corrupt_landing_record(spark, tmp_path):
    write_landing_files(tmp_path, location_payloads=[make_listing(1)])
    # A deliberately corrupted landing file.
    (tmp_path / "location_payloads.json" / "torn.json").write_text(
        '{"poll_id": 2, "fetch'
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(spark, str(tmp_path), "location_payloads").collect()


def test_station_sample_appends_to_log_and_reports_failures(spark, tmp_path, caplog):
    listings = [
        make_listing(1, *(make_location(n, f"S{n}") for n in range(7, 0, -1))),
        make_listing(2, make_location(1), http_status=429),
    ]
    existing_stations = [{"id": 5, "station_name": "Old", "lat": 13.0, "lon": 80.2}]
    data_dir = write_tables(
        tmp_path, location_payloads=listings, stations=existing_stations
    )
    out_dir = f"{tmp_path}/out"
    ingest_station_sample(spark, data_dir, out_dir)
    ingest_station_sample(spark, data_dir, out_dir)
    expected = [(5, "Old"), (6, "S5"), (7, "S4"), (8, "S3"), (9, "S2"), (10, "S1")]
    assert (
        collect_sorted_rows(station_log(spark, out_dir).history(), "id", "station_name")
        == expected
    )
    assert collect_sorted_rows(
        read_published(spark, f"{out_dir}/failed_listings"), "poll_id", "http_status"
    ) == [(2, 429)]
    assert "1 listings failed" in caplog.text


def test_registry_upsert_ignores_duplicate_and_stale_listings(spark, tmp_path):
    latest_dir = write_tables(
        tmp_path / "new",
        location_payloads=[make_listing(5, make_location(1, place=(80.3, 13.1)))],
        stations=[],
    )
    stale_dir = write_tables(
        tmp_path / "old",
        location_payloads=[make_listing(4, make_location(1, place=(80.2, 13.0)))],
    )
    rows_per_run = [
        collect_sorted_rows(upsert_station_registry(spark, data_dir, f"{tmp_path}/out"))
        for data_dir in (latest_dir, latest_dir, stale_dir)
    ]
    assert rows_per_run == [
        [("A", 13.1, 80.3, action)] for action in ("inserted", "unchanged", "unchanged")
    ]


def test_merge_can_be_rerun_after_failure(spark, tmp_path):
    polled_results = [
        result(value=2.0),
        result(value=3.0, utc="2025-03-08T01:00:00Z"),
        result(value=4.0, utc=None),
    ]
    data_dir = write_tables(
        tmp_path,
        measurements=[
            make_measurement(value=1.0),
            make_measurement(value=9.0, time=time_at(-30)),
            make_measurement(None),
        ],
        location_payloads=[make_listing(1, make_location(1))],
        latest_payloads=[make_response(1, 1, *polled_results)],
    )
    out_dir = f"{tmp_path}/out"
    with stopping_at(f"{out_dir}/unkeyed/polled"), pytest.raises(SimulatedJobFailure):
        merge_measurements(spark, data_dir, out_dir)
    rows_per_run = [
        collect_sorted_rows(
            merge_measurements(spark, data_dir, out_dir), "value", "action"
        )
        for _ in range(2)
    ]
    assert rows_per_run[0] == [(2, "updated"), (3, "inserted"), (9, "kept")]
    assert rows_per_run[1] == [(2, "unchanged"), (3, "unchanged"), (9, "kept")]
    assert collect_sorted_rows(
        read_published(spark, f"{out_dir}/unkeyed/polled"), "value"
    ) == [(4,)]
    assert collect_sorted_rows(
        read_published(spark, f"{out_dir}/unkeyed/stored"), "value"
    ) == [(50,)]


def test_daily_summary_updates_incrementally_without_rereading_history(spark, tmp_path):
    first_response = make_response(1, 1, result(value=20.0))
    out_dir = f"{tmp_path}/out"
    data_dir = write_tables(
        tmp_path,
        measurements=[make_measurement(value=10.0)],
        wards=[make_ward(1, "Centre", [make_square_ring(80, 12.5, 1)])],
        location_payloads=[make_listing(1, make_location(1))],
        latest_payloads=[first_response],
    )
    update_daily_summary(spark, data_dir, out_dir)
    (history_file,) = (tmp_path / "measurements.parquet").iterdir()
    history_file.write_text(
        "Deliberately no longer Parquet, so that reading it would fail."
    )
    second_batch = [first_response, make_response(2, 1, result(value=60.0))]
    write_tables(
        tmp_path,
        location_payloads=[
            make_listing(1, make_location(1)),
            make_listing(2, make_location(1)),
        ],
        latest_payloads=second_batch,
    )
    with stopping_at(f"{out_dir}/daily_summary"), pytest.raises(SimulatedJobFailure):
        update_daily_summary(spark, data_dir, out_dir)
    assert collect_sorted_rows(update_daily_summary(spark, data_dir, out_dir)) == [
        ("Centre", time_at().date(), "pm25", 3, 2, 30, 10, 60)
    ]


def test_validation_marks_each_measurement_as_clean_or_quarantined(spark, tmp_path):
    rows = [
        make_measurement(id=1),
        make_measurement(" ", "humidity", 101.0, id=2),
        make_measurement(pollutant="temperature", value=-5.0, id=3),
    ]
    validate_measurements(
        spark, write_tables(tmp_path, measurements=rows), str(tmp_path)
    )
    assert collect_sorted_rows(
        read_published(spark, f"{tmp_path}/validated"), "id", "verdict", "rules"
    ) == [
        (1, "clean", []),
        (2, "quarantine", ["no_station", "out_of_range"]),
        (3, "clean", []),
    ]


def test_compaction_partitions_by_day_and_keeps_null_timestamp_rows(spark, tmp_path):
    rows = [
        make_measurement(),
        make_measurement(value=None),
        make_measurement(time=time_at(24)),
        make_measurement(time=None),
        make_measurement(time=None),
    ]
    compacted_df = compact_history(
        spark, write_tables(tmp_path, measurements=rows), str(tmp_path)
    )
    assert (
        collect_sorted_rows(compacted_df, "value", "n_copies", "revised")
        == [(None, 2, True)] + [(50, 1, False)] * 3
    )
    assert len(list((tmp_path / "compacted/version=0").glob("day=*"))) == 3
