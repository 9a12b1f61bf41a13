"""Tests that each streaming job produces the same table regardless of arrival order, batching and restarts."""

import random
from pathlib import Path

import pytest

from airshed.jobs import JOBS
from airshed.plans.ingest.measurements import ingest_measurements
from airshed.sources.tables import read_table, stream_table
from airshed.sources.versions import publish
from airshed.streaming.ingest import stream_ingest
from airshed.streaming.stations import (
    build_station_sessions_job,
    stream_station_sessions,
)
from tests.support import (
    assert_same_rows,
    time_at,
    run_sql_definition,
    make_listing,
    make_location,
    make_measurement,
    make_response,
    result,
    collect_sorted_rows,
    make_square_ring,
    make_ward,
    write_tables,
)


@pytest.mark.parametrize(
    ("name", "table", "rows_written"),
    [
        ("stream_risk_alerts", "risk_alerts", 2),
        ("stream_zone_windows", "zone_windows", 24),
        ("stream_latest_readings", "latest_readings", 1),
        ("stream_humidity_pairs", "humidity_moments", 1),
        ("stream_distinct_readings", "distinct_readings", 1),
        ("stream_station_sessions", "station_sessions", 1),
    ],
)
def test_micro_batch_writes_only_changed_rows(
    spark, tmp_path, name, table, rows_written
):
    initial_rows = [
        make_measurement(f"S{n % 40}", value=20.0 + 25 * (n % 2), time=time_at(-n))
        for n in range(300)
    ]
    data_dir = write_tables(
        tmp_path,
        measurements=initial_rows,
        wards=[make_ward(1, "Centre", [make_square_ring(80, 12.5, 1)])],
    )
    JOBS[name](spark, data_dir, f"{data_dir}/out")
    write_tables(
        tmp_path, measurements=[make_measurement("S1", value=90.0, time=time_at(1))]
    )
    assert_same_rows(
        JOBS[name](spark, data_dir, f"{data_dir}/out").toArrow(),
        run_sql_definition(data_dir, name),
    )
    assert (
        spark.read.parquet(f"{data_dir}/out/{table}/version=1").count() == rows_written
    )


def test_alerts_span_multi_month_gaps_and_are_retracted_by_late_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, wards=[make_ward(1, "Centre", [make_square_ring(80, 12.5, 1)])]
    )
    for days, value in [(0, 20.0), (200, 90.0), (100, 80.0), (-100, 10.0)]:
        write_tables(
            tmp_path,
            measurements=[make_measurement(value=value, time=time_at(days=days))],
        )
        alerts = JOBS["stream_risk_alerts"](spark, data_dir, f"{data_dir}/out")
    assert collect_sorted_rows(alerts, "avg_pm25", "level", "previous_level") == [
        (10, "Low", None),
        (80, "High", "Low"),
    ]


def test_malformed_response_is_quarantined_once_without_dropping_its_poll(
    spark, tmp_path
):
    # Synthetic HTTP error page.
    malformed_response = make_response(1, 1, body="<html>502</html>")
    data_dir = write_tables(
        tmp_path,
        location_payloads=[make_listing(1, make_location(1))],
        latest_payloads=[malformed_response, malformed_response],
    )
    assert stream_ingest(spark, data_dir, f"{data_dir}/out").count() == 0
    write_tables(
        tmp_path, latest_payloads=[malformed_response, make_response(1, 1, result())]
    )
    assert collect_sorted_rows(
        stream_ingest(spark, data_dir, f"{data_dir}/out"), "id", "value"
    ) == [(1, 42)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/out/malformed_responses"), "body"
    ) == [(malformed_response["body"],)]


def test_running_query_merges_sessions_bridged_by_late_reading(spark, tmp_path):
    in_march, at_midnight, in_april = (time_at(hours, days=24) for hours in (-3, 0, 3))
    data_dir = write_tables(
        tmp_path,
        measurements=[make_measurement(time=in_march), make_measurement(time=in_april)],
    )
    job = build_station_sessions_job(
        stream_table(spark, data_dir, "measurements", files_per_batch=1),
        f"{data_dir}/out",
    )
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert job.read().count() == 2
        (late_file,) = Path(
            write_tables(
                tmp_path / "late", measurements=[make_measurement(time=at_midnight)]
            )
        ).glob("*/*")
        late_file.rename(tmp_path / "measurements.parquet" / late_file.name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.read()) == [("A", in_march, in_april, 3)]


def test_batch_and_streaming_ingest_can_alternate_on_same_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        measurements=[make_measurement(value=0.0, id=10)],
        location_payloads=[make_listing(1, make_location(1))],
    )
    for value, job in enumerate(
        [stream_ingest, ingest_measurements, stream_ingest], start=1
    ):
        write_tables(
            tmp_path, latest_payloads=[make_response(1, 1, result(value=value))]
        )
        job(spark, data_dir, data_dir)
    assert collect_sorted_rows(
        read_table(spark, data_dir, "measurements"), "id", "value"
    ) == [(10 + n, n) for n in range(4)]


def test_missing_data_dir_is_not_treated_as_empty_stream(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_station_sessions(spark, f"{tmp_path}/nowhere")


def test_stream_rejects_output_table_written_by_another_job(spark, empty_dir, tmp_path):
    publish(spark.range(1), f"{tmp_path}/station_sessions")
    with pytest.raises(FileExistsError):
        stream_station_sessions(spark, empty_dir, str(tmp_path))
