"""Tests for history tables that are reduced and written in the same tasks, one bounded key range per task."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from airshed.jobs import JOBS
from airshed.runtime import reduce_by_key_range, get_max_task_rows
from tests.support import (
    assert_same_rows,
    time_at,
    run_sql_definition,
    make_measurement,
    collect_sorted_rows,
    write_tables,
)


def assert_written_in_ranges(
    session, base_dir: Path, job_name: str, table_name: str
) -> None:
    rows = [make_measurement(time=time_at(seconds=n)) for n in range(600)] + [
        make_measurement(value=float(n % 2)) for n in range(300)
    ]
    data_dir = write_tables(
        base_dir / "in", measurements=rows, location_payloads=[], latest_payloads=[]
    )
    assert_same_rows(
        JOBS[job_name](session, data_dir, str(base_dir)).toArrow(),
        run_sql_definition(data_dir, job_name),
    )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in (base_dir / table_name).glob("version=0/day=*/*.parquet")
    ]
    assert max(row_counts) <= 2 * get_max_task_rows(session)


def test_hot_key_is_not_shuffled_to_one_partition_before_reduce(strained):
    df = strained.range(0, 900, 1, 9).selectExpr("IF(id % 3 = 0, NULL, id) AS key")
    partitioned_df = reduce_by_key_range(
        df,
        ["key"],
        lambda subset_df: subset_df.withColumn("task", spark_partition_id()),
    )
    row_counts = [
        count
        for (count,) in collect_sorted_rows(
            partitioned_df.groupBy("key", "task").count(), "count"
        )
    ]
    assert sum(row_counts) == 900 and max(row_counts) <= get_max_task_rows(strained)


def test_merge_target_is_written_in_ranges(strained, tmp_path):
    assert_written_in_ranges(strained, tmp_path, "merge_measurements", "readings")


def test_compacted_history_is_written_in_ranges(strained, tmp_path):
    assert_written_in_ranges(strained, tmp_path, "compact_history", "compacted")


def test_distinct_readings_are_written_in_ranges(strained, tmp_path):
    assert_written_in_ranges(
        strained, tmp_path, "stream_distinct_readings", "distinct_readings"
    )
