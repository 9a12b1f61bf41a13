"""Tests for versioned tables and the shared directory."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.types import StructType

from airshed.operators.numbering import assign_ids
from airshed.runtime import resolve_output_dir, get_shared_dir, create_small_df
from airshed.sources.merged import MergedTable, open_merged_table, read_merged_table
from airshed.sources.versions import (
    CommitLog,
    KeyedCommitLog,
    VersionedTable,
    publish,
    read_published,
)
from tests.support import SimulatedJobFailure, collect_sorted_rows, stopping_at


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    publish(spark.range(2), f"{tmp_path}/numbers")
    with stopping_at(f"{tmp_path}/numbers"), pytest.raises(SimulatedJobFailure):
        publish(spark.range(5), f"{tmp_path}/numbers")
    assert read_published(spark, f"{tmp_path}/numbers").count() == 2
    assert spark.read.parquet(f"{tmp_path}/numbers").count() == 2
    publish(spark.range(3), f"{tmp_path}/numbers")
    assert read_published(spark, f"{tmp_path}/numbers").count() == 3


def test_task_retries_do_not_drop_or_duplicate_rows_or_ids(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError(
                "A failure made up for the test, after the task has produced its rows."
            )

    df = spark.range(500, numPartitions=2).selectExpr("-id AS place")
    numbered_df = assign_ids(df.mapInArrow(fail_first_attempt, df.schema), ["place"])
    published_df = publish(
        numbered_df.mapInArrow(fail_first_attempt, numbered_df.schema),
        f"{tmp_path}/numbered",
    )
    assert collect_sorted_rows(published_df) == [(n - 500, n) for n in range(1, 501)]


def test_committed_version_cannot_be_overwritten(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/odd [name] {{1}}", "id bigint")
    for version in (9, 10):
        table.commit(spark.range(version), version)
    with pytest.raises(FileExistsError):
        table.commit(spark.range(1), 10)
    assert table.versions() == [9, 10]
    assert table.latest().count() == 10


def test_merge_rewrites_only_affected_day_partitions(spark, tmp_path):
    schema = "n int, day date"
    first_day = date(2025, 1, 1)
    second_day = date(2025, 1, 2)
    table = MergedTable(spark, f"{tmp_path}/days", schema)
    for version, rows in enumerate(
        [[(1, first_day), (2, second_day)], [(3, second_day)]]
    ):
        table.merge(
            create_small_df(spark, rows, schema),
            lambda existing_df, changes_df: changes_df.subtract(existing_df),
            version,
        )
    assert collect_sorted_rows(table.current()) == [
        (1, first_day),
        (2, second_day),
        (3, second_day),
    ]
    assert [
        partition_dir.name
        for partition_dir in (tmp_path / "days/version=1").glob("day=*")
    ] == ["day=2025-01-02"]
    table.replace({str(second_day)}, create_small_df(spark, [], schema), version=2)
    assert collect_sorted_rows(read_merged_table(spark, table.path)) == [(1, first_day)]


def test_upserts_write_only_changed_rows_and_compact_layers(spark, tmp_path):
    schema = "key int, value int, day date"
    first_day = date(2025, 1, 1)
    second_day = date(2025, 1, 2)
    table = MergedTable(spark, f"{tmp_path}/rows", schema, keys=["key"])
    table.upsert(
        create_small_df(
            spark, [(key, 0, first_day) for key in range(100, 200)], schema
        ),
        0,
    )
    for version in range(1, 19):
        table.upsert(
            create_small_df(spark, [(version % 3, version, second_day)], schema),
            version,
        )
        assert table.read([version]).count() == (1 if version % 8 else 3)
    assert table.notes(18)["layers"] == {
        str(first_day): [[0, 1]],
        str(second_day): [[8, 8], [16, 8], [17, 1], [18, 1]],
    }
    superseded_dirs = open_merged_table(spark, table.path).superseded()
    current_df = read_merged_table(spark, table.path)
    assert len(superseded_dirs) == 14 and not any(
        directory in file
        for directory in superseded_dirs
        for file in current_df.inputFiles()
    )
    assert collect_sorted_rows(current_df, "key", "value") == [
        (0, 18),
        (1, 16),
        (2, 17),
        *((key, 0) for key in range(100, 200)),
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 1024, 5000])
def test_next_version_is_found_in_logarithmic_probes(count):
    commit_log = CommitLog(None, "anywhere", StructType())
    probes = []
    commit_log.has = lambda version: probes.append(version) or version < count
    assert commit_log.next_version() == count
    assert len(probes) <= 2 * count.bit_length() + 1


def test_lookup_skips_versions_below_its_min_key(spark, tmp_path):
    commit_log = KeyedCommitLog(spark, f"{tmp_path}/ids", "id bigint", "id")
    for keys in ([1, 2], [3], [], [10, 12], [4], [20]):
        commit_log.add(create_small_df(spark, [(key,) for key in keys], "id bigint"))
    assert collect_sorted_rows(commit_log.unseen(spark.range(4, 11))) == [
        (key,) for key in range(5, 10)
    ]
    assert all(
        "version=5" in file
        for file in commit_log.near(spark.range(13, 30)).inputFiles()
    )


def test_output_dir_defaults_to_unique_path_in_shared_dir(spark):
    assert resolve_output_dir(spark, "/somewhere/") == "/somewhere"
    assert resolve_output_dir(spark, None).startswith(get_shared_dir(spark))
    assert resolve_output_dir(spark, None) != resolve_output_dir(spark, None)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_must_be_configured_on_a_cluster(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
