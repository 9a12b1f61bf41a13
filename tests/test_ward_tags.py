"""Tests for tagging readings with wards when there are too many distinct positions to broadcast."""

from airshed.operators.zones import tag_with_wards
from airshed.runtime import BROADCAST_BYTES_KEY, checkpoint
from tests.support import (
    frame,
    get_physical_plan,
    make_measurement,
    collect_sorted_rows,
    make_square_ring,
    make_ward,
)


def test_avoids_sort_merge_join_with_many_positions(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_KEY, 200_000)
    min_lon_by_ward = {1: 0, 2: 2}
    rows = [
        make_measurement(place=(x, 1.0))
        for x in [n / 512 for n in range(4000)] + [3.0, 4.0, 7.0] * 50
    ]
    wards = frame(
        session,
        [
            make_ward(ward_id, "A", [make_square_ring(min_lon, 0, 4)])
            for ward_id, min_lon in min_lon_by_ward.items()
        ],
        "wards",
    )
    tagged_df = tag_with_wards(
        frame(session, [*rows, make_measurement(place=None)]), wards
    )
    assert "SortMergeJoin" not in get_physical_plan(tagged_df)
    expected = [
        (row["id"], ward_id)
        for row in rows
        for ward_id, min_lon in min_lon_by_ward.items()
        if min_lon < row["geom"]["x"] < min_lon + 4
    ]
    assert collect_sorted_rows(tagged_df, "id", "ward_id") == expected


def test_avoids_sort_merge_join_with_many_overlapping_wards(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_KEY, 400_000)
    rows = [make_measurement(place=(n / 512, 1.0)) for n in [*range(1, 1400), 1, 1]]
    wards = frame(
        session,
        [make_ward(ward_id, "A", [make_square_ring(0, 0, 4)]) for ward_id in range(5)],
        "wards",
    )
    tagged_df = tag_with_wards(frame(session, rows), wards)
    assert "SortMergeJoin" not in get_physical_plan(tagged_df)
    assert collect_sorted_rows(tagged_df, "id", "ward_id") == [
        (row["id"], ward_id) for row in rows for ward_id in range(5)
    ]


def test_checkpointed_position_count_does_not_grow_with_readings(spark, monkeypatch):
    session = spark.newSession()
    checkpoint_row_counts = []
    session.conf.set(BROADCAST_BYTES_KEY, 200_000)

    def checkpoint_spy(df):
        checkpoint_row_counts.append((checkpointed_df := checkpoint(df)).count())
        return checkpointed_df

    monkeypatch.setattr("airshed.operators.zones.checkpoint", checkpoint_spy)
    rows = [make_measurement(place=(n / 4096, 1.0)) for n in range(20_000)]
    tagged_df = tag_with_wards(
        frame(session, rows),
        frame(session, [make_ward(1, "A", [make_square_ring(0, 0, 4)])], "wards"),
    )
    assert max(checkpoint_row_counts) < 1000
    assert collect_sorted_rows(tagged_df, "id") == [
        (row["id"],) for row in rows if 0 < row["geom"]["x"] < 4
    ]
