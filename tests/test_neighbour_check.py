"""Tests for the neighbour check when one day has more stations than fit in a block."""

import numpy as np

from airshed.plans.stations.health import neighbour_check
from airshed.runtime import BLOCK_ROWS_KEY, BROADCAST_BYTES_KEY
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    get_physical_plan,
    make_measurement,
    write_tables,
)


def test_avoids_sort_merge_join_when_stations_exceed_broadcast_limit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_KEY, 200)
    session.conf.set(BROADCAST_BYTES_KEY, 100_000)
    positions = (
        np.random.default_rng(0).uniform((80.1, 12.8), (80.35, 13.2), (700, 2)).tolist()
    )
    rows = [
        make_measurement(f"S{n}", value=float(n), place=position)
        for n, position in enumerate(positions + positions[:1] * 9)
    ]
    data_dir = write_tables(tmp_path, measurements=rows)
    result_df = neighbour_check(session, data_dir)
    assert "SortMergeJoin" not in get_physical_plan(result_df)
    assert_same_rows(
        result_df.toArrow(), run_sql_definition(data_dir, "neighbour_check")
    )
