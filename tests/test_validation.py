"""Tests for the clean and quarantine tables, which are written sequentially and published atomically."""

import pytest

from airshed.plans.history.cleaning import validate_measurements
from tests.support import (
    SimulatedJobFailure,
    make_measurement,
    collect_sorted_rows,
    stopping_at,
    write_tables,
)


def test_both_tables_are_written_separately_and_published_atomically(spark, tmp_path):
    data_dir = write_tables(tmp_path, measurements=[make_measurement(id=1)])
    with stopping_at(f"{tmp_path}/validated"), pytest.raises(SimulatedJobFailure):
        validate_measurements(spark, data_dir, str(tmp_path))
    assert not list(tmp_path.glob("validated/version=*"))

    assert validate_measurements(spark, data_dir, str(tmp_path)).isEmpty()
    for verdict, expected_ids in (("clean", [(1,)]), ("quarantine", [])):
        assert (
            collect_sorted_rows(
                spark.read.parquet(f"{tmp_path}/validated/version=0/verdict={verdict}"),
                "id",
            )
            == expected_ids
        )
