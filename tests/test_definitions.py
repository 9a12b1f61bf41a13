"""Tests that compare jobs with their brute-force SQL definitions on sample, edge-case and empty tables."""

import re

import pytest

from airshed.definitions import list_definitions
from airshed.jobs import JOBS
from tests.support import assert_same_rows, run_sql_definition, get_physical_plan


@pytest.mark.parametrize("name", [name for name in JOBS if name in list_definitions()])
@pytest.mark.parametrize(
    ("session", "data_dir"),
    [
        ("spark", "odd_dir"),
        ("strained", "odd_dir"),
        ("spark", "empty_dir"),
        ("spark", "sample_dir"),
    ],
    indirect=True,
)
def test_job_matches_sql_definition(session, data_dir, empty_dir, name):
    result_df = JOBS[name](session, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    actual = result_df.toArrow()
    assert_same_rows(actual, run_sql_definition(data_dir, name))
    assert actual.num_rows or data_dir == empty_dir
